"""The list jobs end to end: list files -> cleaned credits table, and list
files -> distances -> the written separation report.

The report is a DataFrame of (line_no, line). Its header lines come from
one small (cohort, distance) aggregate; the name lists under it are numbered
with a distributed dense numbering and offset by the header length, so a
long list never passes through one task before the final single-file write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import graph as G
from hopgraph.operators import stats as S
from hopgraph.plans.build import DEFAULT_MAX_HOPS, CreditGraph
from hopgraph.sources.sinks import write_lines
from hopgraph.sources.text import attach_record_numbers, read_records
from hopgraph.sources.workspace import scratch_path

LIST_DISTANCE = 6


def _fmt(x) -> F.Column:
    """A ratio or percentage with four decimals; NULL prints as NaN."""
    return F.coalesce(F.format_string("%.4f", x), F.lit("NaN"))


def report_lines(
    labelled: DataFrame,
    n_groups: DataFrame,
    cohorts: DataFrame,
    *,
    max_hops: int = DEFAULT_MAX_HOPS,
    list_distance: int = LIST_DISTANCE,
) -> DataFrame:
    """(line_no, line) of the separation report, numbered from 1.

    ``cohorts`` is (cohort, label) with exactly the two lists: cohort 1 is
    reported as actors/males and cohort 2 as actresses/females.
    """
    spark = labelled.sparkSession
    totals = S.cohort_totals(labelled, cohorts)
    hist = S.distance_histogram(labelled, cohorts, max_hops=max_hops)
    reach = S.reach_ratios(labelled, cohorts, max_hops=max_hops)
    labels = cohorts.select(F.col("cohort").cast("int").alias("cohort"), "label")

    def at(df: DataFrame, cohort: int, col: str) -> F.Column:
        return F.first(F.when(df["cohort"] == cohort, F.col(col)), ignorenulls=True)

    head = totals.agg(
        F.first("total").alias("t"),
        at(totals, 1, "n").alias("n1"), at(totals, 1, "pct").alias("p1"),
        at(totals, 2, "n").alias("n2"), at(totals, 2, "pct").alias("p2"),
    )
    line1 = head.select(
        F.lit(1).alias("line_no"),
        F.format_string(
            "Total number of actors = %s, out of which %s (%s%%) are males while %s (%s%%) are females.",
            F.coalesce("t", F.lit(0)), F.coalesce("n1", F.lit(0)), _fmt(F.col("p1")),
            F.coalesce("n2", F.lit(0)), _fmt(F.col("p2")),
        ).alias("line"),
    )
    line2 = n_groups.select(
        F.lit(2).alias("line_no"), F.format_string("Total number of movies = %s", F.col("n_groups")).alias("line")
    )
    per_d = hist.groupBy("distance").agg(
        at(hist, 1, "n").alias("m"), at(hist, 1, "pct").alias("mp"),
        at(hist, 2, "n").alias("f"), at(hist, 2, "pct").alias("fp"),
    )
    dist_lines = per_d.select(
        (F.lit(4) + (F.col("distance") - 1) * 2).alias("line_no"),
        F.format_string(
            "There are %s (%s%%) actors and %s (%s%%) actresses at distance %s",
            F.coalesce("m", F.lit(0)), _fmt(F.col("mp")), F.coalesce("f", F.lit(0)), _fmt(F.col("fp")), "distance",
        ).alias("line"),
    )
    after_hist = 4 + 2 * max_hops
    reach_lines = reach.join(labels, "cohort", "left").select(
        F.when(F.col("cohort").isNull(), F.lit(after_hist)).otherwise(F.lit(after_hist) + F.col("cohort")).alias("line_no"),
        F.format_string(
            "Total number of %s from distance 1 to %s = %s, ratio = %s",
            F.coalesce("label", F.lit("actors")), F.lit(max_hops), "reached", _fmt(F.col("ratio")),
        ).alias("line"),
    )
    blank = [3] + [5 + 2 * i for i in range(max_hops)] + [after_hist + 3]
    fixed = spark.createDataFrame([(n, "") for n in blank], "line_no INT, line STRING")
    lists_start = after_hist + 4
    listed = S.members_at_distance(labelled, list_distance)
    # The second list starts after the first; its length is one number.
    k1 = listed.where(F.col("cohort") == 1).count()

    def heading(cohort: int, line_no: int) -> DataFrame:
        return labels.where(F.col("cohort") == cohort).select(
            F.lit(line_no).alias("line_no"),
            F.format_string("List of %s at distance %s:", "label", F.lit(list_distance)).alias("line"),
        )

    def names(cohort: int, first_line: int) -> DataFrame:
        return listed.where(F.col("cohort") == cohort).select(
            (F.lit(first_line) + F.col("position")).alias("line_no"),
            F.format_string("%s. %s", "position", "name").alias("line"),
        )

    second = lists_start + k1 + 2
    heading1, names1 = heading(1, lists_start), names(1, lists_start)
    gap = spark.createDataFrame([(second - 1, "")], "line_no INT, line STRING")
    heading2, names2 = heading(2, second), names(2, second)
    parts: Sequence[DataFrame] = [line1, line2, fixed, dist_lines, reach_lines, heading1, names1, gap, heading2, names2]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("line_no").cast("long").alias("line_no"), "line")


def ingest_credit_lists(
    spark: SparkSession,
    inputs: Mapping[int, str | Sequence[str]],
    record_keys: DataFrame,
    out_dir: str,
    *,
    first_year: int = C.DEFAULT_FIRST_YEAR,
    last_year: int = C.DEFAULT_LAST_YEAR,
    parts: bool = False,
) -> DataFrame:
    """Read both list files, clean them and write the kept credits.

    Writes ``<out_dir>/credits`` (record_no, cohort, name, credit, year,
    title; one row per kept credit field, repeats kept) and
    ``<out_dir>/quarantine`` (record_no, cohort, value of every record that
    yields no credit field). Returns the written credits table. ``parts`` is passed on to ``read_records``.
    """
    records = attach_record_numbers(read_records(spark, inputs, parts=parts), record_keys).persist()
    split = C.split_records(records.withColumn("text", F.col("value")))
    split.where(F.size("credits") == 0).select("record_no", "cohort", F.col("text").alias("value")).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )
    kept = C.with_title(C.filter_year_window(C.with_year(C.drop_series(C.credit_fields(split))), first_year, last_year))
    kept.select("record_no", "cohort", "name", "credit", "year", "title").write.mode("overwrite").parquet(
        f"{out_dir}/credits"
    )
    records.unpersist()
    return spark.read.parquet(f"{out_dir}/credits")


def separation_report(
    spark: SparkSession,
    inputs: Mapping[int, str | Sequence[str]],
    cohorts: DataFrame,
    source: str,
    report_path: str,
    *,
    max_hops: int = DEFAULT_MAX_HOPS,
    state_dir: str | None = None,
    first_year: int = C.DEFAULT_FIRST_YEAR,
    last_year: int = C.DEFAULT_LAST_YEAR,
    parts: bool = False,
) -> DataFrame:
    """The whole list job: files -> members -> distances -> report.

    Fails with ValueError when ``source`` holds no kept credit. Writes the
    report as one UTF-8 text file under ``report_path`` and returns its
    lines. ``parts`` is passed on to ``read_records``. Passing the same ``state_dir`` again resumes the distance rounds
    from the last finished round.
    """
    records = read_records(spark, inputs, parts=parts)
    kept = C.kept_credits(records, first_year=first_year, last_year=last_year)
    g = CreditGraph(kept.select("name", "cohort", "title"))
    labelled = g.labelled(source, max_hops, state_dir)
    lines = report_lines(labelled, G.count_groups(g.memberships), cohorts, max_hops=max_hops)
    path = scratch_path(spark, "report-lines")
    lines.write.parquet(path)
    lines = spark.read.parquet(path)
    write_lines(lines, report_path)
    return lines
