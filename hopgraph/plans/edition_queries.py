"""The next edition of the credit lists: the present lists with the feed's reports merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.functions.credit_text import trim_control
from hopgraph.operators import credits as C
from hopgraph.operators import feed as FD
from hopgraph.plans.build import list_credit_records
from hopgraph.plans.credit_queries import _FIELDS_CTE
from hopgraph.plans.feed_queries import _REPORTS_CTE
from hopgraph.sources.tables import cohort_lists, credit_feed
from hopgraph.sources.text import write_records
from hopgraph.sources.workspace import scratch_path

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

NEXT_LIST_EDITION_SQL = "WITH " + _FIELDS_CTE + "," + _REPORTS_CTE + f""",
every AS (
  SELECT cohort, {_TRIM.format("name")} AS name, {_TRIM.format("credit")} AS credit, 0 AS new FROM fields
  UNION ALL
  SELECT cohort, name, credit, 1 FROM (
    SELECT c.cohort, {_TRIM.format("r.name")} AS name, {_TRIM.format("r.credit")} AS credit
    FROM reasons r JOIN cohort_lists c USING (list_name) WHERE reason IS NULL
  ) WHERE NOT regexp_matches(name || credit, '[\\t\\n\\r]')
),
merged AS (SELECT cohort, name, credit, min(new) AS new FROM every WHERE credit <> '' GROUP BY ALL)
SELECT cohort, name, list_sort(list(credit)) AS credits, CAST(sum(new) AS BIGINT) AS n_new FROM merged GROUP BY cohort, name"""


def merge_reports(fields: DataFrame, reports: DataFrame) -> DataFrame:
    """(cohort, name, credits, n_new): one row per person and list with all distinct credits of ``fields`` and
    ``reports`` (both cohort, name, credit), in order. ``n_new`` counts those that only reports have."""
    every = fields.select("cohort", "name", "credit", F.lit(0).alias("new")).union(reports.select("cohort", "name", "credit", F.lit(1)))
    merged = every.where("credit != ''").groupBy("cohort", "name", "credit").agg(F.min("new").alias("new"))
    return merged.groupBy("cohort", "name").agg(F.sort_array(F.collect_list("credit")).alias("credits"), F.sum("new").alias("n_new"))


def next_list_edition(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(cohort, name, credits, n_new) of the next edition of all lists, which is also written as text.

    Names and credits are trimmed. Reports that would break a record, because a tab or line end is left in them, and those
    without a name, list or credit go to ``<out_dir>/quarantine`` with a reason. Each list's text lies in the folders
    under ``<out_dir>/<list name>``, in parts that follow each other in path order; ``read_records`` reads them with ``parts``.
    """
    out_dir = out_dir or scratch_path(spark, "list-edition")
    cohorts = cohort_lists(spark, tables_dir)
    tidy = {"name": trim_control("name"), "credit": trim_control("credit")}
    fields = C.credit_fields(C.split_records(list_credit_records(spark, tables_dir))).withColumns(tidy)
    breaks = lambda column: F.when(F.col(column).rlike("[\t\n\r]"), F.lit(f"{column}_breaks_record"))
    reports = FD.first_deliveries(credit_feed(spark, tables_dir)).withColumn("_reason", FD.quarantine_reason()).withColumns(tidy)
    reports = reports.withColumn("reason", F.coalesce("_reason", breaks("name"), breaks("credit"), F.when(F.col("credit") == "", F.lit("no_credit"))))
    reports.where("reason is not null").select("feed_id", "reason", "list_name", "name", "credit").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    usable = reports.where("reason is null").join(F.broadcast(cohorts.select("list_name", "cohort")), "list_name")
    merge_reports(fields, usable).write.mode("overwrite").parquet(f"{out_dir}/people")
    people = spark.read.parquet(f"{out_dir}/people")
    text = F.concat("name", F.lit("\t"), F.array_join("credits", "\n\t\t\t")).alias("value")
    filled = {r["cohort"] for r in people.select("cohort").distinct().collect()}
    for r in cohorts.collect():
        if r["cohort"] in filled:
            write_records(people.where(F.col("cohort") == r["cohort"]).select("name", text), "name", f"{out_dir}/{r['list_name']}")
    return people
