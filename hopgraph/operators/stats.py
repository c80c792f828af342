"""Population statistics over labelled distances.

``labelled`` is (name, cohort, distance): one row per member and cohort in
the population, distance NULL when not reached. All statistics come from one
(cohort, distance) aggregate — map-side partial counts, then a handful of
rows — and are laid onto the full cohort list so empty cohorts and empty
cells still appear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.operators.numbering import dense_index

DEFAULT_MAX_HOPS = 6


def label_distances(distances: DataFrame, directory: DataFrame, *, include_isolated: bool = False) -> DataFrame:
    """(name, cohort, distance): names and cohorts joined onto distances.

    Inner by default, so members without a neighbour (no distance row) drop
    out; ``include_isolated`` keeps them with a NULL distance.
    """
    how = "left" if include_isolated else "inner"
    return directory.join(distances.select("id", "distance"), "id", how).select("id", "name", "cohort", "distance")


def filter_cohort(labelled: DataFrame, cohort: int) -> DataFrame:
    return labelled.where(F.col("cohort") == F.lit(cohort))


def _cohort_counts(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    return labelled.groupBy(*keys, "cohort", "distance").agg(F.count(F.lit(1)).alias("n"))


def cohort_totals(labelled: DataFrame, cohorts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys…, cohort, n, total, pct) with one row per listed cohort."""
    keys = list(keys)
    per = labelled.groupBy(*keys, "cohort").agg(F.count(F.lit(1)).alias("n"))
    frame = _key_frame(labelled, cohorts, keys)
    out = frame.join(per, [*keys, "cohort"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    out = out.withColumn("total", F.sum("n").over(Window.partitionBy(*keys)).cast("long"))
    return out.withColumn("pct", F.try_divide(F.col("n") * F.lit(100.0), F.col("total")))


def cohort_codes(cohorts: DataFrame) -> list[int]:
    """The cohort codes of the (few-row) cohort list, in ascending order."""
    return sorted(int(r["cohort"]) for r in cohorts.select("cohort").distinct().collect())


def _key_frame(labelled: DataFrame, cohorts: DataFrame, keys: list[str]) -> DataFrame:
    """All (keys…, cohort) combinations to report: every listed cohort per key."""
    codes = F.explode(F.array(*[F.lit(c) for c in cohort_codes(cohorts)])).alias("cohort")
    if not keys:
        return labelled.sparkSession.range(1).select(codes)
    return labelled.select(*keys).distinct().select(*keys, codes)


def distance_histogram(
    labelled: DataFrame,
    cohorts: DataFrame,
    *,
    max_hops: int | str = DEFAULT_MAX_HOPS,
    keys: Sequence[str] = (),
    key_frame: DataFrame | None = None,
) -> DataFrame:
    """(keys…, cohort, distance, n, pct): counts at distances 1..max_hops,
    zero cells included; pct is per cohort population (NULL when empty).

    ``max_hops`` may name a column of ``key_frame`` for per-key limits.
    """
    keys = list(keys)
    counts = _cohort_counts(labelled, keys)
    per = counts.groupBy(*keys, "cohort").agg(F.sum("n").cast("long").alias("_pop"))
    frame = key_frame if key_frame is not None else _key_frame(labelled, cohorts, keys)
    hops = F.col(max_hops) if isinstance(max_hops, str) else F.lit(max_hops)
    cells = frame.select(*keys, "cohort", F.explode(F.sequence(F.lit(1), hops)).alias("distance"))
    cells = cells.where(F.col("distance") >= 1)
    out = (
        cells.join(counts.where(F.col("distance") >= 1), [*keys, "cohort", "distance"], "left")
        .join(per, [*keys, "cohort"], "left")
        .select(
            *keys,
            F.col("cohort").cast("int").alias("cohort"),
            F.col("distance").cast("int").alias("distance"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.coalesce("_pop", F.lit(0)).alias("_pop"),
        )
    )
    return out.withColumn("pct", F.try_divide(F.col("n") * F.lit(100.0), F.col("_pop"))).drop("_pop")


def reach_ratios(
    labelled: DataFrame, cohorts: DataFrame, *, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """(cohort, reached, total, ratio) per cohort plus an overall row (cohort NULL)."""
    reached = (F.col("distance") >= 1) & (F.col("distance") <= max_hops)
    per = labelled.groupBy("cohort").agg(
        F.count_if(reached).alias("reached"), F.count(F.lit(1)).alias("total")
    )
    frame = F.broadcast(cohorts.select("cohort").distinct())
    rows = frame.join(per, "cohort", "left").select(
        F.col("cohort").cast("int").alias("cohort"),
        F.coalesce("reached", F.lit(0)).cast("long").alias("reached"),
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
    )
    overall = labelled.agg(
        F.count_if(reached).cast("long").alias("reached"), F.count(F.lit(1)).cast("long").alias("total")
    ).select(F.lit(None).cast("int").alias("cohort"), "reached", "total")
    out = rows.unionByName(overall)
    return out.withColumn("ratio", F.try_divide(F.col("reached").cast("double"), F.col("total")))


def members_at_distance(labelled: DataFrame, distance: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(cohort, position, name): each cohort's members at exactly ``distance``,
    numbered from 1 in binary name order (a distributed numbering, not a
    single-partition window)."""
    at = labelled.where(F.col("distance") == F.lit(distance)).select("cohort", "name")
    numbered = dense_index(at, ["name"], within=["cohort"], index_col="position", start=1)
    return numbered.select(F.col("cohort").cast("int").alias("cohort"), "position", "name")
