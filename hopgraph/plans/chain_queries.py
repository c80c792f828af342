"""Jobs on the shortest chains that lead from members to the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators.chains import carried_members, chain_steps, parent_cohorts
from hopgraph.operators.stats import cohort_codes
from hopgraph.plans.build import DEFAULT_MAX_HOPS, DEFAULT_SOURCE, list_graph
from hopgraph.plans.distance_queries import DIST_CTE
from hopgraph.sources.tables import cohort_lists

SOURCE_REACH_BY_COHORT_PAIR_SQL = "WITH RECURSIVE " + DIST_CTE + """,
parents AS (
  SELECT DISTINCT a.id, a.cohort, b.cohort AS parent_cohort
  FROM labelled a JOIN edges e ON e.src = a.id JOIN labelled b ON b.id = e.dst AND b.distance = a.distance - 1
)
SELECT c.cohort, p.cohort AS parent_cohort, count(x.id) AS n
FROM cohort_lists c CROSS JOIN cohort_lists p
LEFT JOIN parents x ON x.cohort = c.cohort AND x.parent_cohort = p.cohort
GROUP BY c.cohort, p.cohort"""


def source_reach_by_cohort_pair(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """(cohort, parent_cohort, n): members reached from the source, by their own
    cohort and the cohorts of their parents on a shortest chain. Shows how the
    lists feed each other's reach; zero counts are included."""
    g = list_graph(spark, tables_dir)
    parents = parent_cohorts(chain_steps(g.memberships, g.distances(source, max_hops)), g.directory)
    counts = g.directory.select("id", "cohort").join(parents, "id").groupBy("cohort", "parent_cohort").agg(F.count(F.lit(1)).alias("n"))
    codes = F.array(*[F.lit(c) for c in cohort_codes(cohort_lists(spark, tables_dir))])
    frame = spark.range(1).select(F.explode(codes).alias("cohort")).select("cohort", F.explode(codes).alias("parent_cohort"))
    return frame.join(counts, ["cohort", "parent_cohort"], "left").select("cohort", "parent_cohort", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def source_connectors(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """(id, name, distance, carried): how many members' shortest chains to the
    source run through each member, a member with several chains counting by share."""
    g = list_graph(spark, tables_dir)
    steps = chain_steps(g.memberships, g.distances(source, max_hops))
    return carried_members(steps, max_hops).join(g.ids, "id").select("id", "name", "distance", "carried")
