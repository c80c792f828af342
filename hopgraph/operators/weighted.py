"""Cheapest chains between members when a step costs more in a large group than in a small one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hopgraph.operators.graph import group_sizes
from hopgraph.sources.workspace import scratch_path


def cheapest_costs(ms: DataFrame, source_id: int, *, member: str = "id", group: str = "title") -> DataFrame:
    """(member, cost): the smallest total cost of any chain of steps from the source to each member that it reaches.

    A step inside a group of n members costs n - 1. Members pass their cost on through their groups, never as pairs. A round settles all
    members whose cost lies in the cheapest open range, whose width grows from round to round, and goes back to it as long as
    costs in it fall; so hardly any member passes on a cost that is not final.
    """
    spark, folder = ms.sparkSession, scratch_path(ms.sparkSession, "costs")
    sizes = group_sizes(ms, group, member).where("n_members > 1")
    graph = ms.select(member, group).join(sizes, group).select(member, group, (F.col("n_members") - 1).alias("step")).persist()
    start = spark.createDataFrame([(source_id, 0, True)], f"{member} {dict(ms.dtypes)[member]}, cost long, open boolean")
    start.write.parquet(f"{folder}/0")
    rounds, lowest = 0, 0
    while lowest is not None:
        known, seen = spark.read.parquet(f"{folder}/{rounds}"), Observation(f"costs-{rounds}")
        rounds += 1
        sent = F.col("open") & (F.col("cost") <= 2 * lowest + 8)
        through = graph.join(known.where(sent).select(member, "cost"), member).groupBy(group).agg(F.min(F.col("cost") + F.col("step")).alias("cost"))
        offers = graph.select(member, group).join(through, group).select(member, "cost", F.lit(True).alias("open"))
        # Of equal costs the one that was passed on before counts.
        every = known.select(member, "cost", (F.col("open") & ~sent).alias("open")).union(offers)
        best = every.groupBy(member).agg(F.min(F.struct("cost", "open")).alias("_b")).select(member, "_b.*")
        best.observe(seen, F.min(F.when(F.col("open"), F.col("cost"))).alias("lowest")).write.parquet(f"{folder}/{rounds}")
        lowest = seen.get["lowest"]
    graph.unpersist()
    return spark.read.parquet(f"{folder}/{rounds}").select(member, "cost")
