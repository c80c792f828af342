"""Shortest chains between the members a search reached and its source.

A chain alternates members and groups. A group's level is the smallest distance
among its members; a chain enters a group from a member one step further out and
leaves it by a member at its level. So chains are followed over the memberships,
and the pairs of a group are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.sources.workspace import scratch_path


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def chain_steps(ms: DataFrame, reached: DataFrame) -> DataFrame:
    """(id, title, distance, level): the memberships of all reached members, with their group's level."""
    rows = ms.select("id", "title").distinct().join(reached.where("distance is not null").select("id", "distance"), "id")
    levels = rows.groupBy("title").agg(F.min("distance").alias("level"))
    return _written(rows.join(levels, "title"), "chain-steps")


def parent_cohorts(steps: DataFrame, directory: DataFrame) -> DataFrame:
    """(id, parent_cohort): the cohorts of all parents of each member on its shortest chains."""
    # One entry for each cohort at most, however many members a group has.
    parents = steps.where("distance = level").join(directory.select("id", "cohort"), "id").groupBy("title").agg(F.collect_set("cohort").alias("cohorts"))
    children = steps.where("distance = level + 1").select("id", "title")
    return children.join(parents, "title").select("id", F.explode("cohorts").alias("parent_cohort")).distinct()


def carried_members(steps: DataFrame, max_hops: int) -> DataFrame:
    """(id, distance, carried) for members at distance 1..max_hops.

    ``carried`` sums, over all members further out, the share of their shortest chains
    that pass through this one. Chains are counted outwards from the source, then shares
    are handed back inwards, one distance at a time. Counts are doubles: only their
    ratios matter, and they may exceed 64 bits.
    """
    def members(level: int, distance: int) -> DataFrame:
        return steps.where((F.col("level") == level) & (F.col("distance") == distance)).select("id", "title")

    chains = [steps.where("distance = 0").select("id", F.lit(1.0).alias("chains")).distinct()]
    for d in range(1, max_hops + 1):
        ways = members(d - 1, d - 1).join(chains[-1], "id").groupBy("title").agg(F.sum("chains").alias("chains"))
        chains.append(_written(members(d - 1, d).join(ways, "title").groupBy("id").agg(F.sum("chains").alias("chains")), "chain-counts"))

    found = [chains[max_hops].select("id", F.lit(max_hops).alias("distance"), F.lit(0.0).alias("carried"), "chains")]
    for d in range(max_hops - 1, 0, -1):
        loads = members(d, d + 1).join(found[-1], "id").groupBy("title").agg(F.sum((1 + F.col("carried")) / F.col("chains")).alias("load"))
        own = members(d, d).join(loads, "title").groupBy("id").agg(F.sum("load").alias("load"))
        carried = F.coalesce(F.col("load") * F.col("chains"), F.lit(0.0)).alias("carried")
        found.append(_written(chains[d].join(own, "id", "left").select("id", F.lit(d).alias("distance"), carried, "chains"), "chain-shares"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("id", "distance", "carried")
