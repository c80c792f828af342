"""Connected components of a member–group graph, labelled by smallest member id.

The graph is contracted, so no pair list is built and no round touches the whole
graph again:

1. each group names a lead, the member that comes first in a random order of
   this round (a partial aggregate, so a huge group reaches the shuffle as one
   row per task);
2. each member moves to the first lead among its groups;
3. members that moved to the same lead become one node. The next round works on
   these nodes and on the groups that still join several of them.

A random order at least halves long chains on average, so the rounds grow with the
logarithm of the longest chain. Rounds are written under the checkpoint
folder, which cuts the lineage and survives executor loss. Joins on a large
group or node keep one row per key on the other side, so adaptive execution can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.sources.workspace import scratch_path


def connected_components(
    ms: DataFrame,
    population: DataFrame,
    *,
    member: str = "id",
    group: str = "title",
    state_dir: str | None = None,
) -> DataFrame:
    """(member, component, size) for every member of ``population``."""
    spark = ms.sparkSession
    state = (state_dir or scratch_path(spark, "components")).rstrip("/")
    members = population.select(F.col(member).alias("node")).distinct()
    edges = ms.select(F.col(member).alias("node"), F.col(group).alias("hub")).join(members, "node", "left_semi")
    labels = members.select(F.col("node").alias("member"), "node")
    step = 0
    while True:
        first = F.struct(F.xxhash64("node", F.lit(step)).alias("turn"), "node")
        leads = edges.groupBy("hub").agg(F.min(first).alias("lead"), F.max(first).alias("last")).where("lead < last").select("hub", "lead")
        linked = edges.join(leads, "hub")
        moves = linked.groupBy("node").agg(F.min("lead").alias("lead")).select("node", F.col("lead.node").alias("root"))
        path = f"{state}/round={step}"
        moves.write.mode("overwrite").parquet(f"{path}/moves")
        moves = spark.read.parquet(f"{path}/moves")
        if moves.isEmpty():
            break
        labels = labels.join(moves, "node", "left").select("member", F.coalesce("root", "node").alias("node"))
        edges.join(moves, "node").select(F.col("root").alias("node"), "hub").distinct().write.mode("overwrite").parquet(f"{path}/edges")
        edges = spark.read.parquet(f"{path}/edges")
        step += 1
    labels.write.mode("overwrite").parquet(f"{state}/labels")
    labels = spark.read.parquet(f"{state}/labels")
    components = labels.groupBy("node").agg(F.min("member").alias("component"), F.count(F.lit(1)).alias("size"))
    return labels.join(components, "node").select(F.col("member").alias(member), "component", "size")
