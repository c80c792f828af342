"""How tightly members are tied together: triangles and cores of the projected member graph.

Both work on distinct links. Each link points from its end with fewer neighbours to the other, so no
member has more than about the root of twice the number of links to follow, however many neighbours it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hopgraph.sources.workspace import scratch_path


def triangles(edges: DataFrame) -> DataFrame:
    """(id, triangles, clustering) for every member of ``edges`` (src, dst, both directions).

    ``triangles`` counts the linked pairs among a member's neighbours, and ``clustering`` is their share of all such pairs,
    null for members with one neighbour.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "pointed-links")
    links = edges.select("src", "dst").distinct()
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    both = links.join(degrees.select(F.col("id").alias("src"), F.col("degree").alias("_s")), "src").join(degrees.select(F.col("id").alias("dst"), F.col("degree").alias("_d")), "dst")
    both.where(F.struct("_s", "src") < F.struct("_d", "dst")).select("src", "dst").write.parquet(path)
    pointed = spark.read.parquet(path)
    ends = pointed.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    wedges = ends.join(ends.select("a", F.col("b").alias("c")), "a").where("b < c")
    closed = pointed.select(F.least("src", "dst").alias("b"), F.greatest("src", "dst").alias("c"))
    found = wedges.join(closed, ["b", "c"]).select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    n = F.coalesce("triangles", F.lit(0))
    return degrees.join(found, "id", "left").select("id", n.alias("triangles"), F.when(pairs > 0, n / pairs).alias("clustering"))


def _h_index(values: Column) -> Column:
    """The largest h for which h of ``values`` are h or more."""
    ordered = F.reverse(F.array_sort(values))
    return F.size(F.filter(ordered, lambda value, place: value > place)).cast("long")


def cores(edges: DataFrame) -> DataFrame:
    """(id, core) for every member of ``edges`` (src, dst, both directions): the largest k for which it belongs to
    a set of members who each have k neighbours in the set.

    Starts from the number of neighbours. In each round a member sinks to the h-index of its neighbours' values, until
    none changes. Only neighbours of members that sank are looked at again.
    """
    spark, folder = edges.sparkSession, scratch_path(edges.sparkSession, "cores")
    links = edges.select("src", "dst").distinct().persist()
    links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("core")).withColumn("sank", F.lit(True)).write.parquet(f"{folder}/0")
    rounds, left = 0, 1
    while left:
        known, rounds, seen = spark.read.parquet(f"{folder}/{rounds}"), rounds + 1, Observation(f"sank-{rounds}")
        asked = links.join(known.where("sank").select(F.col("id").alias("src")), "src", "left_semi").select(F.col("dst").alias("src")).distinct()
        around = links.join(asked, "src", "left_semi").join(known.select(F.col("id").alias("dst"), "core"), "dst")
        new = around.groupBy(F.col("src").alias("id")).agg(_h_index(F.collect_list("core")).alias("_new"))
        sank = F.coalesce(F.col("_new") < F.col("core"), F.lit(False))
        state = known.join(new, "id", "left").select("id", F.when(sank, F.col("_new")).otherwise(F.col("core")).alias("core"), sank.alias("sank"))
        state.observe(seen, F.count_if("sank").alias("sank")).write.parquet(f"{folder}/{rounds}")
        left = seen.get["sank"]
    links.unpersist()
    return spark.read.parquet(f"{folder}/{rounds}").select("id", "core")
