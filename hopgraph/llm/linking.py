"""Pairwise work on groups of any size, and the components that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.operators.components import connected_components


def block_pairs(rows: DataFrame, group: list[str], ident: str, block: int) -> DataFrame:
    """Deals groups into tasks in which every two rows of a group meet exactly once.

    Groups of one row are left out. Larger ones are cut into blocks of about
    ``block`` rows, and each two blocks make a task. The result is partitioned and sorted
    by the column ``task`` and has a column ``side``: rows of side 0 are to be compared
    with each other, and those of side 1 with those of side 2.
    """
    spark = rows.sparkSession
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    cut = rows.join(sizes, group).withColumn("_blocks", F.ceil(F.col("_n") / F.lit(block)).cast("int"))
    cut = cut.withColumn("_own", F.pmod(F.xxhash64(ident, F.lit(11)), F.col("_blocks")).cast("int"))
    dealt = cut.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    task = F.xxhash64(*group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return dealt.select("*", task.alias("task"), F.when(F.col("_own") == F.col("_other"), 0).when(F.col("_own") < F.col("_other"), 1).otherwise(2).alias("side")).drop("_n", "_blocks", "_own", "_other").repartition(parts, "task").sortWithinPartitions("task")


def smallest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each position the smallest id that the links (a, b) between positions lead to."""
    label = ids.copy()
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == label).all():
            return label
        label = new


def components_of(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of ``links`` (node, other); component is the smallest node reachable."""
    ends = links.select("node", F.col("other").alias("hub")).union(links.select(F.col("other").alias("node"), F.col("other").alias("hub"))).distinct()
    return connected_components(ends, ends.select("node").distinct(), member="node", group="hub").select("node", "component")


def whole_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of one task at a time, from a partition of ``block_pairs``."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for task, rows in batch.groupby("task", sort=False):
            if held and held[0]["task"].iloc[0] != task:
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held, ignore_index=True)
