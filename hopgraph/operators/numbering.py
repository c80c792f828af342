"""Dense, gap-free row numbering without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Here rows are range-partitioned on the sort key, sorted inside each partition,
frozen with a reliable checkpoint (range bounds come from sampling, so a
recomputation must not be allowed to move rows), and numbered as
``offset of the partition + position inside it``. The offsets table has one
row per (Spark partition, numbering group) present, so it is small by
construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopgraph.sources.workspace import checkpoint_root

_POS_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def dense_index(
    df: DataFrame,
    order_by: Sequence[str],
    *,
    within: Sequence[str] = (),
    index_col: str = "idx",
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the rank of each row by ``order_by`` (ascending,
    binary string order), counted from ``start`` separately for each value of
    the ``within`` columns. Ties are numbered in an arbitrary but fixed order,
    so callers pass keys that are unique within each group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    within = list(within)
    keys = within + list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_pid", F.shiftright("_pos", _POS_BITS))
    )
    return _number_frozen(ranged, within, index_col, start)


def _number_frozen(ranged: DataFrame, within: list[str], index_col: str, start: int) -> DataFrame:
    """Number rows of a frozen frame carrying ``_pid`` (piece order) and
    ``_pos`` (row order inside a piece)."""
    pieces = ranged.groupBy("_pid", *within).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    order = Window.partitionBy(*within).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets.select("_pid", *within, "_offset", "_first")), ["_pid", *within])
        .withColumn(index_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("long"))
        .drop("_pid", "_pos", "_offset", "_first")
    )
