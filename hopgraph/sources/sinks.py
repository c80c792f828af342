"""Writers for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, *, single_file: bool = True) -> None:
    """Write (line_no, line) rows in line order as UTF-8 text.

    One file is written by one task that sorts its lines itself; several files
    are in order by name, each in order within.
    """
    placed = lines.repartition(1) if single_file else lines.repartitionByRange("line_no")
    ordered = placed.sortWithinPartitions("line_no").select("line")
    ordered.write.mode("overwrite").option("lineSep", "\n").text(path)


def write_table(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
