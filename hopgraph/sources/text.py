"""Credit list text files: one blank-line-delimited record per person.

A record is the text between two consecutive ``"\\n\\n"``, scanning left to right;
carriage returns are ordinary characters. Files are read line by line, which no
split boundary can disturb, and gzip files as one split. Of the empty lines in a
row every other one, starting with the first, ends a record; the others are text, as is the last line of a text.
So the rule needs each line's distance to the text before it, and that comes from
the line's own split and a small table with one row per split.

Spark's reader does not tell whether a file ends with a newline. Its size does; that of
a compressed file is found by reading it with two separators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.operators.numbering import dense_index
from hopgraph.sources.workspace import checkpoint_root

_COMPRESSED = r"(?i)\.(gz|deflate|bz2|lz4|snappy|zst)$"


def _last_lines(lines: DataFrame, records: DataFrame, text: list[str]) -> DataFrame:
    """The empty last line, which the reader leaves out, of every text that ends with a newline.

    ``lines`` are those of all files, and ``records`` the pieces between blank lines of compressed ones.
    """
    own = lines.groupBy("cohort", "_file").agg(
        F.max("_size").alias("_size"), F.sum(F.octet_length("value") + 1).alias("_by_line"), F.max(F.struct("_block", "_pos")).alias("_end")
    )
    own = own.join(records.groupBy("cohort", "_file").agg(F.sum(F.octet_length("value") + 2).alias("_by_record")), ["cohort", "_file"], "left")
    # Counting a separator after the last line gives one byte too many if there is none. Spark skips a byte order mark of three.
    without = F.when(F.col("_file").rlike(_COMPRESSED), F.col("_by_line") - F.col("_by_record") == -1).otherwise((F.col("_by_line") - F.col("_size")).isin(1, -2))
    last = F.col("_file") == F.max("_file").over(Window.partitionBy(*text))
    torn = F.raise_error(F.concat(F.lit("a part of a text does not end with a newline: "), "_file")).cast("boolean")
    return own.withColumn("_last", last).where(F.when(~F.col("_last") & without, torn).otherwise(F.col("_last") & ~without)).select(
        "cohort", "_file", F.col("_end._block").alias("_block"), (F.col("_end._pos") + 1).alias("_pos"), F.lit("").alias("value")
    )


def read_records(
    spark: SparkSession, inputs: Mapping[int, str | Sequence[str]], *, encoding: str = "UTF-8", parts: bool = False
) -> DataFrame:
    """(cohort, record_index, value): every record of every input file.

    ``inputs`` maps a cohort code to its file(s) or folder(s), plain or gzip. Files of a
    cohort are taken in path order; ``record_index`` counts that cohort's
    records from 0 in file order. Each file is a text of its own, unless they are ``parts`` of one text,
    as ``write_records`` leaves them: then a record may go on in the next file, and each file but the last must end
    with a newline. A file of no bytes has no record. ``encoding`` names the files' character set (the text reader itself always
    decodes UTF-8, so other sets are decoded from the raw bytes).
    """
    checkpoint_root(spark)
    utf8 = encoding.upper().replace("_", "-") in ("UTF-8", "UTF8")
    read, between = [], []
    for cohort, paths in inputs.items():
        paths, own = [paths] if isinstance(paths, str) else list(paths), F.lit(cohort).cast("int").alias("cohort")
        file = F.col("_metadata.file_path").alias("_file")
        lines = spark.read.text(paths, lineSep="\n")
        read.append(lines.select(own, file, F.col("_metadata.file_size").alias("_size"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_pos"), "value"))
        between.append(spark.read.text(paths, lineSep="\n\n").where(F.col("_metadata.file_path").rlike(_COMPRESSED)).select(own, file, "value"))
    read, between = (reduce(DataFrame.unionByName, frames) for frames in (read, between))
    read = read.checkpoint(eager=True)
    text = ["cohort"] if parts else ["cohort", "_file"]
    frozen = read.drop("_size").unionByName(_last_lines(read, between, text).checkpoint(eager=True))
    if not utf8:
        frozen = frozen.withColumn("value", F.decode(F.col("value").cast("binary"), encoding))

    split = ["cohort", "_file", "_block"]
    has_text = F.col("value") != ""
    before = Window.partitionBy(*text).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = frozen.groupBy(*split).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"), F.max(F.when(has_text, F.col("_pos"))).alias("_text")
    )
    splits = splits.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first"))
    splits = splits.withColumn("_lines", F.sum("_n").over(Window.partitionBy(*text)))
    # A text begins as if there were text two lines before it: its first line ends nothing.
    splits = splits.withColumn("_earlier", F.coalesce(F.max(F.col("_start") + F.col("_text")).over(before), F.lit(-2)))

    lines = frozen.join(splits.select(*split, "_start", "_earlier", "_lines"), split).withColumn("_line", F.col("_start") + F.col("_pos"))
    in_split = Window.partitionBy(*split).orderBy("_pos")
    last_text = F.coalesce(F.max(F.when(has_text, F.col("_line"))).over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.col("_earlier"))
    lines = lines.withColumn("_ends", (~has_text & ((F.col("_line") - last_text) % 2 == 1) & (F.col("_line") < F.col("_lines") - 1)).cast("int"))
    lines = lines.withColumn("_record", F.sum("_ends").over(in_split.rowsBetween(Window.unboundedPreceding, 0)))

    order = Window.partitionBy("cohort").orderBy("_file", "_block")
    texts_before = F.lit(0) if parts else F.dense_rank().over(Window.partitionBy("cohort").orderBy("_file")) - 1
    offsets = lines.groupBy(*split).agg(F.sum("_ends").alias("_ends")).select(
        *split, (F.coalesce(F.sum("_ends").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + texts_before).alias("_offset")
    )
    return (
        lines.where("_ends = 0")
        .join(offsets, split)
        .groupBy("cohort", (F.col("_offset") + F.col("_record")).cast("long").alias("record_index"))
        .agg(F.sort_array(F.collect_list(F.struct("_line", "value"))).alias("_lines"))
        .select("cohort", "record_index", F.array_join("_lines.value", "\n").alias("value"))
    )


def write_records(records: DataFrame, order_by: str, folder: str, *, compression: str = "none") -> list[str]:
    """Writes the column ``value`` of ``records`` as one text, joined by two newlines, in the order of ``order_by``.

    The text lies in many files, each written by its own task, which follow each other in path order. Returns the
    folders that hold them, for ``read_records`` with ``parts``. Their concatenation is the text, byte by byte.
    """
    last = records.orderBy(F.desc(order_by)).select(order_by, F.right("value", F.lit(1)).alias("end")).first()
    if last is None:
        raise ValueError("there are no records to write")
    write = lambda rows, path, end: rows.write.option("compression", compression).option("lineSep", end).text(path)
    most = records.where(F.col(order_by) < F.lit(last[0])).repartitionByRange(order_by).sortWithinPartitions(order_by)
    paths = [f"{folder}/1-records", f"{folder}/2-last-record"]
    write(most.select("value"), paths[0], "\n\n")
    if last["end"]:
        # The writer ends each row with a separator, so the text's last character serves as one.
        own = records.where(F.col(order_by) == F.lit(last[0]))
        write(own.select(F.expr("left(value, char_length(value) - 1)")), paths[1], last["end"])
    return paths[: 1 + bool(last["end"])]


def attach_record_numbers(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Give the k-th record of each cohort the k-th smallest ``record_no`` of
    ``keys`` (cohort, record_no) — the numbering the files were written in.

    A text can hold more records than were written: where one ended with a newline and the next
    began with one, there is an empty record between them. So the last records may have no number (null).
    Fails while it runs if a cohort has fewer records than keys."""
    ranked = dense_index(keys.select("cohort", "record_no"), ["record_no"], within=["cohort"], index_col="record_index")
    both = records.join(ranked, ["cohort", "record_index"], "full")
    missing = F.raise_error(F.lit("there are fewer records than record numbers")).cast("long")
    checked = F.when(F.col("value").isNotNull(), F.col("record_no")).otherwise(missing)
    return both.select(checked.alias("record_no"), "cohort", "value")
