"""Texts in blocks of a few megabytes, and a census of hashes over all blocks.

Work on substrings has far more keys than documents. So tasks do not exchange a
row per key: a block sends its sorted distinct keys as packed arrays, one for
each range of the hash space, and gets back a byte per key that says how often
the key occurs in the whole corpus. The texts themselves are written once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.sources.workspace import remove_scratch, scratch_path

#: Text bytes in a block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
#: Keys that one task of the census holds, on average.
RANGE_KEYS = 2_000_000
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
#: In a reply: the key also stands in a block before this one.
LATER = 128


def write_blocks(documents: DataFrame, path: str | None = None) -> DataFrame:
    """(block, doc_ids, sizes, data) of ``documents`` (doc_id, text), as a table
    partitioned by block. Null texts count as empty. Give a new ``scratch_path`` to drop the table later."""
    spark = documents.sparkSession
    path = path or scratch_path(spark, "text-blocks")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = (TaskContext.get().partitionId() << 32), [], [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(t) for t in texts], np.int64).tobytes()
            return pa.RecordBatch.from_pydict({"block": pa.array([number]), "doc_ids": pa.array([np.array(ids, np.int64).tobytes()], pa.binary()), "sizes": pa.array([sizes], pa.binary()), "data": pa.array([b"".join(texts)], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                text = text.as_py() or b""
                if texts and size + len(text) > BLOCK_BYTES:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield block()

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, "block long, doc_ids binary, sizes binary, data binary")
    name = _table_name(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.write.bucketBy(parts, "block").option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def _table_name(path: str) -> str:
    return f"text_blocks_{path.rpartition('-')[2]}"


def drop_blocks(spark: SparkSession, path: str) -> None:
    """Removes the table that ``write_blocks`` made at ``path`` in this run, once nothing reads it any more."""
    spark.sql(f"DROP TABLE {_table_name(path)}")
    remove_scratch(spark, path)


def text_bytes(blocks: DataFrame) -> int:
    """Bytes of text in all blocks, from their sizes alone."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"n": [sum(int(np.frombuffer(s, np.int64).sum()) for s in rows["sizes"])]})

    return blocks.select("sizes").mapInPandas(add, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def texts_of(row: dict) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a block."""
    ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
    return np.frombuffer(row["doc_ids"], np.int64), [row["data"][a:b] for a, b in zip(np.concatenate([[0], ends[:-1]]).tolist() if len(ends) else [], ends.tolist(), strict=True)]


def each_block(blocks: DataFrame, work: Callable[[dict], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Rows that ``work`` makes of each block, held one at a time."""
    kinds = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (column.split(" ") for column in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for out in work(batch.slice(i, 1).to_pylist()[0]):
                    yield pa.RecordBatch.from_pandas(out, kinds, preserve_index=False)

    return blocks.mapInArrow(run, schema)


def census(blocks: DataFrame, keys: Callable[[dict], tuple[np.ndarray, np.ndarray]], expected: int, width: int, name: str) -> DataFrame:
    """(block, ``name``): how often each key of a block occurs in all blocks.

    ``keys`` gives a block's sorted distinct 64-bit keys and their counts there.
    ``expected`` is about how many keys there are in all. Keys are told apart by their place
    in the hash space and their last ``width`` bytes. The reply has a byte per key, in order: 0
    for a key that occurs once, otherwise 1 to 127 rising with the logarithm of its count,
    plus ``LATER`` if an earlier block has it too.
    """
    ranges = max(1, -(-expected // RANGE_KEYS))

    def send(row: dict) -> Iterator[pd.DataFrame]:
        found, counts = keys(row)
        part = ((found >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        packed = np.ascontiguousarray(found).view(np.uint8).reshape(-1, 8)[:, :width]
        small = np.minimum(counts, 255).astype(np.uint8)
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)], strict=True):
            if b > a:
                yield pd.DataFrame({"block": [row["block"]], "range": [int(part[a])], "keys": [packed[a:b].tobytes()], "counts": [small[a:b].tobytes()]})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        sizes = [len(c) for c in rows["counts"]]
        every = np.zeros((sum(sizes), 8), np.uint8)
        every[:, :width] = np.frombuffer(b"".join(rows["keys"]), np.uint8).reshape(-1, width)
        _, first, place = np.unique(every.view("<u8").ravel(), return_index=True, return_inverse=True)
        totals = np.bincount(place, np.frombuffer(b"".join(rows["counts"]), np.uint8))
        codes = np.minimum(127, np.ceil(4 * np.log2(totals))).astype(np.uint8)[place]
        codes[np.arange(len(place)) != first[place]] |= LATER
        ends = np.cumsum(sizes)
        return pd.DataFrame({"block": rows["block"], "range": rows["range"], "codes": [codes[e - s : e].tobytes() for s, e in zip(sizes, ends, strict=True)]})

    sent = each_block(blocks, send, "block long, range long, keys binary, counts binary")
    replies = sent.groupBy("range").applyInPandas(count, "block long, range long, codes binary")
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "codes"))).alias("_r")).select("block", F.col("_r.codes").alias(name))


def codes_of(replies: list[bytes] | None) -> np.ndarray:
    """One array of a block's reply."""
    return np.frombuffer(b"".join(replies or []), np.uint8)
