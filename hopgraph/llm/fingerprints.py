"""SimHash document fingerprints, and the search for fingerprints nearby.

Every eight-byte window of a text is a term; its weight is the number of times
it occurs. Each term's hash votes for or against each of 64 bits, so texts that
share most of their terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hopgraph.llm.text_arrays import groups_by_size, mix

TERM_BYTES = 8
_LANES = np.uint64(0x0001000100010001)
_LANE_MAX = 65535


def simhash_texts(texts: list[bytes]) -> np.ndarray:
    """64-bit fingerprints; 0 for an empty text. A tied vote gives a 0 bit."""
    out = np.zeros(len(texts), np.uint64)
    full = [i for i, t in enumerate(texts) if t]
    if not full:
        return out
    gap = b"\0" * TERM_BYTES
    data = gap.join([texts[i] for i in full]) + gap
    terms = mix(np.ndarray((len(data) - TERM_BYTES + 1,), "<u8", data, strides=(1,)).copy())
    sizes = np.array([len(texts[i]) for i in full])
    starts = np.concatenate([[0], np.cumsum(sizes + TERM_BYTES)[:-1]])
    # A 16-bit lane of the packed sums holds at most 65,535 votes: longer texts vote in parts.
    bounds = [np.arange(s, s + n, _LANE_MAX) for s, n in zip(starts, sizes, strict=True)]
    owner = np.repeat(np.arange(len(full)), [len(b) for b in bounds])
    begin = np.concatenate(bounds)
    end = np.minimum(begin + _LANE_MAX, (starts + sizes)[owner])
    cuts = np.column_stack([begin, end]).ravel()  # the gaps between texts are summed too, and dropped
    ones = np.zeros((64, len(full)), np.int64)
    for shift in range(16):
        sums = np.add.reduceat((terms >> np.uint64(shift)) & _LANES, np.minimum(cuts, len(terms) - 1))[::2]
        for lane in range(4):
            votes = ((sums >> np.uint64(16 * lane)) & np.uint64(_LANE_MAX)).astype(np.int64)
            np.add.at(ones[shift + 16 * lane], owner, votes)
    bits = 2 * ones > sizes
    out[full] = (bits.astype(np.uint64) << np.arange(64, dtype=np.uint64)[:, None]).sum(axis=0, dtype=np.uint64)
    return out


@F.pandas_udf(LongType())
def simhash(texts: pd.Series) -> pd.Series:
    """Fingerprint column of a text column; null counts as empty."""
    raw = [t.encode("utf-8", "replace") if t else b"" for t in texts]
    parts = [simhash_texts(raw[s]) for s in groups_by_size([len(t) for t in raw])]
    return pd.Series(np.concatenate(parts).view(np.int64) if parts else [], dtype="int64")


def likeness(a: str, b: str):
    """Share of equal bits of two fingerprint columns: 1 for equal texts, about 0.5 for unrelated ones."""
    return F.lit(1.0) - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare_blocks: int = 2) -> DataFrame:
    """(query, fingerprint, distance): all fingerprints within ``radius`` bits of each query.

    Both inputs need distinct values in their column ``fingerprint``. The 64
    bits are cut into radius + spare_blocks blocks. Two fingerprints within the
    radius agree in at least ``spare_blocks`` of them, so a table for each
    choice of that many blocks, keyed by their bits, finds every such pair. A
    pair is reported from the first of its tables only.
    """
    n = radius + spare_blocks
    edges = [64 * i // n for i in range(n + 1)]
    masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(n)]
    tables = [sum(masks[i] for i in chosen) for chosen in combinations(range(n), spare_blocks)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in tables]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(i).alias("block_table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
        return df.select(F.col("fingerprint").alias(name), F.explode(keys).alias("k")).select(name, "k.*")

    differs = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differs.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(signed)])
    left, right = keyed(queries, "query"), keyed(fingerprints, "fingerprint")
    near = (left["block_table"] == right["block_table"]) & (left["bits"] == right["bits"]) & (F.bit_count(differs) <= radius) & (first == left["block_table"])
    return left.join(right, near).select("query", "fingerprint", F.bit_count(differs).alias("distance"))
