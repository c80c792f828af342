"""Removes long passages that occur more than once, found through suffixes.

A passage of ``length`` bytes is repeated if two suffixes of the corpus begin
with it. Sorting all suffixes would cost far more room than the corpus has. So a
difference cover picks a few positions out of every few hundred such that any two
suffixes meet in picked positions after the same number of bytes. First only
the picked suffixes are counted, by their next bytes. Suffixes that no repeated one of them
follows closely are unique. Those left are counted by their first ``length`` bytes, range by range, each range in
one task. Only equal beginnings matter here, not the order of suffixes, so both counts go by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.corpus_blocks import census, codes_of, each_block, text_bytes, texts_of, write_blocks
from hopgraph.llm.text_arrays import groups_by_size, prefix_hash, substring_hashes
from hopgraph.sources.workspace import scratch_path

LENGTH = 400
#: Bytes that two picked suffixes share at least, if they follow two copies of a passage.
LEAST_SHARED = 60


def cover_period(length: int) -> int:
    """The longest period p * p + p + 1, for a prime p, of a cover that suits passages of ``length`` bytes."""
    periods = [p * p + p + 1 for p in (3, 5, 7, 11, 13, 17, 19, 23, 29, 31)]
    found = max((n for n in periods if n + LEAST_SHARED - 1 <= length), default=None)
    if found is None:
        raise ValueError(f"length must be at least {periods[0] + LEAST_SHARED - 1}")
    return found


@lru_cache(4)
def difference_cover(period: int) -> np.ndarray:
    """Residues modulo ``period`` whose differences are all residues.

    The powers of a generator of the field with p**3 elements that lie in one
    plane: a perfect difference set of p + 1 residues.
    """
    p = int(period**0.5)
    for a in range(1, p):
        for b in range(p):
            for c in range(1, p):
                power, found = (1, 0, 0), []
                for i in range(period):
                    if power[2] == 0:
                        found.append(i)
                    low, mid, high = power
                    power = ((c * high) % p, (low + b * high) % p, (mid + a * high) % p)  # x**3 = ax**2 + bx + c
                if len(found) == p + 1 and len({(x - y) % period for x in found for y in found}) == period:
                    return np.array(found)
    raise AssertionError("no generator found")


class Texts:
    """A block's texts with the hashes of their substrings, a few megabytes at a time."""

    def __init__(self, texts: list[bytes], length: int):
        self.texts, self.length, self.period = texts, length, cover_period(length)
        self.short = length - self.period + 1  # what a picked suffix shares at least with its like

    def groups(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for part in groups_by_size([len(t) for t in self.texts]):
            data = b"".join(self.texts[part])
            if data:
                yield part, prefix_hash(np.frombuffer(data, np.uint8)), np.cumsum([0] + [len(t) for t in self.texts[part]])

    def picked(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Picked positions from which a short run fits into the text, and each one's text."""
        cover, out, owner = difference_cover(self.period), [], []
        for k, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
            if b - a >= self.length:
                at = (np.arange(0, b - a, self.period)[:, None] + cover).ravel()
                at = at[at + self.short <= b - a]
                out.append(a + at)
                owner.append(np.full(len(at), k))
        return (np.concatenate(out), np.concatenate(owner)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def picked_keys(self) -> np.ndarray:
        """Hashes of all picked suffixes' short runs, in order."""
        out = [substring_hashes(sums, at, at + self.short) for _, sums, starts in self.groups() for at in [self.picked(starts)[0]]]
        return np.concatenate(out) if out else np.zeros(0, np.uint64)

    def windows(self, repeated: np.ndarray, skipped: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """(texts, their starts, positions, hashes) of the suffixes that may be repeated."""
        used = 0
        for part, sums, starts in self.groups():
            at, owner = self.picked(starts)
            hit, used = repeated[used : used + len(at)], used + len(at)
            hit = hit & ~skipped[part][owner]
            at, owner = at[hit], owner[hit]
            change = np.zeros(starts[-1] + 1, np.int32)
            np.add.at(change, np.maximum(at - self.period + 1, starts[owner]), 1)
            np.add.at(change, np.maximum(np.minimum(at, starts[owner + 1] - self.length) + 1, np.maximum(at - self.period + 1, starts[owner])), -1)
            where = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            yield part, starts, where, substring_hashes(sums, where, where + self.length)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _repeated(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur more than once in the corpus, by the census of the distinct ones."""
    _, place = np.unique(keys, return_inverse=True)
    return codes[place] > 0 if len(keys) else np.zeros(0, bool)


def remove_repeats(documents: DataFrame, *, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """One row per document of ``documents`` (doc_id, text): doc_id, n_bytes, n_removed,
    n_spans, kept_sha256, and the text that is left if asked for.

    Every byte goes that is covered by a string of ``length`` bytes (72 or
    more) that also starts anywhere else, in the same document or another; so no copy of a
    repeated passage stays. Texts are compared as UTF-8, null as empty, and further
    columns are ignored. Kept text leaves out bytes of characters that were cut through.
    """
    picked_share = len(difference_cover(cover_period(length))) / cover_period(length)
    blocks = write_blocks(documents)
    total = text_bytes(blocks)

    # Whole copies are known by their digest: the first is searched for the others.
    def digests(row: dict) -> Iterator[pd.DataFrame]:
        _, texts = texts_of(row)
        long = [i for i, t in enumerate(texts) if len(t) >= length]
        yield pd.DataFrame({"block": row["block"], "place": pd.Series(long, dtype="int32"), "digest": pd.Series([hashlib.blake2b(texts[i], digest_size=16).digest() for i in long], dtype=object)})

    seen = each_block(blocks.select("block", "doc_ids", "sizes", "data"), digests, "block long, place int, digest binary")
    at = F.struct("block", "place")
    groups = seen.groupBy("digest").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    copies = seen.join(groups, "digest").groupBy("block").agg(
        F.collect_list("place").alias("copies"), F.collect_list(F.when(at != F.col("first"), F.col("place"))).alias("later")
    )

    picked = census(blocks, lambda row: _counted(Texts(texts_of(row)[1], length).picked_keys()), int(total * picked_share), 6, "picked")
    path = scratch_path(blocks.sparkSession, "picked")
    picked.join(copies, "block", "left").write.parquet(path)
    picked = blocks.sparkSession.read.parquet(path)
    known = blocks.join(picked.hint("merge"), "block", "left")

    def windows(row: dict) -> tuple[list[bytes], Iterator]:
        texts = texts_of(row)[1]
        own, skipped = Texts(texts, length), np.zeros(len(texts), bool)
        skipped[row["later"] or []] = True
        return texts, own.windows(_repeated(own.picked_keys(), codes_of(row["picked"])), skipped)

    def suffixes(row: dict) -> tuple[np.ndarray, np.ndarray]:
        return _counted(np.concatenate([np.zeros(0, np.uint64), *(keys for _, _, _, keys in windows(row)[1])]))

    found = census(known, suffixes, total // 8, 8, "suffixes")
    kind = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", text string" * with_text

    def remove(row: dict) -> Iterator[pd.DataFrame]:
        ids = texts_of(row)[0].tolist()
        texts, parts = windows(row)
        parts = list(parts)
        hits = _repeated(np.concatenate([np.zeros(0, np.uint64), *(p[3] for p in parts)]), codes_of(row["suffixes"]))
        whole, used, spans = set(row["copies"] or []), 0, {}
        for part, starts, where, _ in parts:
            own, used = where[hits[used : used + len(where)]], used + len(where)
            owner = np.searchsorted(starts, own, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (np.diff(own) > length) | (np.diff(owner) > 0)])[: len(own)])
            for a, b in zip(new, np.append(new[1:], len(own))[: len(new)], strict=True):
                k = int(owner[a])
                spans.setdefault(part.start + k, []).append((int(own[a] - starts[k]), int(own[b - 1] - starts[k]) + length))
        out = []
        for i, text in enumerate(texts):
            cut = [(0, len(text))] if i in whole else spans.get(i, [])
            ends = [0, *(x for span in cut for x in span), len(text)]
            kept = [text[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)]
            data = b"".join(kept)
            out.append((ids[i], len(text), len(text) - len(data), len(cut), hashlib.sha256(data).hexdigest(), b"".join(k.decode("utf-8", "ignore").encode() for k in kept).decode())[: 5 + with_text])
        yield pd.DataFrame(out, columns=[c.split()[0] for c in kind.split(", ")])

    return each_block(known.join(found.hint("merge"), "block", "left"), remove, kind)
