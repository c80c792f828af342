"""Joins documents whose sets of word shingles are alike.

A document is the set of its runs of five words. Only documents that share a
rare enough shingle can be alike, which a census of all shingles tells. Within
such a neighbourhood shingles are hashed into groups, and a document is the point
whose coordinates are its group counts. No two sets can share more than the sum
of the smaller coordinates, so an R-tree over the points passes over most pairs;
those left are compared by their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.corpus_blocks import LATER, census, codes_of, drop_blocks, each_block, text_bytes, texts_of, write_blocks
from hopgraph.llm.linking import block_pairs, components_of, whole_tasks
from hopgraph.llm.text_arrays import groups_by_size, mix, word_hashes
from hopgraph.sources.workspace import scratch_path

WORDS = 5
#: Least similarity in percent.
PERCENT = 75
#: Groups that shingles are hashed into: the coordinates of a point.
COORDINATES = 64
#: Points in a leaf of the tree.
LEAF = 16
#: Documents compared in one task; larger neighbourhoods are cut into blocks of this size.
BLOCK = 1024


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text with fewer than five
    words is one shingle, and one without words has none."""
    for part in groups_by_size([len(t) for t in texts]):
        words, first = word_hashes(texts[part])
        runs = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for i in range(WORDS):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= WORDS:
                own = np.sort(runs[a : b - WORDS + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                digest = hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest()
                yield np.frombuffer(digest, np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def _distinct(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts_of(row)[1])]), return_counts=True)


def rare_shared(shingles: np.ndarray, codes: np.ndarray, percent: int) -> np.ndarray:
    """The shingles by which a document is looked up.

    Of two sets as alike as asked, each shares at least ``percent`` of its shingles with the other.
    So they have one in common among the rarest of each, all but that
    many less one, if all documents order shingles alike. Those that no other document has lead nowhere.
    """
    n = len(shingles)
    order = np.lexsort((shingles, codes))[: n - (percent * n + 99) // 100 + 1]
    return shingles[order[codes[order] > 0]]


class CountTree:
    """R-tree over count vectors, packed in order of set size."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.counts = np.stack([np.bincount((s >> np.uint64(17)).astype(np.int64) % COORDINATES, minlength=COORDINATES) for s in sets]).astype(np.int32)
        self.order = np.lexsort((self.counts.argmax(axis=1), self.sizes))
        starts = np.arange(0, len(sets), LEAF)
        self.most = np.maximum.reduceat(self.counts[self.order], starts)
        self.least_size, self.most_size = self.sizes[self.order][starts], self.sizes[self.order][np.minimum(starts + LEAF, len(sets)) - 1]

    def near(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points that may share enough with a set, the likeliest first."""
        needed = lambda other: percent * (size + other) / (100 + percent)
        fits = lambda low, high: (100 * high >= percent * size) & (100 * size >= percent * low)
        leaves = np.flatnonzero(fits(self.least_size, self.most_size))
        leaves = leaves[np.minimum(self.most[leaves], counts).sum(axis=1) >= needed(self.least_size[leaves])]
        points = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        points = self.order[points[points < len(self.order)]]
        bound = np.minimum(self.counts[points], counts).sum(axis=1)
        good = bound >= needed(self.sizes[points])
        points, spare = points[good], (bound - needed(self.sizes[points]))[good]
        return points[np.argsort(-spare, kind="stable")]


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each set's links lead to. Sides: see ``block_pairs``.
    Sets that are already connected are not compared again."""
    label = np.arange(len(ids))
    first, second = (np.flatnonzero(side == s) for s in ((1, 2) if side[0] else (0, 0)))
    if len(first) and len(second):
        tree = CountTree([sets[i] for i in second])
        counts = tree.counts if not side[0] else CountTree([sets[i] for i in first]).counts
        for k, i in enumerate(first):
            near = second[tree.near(counts[k], len(sets[i]), percent)]
            near = near[label[near] != label[i]]
            while len(near):
                if alike(sets[i], sets[near[0]], percent):
                    label[label == label[near[0]]] = label[i]
                    near = near[label[near] != label[i]]
                else:
                    near = near[1:]
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    return lowest[label]


def link_documents(documents: DataFrame, *, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Two documents are linked if they share at least ``percent`` per cent of
    their shingles together. component_id is the smallest doc_id that links
    lead to, its own included. Documents without words or text have no shingles and
    no links. Letters A-Z count as a-z, and further columns are ignored.
    """
    spark = documents.sparkSession
    blocks_path = scratch_path(spark, "text-blocks")
    blocks = write_blocks(documents, blocks_path)
    shared = census(blocks, _distinct, text_bytes(blocks) // 6, 5, "shared")

    def sets(row: dict) -> Iterator[pd.DataFrame]:
        ids, texts = texts_of(row)
        own = list(shingle_sets(texts))
        every = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        codes, out = codes_of(row["shared"]) & (LATER - 1), []
        for doc_id, one in zip(ids.tolist(), own, strict=True):
            rare = rare_shared(one, codes[np.searchsorted(every, one)], percent) if len(one) else one
            found = len(rare) > 0
            out.append((doc_id, len(one), hashlib.blake2b(one.tobytes(), digest_size=16).digest() if found else None, one.tobytes() if found else None, rare.view(np.int64) if found else None))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "same", "shingles", "rare"])

    path = scratch_path(spark, "shingle-sets")
    each_block(blocks.join(shared.hint("merge"), "block", "left"), sets, "doc_id long, n_shingles long, same binary, shingles binary, rare array<long>").write.parquet(path)
    found = spark.read.parquet(path)
    drop_blocks(spark, blocks_path)

    # Equal sets are compared once, as the node with their smallest id.
    nodes = found.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("node"))
    single = found.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(F.col("doc_id").alias("node"), "shingles", "rare")
    keys = single.select("node", F.explode("rare").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("_last")).where("hub < _last").select("key", "hub")
    near = keys.join(hubs, "key").select("node", F.col("hub").alias("other")).distinct()
    around = components_of(near)
    met = block_pairs(single.select("node", "shingles").join(around, "node"), ["component"], "node", BLOCK)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            ids = rows["node"].to_numpy()
            root = link_sets(ids, [np.frombuffer(s, np.uint64) for s in rows["shingles"]], rows["side"].to_numpy(), percent)
            yield pd.DataFrame({"node": ids, "other": root})[root != ids]

    links = met.select("task", "node", "side", "shingles").mapInPandas(compare, "node long, other long")
    path = scratch_path(spark, "shingle-links")
    links.distinct().write.parquet(path)
    components = components_of(spark.read.parquet(path))
    classes = nodes.join(components, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    alone = F.encode(F.col("doc_id").cast("string"), "utf-8")  # keeps documents without a class apart in the join
    return found.select("doc_id", "n_shingles", F.coalesce("same", alone).alias("same")).join(classes, "same", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
