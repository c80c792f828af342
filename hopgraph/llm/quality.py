"""Scores texts for quality with gradient-boosted trees over statistics of each text.

Statistics are cut into bins, and a tree looks for its splits in histograms of these. Trained trees
are complete binary trees in flat arrays, so that a batch of texts goes down all trees at once,
one level at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.text_arrays import groups_by_size, mix, word_hashes
from hopgraph.sources.workspace import scratch_path

#: Labelled texts that trees learn from, at most: those with the smallest hashes of their ids.
TRAINING_ROWS = 50_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 60, 4, 64, 0.2, 5.0

#: Kinds of bytes whose shares are statistics.
_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789", "space": b" ", "line": b"\n\r",
    "stop": b".,;:", "mark": b"!?", "quote": b"'\"-()", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "control": bytes([*range(9), 11, 12, *range(14, 32), 127]),
}
STATISTICS = (*_KINDS, "other", "size", "word_size", "distinct_words", "commonest_word", "repeated_words", "repeated_pairs", "distinct_lines", "line_size")


def _shares(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of distinct keys, and of the commonest one, among the keys of each text."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (keys[1:] != keys[:-1])])[: len(keys)])
    counts, most = np.diff(np.append(first, len(keys))), np.zeros(n)
    np.maximum.at(most, owner[first], counts)
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    return np.bincount(owner[first], minlength=n) / total, most / total


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """``STATISTICS`` of each text, one row each. An empty text has zeros."""
    n, kind = len(texts), np.full(256, len(_KINDS))
    for i, members in enumerate(_KINDS.values()):
        kind[list(members)] = i
    sizes = np.array([len(t) for t in texts], np.int64)
    data, owner = np.frombuffer(b"".join(texts), np.uint8), np.repeat(np.arange(n), sizes)
    shares = np.bincount(owner * (len(_KINDS) + 1) + kind[data], minlength=n * (len(_KINDS) + 1)).reshape(n, -1) / np.maximum(sizes, 1)[:, None]
    words, first = word_hashes(texts)
    n_words = np.diff(first)
    of_word = np.repeat(np.arange(n), n_words)
    distinct, commonest = _shares(words, of_word, n)
    follows = of_word[1:] == of_word[:-1]
    repeated = np.bincount(of_word[1:][follows & (words[1:] == words[:-1])], minlength=n) / np.maximum(n_words, 1)
    pairs = mix(words[1:] + mix(words[:-1]))[follows]
    distinct_pairs, _ = _shares(pairs, of_word[1:][follows], n)
    lines = [t.split(b"\n") for t in texts]
    n_lines = np.array([len(x) for x in lines])
    distinct_lines = np.array([len(set(x)) for x in lines]) / n_lines
    return np.column_stack([
        shares, np.log1p(sizes), sizes / np.maximum(n_words, 1), distinct, commonest, repeated, np.where(n_words > 1, 1 - distinct_pairs, 0), distinct_lines * (sizes > 0), np.log1p(sizes / n_lines),
    ]).astype(np.float32)


class Trees(NamedTuple):
    """Complete trees of one depth. Node i has the children 2i + 1 and 2i + 2, and takes the second if its statistic exceeds its border."""

    start: float
    statistic: np.ndarray  # trees x inner nodes
    border: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good text for each row of statistics."""
        tree, node = np.arange(len(self.leaf)), np.zeros((len(rows), len(self.leaf)), np.int64)
        inner = self.statistic.shape[1]
        for _ in range(inner.bit_length()):
            above = np.take_along_axis(rows, self.statistic[tree, node], 1) > self.border[tree, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - inner].sum(axis=1)))


def train(rows: np.ndarray, good: np.ndarray, *, trees: int = TREES, depth: int = DEPTH, bins: int = BINS) -> Trees:
    """Boosts trees on the logistic loss. Without rows of both kinds, every score is the share of good ones, or a half."""
    share = float(good.mean()) if len(good) else 0.5
    inner = (1 << depth) - 1
    if not len(good) or not 0 < share < 1:
        return Trees(float(np.log((share + 1e-3) / (1 - share + 1e-3))), np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    start = float(np.log(share / (1 - share)))
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32) for column in rows.T]
    binned = np.column_stack([np.searchsorted(b, column, "left") for b, column in zip(borders, rows.T, strict=True)])
    raised, found = np.full(len(rows), start), []
    for _ in range(trees):
        likely = 1 / (1 + np.exp(-raised))
        slope, curve = good - likely, likely * (1 - likely)
        statistic, border, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.zeros(width)
            for s, edges in enumerate(borders):
                place = (node - first) * bins + binned[:, s]
                sums = [np.bincount(place, w, width * bins).reshape(width, bins).cumsum(axis=1) for w in (slope, curve)]
                gain = lambda g, h: g * g / (h + SMOOTHING)
                (g, h), (all_g, all_h) = sums, (x[:, -1:] for x in sums)
                better = (gain(g, h) + gain(all_g - g, all_h - h) - gain(all_g, all_h))[:, : len(edges)]
                if better.shape[1]:
                    at = better.argmax(axis=1)
                    won = np.flatnonzero(better[np.arange(width), at] > best + 1e-9)
                    best[won] = better[won, at[won]]
                    statistic[first + won], border[first + won] = s, edges[at[won]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), statistic[node]] > border[node])
        leaf = RATE * np.bincount(node - inner, slope, inner + 1) / (np.bincount(node - inner, curve, inner + 1) + SMOOTHING)
        raised += leaf[node - inner]
        found.append((statistic, border, leaf))
    return Trees(start, *map(np.array, zip(*found, strict=True)))


def statistics_column(text: Column | str) -> Column:
    """Array column of ``STATISTICS``; a null text counts as empty."""

    @F.pandas_udf("array<float>")
    def count(values: pd.Series) -> pd.Series:
        texts = [(t or "").encode("utf-8", "replace") for t in values]
        return pd.Series([row for part in groups_by_size([len(t) for t in texts]) for row in text_statistics(texts[part])], dtype=object)

    return count(text)


def score_documents(documents: DataFrame, labels: DataFrame, *, cut: float = 0.3, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``documents`` without its text, with ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``cut`` on, else 0).

    ``documents`` has doc_id, text and other columns to be kept; ``labels`` (doc_id, quality: 1 good, 0 not) says which of them to
    learn from. Of these, at most ``training_rows`` are used: a bounded sample by a hash of the id. Labels that are null or
    lack a document are left out. Repeated rows are scored each by itself. Columns named score or predicted are replaced.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "text-statistics")
    documents.withColumn("_statistics", statistics_column("text")).drop("text", "score", "predicted").write.parquet(path)
    counted = spark.read.parquet(path)
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").alias("_good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_good").limit(training_rows)
    learned = counted.select("doc_id", "_statistics").join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "_statistics").limit(training_rows).toPandas()
    trees = train(np.stack(learned["_statistics"]) if len(learned) else np.zeros((0, len(STATISTICS)), np.float32), learned["_good"].to_numpy(float))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(rows)) if len(rows) else [], dtype=float)

    scored = counted.withColumn("score", score("_statistics"))
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int")).drop("_statistics")
