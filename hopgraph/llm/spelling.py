"""Groups spelling variants: words that differ by one character.

A word becomes a vector: how often it has each common letter, and how many others. One
inserted character raises one count by one, a replaced one may lower another as
well. Words stand in a trie with one level for each count. A search walks down from
the root with a budget of one surplus and one deficit, and only words on the leaves that it
reaches are compared. The top levels of the trie are the keys by which Spark deals out its
branches, deep enough that no task gets a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hopgraph.sources.workspace import scratch_path

#: Letters with a level of their own, the most common first. The others share the last levels.
LETTERS = "etaoinshrdlu"
LEVELS = len(LETTERS) + 4
#: Levels that may tell branches apart.
TOP_LEVELS = 8
#: Words in a branch that one task searches, at most, unless they all share one vector.
BRANCH_WORDS = 50_000
#: Words that walk down a branch together.
WALKING = 8_192

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(documents: DataFrame, pattern: str = "[A-Za-zÀ-ÿ]+") -> DataFrame:
    """(doc_id, word) for every run of letters in ``documents`` (doc_id, text), with A-Z in lower case. Null texts have none."""
    found = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")  # ``lower`` is much faster, but changes accented letters as well
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def count_words(found: DataFrame, *, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): the words of ``found`` with at least ``shortest`` characters that occur ``least`` times or more."""
    return found.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def vectors(found: list[str]) -> np.ndarray:
    """How many characters of each word fall on each level."""
    level = np.arange(len(LETTERS), LEVELS)[np.arange(128) % 4]
    level[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
    codes = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(found)), [len(w) for w in found])
    return np.bincount(owner * LEVELS + level[codes % 128], minlength=len(found) * LEVELS).reshape(-1, LEVELS)


def halves(found: list[str], longer: int) -> np.ndarray:
    """Hashes of both halves of each word, as cut in a word that is shorter by ``longer`` and otherwise equal in one half."""
    cuts = [(w, (len(w) - longer) // 2) for w in found]
    return np.array([(hash(w[:at]), hash(w[at + longer :])) for w, at in cuts], np.int64).reshape(-1, 2)


class Trie:
    """Sorted vectors. A node is a number within its level, and each level lists its nodes by parent and count."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1]) if counts.shape[1] else np.arange(len(counts))
        counts = counts[self.order]
        self.most = int(counts.max(initial=0)) + 3
        node, self.levels = np.zeros(len(counts), np.int64), []
        for column in counts.T:
            keys, node = np.unique(node * self.most + column + 1, return_inverse=True)
            self.levels.append(keys)
        leaves = int(node[-1]) + 1 if len(node) else 0
        self.first = np.searchsorted(node, np.arange(leaves + 1))

    def near(self, wanted: np.ndarray, spent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(asked, found, spent): rows of ``wanted`` and the rows of the trie whose counts are equal, or one higher in
        one place, or besides one lower in a later place. ``spent`` says how many of these differences a row has behind it."""
        asked, node = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        for level, keys in enumerate(self.levels):
            count = wanted[asked, level]
            surplus, deficit = np.flatnonzero(spent == 0), np.flatnonzero(spent == 1)
            at = np.concatenate([np.arange(len(asked)), surplus, deficit])
            count = np.concatenate([count, count[surplus] + 1, count[deficit] - 1])
            spent = np.concatenate([spent, spent[surplus] + 1, spent[deficit] + 1])
            key = node[at] * self.most + np.minimum(count, self.most - 2) + 1
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            kept = (keys[place] == key) & (count < self.most - 2)
            asked, node, spent = asked[at[kept]], place[kept], spent[kept]
        sizes = self.first[node + 1] - self.first[node]
        ends = np.cumsum(sizes)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[node] - (ends - sizes), sizes)
        return np.repeat(asked, sizes), self.order[rows], np.repeat(spent, sizes)


def _branch_numbers(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the branch that each vector is in, below each top level. One more on a level always adds the same to it."""
    steps = np.random.default_rng(5).integers(-(1 << 62), 1 << 62, TOP_LEVELS)
    return np.cumsum(counts[:, :TOP_LEVELS] * steps, axis=1), steps


def _branch_depth(counted: DataFrame, branch_words: int) -> int:
    """Levels that tell branches of at most ``branch_words`` words apart, or ``TOP_LEVELS``."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            numbers, _ = _branch_numbers(vectors(rows["word"].tolist()))
            for level in range(TOP_LEVELS):
                branch, n = np.unique(numbers[:, level], return_counts=True)
                yield pd.DataFrame({"depth": level + 1, "branch": branch, "n": n})

    sizes = counted.select("word").mapInPandas(number, "depth int, branch long, n long").groupBy("depth", "branch").agg(F.sum("n").alias("n"))
    fits = sizes.groupBy("depth").agg(F.max("n").alias("n")).where(F.col("n") <= branch_words).agg(F.min("depth")).first()[0]
    return fits or TOP_LEVELS


def near_words(counted: DataFrame, *, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """(word, n, other, other_n) for every two words of ``counted`` (word, n) that differ by exactly one
    inserted, deleted or replaced character, in both orders."""
    depth = _branch_depth(counted, branch_words)

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends each word to its own branch, and to those that its search enters after spending some of its budget above."""
        for rows in batches:
            counts = vectors(rows["word"].tolist())
            numbers, steps = _branch_numbers(counts)
            own = numbers[:, depth - 1]
            yield rows.assign(branch=own, spent=0)
            for i in range(depth):
                yield rows.assign(branch=own + steps[i], spent=1)
                for j in range(i + 1, depth):
                    has = counts[:, j] > 0
                    yield rows[has].assign(branch=own[has] + steps[i] - steps[j], spent=2)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own, out = rows[rows["spent"] == 0], []
        if len(own):
            found = own["word"].tolist()
            trie, keys = Trie(vectors(found)[:, depth:]), np.stack([halves(found, 0), halves(found, 1)])
            for start in range(0, len(rows), WALKING):
                part = rows.iloc[start : start + WALKING]
                asking = part["word"].tolist()
                a, b, spent = trie.near(vectors(asking)[:, depth:], part["spent"].to_numpy(np.int64))
                alike = (halves(asking, 0)[a] == keys[(spent == 1).astype(int), b]).any(axis=1)
                a, b, spent = a[alike], b[alike], spent[alike]
                chosen = {"word": (part["word"], a), "n": (part["n"], a), "other": (own["word"], b), "other_n": (own["n"], b)}
                pairs = pd.DataFrame({name: column.to_numpy()[at] for name, (column, at) in chosen.items()})
                # Words with one vector find each other twice.
                out.append(pairs[(spent > 0) | (pairs["word"] < pairs["other"]).to_numpy(bool)])
        return pd.concat(out) if out else pd.DataFrame(columns=["word", "n", "other", "other_n"], dtype=object)

    entered = counted.select("word", "n").mapInPandas(enter, "word string, n long, branch long, spent int")
    found = entered.groupBy("branch").applyInPandas(search, "word string, n long, other string, other_n long")
    found = found.where(F.levenshtein("word", "other", 1) == 1)
    return found.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_turned")).select(
        *[F.when(F.col("_turned"), F.col(b)).otherwise(F.col(a)).alias(a) for a, b in (("word", "other"), ("n", "other_n"), ("other", "word"), ("other_n", "n"))]
    )


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where the steps of ``forms`` (word, form) end. Each round doubles the length of the steps."""
    spark = forms.sparkSession
    folder, rounds, left = scratch_path(spark, "word-roots"), 0, 1
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/0")
    while left:
        steps = spark.read.parquet(f"{folder}/{rounds}")
        seen, rounds = Observation(f"steps-{rounds}"), rounds + 1
        further = steps.join(steps.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further.observe(seen, F.count("next").alias("moved")).select("word", F.coalesce("next", "root").alias("root")).write.parquet(f"{folder}/{rounds}")
        left = seen.get["moved"]
    return spark.read.parquet(f"{folder}/{rounds}")


def group_variants(found: DataFrame, *, shortest: int = 5, least: int = 3, ratio: int = 2, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """One row per distinct word of ``found`` (word, one row per occurrence) that is long and frequent enough: word, form, root, n, n_near, form_n.

    ``n`` counts the word, ``n_near`` the words that differ from it by one character. ``form`` is the
    most frequent of these, the first in code-point order among equals, if it occurs at least ``ratio`` times as often as
    the word; otherwise null. ``root`` is where following the forms ends: the word itself if it has none.
    Null words are left out, and so are further columns. An empty table gives an empty result.
    """
    spark, path = found.sparkSession, scratch_path(found.sparkSession, "words")
    count_words(found, shortest=shortest, least=least).write.parquet(f"{path}/counted")
    counted = spark.read.parquet(f"{path}/counted")
    best = near_words(counted, branch_words=branch_words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("_best")
    )
    likely = -F.col("_best.less") >= ratio * F.col("n")
    best.select("word", "n_near", F.when(likely, F.col("_best.other")).alias("form"), F.when(likely, -F.col("_best.less")).alias("form_n")).write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    roots = follow(near.where("form is not null"))
    return counted.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
