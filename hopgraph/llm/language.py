"""Language identification by rank-order n-gram profiles.

A profile is a ranked list of the most frequent letter n-grams. A document gets
the language whose profile is nearest by out-of-place distance: the sum, over
the document's n-grams, of how far each stands from its place in the language's list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hopgraph.llm.text_arrays import groups_by_size, mix

PROFILE_LENGTH = 300
UNKNOWN = "und"
#: Profiles go to every task, so their number is bounded.
MAX_LANGUAGES = 10_000
_GRAM_BITS = 40


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower case of each letter's code point, 0 for everything else."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if not 0xD800 <= c < 0xE000 and chr(c).isalpha():
            out[c] = ord(chr(c).lower()[0])
    return out


def frequent_grams(texts: list[str], most: int = PROFILE_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, rank, gram, count) arrays of each text's most frequent n-grams of
    one to three characters. Words are padded by one space; ties go by the gram's hash."""
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "replace") + "\n".encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    c = _letters()[codes]
    keep = (c > 0) | np.concatenate([[True], c[:-1] > 0])
    c, owner = c[keep].astype(np.uint64), owner[keep].astype(np.uint64)
    top = np.uint64((1 << _GRAM_BITS) - 1)
    keys = []
    for n in (1, 2, 3):
        m = len(c) - n + 1
        if m <= 0:
            break
        gram, valid = np.zeros(m, np.uint64), owner[:m] == owner[n - 1 :]
        for i in range(n):
            gram = gram << np.uint64(21) | c[i : i + m]
        valid &= (c[:m] > 0) if n == 1 else (c[1 : 1 + m] > 0) if n == 3 else True
        keys.append((owner[:m] << np.uint64(_GRAM_BITS) | mix(gram) & top)[valid])
    every = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])) if len(every) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(every))).astype(np.uint64)
    grams = every[first]
    text = grams >> np.uint64(_GRAM_BITS)
    # Text, falling count and place fit into one sortable number: 16, 24 and 24 bits.
    order = np.sort(text << np.uint64(48) | (np.uint64((1 << 24) - 1) - np.minimum(counts, np.uint64((1 << 24) - 1))) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64))
    order = (order & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = text[order].astype(np.int64)
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    best = rank < most
    return text[best], rank[best], (grams[order] & top)[best], counts[order][best]


def learn_profiles(labelled: DataFrame, *, documents_per_language: int = 2000, length: int = PROFILE_LENGTH, seed: int = 5) -> DataFrame:
    """(lang, rank, gram): one profile per language of ``labelled`` (doc_id, text, lang).

    Each profile comes from a random sample of about ``documents_per_language``
    whole texts. Rows without text or language teach nothing.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    shares = labelled.groupBy("lang").agg((F.lit(float(documents_per_language)) / F.count(F.lit(1))).alias("share"))
    if shares.limit(MAX_LANGUAGES + 1).count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, own in rows.groupby("lang"):
                texts = own["text"].tolist()
                for part in groups_by_size([len(t) for t in texts]):
                    _, _, gram, n = frequent_grams([" ".join(texts[part])], 20 * length)
                    yield pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("rank", rank).where(F.col("rank") < length).select("lang", "rank", "gram")


class Identifier:
    """The profiles as one table of places: a row per n-gram, a column per language."""

    def __init__(self, profiles: pd.DataFrame):
        self.langs = sorted(profiles["lang"].unique())
        self.grams = np.unique(profiles["gram"].to_numpy(np.int64).astype(np.uint64))
        self.length = int(profiles["rank"].max()) + 1 if len(profiles) else 1
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)  # the last row: n-grams in no profile
        row = np.searchsorted(self.grams, profiles["gram"].to_numpy(np.int64).astype(np.uint64))
        self.places[row, np.searchsorted(self.langs, profiles["lang"])] = profiles["rank"].to_numpy()

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text. The score is 1 where all n-grams stand in
        their places and 0 where none is in the profile."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        text, rank, gram, _ = frequent_grams(texts, self.length)
        if not len(text) or not self.langs:
            return out
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        places = self.places[np.where(self.grams[at] == gram, at, len(self.grams))]
        away = np.where(places < 0, self.length, np.abs(places - rank[:, None]))
        first = np.flatnonzero(np.diff(text, prepend=-1))
        distance = np.add.reduceat(away, first, axis=0) / (self.length * np.diff(np.append(first, len(text))))[:, None]
        for i, k, d in zip(text[first], distance.argmin(axis=1), distance.min(axis=1), strict=True):
            out[i] = (self.langs[k], float(1 - d))
        return out


def identify(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds lang_pred and score to ``documents``, judging by the whole text alone.

    A null text or one without letters gets ``und`` and 0, as does every text if there are no profiles.
    Existing columns of these names are replaced.
    """
    model = Identifier(profiles.toPandas())  # length x languages rows
    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(kind)
    def predict(texts: pd.Series) -> pd.DataFrame:
        every, found = [t or "" for t in texts], []
        for part in groups_by_size([len(t) + 64 for t in every]):
            found += model.predict(every[part])
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    own = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    return documents.select(*own, predict("text").alias("_found")).select(*own, "_found.*")
