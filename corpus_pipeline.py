"""Prepares ``documents`` for training a language model, in five stages.

Each stage takes all that its predecessor kept, written as Parquet and read
again. ``run`` applies them in order and returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm import jobs, language, packing, personal_data, repeats, shingle_join
from hopgraph.sources.workspace import scratch_path

#: About 50 words. Shorter repeats are often set phrases.
PASSAGE_BYTES = 285


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in which no language is found: those without text or letters,
    and those that share no n-gram with any language learned from the labels."""
    path = scratch_path(spark, "language-profiles")
    language.learn_profiles(docs).write.parquet(path)
    profiles = spark.read.parquet(path)
    if profiles.isEmpty() and not docs.isEmpty():
        raise ValueError("no language can be learned: no document has both a text with letters and a language")
    # Kept as one column, the document's own columns can't clash with what is found.
    rows = docs.select(F.struct("*").alias("document"), "text")
    return language.identify(rows, profiles).where("score > 0").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    linked = shingle_join.link_documents(docs)
    return docs.join(linked.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of ``PASSAGE_BYTES`` or more that occur elsewhere; documents of which nothing is left go."""
    left = repeats.remove_repeats(docs, length=PASSAGE_BYTES).where("n_removed = 0 or n_removed < n_bytes").select("doc_id", F.col("text").alias("left"))
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(left, "doc_id")
    return _with_text(rows, docs, "document.", F.col("left"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of each piece of personal data in its place."""
    return _with_text(personal_data.mask_personal_data(docs), docs, "", F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens, as pieces of documents with their ids."""
    return packing.pack_documents(docs, jobs.ranks_path())


def _with_text(rows: DataFrame, docs: DataFrame, inside: str, text: Column) -> DataFrame:
    """The columns of ``docs``, found ``inside`` a column of ``rows``, with a new text and n_chars, where there is one, brought up to date."""
    new = {"text": lambda kind: text, "n_chars": lambda kind: F.char_length(text).cast(kind)}
    return rows.select(*[(new[c](kind) if c in new else F.col(f"{inside}`{c}`")).alias(c) for c, kind in docs.dtypes])


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
