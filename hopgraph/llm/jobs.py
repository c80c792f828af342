"""The operators of this package applied to whole tables.

Each job takes (spark, tables_dir), where tables_dir holds the parquet tables.
Jobs that tokenize take the folder of the tokenizer files as well, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.llm import alignment, byte_bpe, chat, fingerprints, language, packing, pages, personal_data, quality, repeats, shingle_join, vectors
from hopgraph.sources.workspace import scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def compare_edited_texts(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    ``texts`` has doc_id, text, edited and next_id. Every hundredth document is
    also searched for among all: n_near counts the other documents whose
    fingerprint differs in at most three bits.
    """
    spark = texts.sparkSession
    path = scratch_path(spark, "fingerprints")
    texts.select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.simhash("text").alias("fingerprint"), fingerprints.simhash("edited").alias("edited_fingerprint"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    distinct = found.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.max((F.col("doc_id") % 100 == 0).cast("int")).alias("asked"))
    near = fingerprints.within_radius(distinct.where("asked = 1").select("fingerprint"), distinct.select("fingerprint"))
    near = near.join(distinct, "fingerprint").groupBy(F.col("query").alias("fingerprint")).agg((F.sum("n") - 1).alias("n_near"))
    after = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(after, "next_id").join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.lpad(F.lower(F.hex("edited_fingerprint")), 16, "0").alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them; the rest is held out for judging."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.learn_profiles(documents.where(~held_out))
    return language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with the number of their near-duplicates, and the group they belong to."""
    return vectors.link_vectors(table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 1024 tokens: where each piece of each document goes."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), ranks_path(tokenizer_dir), with_ids=False)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur elsewhere."""
    return repeats.remove_repeats(table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the text that decoding them gives back."""
    both = byte_bpe.round_trip_column(F.col("text"), ranks_path(tokenizer_dir))
    return table(spark, tables_dir, "documents").select("doc_id", both.alias("both")).select(
        "doc_id", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"), F.sha2("both.ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back."""
    return chat.turn_digests(chat.format_conversations(turns))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return shingle_join.link_documents(table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and place of the personal data in every document."""
    found = table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("every"))
    found = found.withColumn("base", F.filter("every", lambda s: s["plain"] == 1))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("every").alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_text(table(spark, tables_dir, "pages"))


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in (BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE))
    return alignment.align_documents(table(spark, tables_dir, "documents"), *paths)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of them; the rest is held out for judging."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").where(~held_out)
    return quality.score_documents(table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out")), labels)
