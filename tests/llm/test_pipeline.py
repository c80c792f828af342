"""The corpus pipeline over a few made-up documents: what each stage keeps, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

WORDS = {lang: ["".join(random.Random(f"{lang}{i}").choices(letters, k=6)) for i in range(400)] for lang, letters in (("aa", "abcdefgh"), ("bb", "mnopqrst"))}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Columns that the stages' own results are called by must come through unchanged."""
    rng = random.Random(4)
    prose = lambda lang, n: " ".join(rng.choices(WORDS[lang], k=n))
    passage = prose("aa", 52)
    texts = {i: prose(("aa", "bb")[i % 2], 80) for i in range(12)}
    texts |= {20: texts[0], 21: texts[1] + " more", 22: prose("aa", 40) + " " + passage + " " + prose("aa", 40), 23: passage + " " + prose("aa", 60), 24: "12 34", 25: None, 26: prose("bb", 60) + " write to some.one@example.org now"}
    return [(i, t, ("aa", "bb")[i % 2] if i < 12 else None, "web", len(t or ""), 0.5, "mine", "x", "y") for i, t in texts.items()]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, lang_pred string, _found string, left string"


def test_stages_keep_columns_and_clean_documents(spark, rows):
    docs, own = spark.createDataFrame(rows, SCHEMA), {r[0]: r for r in rows}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], ({24, 25}, {20, 21}, set(), set()), strict=True):
        before = {r.doc_id for r in docs.collect()}
        docs = stage(spark, docs, "").persist()
        after = {r.doc_id: r for r in docs.collect()}
        assert before - set(after) == gone, name
        assert docs.dtypes == spark.createDataFrame(rows, SCHEMA).dtypes
        assert all(tuple(r)[5:] == own[i][5:] and r.n_chars == len(r.text) for i, r in after.items())
    changed = {i for i, r in after.items() if r.text != own[i][1]}
    assert changed == {22, 23, 26}
    assert len(after[22].text) < 600 and after[26].text.endswith("write to [email] now")


def test_whole_run(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(12)) | {22, 23, 26}
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
