"""The quality classifier: held-out accuracy, tree traversal and odd input."""

from __future__ import annotations

import random

import numpy as np

from hopgraph.llm import quality


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """(doc_id, text, quality): plain sentences, and junk of several kinds, all made up for the test."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 90))]
        if i % 3:
            out.append((i, " ".join(words).capitalize() + ".", 1))
        else:
            junk = (" ".join(w + "###" for w in words), " ".join(words).upper() + "!!", " ".join(words[:1] * len(words)))
            out.append((i, junk[i // 3 % 3], 0))
    return out


def test_held_out_accuracy(spark):
    rows = made_up_texts(600, 1)
    documents = spark.createDataFrame([(i, t, "kept", 7.0) for i, t, _ in rows], "doc_id long, text string, note string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score_documents(documents, labels).collect()}
    assert len(found) == 600 and found[0].note == "kept"
    assert np.mean([found[i].predicted == q for i, _, q in rows if i % 2 == 0]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())


def test_flat_trees_equal_a_walk_node_by_node():
    rows = quality.text_statistics([t.encode() for _, t, _ in made_up_texts(200, 2)])
    good = np.array([q for _, _, q in made_up_texts(200, 2)], float)
    trees = quality.train(rows, good, trees=5, depth=3)
    for row, score in zip(rows, trees.score(rows)):
        total = trees.start
        for statistic, border, leaf in zip(trees.statistic, trees.border, trees.leaf):
            node = 0
            while node < len(statistic):
                node = 2 * node + (2 if row[statistic[node]] > border[node] else 1)
            total += leaf[node - len(statistic)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9


def test_odd_texts_and_labels(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "\x00\n\n"), (4, "é" * 3_000_000)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score_documents(documents, none).collect()] == [0.5] * 5
    nulls = spark.createDataFrame([(None, 1), (1, None), (9, 0), (2, 1)], "doc_id long, quality int")
    assert min(r.score for r in quality.score_documents(documents, nulls).collect()) > 0.9
    assert quality.score_documents(documents.limit(0), nulls).count() == 0


def test_statistics_of_a_small_text():
    row = dict(zip(quality.STATISTICS, quality.text_statistics([b"Aa aa b\nAa aa b\n"])[0]))
    assert row["upper"] == 2 / 16 and row["distinct_words"] == np.float32(2 / 6) and row["commonest_word"] == np.float32(4 / 6)
