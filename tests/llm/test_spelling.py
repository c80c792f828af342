"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hopgraph.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(words: list[str | None], shortest: int = 5, least: int = 3) -> list[tuple]:
    """What ``group_variants`` should return, by comparing every word with every other."""
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out, key=repr)


@pytest.mark.parametrize("branch_words", [50_000, 5])
def test_equals_comparison_of_all_pairs(spark, branch_words):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abeinrstéß", k=rng.randint(5, 8))) for _ in range(40)] + ["aaaaa", "aaaaaa", "aaaaaaa", "y" * 3000, "y" * 3001, "ÿÿÿÿÿ"]
    words = [None, None, "", "abcd"]
    for stem in stems:
        words += [stem] * rng.choice([3, 6, 12, 24])
        for _ in range(3):
            at = rng.randrange(len(stem))
            words += [rng.choice([stem[:at] + stem[at + 1 :], stem[:at] + "e" + stem[at:], stem[:at] + "s" + stem[at + 1 :]])] * rng.choice([1, 3, 5])
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, form string")
    found = spelling.group_variants(rows, branch_words=branch_words)
    assert sorted(map(tuple, found.collect()), key=repr) == grouped(words)


def test_words_of_documents(spark):
    rows = spark.createDataFrame([(1, "Big BÄR, big_fox2 café"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.words(rows).collect()] == ["big", "bÄr", "big", "fox", "café"]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
