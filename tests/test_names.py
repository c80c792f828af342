"""Repairing reports, and similar names against a comparison of every pair."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hopgraph.operators.names import name_form, repair_reports, similar_names
from hopgraph.plans import name_queries


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def parted(form: str) -> str:
    return form[form.rfind(" (") :] if form.endswith(")") and " (" in form else ""


def test_forms(spark):
    names = [" Zoë  A\tB ", "ZOË a b", "\x00", "", None, "É (II)"]
    got = spark.createDataFrame(list(enumerate(names)), "k int, name string").select("k", name_form("name").alias("form"))
    assert [r.form for r in got.orderBy("k").collect()] == ["zoë a b", "zoë a b", "", "", None, "é (ii)"]


def test_similar_names_match_every_pair(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abé𝒳 ") for _ in range(n))
    listed = [word(n) + rng.choice(["", "", " (i)", " (ii)"]) for n in [*range(9), *range(36, 47)] * 6] + ["a (b) c (i)", "", None, "(i)"]

    def slip(form: str) -> str:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(form) + 1)
            form = form[:at] + rng.choice(["", "b", "é"]) + form[at + rng.randrange(2) :]
        return form

    asked = [slip(form or "") for form in listed * 3] + ["", None, listed[5], "nobody at all"]
    want = set()
    for form in set(filter(None, asked)) - set(listed):
        near = {other: edits(form, other) for other in set(filter(None, listed)) if parted(form) == parted(other)}
        least = min(near.values(), default=9)
        want |= {(form, other, n) for other, n in near.items() if n == least <= 2}
    table = lambda forms: spark.createDataFrame([(f, 1) for f in forms], "form string, edits int")  # a column of the same name
    got = [tuple(r) for r in similar_names(table(asked), table(listed)).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert sum(len(form) > 40 for form, _, _ in want) > 20
    assert similar_names(table(asked).limit(0), table(listed)).count() == similar_names(table(asked), table(listed).limit(0)).count() == 0


def test_repair(spark):
    lists = spark.createDataFrame([("actors",), ("actresses",)], "list_name string")
    listed = [("actors", " Bo, Al"), ("actresses", "Cy, Di"), ("actors", "Ek, Flo"), ("actresses", "Ek, Flo"), ("actors", "TWIN"), ("actors", "Twin"), ("extras", "Gil")]
    reports = [
        (1, "actors", "Bo, Al", "x"), (2, None, "bo,  AL ", "x"), (3, "nowhere", "Cy, Di", " x\n"), (4, None, "Ek, Flo", "x"), (5, "actors", "twin", "x"),
        (6, None, "twin", "x"), (7, "actors", " ", "x"), (8, "actors", None, "x"), (9, "actors", "New", None), (10, "actors", "New", " "), (11, "extras", "gil", "x"),
    ]
    got = repair_reports(
        spark.createDataFrame(reports, "feed_id long, list_name string, name string, credit string"), spark.createDataFrame(listed, "list_name string, name string"), lists
    )
    assert [tuple(r) for r in got.orderBy("feed_id").collect()] == [
        (1, "actors", "Bo, Al", "x", False, None), (2, "actors", "Bo, Al", "x", True, None), (3, "actresses", "Cy, Di", "x", True, None),
        (4, None, "Ek, Flo", "x", False, "no_list"), (5, "actors", "twin", "x", False, None), (6, None, "twin", "x", False, "no_list"),
        (7, "actors", "", "x", True, "no_name"), (8, "actors", None, "x", False, "no_name"), (9, "actors", "New", None, False, "no_credit"),
        (10, "actors", "New", "", True, "no_credit"), (11, "extras", "gil", "x", False, "no_list"),
    ]


def test_every_report_is_repaired_or_set_aside(spark, sf0001, tmp_path):
    usable = name_queries.feed_repair(spark, sf0001, str(tmp_path / "out"))
    aside = spark.read.parquet(str(tmp_path / "out" / "part=quarantine"))
    assert aside.where(F.col("reason").isNull()).count() == 0
    feed = spark.read.parquet(f"{sf0001}/credit_feed.parquet").select("feed_id").distinct()
    assert usable.select("feed_id").union(aside.select("feed_id")).exceptAll(feed).count() == 0
    assert usable.count() + aside.count() == feed.count()


def test_keys_of_names_are_not_broadcast(spark, capsys):
    """A small table of names has hundreds of times as many keys."""
    table = lambda *forms: spark.createDataFrame([(f,) for f in forms], "form string")
    similar_names(table("ab, c"), table("ab, d")).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
