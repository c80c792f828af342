"""Jobs on growing lists: the next edition's files, members newly in reach, and mean distances."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import deque

import pytest
from pyspark.sql import functions as F
from hopgraph.plans import edition_queries, profile_queries
from hopgraph.sources.text import read_records
from hopgraph.streaming import reach_stream
from hopgraph.streaming.feed_stream import FEED_SCHEMA


def hops_from(links: set[tuple[str, str]], source: str) -> dict[str, int]:
    """Plain breadth-first search over (member, group) links."""
    found, queue = {source: 0}, deque([source])
    while queue:
        at = queue.popleft()
        for group in {g for m, g in links if m == at}:
            for m in {m for m, g in links if g == group} - set(found):
                found[m] = found[at] + 1
                queue.append(m)
    return found


def test_edition_files_hold_the_people_in_order(spark, sf0001, tmp_path):
    people = edition_queries.next_list_edition(spark, sf0001, str(tmp_path / "out"))
    for cohort, name in ((1, "actors"), (2, "actresses")):
        folders = [str(tmp_path / "out" / name / f) for f in sorted(os.listdir(tmp_path / "out" / name))]
        got = [r.value for r in read_records(spark, {cohort: folders}, parts=True).orderBy("record_index").collect()]
        want = people.where(F.col("cohort") == cohort).orderBy("name").collect()
        assert got == [r.name + "\t" + "\n\t\t\t".join(r.credits) for r in want]


def test_reach_follows_the_feed_in_any_order(spark, tmp_path):
    """Against a search of the graph as it was after each report."""
    rng, start = random.Random(12), dt.datetime(2016, 7, 1, tzinfo=dt.timezone.utc)
    credit = lambda group: f"Film {group} (2014)"
    listed = {(f"m{rng.randrange(60)}", credit(rng.randrange(50))) for _ in range(60)} | {("m0", credit(0))}
    reports = [(i, "actors", f"m{rng.randrange(70)}", credit(rng.randrange(50)), start, start + dt.timedelta(minutes=rng.randrange(500))) for i in range(90)]
    reports += [(900, "actors", None, credit(0), start, start), (901, "nowhere", "m69", credit(0), start, start), (902, "actors", "m68", '"Show" (2014)', start, start)]
    late = [(*r[:5], r[5] + dt.timedelta(days=1)) for r in reports[::7]]  # delivered again

    want, links, before = {}, set(listed), hops_from(listed, "m0")
    near = lambda found: {m: d for m, d in found.items() if d <= 3}
    for r in sorted(reports[:90], key=lambda r: r[5]):
        links.add((r[2], r[3]))
        for m, d in near(hops_from(links, "m0")).items():
            if m not in near(before):
                want.setdefault(m, (r[5], d))
    every = reports + late
    rng.shuffle(every)
    lists = spark.createDataFrame(sorted(listed), "name string, title string")
    out = str(tmp_path / "out")
    for i in range(3):  # three runs, each with files of its own
        for k in range(2):
            spark.createDataFrame(every[2 * i + k :: 6], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        reach_stream.follow_reach(spark, lists, str(tmp_path / "feed"), "m0", out, max_hops=3, files_per_batch=1 + i)
    got = {r.name: (r.reached_at.astimezone(dt.timezone.utc), r.distance) for r in reach_stream.newly_reached(spark, out).collect()}
    assert len(want) > 5 and got == want
    with pytest.raises(ValueError, match="no kept credit"):
        reach_stream.follow_reach(spark, lists, str(tmp_path / "feed"), "nobody", str(tmp_path / "other"))


def test_searches_keep_parsed_credits(spark, sf0001):
    """All views of the graph come from kept rows, so that no credit is parsed twice."""
    shared, whole = profile_queries._shared_title_graph(spark, sf0001), profile_queries.list_graph(spark, sf0001)
    assert shared.kept.storageLevel.useDisk and shared.kept.count() == shared.kept.distinct().count()
    rows = lambda g: sorted(map(tuple, g.memberships.select("id", "title").collect()))
    assert rows(shared) == rows(whole)
