"""Search properties on small seeded random graphs, checked against a plain
Python breadth-first search, plus resume and partitioning independence."""

from __future__ import annotations

import os
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import graph as G
from hopgraph.operators import traversal as T
from hopgraph.operators.components import connected_components
from hopgraph.operators.numbering import dense_index


def random_memberships(seed: int, members: int = 120, groups: int = 60, per_member: int = 2):
    rnd = random.Random(seed)
    rows = set()
    for m in range(members):
        for _ in range(rnd.randint(0, per_member)):
            rows.add((m, f"g{rnd.randrange(groups)}"))
    # one large group, as a hub
    for m in rnd.sample(range(members), 25):
        rows.add((m, "hub"))
    return sorted(rows)


def brute_distances(rows, source, max_hops=None):
    by_group, by_member = defaultdict(set), defaultdict(set)
    for m, g in rows:
        by_group[g].add(m)
        by_member[m].add(g)
    dist = {source: 0}
    q = deque([source])
    while q:
        u = q.popleft()
        if max_hops is not None and dist[u] >= max_hops:
            continue
        for g in by_member[u]:
            for v in by_group[g]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
    return dist


@pytest.fixture(scope="module")
def ms_rows():
    return random_memberships(3)


@pytest.fixture(scope="module")
def ms(spark, ms_rows):
    return spark.createDataFrame(ms_rows, "id long, title string")


@pytest.mark.parametrize("part_size", [1_000_000, 5])
def test_search_matches_brute_force(spark, ms, ms_rows, part_size):
    source = ms_rows[0][0]
    seeds = spark.createDataFrame([(source,)], "id long")
    for hops in (2, None):
        got = {r["id"]: r["distance"] for r in T.frontier_search(
            ms, seeds, max_hops=hops, part_size=part_size).collect()}
        assert got == brute_distances(ms_rows, source, hops)


def test_pairs_of_split_groups_match_plain(spark, ms, ms_rows):
    plain = sorted(tuple(r) for r in G.co_member_pairs(ms, part_size=1_000_000).collect())
    salted = sorted(tuple(r) for r in G.co_member_pairs(ms, part_size=5).collect())
    assert plain == salted
    by_group = defaultdict(set)
    for m, g in ms_rows:
        by_group[g].add(m)
    assert len(plain) == sum(len(s) * (len(s) - 1) for s in by_group.values())


def test_edges_are_symmetric_and_loop_free(spark, ms):
    edges = {(r["src"], r["dst"]): r["n_shared"] for r in G.member_edges(G.co_member_pairs(ms)).collect()}
    assert all(a != b for a, b in edges)
    assert all(edges[(b, a)] == n for (a, b), n in edges.items())


def test_single_rounds_equal_search(spark, ms, ms_rows):
    source = ms_rows[0][0]
    pop = G.linked_members(ms)
    edges = G.member_edges(G.co_member_pairs(ms))
    d = T.initial_distances(pop, source)
    seeds = spark.createDataFrame([(source,)], "id long")
    for r in range(1, 4):
        d = T.min_distance(T.frontier_candidates(edges, d, r))
        want = {x["id"]: x["distance"] for x in T.population_distances(
            pop, T.frontier_search(ms, seeds, max_hops=r)).collect()}
        assert {x["id"]: x["distance"] for x in d.collect()} == want


def test_resume_after_stop_gives_same_result(spark, ms, ms_rows, tmp_path):
    source = ms_rows[0][0]
    seeds = spark.createDataFrame([(source,)], "id long")
    state = str(tmp_path / "state")
    # A run stopped after two rounds leaves rounds 0..2 committed.
    T.frontier_search(ms, seeds, max_hops=2, state_dir=state)
    assert os.path.exists(f"{state}/frontier/round=2/_SUCCESS")
    resumed = {r["id"]: r["distance"] for r in T.frontier_search(ms, seeds, state_dir=state).collect()}
    assert resumed == brute_distances(ms_rows, source)


def test_results_do_not_depend_on_partitioning(spark, ms, ms_rows):
    source = ms_rows[0][0]
    seeds = spark.createDataFrame([(source,)], "id long")
    base = sorted(tuple(r) for r in T.frontier_search(ms, seeds).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(tuple(r) for r in T.frontier_search(ms.repartition(5), seeds).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other


def test_components_match_brute_force(spark, ms, ms_rows):
    pop = G.linked_members(ms)
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(ms, pop).collect()}
    linked = {r["id"] for r in pop.collect()}
    for m in linked:
        reach = {v for v in brute_distances(ms_rows, m) if v in linked}
        assert got[m] == (min(reach), len(reach))


def test_multi_source_nearest(spark, ms, ms_rows):
    sources = sorted({m for m, _ in ms_rows})[:3]
    seeds = spark.createDataFrame([(s, s) for s in sources], "id long, nearest long")
    got = {r["id"]: (r["distance"], r["nearest"]) for r in T.frontier_search(
        ms, seeds, origin_col="nearest", max_hops=6).collect()}
    per = {s: brute_distances(ms_rows, s, 6) for s in sources}
    for m, (d, near) in got.items():
        best = min(per[s][m] for s in sources if m in per[s])
        assert d == best
        assert near == min(s for s in sources if per[s].get(m) == best)


def test_shortest_paths_are_valid_chains(spark, ms, ms_rows):
    source = ms_rows[0][0]
    seeds = spark.createDataFrame([(source,)], "id long")
    reached = T.frontier_search(ms, seeds, max_hops=6)
    held = defaultdict(set)
    for m, g in ms_rows:
        held[m].add(g)
    dist = brute_distances(ms_rows, source, 6)
    rows = T.shortest_paths(ms, reached, source, max_hops=6).collect()
    assert len(rows) == len(dist) - 1
    for r in rows:
        path, via = r["path"], r["via"]
        assert path[0] == r["id"] and path[-1] == source
        assert len(path) == r["distance"] + 1 == dist[r["id"]] + 1
        for a, b, t in zip(path, path[1:], via):
            assert t in held[a] and t in held[b]


def test_dense_index_is_gap_free_in_order(spark):
    names = ["b", "a", "ä", "A", "z", "", " a", "aa"] * 3
    df = spark.createDataFrame([(n,) for n in names], "name string").distinct()
    got = [r["name"] for r in dense_index(df, ["name"], index_col="i", num_partitions=3).orderBy("i").collect()]
    assert got == sorted(set(names), key=lambda s: s.encode("utf-8"))
    ids = [r["i"] for r in dense_index(df, ["name"], index_col="i", num_partitions=3).collect()]
    assert sorted(ids) == list(range(len(set(names))))


def test_split_groups_deal_members_by_group_size(spark, ms):
    parts = G.split_groups(ms.distinct(), part_size=3).groupBy("title").agg(F.count("*").alias("n"), F.max("parts").alias("parts"), F.max("part").alias("last"))
    assert all(r["parts"] == -(-r["n"] // 3) and r["last"] < r["parts"] for r in parts.collect())


def test_state_of_another_search_is_refused(spark, ms, ms_rows, tmp_path):
    first, other = (spark.createDataFrame([(i,)], "id long") for i in (ms_rows[0][0], ms_rows[-1][0]))
    state = str(tmp_path / "state")
    T.frontier_search(ms, first, max_hops=4, state_dir=state)
    got = {r["id"]: r["distance"] for r in T.frontier_search(ms, first, max_hops=2, state_dir=state).collect()}
    assert got == brute_distances(ms_rows, ms_rows[0][0], 2)
    with pytest.raises(ValueError, match="another search"):
        T.frontier_search(ms, other, max_hops=2, state_dir=state)
