"""Triangles, cores and weighted chains against plain Python on random graphs."""

from __future__ import annotations

import heapq
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hopgraph.operators import density, graph
from hopgraph.operators.weighted import cheapest_costs


@pytest.fixture(scope="module")
def casts() -> dict[str, set[int]]:
    rng = random.Random(21)
    out = {f"t{k}": {rng.randrange(70) for _ in range(rng.choice([1, 2, 2, 3, 3, 9]))} for k in range(60)}
    return out | {"far": {200, 201}, "crowd": set(range(100, 125)) | {1}}


@pytest.fixture(scope="module")
def memberships(spark, casts):
    return spark.createDataFrame([(m, t) for t, cast in casts.items() for m in cast], "id long, title string")


@pytest.fixture(scope="module")
def edges(memberships):
    return graph.member_edges(graph.co_member_pairs(memberships)).persist()


@pytest.fixture(scope="module")
def neighbours(casts) -> dict[int, set[int]]:
    out: dict[int, set[int]] = {}
    for cast in casts.values():
        for m in cast:
            out.setdefault(m, set()).update(cast - {m})
    return {m: others for m, others in out.items() if others}


def test_triangles(edges, neighbours):
    want = {}
    for m, others in neighbours.items():
        n, pairs = sum(b in neighbours[a] for a, b in combinations(others, 2)), len(others) * (len(others) - 1) / 2
        want[m] = (n, n / pairs if pairs else None)
    assert {r.id: (r.triangles, r.clustering) for r in density.triangles(edges).collect()} == want
    assert density.triangles(edges.limit(0)).count() == 0


def test_cores(edges, neighbours):
    want, left, k = {}, {m: set(o) for m, o in neighbours.items()}, 0
    while left:
        k += 1
        while weak := [m for m, o in left.items() if len(o) < k]:
            for m in weak:
                want[m] = k - 1
                for other in left.pop(m):
                    if other in left:
                        left[other].discard(m)
    assert {r.id: r.core for r in density.cores(edges).collect()} == want
    assert density.cores(edges.limit(0)).count() == 0


def test_cheapest_chains(memberships, casts):
    want, queue = {}, [(0, 1)]
    while queue:
        cost, m = heapq.heappop(queue)
        if m not in want:
            want[m] = cost
            for cast in casts.values():
                if m in cast:
                    for other in cast - {m}:
                        heapq.heappush(queue, (cost + len(cast) - 1, other))
    repeated = memberships.withColumn("cost", F.lit(1))
    assert {r.id: r.cost for r in cheapest_costs(repeated, 1).collect()} == want
