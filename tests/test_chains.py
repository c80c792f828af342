"""Shares of shortest chains against chains listed one by one on small graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from hopgraph.operators.chains import carried_members, chain_steps

MAX_HOPS = 4


def listed_shares(memberships: set[tuple[int, str]]) -> dict[int, tuple[int, float]]:
    """(distance, carried) of each member, from every shortest chain to member 0."""
    casts = defaultdict(set)
    for member, title in memberships:
        casts[title].add(member)
    chains, frontier = {0: [()]}, [0]
    for _ in range(MAX_HOPS):
        found = defaultdict(list)
        for member in frontier:
            for cast in casts.values():
                for other in (cast - chains.keys()) if member in cast else ():
                    found[other] += [(*chain, member) for chain in chains[member]]
        chains |= found
        frontier = list(found)
    carried = defaultdict(float)
    for own in chains.values():
        for chain in own:
            for member in chain[1:]:
                carried[member] += 1 / len(own)
    return {m: (len(own[0]), carried[m]) for m, own in chains.items() if m}


@pytest.mark.parametrize("seed", [1, 2])
def test_carried_members_match_listed_chains(spark, seed):
    dice = random.Random(seed)
    memberships = {(dice.randrange(30), f"t{dice.randrange(25)}") for _ in range(60)} | {(0, "t0"), (1, "t0")}
    want = listed_shares(memberships)
    reached = spark.createDataFrame([(0, 0), *((m, d) for m, (d, _) in want.items()), (99, None)], "id long, distance int")
    steps = chain_steps(spark.createDataFrame(sorted(memberships), "id long, title string"), reached)
    got = {r.id: (r.distance, r.carried) for r in carried_members(steps, MAX_HOPS).collect()}
    assert got.keys() == want.keys()
    assert all(got[m][0] == want[m][0] and got[m][1] == pytest.approx(want[m][1]) for m in want)
