"""Near-duplicate vectors, found through the order of their nearest pivots.

Each vector is described by the pivots nearest to it. Vectors that point almost
the same way have most of these in common, so the inverted lists are kept by
triples of pivots: two vectors meet if they share at least three. Every pair
that meets is then checked by its cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopgraph.llm.linking import block_pairs, components_of, smallest_linked, whole_tasks
from hopgraph.sources.workspace import scratch_path

PIVOTS = 128
#: Vectors from which the pivots are chosen.
SAMPLE = 2048
NEAREST = 6
SHARED = 3
#: Vectors compared at once; longer lists are cut into blocks of this size.
BLOCK = 1024


def unit(vectors: list | pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length one."""
    x = np.stack([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def around(centre: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Directions from ``centre``. Real embeddings often share a direction, which would hide what tells them apart.
    Vectors of another size than the centre's keep their own directions."""
    x = units - (centre if len(centre) == units.shape[1] else 0)
    return x / np.linalg.norm(x, axis=1, keepdims=True).clip(1e-12)


def spread_out(sample: list[list[float]]) -> tuple[list[list[float]], np.ndarray]:
    """Up to ``PIVOTS`` vectors of which no two lie in nearly the same direction from the sample's centre, and
    the centre. Pivots inside one dense group would order its members by chance."""
    alike = [v for v in sample if len(v) == len(sample[0])]
    if not alike:
        return [], np.zeros(0)
    units = unit(alike)
    centre = units.mean(axis=0) if len(units) > 1 else np.zeros(units.shape[1])
    seen, chosen = around(centre, units), [0]
    for i in range(1, len(seen)):
        if len(chosen) < PIVOTS and (seen[chosen] @ seen[i]).max() < 0.6:
            chosen.append(i)
    return [alike[i] for i in chosen], centre


def _lowest_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``SHARED`` lowest pivots that two sets (128 bits in two columns) have in common, as a set."""
    left, out = a & b, np.zeros_like(a)
    for _ in range(SHARED):
        low = left & (~left + np.uint64(1))
        low[:, 1] = np.where(low[:, 0] > 0, 0, low[:, 1])
        out |= low
        left &= ~low
    return out


def link_vectors(embeddings: DataFrame, *, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``. n_links counts the other vectors linked directly, and component_id is
    the smallest vec_id that links lead to. Vectors that are null, zero or empty, or
    hold null or non-finite numbers, have no links; neither have two vectors of different length.
    Equal vectors are compared once and counted by their number. Every pair found is right; pairs
    that share fewer than three of their nearest pivots are missed.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("v"))
    sound = F.coalesce((F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    keyed = rows.select("vec_id", F.when(sound, F.struct(F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))).alias("same"), "v")
    distinct = keyed.where("same is not null").groupBy("same").agg(F.min_by("v", "vec_id").alias("v"), F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    path = scratch_path(spark, "vectors")
    distinct.write.parquet(path)
    distinct = spark.read.parquet(path)
    pivots, centre = spread_out([r.v for r in distinct.orderBy(F.xxhash64("node", F.lit(3))).limit(SAMPLE).select("v").collect()])

    kind = dict(distinct.dtypes)["v"]

    # Seen from their centre, close vectors lie wider apart, so it takes more pivots to bring them together.
    nearest = NEAREST if centre @ centre < 0.4 else NEAREST + 2

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby(batch["v"].map(len)):
                p = around(centre, unit([np.resize(v, size) for v in pivots]) if size == len(centre) else np.stack([np.resize(v, size) for v in pivots]))
                near = np.sort(np.argsort(-(around(centre, unit(own["v"])) @ p.T), axis=1, kind="stable")[:, :nearest], axis=1)
                yield pd.DataFrame({"node": own["node"], "copies": own["copies"], "v": own["v"], "near": list(near.astype(np.int32))})

    described = distinct.select("node", "copies", "v").mapInPandas(describe, f"node long, copies long, v {kind}, near array<int>")
    n = min(nearest, max(1, len(pivots)))
    shared = min(SHARED, n)
    triples = F.array(*[F.array(F.size("v"), *[F.get("near", F.lit(i)) for i in chosen]) for chosen in combinations(range(n), shared)])
    listed = described.select("node", "copies", "v", "near", F.explode(triples).alias("list"))
    met = block_pairs(listed, ["list"], "node", BLOCK)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for own in whole_tasks(batches):
            x, node, copies = unit(own["v"]), own["node"].to_numpy(), own["copies"].to_numpy()
            near = np.stack(own["near"].to_numpy()).astype(np.uint64)
            bits = np.stack([np.bitwise_or.reduce(np.where(near // 64 == k, np.uint64(1) << near % np.uint64(64), np.uint64(0)), axis=1) for k in (0, 1)], axis=1)
            here = np.array(own["list"].iloc[0][1:], np.uint64)
            here = np.array([np.bitwise_or.reduce(np.where(here // 64 == k, np.uint64(1) << here % np.uint64(64), np.uint64(0))) for k in (0, 1)])
            side = own["side"].to_numpy()
            first, second = (np.flatnonzero(side == s) for s in ((1, 2) if side[0] else (0, 0)))
            if not len(first) or not len(second):
                continue
            a, b = np.nonzero(x[first] @ x[second].T >= threshold)
            a, b = first[a], second[b]
            keep = slice(None) if side[0] else a < b
            a, b = a[keep], b[keep]
            if len(a):
                # A pair meets in every list of pivots it shares; it counts in the first.
                once = (_lowest_shared(bits[a], bits[b]) == here).all(axis=1) if shared == SHARED else np.ones(len(a), bool)
                links = np.bincount(a[once], copies[b[once]], len(x)) + np.bincount(b[once], copies[a[once]], len(x))
                root = smallest_linked(node, a, b)
                some = (links > 0) | (root != node)
                found.append(pd.DataFrame({"node": node[some], "links": links[some].astype(np.int64), "other": root[some]}))
        if found:
            out = pd.concat(found)
            yield out.groupby(["node", "other"], as_index=False)["links"].sum()[["node", "links", "other"]]

    path = scratch_path(spark, "vector-links")
    met.mapInPandas(compare, "node long, links long, other long").write.parquet(path)
    links = spark.read.parquet(path)
    components = components_of(links.select("node", "other"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = distinct.select("same", "node", "copies").join(counts, "node", "left").join(components, "node", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    return keyed.select("vec_id", "same").join(found, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component", "vec_id")).alias("kept"),
    )
