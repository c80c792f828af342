"""Hop distances over the co-member graph.

Two members are linked when they share a group, so a step member -> member is
a step member -> group -> member in the bipartite ``memberships`` graph. The
search here walks that bipartite graph level by level and never builds the
k(k-1) pairs of a group:

* round r starts from the frontier F_r (members first reached at distance r);
* T_r, the groups first touched in round r, are the groups of F_r minus the
  groups of F_{r-1} (a group of a distance-r member has level r-1 or r, and
  the groups of F_{r-1} are exactly the levels r-2 and r-1);
* F_{r+1} is the members of T_r minus F_r (members of a level-r group are at
  distance r or r+1).

So every membership row is read at most twice over the whole search, and each
round shuffles only frontier-sized data: the membership tables are
hash-partitioned and persisted once, and only the frontier moves. A small
frontier is broadcast once adaptive execution has measured it.
Groups with very many members are kept apart and joined either through a
broadcast of the touched hot groups or through a salted join, so one huge
group never lands in a single task.

Each round's frontier is written as a table under a state
folder in the session's checkpoint folder. That cuts the lineage every round,
survives the loss of executors, and lets a stopped job resume from the last
finished round: pass the same ``state_dir`` again.

The search is keyed: ``graph_keys`` split the membership table into separate
graphs (one per year, per request, …) searched at the same time, and
``state_keys`` run several searches over one graph (one per source).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from hopgraph.operators.graph import PART_SIZE, split_groups
from hopgraph.sources.workspace import committed, scratch_path


def frontier_search(
    ms: DataFrame,
    seeds: DataFrame,
    *,
    member: str = "id",
    group: str = "title",
    graph_keys: Sequence[str] = (),
    state_keys: Sequence[str] = (),
    max_hops: int | None = None,
    limit_col: str | None = None,
    origin_col: str | None = None,
    state_dir: str | None = None,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Breadth-first search from ``seeds`` over the bipartite graph ``ms``.

    ``ms`` has (graph_keys…, member, group); ``seeds`` has (state_keys…,
    graph_keys…, member) plus ``limit_col`` (a per-search hop limit) and
    ``origin_col`` (the seed's label, to find the nearest seed) when given.
    Returns (state_keys…, graph_keys…, member, distance[, origin_col]) for every
    member reached within ``max_hops`` (no limit when None).

    Join strategies are left to adaptive execution: it measures each round's
    frontier after its shuffle and broadcasts it when small, so the decision
    always rests on a measured size. The persisted membership copies are
    already partitioned on the join keys, so they are never reshuffled.
    """
    spark = ms.sparkSession
    state = (state_dir or scratch_path(spark, "search")).rstrip("/")
    gk, sk = list(graph_keys), list(state_keys)
    carry = [limit_col] if limit_col else []
    origin = [origin_col] if origin_col else []
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))

    graph = ms.select(*gk, member, group).distinct()
    # Each row carries its group's number of parts, so no round looks at group sizes again.
    by_member = split_groups(graph, member=member, group=group, keys=tuple(gk), part_size=part_size).repartition(n, *gk, member).persist()
    by_group = by_member.drop("parts").repartition(n, *gk, group, "part").persist()

    def frontier_path(r: int) -> str:
        return f"{state}/frontier/round={r}"

    def reduce_rows(df: DataFrame, keys: list[str]) -> DataFrame:
        if origin_col:
            return df.groupBy(*keys).agg(F.min(origin_col).alias(origin_col))
        return df.select(*keys).distinct()

    start = reduce_rows(seeds.select(*sk, *gk, member, *carry, *origin), [*sk, *gk, member, *carry])
    f_schema = start.schema

    def read_frontier(k: int) -> DataFrame:
        return spark.read.schema(f_schema).parquet(frontier_path(k))

    def groups_of(frontier: DataFrame) -> DataFrame:
        touched = by_member.join(frontier, [*gk, member]).select(*sk, *gk, group, "parts", *carry, *origin)
        return reduce_rows(touched, [*sk, *gk, group, "parts", *carry])

    sizes: dict[int, int] = {}
    if state_dir:
        _claim_state(state, graph, start, [*gk, member, group])
    if not committed(frontier_path(0)):
        start.write.mode("overwrite").parquet(frontier_path(0))
    # Resume after the last round whose frontier was committed.
    r = 0
    while (max_hops is None or r < max_hops) and committed(frontier_path(r + 1)):
        r += 1

    try:
        while max_hops is None or r < max_hops:
            if sizes.get(r, 1) == 0 or (r not in sizes and read_frontier(r).isEmpty()):
                break
            frontier = read_frontier(r)
            expand = frontier.where(F.col(limit_col) > r) if limit_col else frontier
            # Groups first touched in round r: groups of F_r not already groups of F_{r-1}.
            level = groups_of(expand)
            if r > 0:
                before = groups_of(read_frontier(r - 1)).select(*sk, *gk, group)
                level = level.join(before, [*sk, *gk, group], "left_anti")

            cols = [*sk, *gk, member, *carry, *origin]
            spread = level.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            reached = by_group.join(spread, [*gk, group, "part"]).select(*cols)
            nxt = reduce_rows(reached, [*sk, *gk, member, *carry]).join(
                frontier.select(*sk, *gk, member), [*sk, *gk, member], "left_anti"
            )
            # The new frontier's size is observed while it is written: no extra job.
            seen = Observation(f"frontier-{r + 1}")
            nxt.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
                frontier_path(r + 1)
            )
            sizes[r + 1] = int(seen.get["rows"])
            r += 1
    finally:
        by_member.unpersist()
        by_group.unpersist()

    out_schema = StructType([*f_schema.fields, StructField("round", IntegerType())])
    out = spark.read.schema(out_schema).parquet(f"{state}/frontier").where(F.col("round") <= r)
    return out.select(*sk, *gk, member, F.col("round").alias("distance"), *origin)


def _claim_state(state: str, graph: DataFrame, start: DataFrame, columns: list[str]) -> None:
    """Ties a state folder to its search: the same graph and seeds may resume
    there, with any hop limit, and others are refused."""
    def digest(df: DataFrame) -> str:
        row = df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns)), F.bit_xor(F.xxhash64(F.lit(1), *df.columns))).first()
        return ":".join(map(str, row))

    mark = f"{digest(graph.select(*columns))} {digest(start)}"
    path = f"{state}/search"
    spark = graph.sparkSession
    if not committed(path):
        spark.createDataFrame([(mark,)], "value string").write.mode("overwrite").text(path)
    elif spark.read.text(path).first()[0] != mark:
        raise ValueError(f"{state} holds the rounds of another search: its graph or seeds differ")


def population_distances(population: DataFrame, reached: DataFrame, keys: Sequence[str] = (), member: str = "id") -> DataFrame:
    """Left-join search results onto a population: NULL = not reached."""
    return population.join(reached.select(*keys, member, "distance"), [*keys, member], "left")


# ---------------------------------------------------------------------------
# Single relaxation rounds over the projected edge list.


def initial_distances(population: DataFrame, source_id: int) -> DataFrame:
    """(id, distance): 0 for the source, NULL for every other population id."""
    return population.select(
        "id", F.when(F.col("id") == F.lit(source_id), F.lit(0)).cast("int").alias("distance")
    )


def frontier_candidates(edges: DataFrame, distances: DataFrame, rnd: int) -> DataFrame:
    """Bag of (id, distance): every member keeps its own distance, and each
    member at exactly rnd-1 offers rnd to every neighbour (one row per edge)."""
    frontier = distances.where(F.col("distance") == rnd - 1).select(F.col("id").alias("src"))
    offers = edges.join(frontier, "src", "left_semi").select(
        F.col("dst").alias("id"), F.lit(rnd).cast("int").alias("distance")
    )
    return distances.select("id", "distance").unionByName(offers)


def min_distance(candidates: DataFrame) -> DataFrame:
    """Smallest non-NULL candidate per id (NULL when all are NULL)."""
    return candidates.groupBy("id").agg(F.min("distance").cast("int").alias("distance"))


def shortest_paths(
    ms: DataFrame, reached: DataFrame, source_id: int, *, member: str = "id", group: str = "title",
    max_hops: int | None = None,
) -> DataFrame:
    """(member, distance, path, via): one shortest chain back to the source
    for every reached member other than the source.

    Each group's level is the smallest distance among its members, and its
    representative the smallest member id at that level. A member at distance
    d steps to the representative of its smallest group of level d-1, which
    is a member at distance d-1 sharing that group. Following these parent
    links d times reaches the source; chains grow by one join per hop, never
    more than the largest distance found.
    """
    md = ms.select(member, group).join(reached.select(member, "distance"), member)
    levels = md.groupBy(group).agg(F.min("distance").alias("level"))
    reps = (
        md.join(levels, group)
        .where(F.col("distance") == F.col("level"))
        .groupBy(group, "level")
        .agg(F.min(member).alias("_rep"))
    )
    parents = (
        md.where(F.col("distance") >= 1)
        .join(reps, [group])
        .where(F.col("level") == F.col("distance") - 1)
        .groupBy(member, "distance")
        .agg(F.min(F.struct(group, "_rep")).alias("_p"))
        .select(member, "distance", F.col(f"_p.{group}").alias("_via"), F.col("_p._rep").alias("_parent"))
        .persist()
    )
    deepest = max_hops if max_hops is not None else (parents.agg(F.max("distance")).first()[0] or 0)
    step = parents.select(F.col(member).alias("_cur"), "_via", "_parent")
    chains = parents.select(
        member, "distance",
        F.array(F.col(member), F.col("_parent")).alias("path"),
        F.array(F.col("_via")).alias("via"),
        F.col("_parent").alias("_cur"),
    )
    for _ in range(int(deepest) - 1):
        chains = chains.join(step, "_cur", "left").select(
            member, "distance",
            F.when(F.col("_parent").isNotNull(), F.concat("path", F.array("_parent"))).otherwise(F.col("path")).alias("path"),
            F.when(F.col("_via").isNotNull(), F.concat("via", F.array("_via"))).otherwise(F.col("via")).alias("via"),
            F.coalesce("_parent", "_cur").alias("_cur"),
        )
    return chains.where(F.col("_cur") == F.lit(source_id)).drop("_cur")
