"""Whole-graph profiles: several sources at once, all pairs, and estimates.

Several searches share one membership table: the search state is keyed by
the source, so k sources cost one job per round instead of k searches.
Estimates use Spark's sketches (HyperLogLog++ for distinct counts, the
Greenwald–Khanna summary for quantiles) or, for pair statistics, exact
search from a sample of sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import graph as G
from hopgraph.operators import traversal as T
from hopgraph.operators.centrality import SOURCES, count_bits, mean_distances, numbered, source_bits, spread_bits
from hopgraph.operators.components import connected_components
from hopgraph.operators.density import cores, triangles
from hopgraph.operators.stats import cohort_codes
from hopgraph.operators.weighted import cheapest_costs
from hopgraph.plans.build import DEFAULT_MAX_HOPS, DEFAULT_SOURCE, CreditGraph, kept_list_credits, list_graph
from hopgraph.plans.distance_queries import DIST_CTE
from hopgraph.plans.graph_queries import GRAPH_CTE
from hopgraph.sources.tables import cohort_lists, separation_requests
from hopgraph.sources.workspace import remove_scratch, scratch_path

# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries (error at most 1/accuracy of N).
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Sources searched when estimating pair statistics; smaller groups are exact.
SAMPLE_SOURCES = 1024
# Sources of one search when all members are searched from.
SOURCES_AT_ONCE = 16384
# Lets Spark remove a query's shuffle files as soon as it is done.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# --- reference SQL ----------------------------------------------------------

MULTI_SOURCE_DISTANCES_SQL = "WITH RECURSIVE " + DIST_CTE + """,
srcs AS (SELECT DISTINCT i.id FROM separation_requests r JOIN ids i ON i.name = r.source_name),
mwalk(v, d, s) USING KEY (v) AS (
  SELECT id, 0, id FROM srcs
  UNION
  SELECT e.dst, min(w.d + 1), min(w.s) FROM mwalk w JOIN edges e ON e.src = w.v
  WHERE w.d < 6 AND e.dst NOT IN (SELECT v FROM recurring.mwalk)
  GROUP BY e.dst
)
SELECT p.id, CAST(w.d AS INTEGER) AS distance, w.s AS nearest FROM pop p LEFT JOIN mwalk w ON w.v = p.id"""

PAIR_SEPARATION_SQL = "WITH RECURSIVE " + DIST_CTE + """,
names AS (SELECT DISTINCT source_name AS name FROM separation_requests),
srcs AS (SELECT DISTINCT i.id FROM names n JOIN ids i USING (name)),
pwalk(s, v, d) USING KEY (s, v) AS (
  SELECT id, id, 0 FROM srcs
  UNION
  SELECT w.s, e.dst, min(w.d + 1) FROM pwalk w JOIN edges e ON e.src = w.v
  WHERE NOT EXISTS (SELECT 1 FROM recurring.pwalk r WHERE r.s = w.s AND r.v = e.dst)
  GROUP BY w.s, e.dst
)
SELECT a.name AS name_a, b.name AS name_b, CAST(w.d AS INTEGER) AS distance
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN ids ia ON ia.name = a.name LEFT JOIN ids ib ON ib.name = b.name
LEFT JOIN pwalk w ON w.s = ia.id AND w.v = ib.id"""

ALL_PAIRS_DISTANCE_COUNTS_SQL = "WITH RECURSIVE " + DIST_CTE + """,
apsp(s, v, d) USING KEY (s, v) AS (
  SELECT id, id, 0 FROM pop
  UNION
  SELECT w.s, e.dst, min(w.d + 1) FROM apsp w JOIN edges e ON e.src = w.v
  WHERE w.d < 6 AND NOT EXISTS (SELECT 1 FROM recurring.apsp r WHERE r.s = w.s AND r.v = e.dst)
  GROUP BY w.s, e.dst
),
counted AS (SELECT d, count(*) AS pairs FROM apsp WHERE d >= 1 GROUP BY d)
SELECT CAST(h.distance AS INTEGER) AS distance, CAST(coalesce(c.pairs, 0) AS BIGINT) AS pairs
FROM range(1, 7) h(distance) LEFT JOIN counted c ON c.d = h.distance
UNION ALL
SELECT NULL, CAST((SELECT count(*) FROM pop) * ((SELECT count(*) FROM pop) - 1)
                  - (SELECT count(*) FROM apsp WHERE d >= 1) AS BIGINT)"""

# --- jobs -------------------------------------------------------------------


def _request_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return separation_requests(spark, tables_dir).select(F.col("source_name").alias("name")).distinct()


def multi_source_distances(spark: SparkSession, tables_dir: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(id, distance, nearest): distance to the nearest requested source and
    which source it is (smallest id on ties); one search for all sources."""
    g = list_graph(spark, tables_dir)
    seeds = g.ids.join(_request_names(spark, tables_dir), "name", "left_semi").select(
        "id", F.col("id").alias("nearest")
    )
    reached = T.frontier_search(g.memberships, seeds, max_hops=max_hops, origin_col="nearest")
    return g.population.join(reached.select("id", "distance", "nearest"), "id", "left")


def _pairs_of_names(names: DataFrame) -> DataFrame:
    """Ordered pairs of distinct request names (a small parameter table)."""
    listed = names.agg(F.collect_set("name").alias("_n"))
    a = listed.select(F.explode("_n").alias("name_a"), "_n")
    return a.select("name_a", F.explode("_n").alias("name_b")).where(F.col("name_a") != F.col("name_b"))


def pair_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name_a, name_b, distance) for every ordered pair of distinct requested
    names; no hop limit; NULL when either is no member or no path exists."""
    g = list_graph(spark, tables_dir)
    names = _request_names(spark, tables_dir)
    seeds = g.ids.join(names, "name", "left_semi").select(F.col("id").alias("src"), "id")
    reached = T.frontier_search(g.memberships, seeds, state_keys=("src",), max_hops=None)
    pairs = _pairs_of_names(names)
    ia = g.ids.select(F.col("name").alias("name_a"), F.col("id").alias("src"))
    ib = g.ids.select(F.col("name").alias("name_b"), F.col("id").alias("id"))
    return (
        pairs.join(ia, "name_a", "left")
        .join(ib, "name_b", "left")
        .join(reached.select("src", "id", "distance"), ["src", "id"], "left")
        .select("name_a", "name_b", "distance")
    )


def _shared_title_graph(spark: SparkSession, tables_dir: str) -> CreditGraph:
    """The member graph for distances only: credits are parsed once, and a member's repeated credits in a title count as one."""
    return CreditGraph(kept_list_credits(spark, tables_dir).select("name", "cohort", "title").distinct().persist())


def all_pairs_distance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered member pairs at each distance 1..6, and the rest (distance NULL).

    Searches from every population member, ``SOURCES_AT_ONCE`` at a time. Each
    search leaves six numbers; its rounds and shuffle files are removed, so disk and memory do not
    grow with the number of pairs. The NULL row is p(p-1) minus the reached pairs.
    """
    g = _shared_title_graph(spark, tables_dir)
    population, graph = g.population.select("id").persist(), g.memberships.select("id", "title").distinct().persist()
    p, last = population.agg(F.count(F.lit(1)), F.max("id")).first()
    pairs = dict.fromkeys(range(1, DEFAULT_MAX_HOPS + 1), 0)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        for first in range(0, (last or 0) + 1, SOURCES_AT_ONCE):
            sources = population.where(F.col("id").between(first, first + SOURCES_AT_ONCE - 1)).withColumn("number", F.col("id") - first)
            folder = scratch_path(spark, "all-pairs")
            met = spread_bits(graph, sources, folder, max_hops=DEFAULT_MAX_HOPS).where("distance > 0")
            for distance, n in met.groupBy("distance").agg(F.sum(count_bits())).collect():
                pairs[distance] += n
            remove_scratch(spark, folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    population.unpersist()
    graph.unpersist()
    return spark.createDataFrame([*pairs.items(), (None, p * (p - 1) - sum(pairs.values()))], "distance int, pairs long")


def approx_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_groups_estimate): HyperLogLog++ estimate of distinct titles, one pass."""
    kept = list_graph(spark, tables_dir).kept
    return kept.agg(F.approx_count_distinct("title", DISTINCT_RSD).cast("double").alias("n_groups_estimate"))


def approx_member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort, members_estimate): estimated distinct names per cohort."""
    kept = list_graph(spark, tables_dir).kept
    return kept.groupBy(F.col("cohort").cast("int").alias("cohort")).agg(
        F.approx_count_distinct("name", DISTINCT_RSD).cast("double").alias("members_estimate")
    )


def _quantile_rows(values: DataFrame, col: str) -> DataFrame:
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = values.agg(F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", col)).select(
        F.element_at(qs, F.col("_i") + 1).alias("q"), F.col(col).cast("long").alias(col)
    )


def approx_cast_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(q, n_members): approximate 50/90/99th percentiles of group sizes."""
    sizes = G.group_sizes(list_graph(spark, tables_dir).memberships)
    return _quantile_rows(sizes, "n_members")


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(q, degree): approximate 50/90/99th percentiles of member degrees."""
    adj = list_graph(spark, tables_dir).adjacency
    return _quantile_rows(adj.select("degree"), "degree")


def _sample_sources(members: DataFrame, k: int, seed: int) -> DataFrame:
    """Up to k members chosen uniformly by a seeded hash. Every task keeps its
    own k smallest, so no task sorts all members."""
    return members.orderBy(F.xxhash64(F.col("id"), F.lit(seed))).limit(k)


def approx_mean_separation(
    spark: SparkSession, tables_dir: str, sample: int = SAMPLE_SOURCES, seed: int = 7
) -> DataFrame:
    """(mean_distance, connected_pairs_estimate).

    Connected pairs are exact: sum of s(s-1) over component sizes. The mean
    distance is a ratio estimate from full searches out of a uniform sample
    of sources (exact when the population is no larger than the sample).
    """
    g = _shared_title_graph(spark, tables_dir)
    comps = connected_components(g.memberships, g.population)
    pairs = comps.groupBy("component", "size").agg(F.lit(1).alias("_x")).agg(
        F.sum(F.col("size") * (F.col("size") - 1)).cast("double").alias("connected_pairs_estimate")
    )
    sources = _sample_sources(g.population, sample, seed)
    met = spread_bits(g.memberships, numbered(sources), scratch_path(spark, "mean-separation"))
    reached = met.where("distance > 0").withColumn("_n", count_bits())
    total_pairs = pairs.first()["connected_pairs_estimate"]
    return reached.agg(
        (F.sum(F.col("distance") * F.col("_n")) / F.sum("_n")).alias("mean_distance"),
        F.lit(total_pairs).cast("double").alias("connected_pairs_estimate"),
    )


def approx_within_six_share(
    spark: SparkSession, tables_dir: str, sample: int = SAMPLE_SOURCES, seed: int = 11
) -> DataFrame:
    """(cohort, share): estimated share of ordered population pairs (a, b),
    a in the cohort, with b within six hops of a.

    Members of components with at most seven members reach their whole
    component within six hops, so they count exactly without a search. Only
    members of larger components are sampled (up to ``sample`` per cohort,
    exact below that), and their searched share is scaled to their number.
    """
    g = _shared_title_graph(spark, tables_dir)
    comps = connected_components(g.memberships, g.population)
    pop = g.directory.select("id", "cohort").join(comps, "id")
    p = g.population.count()
    small = pop.where(F.col("size") <= 7).groupBy("cohort").agg(
        F.sum(F.col("size") - 1).alias("_small_pairs"), F.count(F.lit(1)).alias("_small_n")
    )
    big = pop.where(F.col("size") > 7)
    big_n = big.groupBy("cohort").agg(F.count(F.lit(1)).alias("_big_n"))
    codes = cohort_codes(cohort_lists(spark, tables_dir))
    chosen = reduce(DataFrame.unionByName, [_sample_sources(big.where(F.col("cohort") == c), sample, seed) for c in codes])
    sources = numbered(chosen.select("id").distinct())
    chosen = chosen.select("id", "cohort").join(F.broadcast(sources), "id").persist()
    met = spread_bits(g.memberships, sources, scratch_path(spark, "within-six"), max_hops=DEFAULT_MAX_HOPS).where("distance > 0")
    own = source_bits(chosen, "cohort")
    own = own.select("cohort", "block", *[F.col(c).alias(f"own_{c}") for c in own.columns[2:]])
    within = met.join(F.broadcast(own), "block").groupBy("cohort").agg(F.sum(count_bits(within="own_")).alias("_sum_within"))
    sampled = chosen.groupBy("cohort").agg(F.count(F.lit(1)).alias("_k")).join(within, "cohort", "left")
    cohorts = pop.select("cohort").distinct()
    out = (
        cohorts.join(small, "cohort", "left")
        .join(big_n, "cohort", "left")
        .join(sampled, "cohort", "left")
    )
    n_small = F.coalesce("_small_n", F.lit(0))
    n_big = F.coalesce("_big_n", F.lit(0))
    est_big = F.when(F.col("_k") > 0, F.coalesce("_sum_within", F.lit(0)) / F.col("_k") * n_big).otherwise(F.lit(0.0))
    within = F.coalesce("_small_pairs", F.lit(0)) + est_big
    return out.select(
        F.col("cohort").cast("int").alias("cohort"),
        (within / ((n_small + n_big) * F.lit(p - 1))).alias("share"),
    )


def member_mean_distance(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, sources: int = SOURCES
) -> DataFrame:
    """(id, name, mean_distance): the estimated mean distance from each member connected
    to the source, itself included, to all others of these. Shows who is more central than the source."""
    g = _shared_title_graph(spark, tables_dir)
    found = mean_distances(g.memberships, g.search(source, None), sources=sources)
    return found.join(g.ids, "id").select("id", "name", "mean_distance")


def member_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, triangles, clustering): how many of each member's co-members know each other, to tell members of one circle from those who join several."""
    return triangles(list_graph(spark, tables_dir).edges)


def member_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, core): how deep each member sits in the graph's dense core."""
    return cores(list_graph(spark, tables_dir).edges)


def weighted_separation(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(id, name, cost): how closely each linked member is tied to the source, when sharing a
    small cast counts as closer than sharing a crowd. Null where no chain exists."""
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    costs = cheapest_costs(g.memberships, sid)
    return g.population.join(costs, "id", "left").join(g.ids, "id").select("id", "name", "cost")
