"""Jobs over the member graph built from the kept list credits.

Reference SQL (DuckDB, over the raw ``credit_records`` and ``cohort_lists``
tables) sits beside each job as a ``*_SQL`` constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopgraph.operators import graph as G
from hopgraph.plans.build import DEFAULT_SOURCE, list_graph
from hopgraph.plans.credit_queries import _TITLES_CTE

# --- reference SQL ----------------------------------------------------------

GRAPH_CTE = _TITLES_CTE + """,
ids AS (
  SELECT CAST(row_number() OVER (ORDER BY name) - 1 AS BIGINT) AS id, name
  FROM (SELECT DISTINCT name FROM titles)
),
ms AS (
  SELECT id, title, count(*) AS n_credits FROM titles JOIN ids USING (name) GROUP BY id, title
),
directory AS (SELECT DISTINCT id, name, cohort FROM titles JOIN ids USING (name)),
casts AS (
  SELECT title, list_sort(list(id)) AS members, count(*) AS n_members,
         CAST(sum(n_credits) AS BIGINT) AS n_credits
  FROM ms GROUP BY title
),
pairs AS (
  SELECT a.title, a.id AS src, b.id AS dst FROM ms a JOIN ms b ON a.title = b.title AND a.id <> b.id
),
edges AS (SELECT src, dst, count(*) AS n_shared FROM pairs GROUP BY src, dst),
adjacency AS (
  SELECT src AS id, list_sort(list(dst)) AS neighbors, count(*) AS degree FROM edges GROUP BY src
)"""

MEMBER_IDS_SQL = "WITH " + GRAPH_CTE + "\nSELECT id, name FROM ids"
MEMBER_DIRECTORY_SQL = "WITH " + GRAPH_CTE + "\nSELECT id, name, cohort FROM directory"
MEMBERSHIPS_SQL = "WITH " + GRAPH_CTE + "\nSELECT id, title, n_credits FROM ms"
SOURCE_LOOKUP_SQL = "WITH " + GRAPH_CTE + f"\nSELECT id FROM ids WHERE name = '{DEFAULT_SOURCE}'"
CAST_LISTS_SQL = "WITH " + GRAPH_CTE + "\nSELECT title, members, n_members, n_credits FROM casts"
GROUP_COUNT_SQL = "WITH " + GRAPH_CTE + "\nSELECT count(DISTINCT title) AS n_groups FROM titles"
CO_MEMBER_PAIRS_SQL = "WITH " + GRAPH_CTE + "\nSELECT title, src, dst FROM pairs"
MEMBER_EDGES_SQL = "WITH " + GRAPH_CTE + "\nSELECT src, dst, n_shared FROM edges"
ADJACENCY_LISTS_SQL = "WITH " + GRAPH_CTE + "\nSELECT id, neighbors, degree FROM adjacency"
ISOLATED_MEMBERS_SQL = "WITH " + GRAPH_CTE + """
SELECT d.id, d.name, d.cohort, (SELECT count(*) FROM ms WHERE ms.id = d.id) AS n_titles
FROM directory d WHERE d.id NOT IN (SELECT id FROM adjacency)"""
CAST_SIZE_DISTRIBUTION_SQL = "WITH " + GRAPH_CTE + """
SELECT n_members, count(*) AS titles, count(*) * n_members * (n_members - 1) AS pairs
FROM casts GROUP BY n_members"""
LARGEST_GROUPS_SQL = "WITH " + GRAPH_CTE + """,
ranked AS (
  SELECT title, n_members, members,
         CAST(row_number() OVER (ORDER BY n_members DESC, title) AS INTEGER) AS rank
  FROM casts
)
SELECT r.rank, r.title, r.n_members,
       (SELECT count(*) FROM ms JOIN directory d USING (id) WHERE ms.title = r.title AND d.cohort = 2)
         / r.n_members AS cohort_2_share
FROM ranked r WHERE r.rank <= 20"""
DEGREE_DISTRIBUTION_SQL = "WITH " + GRAPH_CTE + """
SELECT d.cohort, coalesce(a.degree, 0) AS degree, count(*) AS members
FROM directory d LEFT JOIN adjacency a USING (id) GROUP BY 1, 2"""
CROSS_COHORT_LINKS_SQL = "WITH " + GRAPH_CTE + """,
combos AS (
  SELECT DISTINCT e.src, e.dst, least(a.cohort, b.cohort) AS cohort_a, greatest(a.cohort, b.cohort) AS cohort_b
  FROM edges e JOIN directory a ON a.id = e.src JOIN directory b ON b.id = e.dst
  WHERE e.src < e.dst
)
SELECT cohort_a, cohort_b, count(*) AS links FROM combos GROUP BY 1, 2"""

# --- jobs -------------------------------------------------------------------


def member_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based member ids in binary name order, stable under any partitioning."""
    return list_graph(spark, tables_dir).ids


def member_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name, cohort) for every member and cohort with a kept credit."""
    g = list_graph(spark, tables_dir)
    return g.directory.select("id", "name", F.col("cohort").cast("int").alias("cohort"))


def memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, title, n_credits): the member–group graph."""
    return list_graph(spark, tables_dir).memberships.select("id", "title", "n_credits")


def source_lookup(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """(id) of the named source; raises ValueError when it holds no kept credit."""
    g = list_graph(spark, tables_dir)
    sid = g.source_id(source)
    return g.ids.where(F.col("id") == F.lit(sid)).select("id")


def cast_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group title with its sorted member ids and sizes."""
    return G.cast_lists(list_graph(spark, tables_dir).memberships)


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_groups): distinct group titles among kept credits."""
    return G.count_groups(list_graph(spark, tables_dir).memberships)


def co_member_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, src, dst): every ordered pair of different members per group."""
    return list_graph(spark, tables_dir).pairs


def member_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, n_shared): distinct directed member links."""
    return list_graph(spark, tables_dir).edges


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, neighbors, degree) for members with at least one neighbour."""
    return list_graph(spark, tables_dir).adjacency


def isolated_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose groups have no other member."""
    g = list_graph(spark, tables_dir)
    return G.isolated_members(g.directory, g.memberships, g.population).select(
        "id", "name", F.col("cohort").cast("int").alias("cohort"), "n_titles"
    )


def cast_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n_members, titles, pairs): group size distribution and the pairs it yields."""
    sizes = G.group_sizes(list_graph(spark, tables_dir).memberships)
    return sizes.groupBy("n_members").agg(F.count(F.lit(1)).alias("titles")).withColumn(
        "pairs", F.col("titles") * F.col("n_members") * (F.col("n_members") - 1)
    )


def _top(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Rows ranked 1..limit by ``order``.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own best ``limit`` rows and only those meet in the final task, so the top
    list never gathers a whole table in one place.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_groups(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The ``limit`` groups with the most members and the share of cohort 2 among them."""
    g = list_graph(spark, tables_dir)
    in_two = g.directory.where(F.col("cohort") == 2).select("id").distinct().withColumn("_two", F.lit(1))
    per = g.memberships.join(in_two, "id", "left").groupBy("title").agg(
        F.count(F.lit(1)).alias("n_members"), F.count("_two").alias("_n_two")
    )
    top = _top(per, [F.desc("n_members"), F.asc("title")], limit)
    return top.select("rank", "title", "n_members", (F.col("_n_two") / F.col("n_members")).alias("cohort_2_share"))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(cohort, degree, members): members per distinct co-member count, per cohort."""
    g = list_graph(spark, tables_dir)
    deg = g.directory.join(g.adjacency.select("id", "degree"), "id", "left").select(
        F.col("cohort").cast("int").alias("cohort"), F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )
    return deg.groupBy("cohort", "degree").agg(F.count(F.lit(1)).alias("members"))


def cross_cohort_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected member links counted by the cohort pair of their ends."""
    g = list_graph(spark, tables_dir)
    d = g.directory.select("id", "cohort")
    links = g.edges.where(F.col("src") < F.col("dst")).select("src", "dst")
    ends = links.join(d.withColumnRenamed("id", "src").withColumnRenamed("cohort", "ca"), "src").join(
        d.withColumnRenamed("id", "dst").withColumnRenamed("cohort", "cb"), "dst"
    )
    combos = ends.select(
        "src", "dst",
        F.least("ca", "cb").cast("int").alias("cohort_a"),
        F.greatest("ca", "cb").cast("int").alias("cohort_b"),
    ).distinct()
    return combos.groupBy("cohort_a", "cohort_b").agg(F.count(F.lit(1)).alias("links"))
