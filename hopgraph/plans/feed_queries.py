"""Jobs over the credit feed: reports that arrive after the lists were cut."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import feed as FD
from hopgraph.operators import stats as S
from hopgraph.operators.numbering import dense_index
from hopgraph.plans.build import DEFAULT_SOURCE, CreditGraph, kept_list_credits, list_graph
from hopgraph.plans.distance_queries import DIST_CTE, _graph_cte_from, _distance_cte, _HIST_BODY
from hopgraph.plans.credit_queries import _TITLES_CTE
from hopgraph.sources.tables import cohort_lists, credit_feed

# --- reference SQL ----------------------------------------------------------

_REPORTS_CTE = """
reports AS (
  SELECT feed_id, arg_min(list_name, received_at) AS list_name, arg_min(name, received_at) AS name,
         arg_min(credit, received_at) AS credit, arg_min(noted_at, received_at) AS noted_at,
         min(received_at) AS received_at, count(*) AS deliveries
  FROM credit_feed GROUP BY feed_id
),
reasons AS (
  SELECT *, CASE WHEN name IS NULL THEN 'no_name'
                 WHEN list_name IS NULL OR list_name NOT IN ('actors', 'actresses') THEN 'no_list'
                 WHEN credit IS NULL OR credit = '' THEN 'no_credit' END AS reason
  FROM reports
)"""

FEED_REPORTS_SQL = "WITH " + _REPORTS_CTE + """
SELECT feed_id, list_name, name, credit, noted_at, received_at, deliveries FROM reports"""
FEED_QUARANTINE_SQL = "WITH " + _REPORTS_CTE + """
SELECT feed_id, reason, name, credit FROM reasons WHERE reason IS NOT NULL"""
FEED_LATE_REPORTS_SQL = "WITH " + _REPORTS_CTE + """
SELECT feed_id, name, noted_at, received_at,
       (epoch_us(received_at) - epoch_us(noted_at)) / 3600000000.0 AS delay_hours
FROM reports WHERE noted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(noted_at) > 7 * 24 * 3600000000"""

_FEED_TITLES = """
ftok AS (
  SELECT r.feed_id, c.cohort, r.name, r.credit, r.noted_at, r.received_at,
         CAST(substr(list_filter(string_split(r.credit, ' '), lambda t: regexp_full_match(t, '(?s)\\([0-9]{4}.*\\)'))[1], 2, 4) AS INTEGER) AS year
  FROM (SELECT feed_id, arg_min(list_name, received_at) AS list_name, arg_min(name, received_at) AS name,
               arg_min(credit, received_at) AS credit, arg_min(noted_at, received_at) AS noted_at,
               min(received_at) AS received_at
        FROM credit_feed WHERE name IS NOT NULL AND credit IS NOT NULL AND list_name IS NOT NULL
        GROUP BY feed_id) r
  JOIN cohort_lists c USING (list_name)
  WHERE NOT regexp_matches(r.credit, '^[\\x00-\\x20]*"')
),
ftitles AS (
  SELECT *, regexp_extract(credit, '^([^(]*\\([^)]*\\))', 1) AS title FROM ftok WHERE year BETWEEN 2011 AND 2016
)"""

FEED_UNMATCHED_NAMES_SQL = "WITH " + _TITLES_CTE + "," + _REPORTS_CTE + """,
names AS (SELECT DISTINCT name FROM titles),
usable AS (SELECT name, count(*) AS reports FROM reasons WHERE reason IS NULL GROUP BY name)
SELECT u.name, u.reports, trim(u.name, ' ') IN (SELECT name FROM names) AS trimmed_match
FROM usable u WHERE u.name NOT IN (SELECT name FROM names)"""

FEED_MEMBER_ACTIVITY_SQL = "WITH " + _REPORTS_CTE + """,
usable AS (
  SELECT *, CAST(substr(list_filter(string_split(credit, ' '), lambda t: regexp_full_match(t, '(?s)\\([0-9]{4}.*\\)'))[1], 2, 4) AS INTEGER) AS year
  FROM reasons WHERE reason IS NULL
)
SELECT name, count(*) AS reports,
       count(*) FILTER (WHERE NOT regexp_matches(credit, '^[\\x00-\\x20]*"') AND year BETWEEN 2011 AND 2016) AS kept,
       min(noted_at) AS first_noted, max(noted_at) AS last_noted
FROM usable GROUP BY name"""

_FEED_ONLY_TITLES = "titles AS (SELECT record_no, position, cohort, name, credit, year, title FROM (SELECT NULL AS record_no, NULL AS position, * FROM ftitles))"
SEPARATION_FROM_FEED_SQL = "WITH RECURSIVE " + _distance_cte(
    _graph_cte_from(_FEED_TITLES + ",\n" + _FEED_ONLY_TITLES)
) + _HIST_BODY

_LIST_AND_FEED_TITLES = _TITLES_CTE.replace("titles AS (", "list_titles AS (") + "," + _FEED_TITLES + """,
titles AS (
  SELECT cohort, name, title FROM list_titles
  UNION ALL
  SELECT cohort, name, title FROM ftitles
)"""
SEPARATION_WITH_FEED_SQL = "WITH RECURSIVE " + _distance_cte(_graph_cte_from(_LIST_AND_FEED_TITLES)) + _HIST_BODY

_AFTER = _distance_cte(_graph_cte_from(_LIST_AND_FEED_TITLES))
_BEFORE = DIST_CTE


def _suffix(cte: str, tag: str) -> str:
    """Rename every CTE of a chain so two chains can live in one statement."""
    names = ["split", "fields", "films", "years", "list_titles", "titles", "ftok", "ftitles", "ids", "ms",
             "directory", "casts", "pairs", "edges", "adjacency", "pop", "walk", "dist", "labelled"]
    out = cte
    for n in names:
        out = re.sub(rf"\b{n}\b(?=\s*(AS|\(|\s|,|\)|\.|$))", f"{n}_{tag}", out)
    return out


FEED_DISTANCE_CHANGES_SQL = "WITH RECURSIVE " + _suffix(_BEFORE, "b") + ",\n" + _suffix(_AFTER, "a") + """
SELECT coalesce(b.name, a.name) AS name, coalesce(b.cohort, a.cohort) AS cohort,
       b.distance AS before, a.distance AS after,
       b.name IS NOT NULL AS in_before, a.name IS NOT NULL AS in_after
FROM labelled_b b FULL OUTER JOIN labelled_a a ON a.name = b.name AND a.cohort = b.cohort
WHERE b.name IS NULL OR a.name IS NULL OR b.distance IS DISTINCT FROM a.distance"""

# --- jobs -------------------------------------------------------------------


FEED_TITLE_GROWTH_SQL = "WITH " + _TITLES_CTE + "," + _FEED_TITLES + """,
casts AS (SELECT title, name, 1 AS in_list FROM titles UNION ALL SELECT title, name, 0 FROM ftitles),
members AS (SELECT title, name, max(in_list) AS in_list FROM casts GROUP BY ALL),
growth AS (SELECT title, CAST(sum(in_list) AS BIGINT) AS listed, CAST(sum(1 - in_list) AS BIGINT) AS gained FROM members GROUP BY title)
SELECT row_number() OVER (ORDER BY gained DESC, title) AS position, title, listed, gained FROM growth"""


def feed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without redeliveries: each report as first received."""
    return FD.first_deliveries(credit_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that cannot become credits, with the first reason found."""
    reports = FD.first_deliveries(credit_feed(spark, tables_dir))
    return reports.select("feed_id", FD.quarantine_reason().alias("reason"), "name", "credit").where(
        F.col("reason").isNotNull()
    )


def feed_late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received more than seven days after they were noted."""
    reports = FD.first_deliveries(credit_feed(spark, tables_dir)).where(F.col("noted_at").isNotNull())
    return reports.where(FD.is_late()).select(
        "feed_id", "name", "noted_at", "received_at", FD.delay_hours().alias("delay_hours")
    )


def feed_unmatched_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable feed names that match no list member exactly, and whether
    trimming outer spaces would match one."""
    usable = FD.usable_reports(FD.first_deliveries(credit_feed(spark, tables_dir)))
    names = kept_list_credits(spark, tables_dir).select("name").distinct()
    per = usable.groupBy("name").agg(F.count(F.lit(1)).alias("reports"))
    unmatched = per.join(names, "name", "left_anti")
    trimmed = names.select(F.col("name").alias("_t"), F.lit(True).alias("trimmed_match"))
    return unmatched.join(trimmed, F.btrim("name", F.lit(" ")) == F.col("_t"), "left").select(
        "name", "reports", F.coalesce("trimmed_match", F.lit(False)).alias("trimmed_match")
    )


def feed_member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported name: reports, kept film credits and the noted-time span."""
    usable = FD.usable_reports(FD.first_deliveries(credit_feed(spark, tables_dir)))
    year = C.credit_year("credit")
    kept = ~C.is_series("credit") & C.in_year_window(year, C.DEFAULT_FIRST_YEAR, C.DEFAULT_LAST_YEAR)
    return usable.groupBy("name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(kept).alias("kept"),
        F.min("noted_at").alias("first_noted"),
        F.max("noted_at").alias("last_noted"),
    )


def _feed_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.kept_feed_credits(credit_feed(spark, tables_dir), cohort_lists(spark, tables_dir))


def _with_feed_graph(spark: SparkSession, tables_dir: str) -> CreditGraph:
    cols = ["name", "cohort", "title"]
    kept = kept_list_credits(spark, tables_dir).select(*cols).unionByName(_feed_kept(spark, tables_dir).select(*cols))
    return CreditGraph(kept)


def feed_title_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(position, title, listed, gained): by title, how many members the lists
    name and how many more the feed reports, most gained first."""
    listed = list_graph(spark, tables_dir).kept.select("title", "name", F.lit(1).alias("in_list"))
    reported = _feed_kept(spark, tables_dir).select("title", "name", F.lit(0).alias("in_list"))
    members = listed.union(reported).groupBy("title", "name").agg(F.max("in_list").alias("in_list"))
    titles = members.groupBy("title").agg(F.sum("in_list").cast("long").alias("listed"), F.sum(1 - F.col("in_list")).cast("long").alias("gained"))
    order = titles.withColumn("_less", -F.col("gained"))
    return dense_index(order, ["_less", "title"], index_col="position", start=1).select("position", "title", "listed", "gained")


def separation_from_feed(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distance histogram over the feed's credit reports alone."""
    g = CreditGraph(_feed_kept(spark, tables_dir).select("name", "cohort", "title"))
    return S.distance_histogram(g.labelled(source), cohort_lists(spark, tables_dir))


def separation_with_feed(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Distance histogram after adding the feed's credits to the list credits."""
    g = _with_feed_graph(spark, tables_dir)
    return S.distance_histogram(g.labelled(source), cohort_lists(spark, tables_dir))


def feed_distance_changes(spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Members whose distance changes once the feed's credits are added."""
    before = list_graph(spark, tables_dir).labelled(source).select("name", "cohort", F.col("distance").alias("before"))
    after = _with_feed_graph(spark, tables_dir).labelled(source).select(
        "name", "cohort", F.col("distance").alias("after")
    )
    b = before.withColumn("in_before", F.lit(True))
    a = after.withColumn("in_after", F.lit(True))
    both = b.join(a, ["name", "cohort"], "full_outer")
    return both.where(
        F.col("in_before").isNull() | F.col("in_after").isNull() | ~F.col("before").eqNullSafe(F.col("after"))
    ).select(
        "name", F.col("cohort").cast("int").alias("cohort"), "before", "after",
        F.coalesce("in_before", F.lit(False)).alias("in_before"),
        F.coalesce("in_after", F.lit(False)).alias("in_after"),
    )
