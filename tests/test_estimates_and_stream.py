"""Estimates against exact values, and the feed stream across restarts."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from hopgraph.plans import graph_queries, profile_queries
from hopgraph.plans.distance_queries import DIST_CTE
from hopgraph.plans.graph_queries import GRAPH_CTE
from hopgraph.sources.tables import cohort_lists
from hopgraph.streaming import feed_stream
from conftest import duck_views

EXACT_PAIRS_CTE = "WITH RECURSIVE " + DIST_CTE + """,
apsp(s, v, d) USING KEY (s, v) AS (
  SELECT id, id, 0 FROM pop
  UNION
  SELECT w.s, e.dst, min(w.d + 1) FROM apsp w JOIN edges e ON e.src = w.v
  WHERE NOT EXISTS (SELECT 1 FROM recurring.apsp r WHERE r.s = w.s AND r.v = e.dst)
  GROUP BY w.s, e.dst
)"""


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_views(sf001)


def test_distinct_count_estimates(spark, sf001, duck):
    exact = duck.execute("WITH " + GRAPH_CTE + " SELECT count(DISTINCT title) FROM titles").fetchall()[0][0]
    est = profile_queries.approx_group_count(spark, sf001).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    exact_m = dict(duck.execute("WITH " + GRAPH_CTE + " SELECT cohort, count(DISTINCT name) FROM titles GROUP BY 1").fetchall())
    for r in profile_queries.approx_member_counts(spark, sf001).collect():
        assert abs(r["members_estimate"] - exact_m[r["cohort"]]) <= 0.02 * exact_m[r["cohort"]]


@pytest.mark.parametrize("job,col,sql", [
    ("approx_cast_size_quantiles", "n_members", "SELECT n_members AS v FROM casts"),
    ("approx_degree_quantiles", "degree", "SELECT degree AS v FROM adjacency"),
])
def test_quantile_ranks(spark, sf001, duck, job, col, sql):
    values = sorted(v for (v,) in duck.execute("WITH " + GRAPH_CTE + " " + sql).fetchall())
    n = len(values)
    for r in getattr(profile_queries, job)(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
        assert ranks, r
        assert min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n


def test_mean_separation_estimate(spark, sf001, duck):
    mean, pairs = duck.execute(EXACT_PAIRS_CTE + " SELECT avg(d), count(*) FROM apsp WHERE d >= 1").fetchall()[0]
    got = profile_queries.approx_mean_separation(spark, sf001).first()
    assert abs(got["mean_distance"] - mean) <= 0.05 * mean
    assert abs(got["connected_pairs_estimate"] - pairs) <= 0.05 * pairs


def test_within_six_share_estimate(spark, sf001, duck):
    exact = dict(duck.execute(EXACT_PAIRS_CTE + """,
        pc AS (SELECT DISTINCT d.id, d.cohort FROM directory d JOIN pop USING (id))
        SELECT pc.cohort,
               (SELECT count(*) FROM apsp a JOIN pc p2 ON p2.id = a.s WHERE p2.cohort = pc.cohort AND a.d BETWEEN 1 AND 6)
               / (count(*) * ((SELECT count(*) FROM pop) - 1))
        FROM pc GROUP BY pc.cohort""").fetchall())
    for r in profile_queries.approx_within_six_share(spark, sf001).collect():
        assert abs(r["share"] - exact[r["cohort"]]) <= 0.02


def test_within_six_share_sampled_path(spark, sf001, duck):
    """A small sample forces the sampled estimator; it stays close."""
    exact = {r["cohort"]: r["share"] for r in profile_queries.approx_within_six_share(spark, sf001).collect()}
    small = {r["cohort"]: r["share"] for r in profile_queries.approx_within_six_share(spark, sf001, sample=300).collect()}
    for c in exact:
        assert abs(small[c] - exact[c]) <= 0.05


def test_feed_stream_restart_loses_and_repeats_nothing(spark, sf001, tmp_path):
    # Split the feed into several files so the stream runs several batches.
    feed_dir = str(tmp_path / "feed")
    spark.read.parquet(f"{sf001}/credit_feed.parquet").repartition(6).write.parquet(feed_dir)
    out = str(tmp_path / "out")
    cohorts = cohort_lists(spark, sf001)
    files = sorted(f for f in os.listdir(feed_dir) if f.endswith(".parquet"))
    # First run sees half the files, as if the stream stopped there.
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    for f in files[:3]:
        shutil.copy(os.path.join(feed_dir, f), staged)
    feed_stream.run_feed_stream(spark, staged, cohorts, out, file_pattern="*.parquet", files_per_batch=1)
    for f in files[3:]:
        shutil.copy(os.path.join(feed_dir, f), staged)
    feed_stream.run_feed_stream(spark, staged, cohorts, out, file_pattern="*.parquet", files_per_batch=1)
    got = feed_stream.cleaned_feed_credits(spark, out)
    assert got.count() == got.select("feed_id").distinct().count()
    want = feed_stream.feed_credit_stream(spark, sf001)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    daily = sorted(tuple(r) for r in feed_stream.daily_counts(spark, out).collect())
    once = sorted(tuple(r) for r in feed_stream.feed_daily_counts_stream(spark, sf001).collect())
    assert daily == once


def feed_of_many_files(spark, tables_dir: str, folder: str) -> str:
    """A tables folder whose feed is a folder of files."""
    shutil.copy(f"{tables_dir}/cohort_lists.parquet", folder)
    spark.read.parquet(f"{tables_dir}/credit_feed.parquet").repartition(3).write.parquet(f"{folder}/credit_feed.parquet")
    return folder


def test_each_report_enters_the_credits_table_once(spark, tmp_path):
    at = lambda day: datetime.datetime(2016, 7, day, tzinfo=datetime.timezone.utc)
    report = lambda feed_id, day: (feed_id, "actors", f"P{feed_id}", "Film (2014)", at(1), at(day))
    cohorts = spark.createDataFrame([("actors", 1, "x")], "list_name string, cohort int, label string")
    # Report 1 comes again later, with another and alone; report 3 arrives ahead of its original.
    for number, batch in enumerate([[report(1, 2), report(1, 2), report(3, 9)], [report(1, 3), report(2, 4)], [report(1, 5)], [report(3, 8)]]):
        spark.createDataFrame(batch, feed_stream.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed_stream.run_feed_stream(spark, str(tmp_path / "feed"), cohorts, str(tmp_path / "out"))
    log = spark.read.parquet(str(tmp_path / "out/credits")).groupBy("feed_id").count().collect()
    assert {r.feed_id: r["count"] for r in log} == {1: 1, 2: 1, 3: 2}
    got = feed_stream.cleaned_feed_credits(spark, str(tmp_path / "out")).collect()
    assert {r.feed_id: r.received_at.astimezone(datetime.timezone.utc).day for r in got} == {1: 2, 2: 4, 3: 8}


def test_feed_stream_restarts_after_a_stop_in_the_first_write(spark, sf0001, tmp_path):
    out = str(tmp_path / "stopped")
    os.makedirs(f"{out}/credits/batch=0/_temporary/0")
    feed_stream.run_feed_stream(spark, sf0001, cohort_lists(spark, sf0001), out, file_pattern="credit_feed.parquet")
    want = feed_stream.feed_credit_stream(spark, sf0001)
    assert sorted(map(tuple, feed_stream.cleaned_feed_credits(spark, out).collect())) == sorted(map(tuple, want.collect()))


def test_quarantine_holds_bad_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "q")
    feed_stream.run_feed_stream(spark, sf001, cohort_lists(spark, sf001), out, file_pattern="credit_feed.parquet")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where(F.col("reason").isNull()).count() == 0
    raw = spark.read.parquet(f"{sf001}/credit_feed.parquet")
    n_bad = raw.where(
        F.col("name").isNull() | F.col("credit").isNull() | F.col("list_name").isNull() | (F.col("credit") == "")
    ).count()
    assert bad.count() == n_bad


def test_largest_groups_are_a_top_list(spark, sf001):
    rows = graph_queries.largest_groups(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    sizes = [r["n_members"] for r in rows]
    assert sizes == sorted(sizes, reverse=True)


def test_feed_credits_from_a_table_of_many_files(spark, sf0001, tmp_path):
    many = feed_of_many_files(spark, sf0001, str(tmp_path))
    got, want = (feed_stream.feed_credit_stream(spark, d).collect() for d in (many, sf0001))
    assert want and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_daily_counts_from_a_table_of_many_files(spark, sf0001, tmp_path):
    many = feed_of_many_files(spark, sf0001, str(tmp_path))
    got, want = (feed_stream.feed_daily_counts_stream(spark, d).collect() for d in (many, sf0001))
    assert want and sorted(map(tuple, got)) == sorted(map(tuple, want))
