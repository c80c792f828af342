"""Jobs on names that the feed and the lists write differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import feed as FD
from hopgraph.operators.names import name_form, repair_reports
from hopgraph.plans.feed_queries import _REPORTS_CTE
from hopgraph.sources.tables import CREDIT_RECORDS, cohort_lists, credit_feed, read_table
from hopgraph.sources.workspace import scratch_path

_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_FORM = r"trim(regexp_replace(lower(nfc_normalize({})), '[\x00-\x20]+', ' ', 'g'))"

FEED_REPAIR_SQL = "WITH " + _REPORTS_CTE + f""",
listed AS (
  SELECT {_TRIM.format("string_split(body, chr(9))[1]")} AS name, min(list_name) AS list_name, count(DISTINCT list_name) AS lists
  FROM credit_records JOIN cohort_lists USING (list_name)
  WHERE len(list_filter(string_split(body, chr(9))[2:], lambda f: f <> '')) > 0 GROUP BY 1
),
forms AS (SELECT {_FORM.format("name")} AS form, min(name) AS spelling FROM listed GROUP BY 1 HAVING count(*) = 1),
tidy AS (SELECT *, {_TRIM.format("name")} AS new_name, {_TRIM.format("credit")} AS new_credit FROM reports),
named AS (
  SELECT t.* REPLACE (CASE WHEN t.new_name IN (SELECT name FROM listed) THEN t.new_name ELSE coalesce(f.spelling, t.new_name) END AS new_name)
  FROM tidy t LEFT JOIN forms f ON f.form = {_FORM.format("t.new_name")}
),
placed AS (
  SELECT n.*, CASE WHEN n.list_name IN (SELECT list_name FROM cohort_lists) THEN n.list_name WHEN l.lists = 1 THEN l.list_name END AS new_list
  FROM named n LEFT JOIN listed l ON l.name = n.new_name
)
SELECT feed_id, new_list AS list_name, new_name AS name, new_credit AS credit, noted_at, received_at,
       new_name IS DISTINCT FROM name OR new_credit IS DISTINCT FROM credit OR new_list IS DISTINCT FROM list_name AS repaired
FROM placed WHERE new_name <> '' AND new_list IS NOT NULL AND new_credit <> ''"""


def listed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_name, name) of every list record that has a credit."""
    records = read_table(spark, tables_dir, CREDIT_RECORDS).select("list_name", F.col("body").alias("value"))
    return C.split_records(records).where(F.size("credits") > 0).select("list_name", "name")


def listed_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(form) of every name in the lists."""
    return listed_names(spark, tables_dir).select("name").distinct().select(name_form("name").alias("form")).distinct()


def feed_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(form) of every name in the feed's usable reports."""
    usable = FD.usable_reports(FD.first_deliveries(credit_feed(spark, tables_dir)))
    return usable.select("name").distinct().select(name_form("name").alias("form")).distinct()


def feed_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feed's reports as the lists would write them: names respelled, missing lists filled in, credits trimmed.

    All reports are written to ``out_dir``; those that stay unusable lie apart, under ``part=quarantine``, each with its ``reason``.
    """
    out_dir = out_dir or scratch_path(spark, "feed-repair")
    reports = FD.first_deliveries(credit_feed(spark, tables_dir)).drop("deliveries")
    every = repair_reports(reports, listed_names(spark, tables_dir), cohort_lists(spark, tables_dir))
    folder = F.when(F.col("reason").isNull(), "reports").otherwise("quarantine")
    every.withColumn("part", folder).write.mode("overwrite").partitionBy("part").parquet(out_dir)
    done = spark.read.schema(every.withColumn("part", folder).schema).parquet(out_dir)
    return done.where("part = 'reports'").select("feed_id", "list_name", "name", "credit", "noted_at", "received_at", "repaired")
