"""Readers for the parquet tables the jobs work on.

Every job takes the folder that holds the tables as an argument; the tables are
``<folder>/<name>.parquet``. Readers select only the columns a job needs so
the parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.sources.workspace import is_folder

CREDIT_RECORDS = "credit_records"
CREDIT_FEED = "credit_feed"
SEPARATION_REQUESTS = "separation_requests"
COHORT_LISTS = "cohort_lists"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def table_files(tables_dir: str, name: str) -> tuple[str, str]:
    """The folder that a table's files lie in and a pattern for their names, whether the table is one file or a folder of many."""
    path = table_path(tables_dir, name)
    return (path, "*") if is_folder(path) else (tables_dir, f"{name}.parquet")


def cohort_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(list_name, cohort, label): the cohort code and report wording of each list."""
    return read_table(spark, tables_dir, COHORT_LISTS).select(
        "list_name", F.col("cohort").cast("int").alias("cohort"), "label"
    )


def with_cohort(df: DataFrame, cohorts: DataFrame, list_col: str = "list_name") -> DataFrame:
    """Replace the list name column by its cohort code.

    ``cohorts`` has one row per list (a handful of rows), so the lookup is a
    broadcast hash join and the big side is never shuffled for it.
    """
    lookup = F.broadcast(cohorts.select(F.col("list_name").alias(list_col), "cohort"))
    return df.join(lookup, list_col, "inner").drop(list_col)


def list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(record_no, cohort, value): list records stored as a table, one per row."""
    records = read_table(spark, tables_dir, CREDIT_RECORDS).select(
        "record_no", "list_name", F.col("body").alias("value")
    )
    return with_cohort(records, cohort_lists(spark, tables_dir)).select(
        "record_no", "cohort", "value"
    )


def credit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credit feed exactly as stored."""
    return read_table(spark, tables_dir, CREDIT_FEED).select(
        "feed_id", "list_name", "name", "credit", "noted_at", "received_at"
    )


def separation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEPARATION_REQUESTS).select(
        "request_id", "source_name", "max_hops", "first_year", "last_year", "requested_at"
    )
