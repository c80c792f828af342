"""The credit feed as a stream.

The feed is read with Structured Streaming's file source, as two queries:

* bad rows (no name, credit or list, or an empty credit) are appended to a
  quarantine table;
* good rows are reduced to the earliest receipt of each feed_id. Spark keeps
  these in its state store, so a batch touches only the feed_ids it brings.
  The film credits among them are appended to the credits table.

A later redelivery adds nothing to the credits table. But one can also arrive ahead of its original, so the table is a log:
then the feed_id returns in a later batch with its earlier receipt, and reading takes the earliest. Every batch writes into its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a stop replaces its own output.

The state grows with the number of feed_ids. For long feeds, set
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider,
which keeps it on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from hopgraph.operators import credits as C
from hopgraph.operators import feed as FD
from hopgraph.plans.feed_queries import _FEED_TITLES
from hopgraph.sources.tables import CREDIT_FEED, cohort_lists, table_files
from hopgraph.sources.workspace import scratch_path

FEED_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("list_name", StringType()),
        StructField("name", StringType()),
        StructField("credit", StringType()),
        StructField("noted_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
)

FEED_CREDIT_STREAM_SQL = "WITH " + _FEED_TITLES + """
SELECT feed_id, cohort, name, credit, year, title, noted_at, received_at FROM ftitles"""

FEED_DAILY_COUNTS_STREAM_SQL = "WITH " + _FEED_TITLES + """
SELECT CAST(noted_at AT TIME ZONE 'UTC' AS DATE) AS day, cohort, count(*) AS n, count(DISTINCT name) AS members
FROM ftitles
WHERE noted_at IS NOT NULL AND epoch_us(received_at) - epoch_us(noted_at) <= 7 * 24 * 3600000000
GROUP BY 1, 2"""

_PAYLOAD = ["list_name", "name", "credit", "noted_at"]
_OUT_COLS = ["feed_id", "cohort", "name", "credit", "year", "title", "noted_at", "received_at"]


def _bad() -> Column:
    return F.col("name").isNull() | F.col("credit").isNull() | F.col("list_name").isNull() | (F.col("credit") == "")


def _new_firsts(reports: DataFrame) -> DataFrame:
    """The earliest receipt of each feed_id, put out by the batch that brings it and by no other.

    Each row carries its batch's time, which stays the same if the batch is repeated. The state of a feed_id holds the
    time of the batch that brought its earliest receipt, and that of the last batch that had any.
    """
    first = F.min(F.struct("received_at", "_batch", *_PAYLOAD)).alias("_f")
    found = reports.withColumn("_batch", F.current_timestamp()).groupBy("feed_id").agg(first, F.max("_batch").alias("_last"))
    return found.where("_f._batch = _last").select("feed_id", "_f.received_at", *[f"_f.{c}" for c in _PAYLOAD])


def _credit_writer(out_dir: str, cohorts: DataFrame):
    lookup = F.broadcast(cohorts.select("list_name", "cohort"))

    def write(reports: DataFrame, batch_id: int) -> None:
        kept = C.clean_credit_rows(reports.join(lookup, "list_name")).select(*_OUT_COLS)
        kept.write.mode("overwrite").parquet(f"{out_dir}/credits/batch={batch_id}")

    return write


def run_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    cohorts: DataFrame,
    out_dir: str,
    *,
    file_pattern: str = "*",
    files_per_batch: int | None = None,
) -> None:
    """Process every feed file in ``feed_dir`` matching ``file_pattern`` that
    was not processed yet (an available-now trigger), then stop. Run it again
    after a stop, or when new files arrive, with the same ``out_dir``: the
    checkpoint there resumes it."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reports = reader.parquet(feed_dir)
    bad = reports.where(_bad()).withColumn("reason", FD.quarantine_reason()).writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
    good = _new_firsts(reports.where(~_bad())).writeStream.outputMode("update").foreachBatch(_credit_writer(out_dir, cohorts))
    for name, writer in (("quarantine", bad), ("credits", good)):
        writer.option("checkpointLocation", f"{out_dir}/_checkpoint/{name}").trigger(availableNow=True).start().awaitTermination()


def cleaned_feed_credits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stream's credits table: one row per feed_id, earliest receipt."""
    credits = spark.read.parquet(f"{out_dir}/credits").drop("batch")
    first = credits.groupBy("feed_id").agg(F.min_by(F.struct(*_OUT_COLS), "received_at").alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in _OUT_COLS])


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(day, cohort, n, members): kept credits per UTC day of noted_at and
    cohort, over the stream's deduplicated credits, leaving out reports
    received more than seven days after they were noted."""
    on_time = cleaned_feed_credits(spark, out_dir).where(F.col("noted_at").isNotNull() & ~FD.is_late())
    # The UTC calendar day, whatever the session's time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("noted_at") / F.lit(86_400_000_000)).cast("int"))
    return on_time.groupBy(utc_day.alias("day"), F.col("cohort").cast("int").alias("cohort")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("name").alias("members")
    )


def feed_credit_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned, deduplicated kept feed credits, produced by the stream."""
    out_dir = out_dir or scratch_path(spark, "feed-stream")
    feed_dir, pattern = table_files(tables_dir, CREDIT_FEED)
    run_feed_stream(spark, feed_dir, cohort_lists(spark, tables_dir), out_dir, file_pattern=pattern)
    return cleaned_feed_credits(spark, out_dir)


def feed_daily_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept feed credits per report day and cohort, late reports left out."""
    out_dir = out_dir or scratch_path(spark, "feed-daily")
    feed_dir, pattern = table_files(tables_dir, CREDIT_FEED)
    run_feed_stream(spark, feed_dir, cohort_lists(spark, tables_dir), out_dir, file_pattern=pattern)
    return daily_counts(spark, out_dir)
