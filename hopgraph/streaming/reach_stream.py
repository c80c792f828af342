"""Who comes within reach of the source, and when, as the credit feed arrives.

Every membership has a time: the start of time for credits of the lists, the receipt for credits of the
feed. A chain exists from its latest membership on. So for each number of hops the stream keeps the
earliest time at which a member has a chain to the source that is no longer. New credits can only make it earlier.
That makes the state a log from which the smallest time counts, and neither order, repetition
nor the cut into batches changes the result.

A batch looks again only at titles with new credits and at those of members whose time has just changed.
It writes into folders of its own number, so one that is repeated after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopgraph.operators import credits as C
from hopgraph.operators import feed as FD
from hopgraph.plans.build import DEFAULT_MAX_HOPS, DEFAULT_SOURCE, kept_list_credits
from hopgraph.sources.tables import CREDIT_FEED, table_files
from hopgraph.sources.workspace import committed, scratch_path
from hopgraph.streaming.feed_stream import FEED_SCHEMA

#: The time of credits that the lists hold, in microseconds, and the number of the batch that reads them.
LISTED = -(1 << 62)
LISTS_BATCH = -1

_LINKS = "name string, title string, at long, batch int"
_REACH = "name string, hops int, at long, batch int"


def update_reach(spark: SparkSession, fresh: DataFrame, batch: int, source: str, out_dir: str, max_hops: int) -> None:
    """Adds the memberships ``fresh`` (name, title, at) and writes the times that they make earlier."""
    fresh.groupBy("name", "title").agg(F.min("at").alias("at")).write.mode("overwrite").parquet(f"{out_dir}/links/batch={batch}")
    links = spark.read.schema(_LINKS).parquet(f"{out_dir}/links").where(F.col("batch") <= batch)
    titles = links.where(F.col("batch") == batch).select("title")
    known = spark.createDataFrame([(source, 0, LISTED, LISTS_BATCH)], _REACH)
    if batch > LISTS_BATCH:
        known = known.union(spark.read.schema(_REACH).parquet(f"{out_dir}/reach").where(F.col("batch") < batch))
    known = known.groupBy("name", "hops").agg(F.min("at").alias("at"))
    folder = scratch_path(spark, "reach")
    changed = spark.createDataFrame([], "name string, at long")
    for hops in range(1, max_hops + 1):
        touched = titles.union(links.join(changed, "name", "left_semi").select("title")).distinct()
        near = links.join(touched, "title", "left_semi").select("name", "title", F.col("at").alias("joined"))
        before = known.where(F.col("hops") == hops - 1).select("name", "at").union(changed).groupBy("name").agg(F.min("at").alias("at"))
        first = near.join(before, "name").groupBy("title").agg(F.min(F.greatest("joined", "at")).alias("at"))
        offers = near.join(first, "title").select("name", F.greatest("joined", "at").alias("at"))
        if hops == 1 and batch == LISTS_BATCH:
            changed = before  # the source itself
        best = offers.union(changed).groupBy("name").agg(F.min("at").alias("at"))
        own = known.where(F.col("hops") == hops).select("name", F.col("at").alias("_known"))
        earlier = best.join(own, "name", "left").where("_known is null or at < _known").select("name", "at")
        earlier.write.parquet(f"{folder}/hops={hops}")
        changed = spark.read.schema("name string, at long").parquet(f"{folder}/hops={hops}")
    spark.read.schema("name string, at long, hops int").parquet(folder).select("name", "hops", "at").write.mode("overwrite").parquet(f"{out_dir}/reach/batch={batch}")


def follow_reach(
    spark: SparkSession, listed: DataFrame, feed_dir: str, source: str, out_dir: str, *,
    max_hops: int = DEFAULT_MAX_HOPS, file_pattern: str = "*", files_per_batch: int | None = None,
) -> None:
    """Processes every feed file in ``feed_dir`` that was not processed yet, then stops.

    ``listed`` are the kept credits of the lists (name, title). The state and results lie in ``out_dir``; run it again with the same one
    after a stop, or when new files arrive. Fails with ValueError if ``source`` has no credit in the lists.
    """
    if not committed(f"{out_dir}/reach/batch={LISTS_BATCH}"):
        if listed.where(F.col("name") == source).isEmpty():
            raise ValueError(f"source {source!r} holds no kept credit")
        update_reach(spark, listed.select("name", "title", F.lit(LISTED).alias("at")), LISTS_BATCH, source, out_dir, max_hops)

    def update(reports: DataFrame, batch: int) -> None:
        kept = C.clean_credit_rows(FD.usable_reports(reports)).select("name", "title", F.unix_micros("received_at").alias("at"))
        update_reach(reports.sparkSession, kept, batch, source, out_dir, max_hops)

    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(feed_dir).writeStream.foreachBatch(update).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def newly_reached(spark: SparkSession, out_dir: str) -> DataFrame:
    """(name, reached_at, distance): members whom only the feed connects to the source, when that was, and their distance then."""
    reach = spark.read.schema(_REACH).parquet(f"{out_dir}/reach")
    first = reach.groupBy("name").agg(F.min(F.struct("at", "hops")).alias("_f")).where(F.col("_f.at") > LISTED)
    return first.select("name", F.timestamp_micros("_f.at").alias("reached_at"), F.col("_f.hops").alias("distance"))


def new_reach_stream(
    spark: SparkSession, tables_dir: str, source: str = DEFAULT_SOURCE, max_hops: int = DEFAULT_MAX_HOPS, out_dir: str | None = None
) -> DataFrame:
    """When members first come within ``max_hops`` of the source as the feed arrives, for those whom the lists leave out of reach."""
    out_dir = out_dir or scratch_path(spark, "reach-stream")
    listed = kept_list_credits(spark, tables_dir).select("name", "title")
    feed_dir, pattern = table_files(tables_dir, CREDIT_FEED)
    follow_reach(spark, listed, feed_dir, source, out_dir, max_hops=max_hops, file_pattern=pattern)
    return newly_reached(spark, out_dir)
