"""Credit feed cleaning: redeliveries, unusable reports and late arrivals.

A feed report is one credit (who, which list, which credit line) with the time
it was noted and the time the feed received it. A redelivered report keeps its
id and payload with a later receipt time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopgraph.operators import credits as C

# The two credit lists a report may name.
LIST_NAMES = ("actors", "actresses")
# Reports received more than this long after they were noted are late.
LATE_AFTER_DAYS = 7
_MICROS_PER_HOUR = 3_600_000_000

_PAYLOAD = ["list_name", "name", "credit", "noted_at"]


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per feed_id: the earliest receipt, plus how often it arrived.

    Copies share the payload, so the payload is taken with the earliest
    receipt; the per-id aggregate is partial, so copies collapse map-side.
    """
    return feed.groupBy("feed_id").agg(
        F.min_by(F.struct(*_PAYLOAD), "received_at").alias("_p"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("feed_id", *[F.col(f"_p.{c}").alias(c) for c in _PAYLOAD], "received_at", "deliveries")


def quarantine_reason(list_names: tuple[str, ...] = LIST_NAMES) -> Column:
    """The first reason a report cannot become a credit, NULL when usable."""
    return (
        F.when(F.col("name").isNull(), F.lit("no_name"))
        .when(F.col("list_name").isNull() | ~F.col("list_name").isin(*list_names), F.lit("no_list"))
        .when(F.col("credit").isNull() | (F.col("credit") == ""), F.lit("no_credit"))
    )


def usable_reports(reports: DataFrame) -> DataFrame:
    return reports.where(quarantine_reason().isNull())


def delay_hours(noted: str = "noted_at", received: str = "received_at") -> Column:
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(noted))) / F.lit(float(_MICROS_PER_HOUR))


def is_late(noted: str = "noted_at", received: str = "received_at", days: int = LATE_AFTER_DAYS) -> Column:
    """Received more than ``days`` after noted (exact, to the microsecond)."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(noted))) > F.lit(days * 24 * _MICROS_PER_HOUR)


def feed_credits(feed: DataFrame, cohorts: DataFrame) -> DataFrame:
    """(feed_id, cohort, name, credit, noted_at, received_at): reports with a
    name, a credit and a known list, once per feed_id, exactly as given."""
    reports = first_deliveries(
        feed.where(F.col("name").isNotNull() & F.col("credit").isNotNull() & F.col("list_name").isNotNull())
    )
    lookup = F.broadcast(cohorts.select("list_name", "cohort"))
    return reports.join(lookup, "list_name").select(
        "feed_id", "cohort", "name", "credit", "noted_at", "received_at"
    )


def kept_feed_credits(feed: DataFrame, cohorts: DataFrame, **options) -> DataFrame:
    """Feed credits that pass the list rules, with year and title."""
    return C.clean_credit_rows(feed_credits(feed, cohorts), **options)
