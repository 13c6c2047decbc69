"""Monitoring of heartbeats, the rows a source writes every few minutes to signal that its export is running."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lead,
    when,
)

from landfall.functions.clock import timestamp_literal, minute_number, minutes_between
from landfall.functions.ordering import latest_time

HEARTBEAT_TIMEOUT_MINUTES = 20

# Feed heartbeat statuses.
FRESH = "FRESH"
STALE = "STALE"
UNKNOWN = "UNKNOWN"
NO_HEARTBEAT = "NO_HEARTBEAT"


def check_freshness(
    feeds: DataFrame,
    heartbeats: DataFrame,
    as_of: datetime,
    limit_minutes: int = HEARTBEAT_TIMEOUT_MINUTES,
) -> DataFrame:
    """Return each feed's freshness status and the age of its latest heartbeat, in minute boundaries crossed."""
    latest = heartbeats.groupBy("feed_id").agg(
        latest_time("createtime").alias("createtime"), count("*").alias("n_beats")
    )
    age = minutes_between(col("createtime"), timestamp_literal(as_of))
    status = (
        when(isnull("n_beats"), NO_HEARTBEAT)
        .when(isnull("createtime"), UNKNOWN)
        .when(age > limit_minutes, STALE)
        .otherwise(FRESH)
    )
    return feeds.join(latest, "feed_id", "left").select(
        "feed_id", "createtime", age.alias("last_updated_mins"), status.alias("status")
    )


def bucket_heartbeats(
    heartbeats: DataFrame, limit_minutes: int = HEARTBEAT_TIMEOUT_MINUTES
) -> DataFrame:
    """Aggregate heartbeats into time buckets too short to contain an outage.

    Each feed is reduced to a few rows per hour regardless of its heartbeat frequency, which makes it
    safe to sort the spans per feed downstream.
    """
    bucket = floor(minute_number(col("createtime")) / (limit_minutes + 1))
    return (
        heartbeats.filter(isnotnull("createtime"))
        .groupBy("feed_id", bucket.alias("stretch"))
        .agg(
            F.min("createtime").alias("first_beat"),
            F.max("createtime").alias("last_beat"),
            count("*").alias("n_beats"),
        )
        .drop("stretch")
    )


def unite_spans(
    spans: DataFrame, limit_minutes: int = HEARTBEAT_TIMEOUT_MINUTES
) -> DataFrame:
    """Merge each feed's spans that overlap or are at most ``limit_minutes`` apart."""
    feed_window = Window.partitionBy("feed_id").orderBy("first_beat")
    previous_max_end = F.max("last_beat").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_outage",
            minutes_between(previous_max_end, col("first_beat")) > limit_minutes,
        )
        .withColumn("outages_so_far", count_if("after_outage").over(feed_window))
        .groupBy("feed_id", "outages_so_far")
        .agg(
            F.min("first_beat").alias("first_beat"),
            F.max("last_beat").alias("last_beat"),
            F.sum("n_beats").alias("n_beats"),
        )
        .drop("outages_so_far")
    )


def find_outages(
    heartbeats: DataFrame,
    as_of: datetime,
    limit_minutes: int = HEARTBEAT_TIMEOUT_MINUTES,
) -> DataFrame:
    """Find heartbeat gaps longer than ``limit_minutes``; ``next_beat`` is null for an outage ongoing at ``as_of``."""
    next_heartbeat = lead("first_beat").over(
        Window.partitionBy("feed_id").orderBy("first_beat")
    )
    gap_minutes = minutes_between(
        col("last_beat"), coalesce("next_beat", timestamp_literal(as_of))
    )
    return (
        bucket_heartbeats(heartbeats, limit_minutes)
        .select("feed_id", "last_beat", next_heartbeat.alias("next_beat"))
        .withColumn("silent_minutes", gap_minutes)
        .filter(col("silent_minutes") > limit_minutes)
    )
