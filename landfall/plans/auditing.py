"""Auditing: check heartbeat freshness, reconcile source and target row counts and report threshold breaches."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, format_string, lit, unix_millis, when, zeroifnull
from pyspark.sql.types import TimestampType

from landfall.functions.clock import from_epoch_millis
from landfall.functions.names import HEARTBEAT_TABLE
from landfall.operators import audit, heartbeat
from landfall.plans.control_tables import breach_query
from landfall.session import create_local_df
from landfall.sources.dataset import SCHEMAS
from landfall.sources.lake import Feed, Lake
from landfall.sources.storage import materialize

# Audit statuses for feeds that pass the heartbeat check.
BALANCED = "BALANCED"
BREACHED = "BREACHED"


def run_audit(
    lake: Lake,
    feeds: DataFrame,
    heartbeats: DataFrame,
    manifests: DataFrame,
    catalog: DataFrame,
    previous_records: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Audit the given feeds and return one result per feed.

    No audit records are written for a feed whose heartbeat is missing or stale, since its manifest can't be
    trusted. Records for the other feeds are appended before being evaluated together with
    ``previous_records``, so every breach has an audit trail. Every feed that isn't balanced is
    reported as an error.
    """
    is_missing_or_stale = col("status").isin(heartbeat.NO_HEARTBEAT, heartbeat.STALE)
    stale_feeds = materialize(
        heartbeat.check_freshness(feeds, heartbeats, as_of)
        .filter(is_missing_or_stale)
        .select("feed_id", "status")
    )
    fresh_feeds = feeds.join(stale_feeds, "feed_id", "left_anti")
    new_records = lake.audit.append(
        audit.build_audit_records(fresh_feeds, manifests, catalog, as_of)
    )
    lake.latest_audit.append(new_records)

    history = new_records.unionByName(previous_records, allowMissingColumns=True)
    audited_feeds = (
        audit.build_breach_report(
            fresh_feeds,
            audit.find_threshold_breaches(
                fresh_feeds, history, beyond_percent_range=True
            ),
        )
        .join(new_records.groupBy("feed_id").count(), "feed_id", "left")
        .select(
            "feed_id",
            when(col("n_breaches") > 0, BREACHED).otherwise(BALANCED).alias("status"),
            zeroifnull("count").alias("n_appended"),
            "n_breaches",
            "top3",
        )
    )
    results = materialize(
        audited_feeds.unionByName(stale_feeds, allowMissingColumns=True)
    )
    lake.report_errors(
        "audit",
        _to_error_rows(lake, feeds, results.filter(col("status") != BALANCED)),
        as_of,
    )
    return results


def audit_feed(lake: Lake, feed: Feed, manifest: DataFrame, as_of: datetime) -> Row:
    """Audit one feed against its raw tables in the lake, and return its result.

    Each table's latest audit record is stored separately to avoid scanning the full audit history.
    """
    lake, feeds, heartbeats = (
        lake.of(feed),
        feed.as_frame(lake.spark),
        _read_heartbeats(lake, feed),
    )
    previous_records = lake.latest_audit.read().filter(feed.has_id())
    (result,) = run_audit(
        lake, feeds, heartbeats, manifest, lake.catalog(feed), previous_records, as_of
    ).collect()
    return result


def _read_heartbeats(lake: Lake, feed: Feed) -> DataFrame:
    table = lake.raw_table(feed, HEARTBEAT_TABLE)
    if not table.exists() or "createtime" not in table.state().schema.names:
        return create_local_df(lake.spark, [], SCHEMAS["heartbeat"])
    heartbeats = table.read()
    is_tz_aware = isinstance(heartbeats.schema["createtime"].dataType, TimestampType)
    utc_time = (
        from_epoch_millis(unix_millis("createtime"))
        if is_tz_aware
        else col("createtime")
    )
    return heartbeats.select(
        lit(feed.feed_id).cast("bigint").alias("feed_id"), utc_time.alias("createtime")
    )


def _to_error_rows(lake: Lake, feeds: DataFrame, results: DataFrame) -> DataFrame:
    template = "Tables out of balance with the manifest: %d. The worst:\n%s\nFor all of them, run: %s"
    breach_message = format_string(template, "n_breaches", "top3", breach_query(lake))
    heartbeat_message = format_string("The heartbeat check failed: %s", "status")
    message = when(col("status") == BREACHED, breach_message).otherwise(
        heartbeat_message
    )
    return results.join(feeds, "feed_id").select("feed_id", message.alias("message"))
