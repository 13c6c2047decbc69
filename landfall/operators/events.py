"""Operators for building, parsing and querying job start events in the event log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    struct,
    to_variant_object,
    try_variant_get,
)

from landfall.functions import json_values
from landfall.functions.clock import timestamp_literal
from landfall.functions.names import loader_environment, monitor_environment
from landfall.functions.ordering import latest_time

# SP_NAME values for the start events of a load round and its monitor.
LOAD_PROCEDURE = "SP_EXECUTE_ALL_RAW_TASKS"
MONITOR_PROCEDURE = "SP_MONITOR_CDA_TASKS"


def parse_events(raw_events: DataFrame) -> DataFrame:
    """Parse the ``log_info`` string into a variant; invalid JSON becomes null."""
    return raw_events.withColumn(
        "log_info", json_values.parse_json_strict(col("log_info"))
    )


def event_field(name: str) -> Column:
    """Extract a top-level field of a parsed event, aliased in lowercase; null unless it is a JSON string."""
    return json_values.as_string(json_values.get_variant_field("log_info", name)).alias(
        name.lower()
    )


def get_latest_events(event_log: DataFrame) -> DataFrame:
    """Return the event count and latest timestamp (null if any timestamp is null) per feed and procedure."""
    return (
        event_log.select("feed_id", event_field("SP_NAME"), "event_timestamp")
        .groupBy("feed_id", "sp_name")
        .agg(
            latest_time("event_timestamp").alias("event_timestamp"),
            count("sp_name").alias("n_events"),
        )
        # A filter on sp_name would be pushed down and parse every payload again.
        .filter(col("n_events") > 0)
    )


def get_procedure_starts(event_log: DataFrame) -> DataFrame:
    """Return ``feed_id``, ``procedure`` and ``time`` for each event with a non-null timestamp."""
    procedure = try_variant_get("log_info", "$.SP_NAME", "string")
    timestamped_events = event_log.filter(isnotnull("event_timestamp"))
    return timestamped_events.select(
        "feed_id", procedure.alias("procedure"), col("event_timestamp").alias("time")
    )


def get_round_starts(event_log: DataFrame) -> DataFrame:
    """Return ``feed_id`` and ``start_time`` for each load round start event."""
    load_starts = get_procedure_starts(event_log).filter(
        col("procedure").eqNullSafe(LOAD_PROCEDURE)
    )
    return load_starts.select("feed_id", col("time").alias("start_time"))


def build_load_start_events(feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Build a load round start event for each feed."""
    return _build_events(
        feeds,
        as_of,
        SP_NAME=LOAD_PROCEDURE,
        ENV=loader_environment(col("database_name")),
    )


def build_monitor_start_events(feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Build a monitor start event for each feed."""
    environment = monitor_environment(col("database_name"))
    return _build_events(
        feeds, as_of, SP_NAME=MONITOR_PROCEDURE, ENV=environment, STATUS="STARTED"
    )


def _build_events(
    feeds: DataFrame, as_of: datetime, **fields: Column | str
) -> DataFrame:
    payload = to_variant_object(
        struct(*[lit(value).alias(name) for name, value in fields.items()])
    )
    return feeds.select(
        "feed_id",
        payload.alias("log_info"),
        timestamp_literal(as_of).alias("event_timestamp"),
    )
