"""Append submitted events to the lake's event log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, try_parse_json

from landfall.functions.clock import timestamp_literal
from landfall.functions.json_values import is_valid_json
from landfall.session import run_concurrently
from landfall.sources.lake import Lake


def append_events(lake: Lake, events: DataFrame, as_of: datetime) -> None:
    """Append events with their full JSON payload, defaulting null timestamps to ``as_of``. Quarantine invalid JSON."""
    is_json = is_valid_json(col("log_info"))
    valid_events = events.filter(is_json).withColumns(
        {
            "log_info": try_parse_json("log_info"),
            "event_timestamp": coalesce("event_timestamp", timestamp_literal(as_of)),
        }
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.event_log.append(valid_events),
            lambda: lake.rejected_events.append(events.filter(~is_json)),
        ],
    )
