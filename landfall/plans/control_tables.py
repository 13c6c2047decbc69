"""Publish the event log, audit records, task history and errors as SQL views."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, zeroifnull

from landfall.functions.names import (
    AUDIT_TABLE_SUFFIX,
    HEARTBEAT_TABLE,
    LOG_TABLE_SUFFIX,
    OTHER_CENTER,
    control_center,
)
from landfall.operators.audit import AUDIT_RECORD_COLUMNS, TABLE_NAME
from landfall.session import run_concurrently
from landfall.sources.catalog import create_namespace
from landfall.sources.lake import Lake


def publish_control_tables(lake: Lake, feeds: DataFrame) -> list[str]:
    """Register missing control tables in the lake's shared namespace, and return the centers of ``feeds``.

    ``event_log``, ``audit``, ``task_history`` and ``errors`` cover all feeds, and each center gets a log and
    an audit table filtered to its own feeds. Feeds that were never published appear under
    ``OTHER``. All are views, so they reflect later appends and compactions automatically.
    """
    create_namespace(
        lake.shared_namespace, lake.root / f"namespaces/{lake.shared_namespace}"
    )
    feed_centers = feeds.select("feed_id", control_center(col("raw_schema")))
    lake.centers.append_unseen(feed_centers, ["feed_id"])
    tables = [lake.centers, lake.event_log, lake.audit, lake.task_history, lake.errors]
    run_concurrently(lake.spark, [table.publish for table in tables])
    centers = sorted(
        row.center for row in feed_centers.select("center").distinct().collect()
    )
    run_concurrently(
        lake.spark,
        [
            partial(_publish_center_views, lake, center)
            for center in {*centers, OTHER_CENTER}
        ],
    )
    return centers


def center_table_name(lake: Lake, center: str, suffix: str) -> str:
    """Return the qualified name of a center's log or audit table."""
    return f"{lake.shared_namespace}.`{center}{suffix}`"


def breach_query(lake: Lake) -> Column:
    """Build, for each feed row, the SQL query that lists its unresolved breaches from its published audit table."""
    order_by = ", ".join(
        f"{column} DESC NULLS FIRST" for column in AUDIT_RECORD_COLUMNS
    )
    query = (
        f"SELECT {TABLE_NAME}, audit_diff, audit_diff_percent FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY {TABLE_NAME} ORDER BY {order_by}) AS place "
        f"FROM {center_table_name(lake, '%s', AUDIT_TABLE_SUFFIX)} WHERE feed_id = %d) "
        f"WHERE place = 1 AND {TABLE_NAME} != '{HEARTBEAT_TABLE}' AND audit_diff != 0 AND (src_row_count = 0 "
        "OR coalesce(audit_diff_percent, 100 * try_divide(audit_diff, src_row_count)) > %s) ORDER BY audit_diff DESC"
    )
    threshold = zeroifnull("threshold_percent").cast("string")
    return format_string(query, control_center(col("raw_schema")), "feed_id", threshold)


def _publish_center_views(lake: Lake, center: str) -> None:
    join_type, comparison = ("ANTI", "!=") if center == OTHER_CENTER else ("SEMI", "=")
    feeds_query = f"SELECT feed_id FROM {lake.centers.catalog_name} WHERE center {comparison} '{center}'"
    for suffix, table in {
        LOG_TABLE_SUFFIX: lake.event_log,
        AUDIT_TABLE_SUFFIX: lake.audit,
    }.items():
        if not lake.spark.catalog.tableExists(
            view := center_table_name(lake, center, suffix)
        ):
            query = f"SELECT * FROM {table.catalog_name} {join_type} JOIN ({feeds_query}) USING (feed_id)"
            lake.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")
