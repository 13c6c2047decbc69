"""Approximate statistics and anomaly detection for change volume."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import volume
from landfall.operators.merge import union_tables
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import (
    PERIOD_END,
    PERIOD_START,
    read_change_tables,
    read_table,
)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct records changed per day and overall, which indicates each merged view's size."""
    return volume.estimate_distinct_ids(
        union_tables(read_change_tables(spark, data_dir))
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency from commit to delivery, per table and day."""
    return volume.delivery_delay_stats(
        union_tables(read_change_tables(spark, data_dir))
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the policies that each account for at least 1% of all policy changes."""
    return volume.find_hot_ids(read_table(spark, data_dir, "policy_changes"))


APPROX_HOT_IDS_SQL = """
SELECT id, count(*) AS approx_changes, (sum(count(*)) OVER ())::BIGINT AS total_changes
FROM policy_changes WHERE id IS NOT NULL GROUP BY id QUALIFY approx_changes * 100 >= total_changes
"""


def change_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Count changes per table and hour, flagging outliers against the baseline for that hour of day."""
    tables = read_change_tables(spark, data_dir)
    return volume.detect_hourly_anomalies(
        union_tables(tables), list(tables), start, end
    )


CHANGE_VOLUME_ANOMALIES_SQL = f"""
WITH hours AS (
    SELECT table_name, unnest(range(TIMESTAMP '2025-03-01', {sql.NOW}, INTERVAL 1 HOUR)) AS hour_start
    FROM unnest(['PC_ACCOUNT', 'PC_POLICY', 'PC_COVERAGE']) AS t(table_name)),
changes AS (SELECT *, date_trunc('hour', epoch_ms(gwcbi___payload_ts_ms)) AS hour_start FROM {sql.ALL_CHANGES}),
counts AS (
    SELECT table_name, hour_start, count(arrival_no) AS n_changes,
           median(n_changes) OVER (PARTITION BY table_name, hour(hour_start)) AS usual
    FROM hours LEFT JOIN changes USING (table_name, hour_start) GROUP BY table_name, hour_start)
SELECT *, median(abs(n_changes - usual)) OVER (PARTITION BY table_name, hour(hour_start)) AS spread,
       abs(n_changes - usual) > 5 * greatest(spread, 1) AS is_anomaly
FROM counts
"""
