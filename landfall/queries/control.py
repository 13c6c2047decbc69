"""Queries on the control tables published in the SQL catalog."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    try_parse_json,
    zeroifnull,
)

from landfall.functions.clock import timestamp_literal
from landfall.functions.json_values import is_valid_json
from landfall.functions.names import (
    AUDIT_TABLE_SUFFIX,
    LOG_TABLE_SUFFIX,
    OTHER_CENTER,
    control_center,
)
from landfall.operators.audit import with_row_count_differences
from landfall.operators.events import LOAD_PROCEDURE, event_field
from landfall.plans import control_tables
from landfall.queries import sql_fragments as sql
from landfall.session import run_concurrently
from landfall.sources.dataset import MID_PERIOD, read_tables
from landfall.sources.lake import Lake


def publish_control_tables(
    spark: SparkSession, data_dir: str, published_at: datetime = MID_PERIOD
) -> DataFrame:
    """Publish the control tables, append to and compact them, then count each feed's events, audit records and runs."""
    feeds, log, audit_records, runs = read_tables(
        spark, data_dir, "feeds", "procedure_log", "audit_history", "task_history"
    )
    lake = Lake.scratch(spark)
    events = log.filter(is_valid_json(col("log_info"))).withColumn(
        "log_info", try_parse_json("log_info")
    )
    table_loads = [
        (lake.event_log, events, "event_timestamp"),
        (
            lake.audit,
            with_row_count_differences(audit_records),
            "target_load_timestamp",
        ),
        (lake.task_history, runs, "scheduled_time"),
    ]

    def is_before_publish(time_col: str) -> Column:
        return (col(time_col) < timestamp_literal(published_at)).eqNullSafe(True)

    run_concurrently(
        spark,
        [
            partial(table.append, df.filter(is_before_publish(time_col)))
            for table, df, time_col in table_loads
        ],
    )
    centers = {*control_tables.publish_control_tables(lake, feeds), OTHER_CENTER}
    run_concurrently(
        spark,
        [
            partial(table.append, df.filter(~is_before_publish(time_col)))
            for table, df, time_col in table_loads
        ],
    )
    run_concurrently(spark, [table.compact for table, _, _ in table_loads])

    def count_by_feed(suffix: str, total_alias: str, **conditions: Column) -> DataFrame:
        tables = (
            spark.table(control_tables.center_table_name(lake, center, suffix))
            for center in centers
        )
        counts = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return (
            reduce(DataFrame.union, tables)
            .groupBy("feed_id")
            .agg(count("*").alias(total_alias), *counts)
        )

    join_keys = ["database_name", "raw_schema"]
    history = spark.table(lake.task_history.catalog_name).withColumnRenamed(
        "schema_name", "raw_schema"
    )
    center = control_center(col("raw_schema"))
    event_counts = count_by_feed(
        LOG_TABLE_SUFFIX, "n_events", n_starts=event_field("SP_NAME") == LOAD_PROCEDURE
    )
    audit_counts = count_by_feed(
        AUDIT_TABLE_SUFFIX, "n_readings", n_unbalanced=col("audit_diff") != 0
    )
    return (
        feeds.join(event_counts, "feed_id", "left")
        .join(audit_counts, "feed_id", "left")
        .join(
            history.groupBy(*join_keys).agg(count("*").alias("n_runs")),
            join_keys,
            "left",
        )
        .select(
            "feed_id",
            concat(center, lit(LOG_TABLE_SUFFIX)).alias("log_table"),
            concat(center, lit(AUDIT_TABLE_SUFFIX)).alias("audit_table"),
            *(
                zeroifnull(n).alias(n)
                for n in (
                    "n_events",
                    "n_starts",
                    "n_readings",
                    "n_unbalanced",
                    "n_runs",
                )
            ),
        )
    )


PUBLISH_CONTROL_TABLES_SQL = f"""
SELECT feed_id, center || '_CDA_LOGGING' AS log_table, center || '_CDA_AUDIT_METRIC_RAW_ABC' AS audit_table,
       (SELECT count(*) FROM procedure_log WHERE feed_id = f.feed_id AND json_valid(log_info)) AS n_events,
       (SELECT count(*) FROM procedure_log WHERE feed_id = f.feed_id
        AND (({sql.json_object_or_null("log_info")}) ->> 'SP_NAME') = 'SP_EXECUTE_ALL_RAW_TASKS') AS n_starts,
       (SELECT count(*) FROM audit_history WHERE feed_id = f.feed_id) AS n_readings,
       (SELECT count(*) FROM audit_history WHERE feed_id = f.feed_id AND try(src_row_count - tgt_raw_count) <> 0)
           AS n_unbalanced,
       (SELECT count(*) FROM task_history WHERE database_name = f.database_name AND schema_name = f.raw_schema)
           AS n_runs
FROM (SELECT *, coalesce(nullif(upper(regexp_extract(raw_schema, '^[^_]*_([A-Za-z0-9]+)_', 1)), ''), 'OTHER') AS center
      FROM feeds) f
"""
