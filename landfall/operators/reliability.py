"""Reliability metrics for load tasks over their full run history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from landfall.functions.clock import seconds_between
from landfall.functions.ordering import latest_row, nulls_last_keys, sort_key
from landfall.functions.runs import (
    RUN_ORDER,
    TASK_KEY,
    has_failed,
    is_past_scheduled_state,
    has_retryable_code,
    has_succeeded,
    is_retryable,
    last_success_time,
)
from landfall.operators.ordered import running_min, scan_groups


def summarize_task_status(runs: DataFrame) -> DataFrame:
    """Return each task's latest run and run totals. ``runs`` may be a streaming DataFrame."""
    return (
        runs.filter(is_past_scheduled_state())
        .groupBy(*TASK_KEY)
        .agg(
            latest_row(["run_id", "state", "error_code"], RUN_ORDER).alias("latest"),
            count("*").alias("n_runs"),
            count_if(has_failed()).alias("n_failed"),
            last_success_time(),
        )
        .select(*TASK_KEY, "latest.*", "n_runs", "n_failed", "last_success_time")
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failures, with the completion time of the next successful run."""
    finished_runs = runs.filter(
        isnotnull("query_start_time") & (has_succeeded() | has_failed())
    )
    order = ["query_start_time", *nulls_last_keys("completed_time"), "run_id"]
    run_struct = struct(sort_key(order), *RUN_ORDER)
    # Failures belong to the same streak if they share the same next successful run.
    runs_with_recovery = scan_groups(
        finished_runs,
        TASK_KEY,
        order,
        {"recovery": running_min(when(has_succeeded(), run_struct))},
        descending=True,
    )
    return (
        runs_with_recovery.filter(has_failed())
        .groupBy(
            *TASK_KEY,
            "recovery.run_id",
            col("recovery.completed_time").alias("recovered_at"),
        )
        .agg(
            F.min(run_struct).alias("first"),
            count("*").alias("n_failures"),
            count_if(has_retryable_code()).alias("n_retryable"),
        )
        .select(
            col("first.run_id").alias("first_run_id"),
            *TASK_KEY,
            col("first.query_start_time").alias("started_at"),
            "n_failures",
            "n_retryable",
            "recovered_at",
        )
    )


def compute_daily_reliability(runs: DataFrame) -> DataFrame:
    """Compute run counts by outcome, total load time and maximum queue time per raw schema and day."""

    def elapsed_seconds(start: str, end: str) -> Column:
        return greatest(seconds_between(start, end), lit(0))

    return (
        runs.filter(is_past_scheduled_state())
        .groupBy(
            "database_name",
            "schema_name",
            col("scheduled_time").cast("date").alias("run_date"),
        )
        .agg(
            count("*").alias("n_runs"),
            count_if(has_succeeded()).alias("n_succeeded"),
            count_if(has_failed()).alias("n_failed"),
            count_if(is_retryable()).alias("n_retryable"),
            F.sum(elapsed_seconds("query_start_time", "completed_time"))
            .cast("double")
            .alias("busy_seconds"),
            F.max(elapsed_seconds("scheduled_time", "query_start_time"))
            .cast("double")
            .alias("max_queue_seconds"),
        )
    )


def summarize_errors(runs: DataFrame) -> DataFrame:
    """Summarize each error code: affected runs, tasks and databases, first and last occurrence, and latest message."""
    task_errors = (
        runs.filter(has_failed())
        .groupBy("error_code", *TASK_KEY)
        .agg(
            count("*").alias("runs"),
            F.min("scheduled_time").alias("first_seen"),
            F.max(struct("scheduled_time", "run_id", "error_message")).alias("latest"),
        )
    )
    return task_errors.groupBy("error_code").agg(
        has_retryable_code().alias("retryable"),
        F.sum("runs").alias("n_runs"),
        count("*").alias("n_tasks"),
        count_distinct("database_name").alias("n_databases"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest")["scheduled_time"].alias("last_seen"),
        F.max("latest")["error_message"].alias("latest_message"),
    )
