"""Monitor load rounds. A round starts with a log event, after which every table's load task should run.

``log`` is always a parsed event log, ``runs`` a task history and ``rounds`` the result of :func:`get_latest_rounds`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    col,
    count_if,
    element_at,
    isnotnull,
    least,
    lit,
    when,
)

from landfall.functions.names import HEARTBEAT_TABLE, task_name_from_table
from landfall.functions.ordering import latest_row
from landfall.functions.runs import (
    EXECUTING,
    FAILED,
    RUN_ORDER,
    SUCCEEDED,
    TASK_KEY,
    has_failed,
    is_past_scheduled_state,
    has_retryable_code,
    is_retryable,
    last_success_time,
)
from landfall.operators.catalog import raw_tables
from landfall.operators.events import (
    LOAD_PROCEDURE,
    MONITOR_PROCEDURE,
    get_procedure_starts,
    get_round_starts,
)
from landfall.operators.latest import latest_by
from landfall.operators.ordered import as_of_join, running_max
from landfall.operators.skew import materialize_if_large, lookup_join

# Round statuses, in addition to the run states FAILED, EXECUTING and SUCCEEDED.
NOT_STARTED = "NOT_STARTED"
WAITING = "WAITING"
RETRY = "RETRY"

MAX_POLLS = 4
POLL_INTERVAL = timedelta(seconds=300)


def get_feed_runs(
    feeds: DataFrame, runs: DataFrame, spread_by: str = "run_id"
) -> DataFrame:
    """Return the runs in each feed's raw schema, with all columns of ``feeds``."""
    feed_schemas = feeds.withColumnRenamed("raw_schema", "schema_name")
    return lookup_join(
        runs, feed_schemas, ["database_name", "schema_name"], spread_by=[spread_by]
    )


def get_latest_rounds(feeds: DataFrame, log: DataFrame) -> DataFrame:
    """Return ``feeds`` with the ``start_time`` of each feed's latest round, or null if it has none."""
    latest_starts = (
        get_round_starts(log)
        .groupBy("feed_id")
        .agg(F.max("start_time").alias("start_time"))
    )
    return materialize_if_large(feeds.join(latest_starts, "feed_id", "left"))


def get_expected_tables(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the raw tables that every round should load."""
    return raw_tables(feeds, catalog.filter(col("table_name") != HEARTBEAT_TABLE))


def count_expected_tables(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count :func:`get_expected_tables` per feed as ``n_expected``, omitting feeds with no tables."""
    return (
        get_expected_tables(feeds, catalog)
        .groupBy("feed_id")
        .agg(F.count("*").alias("n_expected"))
    )


def get_latest_task_status(rounds: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each task's latest run in its feed's latest round. Unfinished runs take precedence over finished ones."""
    latest_runs = latest_by(
        _get_round_runs(rounds, runs), ["feed_id", "name"], RUN_ORDER
    )
    return latest_runs.select(
        "feed_id", "name", "run_id", "state", "error_code", "error_message"
    )


def count_tasks_by_status(rounds: DataFrame, runs: DataFrame) -> DataFrame:
    """Count each feed's tasks by their state in :func:`get_latest_task_status`."""
    return (
        get_latest_task_status(rounds, runs)
        .groupBy("feed_id", "state")
        .agg(F.count("*").alias("n_tasks"))
    )


def find_retryable_tasks(rounds: DataFrame, runs: DataFrame) -> DataFrame:
    """Find tasks that failed with the retryable error code in the latest round, even if they later recovered."""
    return (
        _get_round_runs(rounds, runs.filter(is_retryable()))
        .groupBy("feed_id", "name")
        .agg(
            latest_row(["run_id", "query_start_time"], RUN_ORDER).alias("run"),
            F.count("*").alias("n_failures"),
        )
        .select("feed_id", "name", "run.*", "n_failures")
    )


def evaluate_rounds(
    rounds: DataFrame, catalog: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the status of each feed's latest round and the first task, by name, that caused it.

    A round passes once the expected number of tasks has been seen and none needs manual intervention.
    Tasks that are still running or awaiting a retry don't block it.
    """

    def first_task_name(condition: Column) -> Column:
        return F.min(when(condition, col("name")))

    task_by_status = {
        FAILED: first_task_name(has_failed() & ~has_retryable_code()),
        RETRY: first_task_name(has_failed()),
        EXECUTING: first_task_name(col("state") == EXECUTING),
    }
    task_summary = (
        get_latest_task_status(rounds, runs)
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("n_seen"),
            *[task.alias(status_name) for status_name, task in task_by_status.items()]
        )
    )
    is_incomplete = col("n_expected") > col("n_seen")
    status = when(is_incomplete & (col("n_seen") == 0), NOT_STARTED).when(
        is_incomplete, WAITING
    )
    for status_name in task_by_status:
        status = status.when(isnotnull(status_name), status_name)
    return (
        rounds.join(count_expected_tables(rounds, catalog), "feed_id", "left")
        .join(task_summary, "feed_id", "left")
        .fillna(0, ["n_expected", "n_seen"])
        .select(
            "feed_id",
            "start_time",
            "n_expected",
            "n_seen",
            status.otherwise(SUCCEEDED).alias("status"),
            when(~is_incomplete, coalesce(*task_by_status)).alias("task_name"),
        )
        .withColumn("passes", col("status").isin(RETRY, EXECUTING, SUCCEEDED))
    )


def find_missing_tasks(
    rounds: DataFrame, catalog: DataFrame, runs: DataFrame
) -> DataFrame:
    """Find tables whose task hasn't run in the latest round. Extra tasks can mask these in a count-only check."""
    task_summary = (
        runs.filter(is_past_scheduled_state())
        .groupBy(*TASK_KEY)
        .agg(F.max("scheduled_time").alias("last_run_time"), last_success_time())
    )
    expected_tasks = get_expected_tables(rounds, catalog).select(
        "feed_id",
        "table_name",
        col("table_catalog").alias("database_name"),
        col("table_schema").alias("schema_name"),
        task_name_from_table("table_name").alias("name"),
    )
    round_starts = rounds.select("feed_id", "start_time")
    has_run = coalesce(col("last_run_time") >= col("start_time"), lit(False))
    return (
        lookup_join(
            materialize_if_large(expected_tasks),
            round_starts,
            ["feed_id"],
            spread_by=["table_name"],
        )
        .join(task_summary, list(TASK_KEY), "left")
        .filter(~has_run)
        .select("feed_id", "table_name", "last_success_time")
    )


def count_polls_until_started(
    feeds: DataFrame, log: DataFrame, catalog: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the polls until every expected task in the latest round had started, capped at ``MAX_POLLS``."""
    polled_feeds = materialize_if_large(feeds.join(_get_first_polls(log), "feed_id"))
    poll_numbers = range(1, MAX_POLLS + 1)
    start_lag = col("query_start_time") - col("first_poll")
    started_by_poll = [
        count_if(col("lag") <= lit(POLL_INTERVAL * (poll - 1))) for poll in poll_numbers
    ]
    started_counts = (
        _get_round_runs(polled_feeds, runs)
        .groupBy("feed_id", "name")
        .agg(F.min(start_lag).alias("lag"))
        .groupBy("feed_id")
        .agg(array(*started_by_poll).alias("seen"))
    )
    counts = coalesce("seen", array_repeat(lit(0), MAX_POLLS))
    n_incomplete_polls = array_size(
        F.filter(counts, lambda count: count < col("n_expected"))
    )
    n_polls = least(n_incomplete_polls + 1, lit(MAX_POLLS))
    return (
        polled_feeds.join(count_expected_tables(feeds, catalog), "feed_id", "left")
        .join(started_counts, "feed_id", "left")
        .fillna({"n_expected": 0})
        .select(
            "feed_id",
            "first_poll",
            "n_expected",
            n_polls.alias("n_polls"),
            element_at(counts, n_polls).alias("n_seen"),
            when(n_incomplete_polls < MAX_POLLS, "COMPLETED")
            .otherwise("LONG_RUNNING")
            .alias("outcome"),
        )
    )


def build_round_history(feeds: DataFrame, log: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize every round: run count, task count, number of tasks whose last run failed, and finish time."""
    round_key = ["feed_id", "start_time"]
    round_starts = materialize_if_large(get_round_starts(log).distinct())
    feed_runs = get_feed_runs(feeds, runs.filter(is_past_scheduled_state())).select(
        "feed_id", "name", "scheduled_time", *RUN_ORDER, has_failed().alias("failed")
    )
    runs_with_round = as_of_join(
        materialize_if_large(feed_runs),
        round_starts.withColumn("scheduled_time", col("start_time")),
        ["feed_id"],
        "scheduled_time",
        {"start_time": running_max("start_time")},
    )
    summaries = (
        runs_with_round.groupBy(*round_key, "name")
        .agg(
            F.count("*").alias("runs"),
            latest_row(["failed"], RUN_ORDER).alias("latest"),
            F.max("completed_time").alias("finished_at"),
        )
        .groupBy(*round_key)
        .agg(
            F.sum("runs").alias("n_runs"),
            F.count("*").alias("n_tasks"),
            count_if("latest.failed").alias("n_failed_tasks"),
            F.max("finished_at").alias("finished_at"),
        )
    )
    rounds = lookup_join(
        round_starts, feeds.select("feed_id"), ["feed_id"], spread_by=["start_time"]
    )
    return rounds.join(summaries, round_key, "left").fillna(
        0, ["n_runs", "n_tasks", "n_failed_tasks"]
    )


def _get_round_runs(rounds: DataFrame, runs: DataFrame) -> DataFrame:
    feed_runs = get_feed_runs(rounds, runs.filter(is_past_scheduled_state()))
    return feed_runs.filter(col("scheduled_time") >= col("start_time"))


def _get_first_polls(log: DataFrame) -> DataFrame:
    """Return each feed's latest round start and first poll time, which defaults to the start if no poll was logged."""
    procedure = col("procedure")
    time = col("time")
    events = materialize_if_large(get_procedure_starts(log).distinct())
    starts = events.groupBy("feed_id").agg(
        F.max(when(procedure == LOAD_PROCEDURE, time)).alias("start_time")
    )
    poll_time = when(
        (procedure == MONITOR_PROCEDURE) & (time >= col("start_time")), time
    )
    return (
        lookup_join(events, starts.dropna(), ["feed_id"], spread_by=["time"])
        .groupBy("feed_id", "start_time")
        .agg(coalesce(F.min(poll_time), "start_time").alias("first_poll"))
    )
