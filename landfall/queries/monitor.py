"""Monitoring queries on the event log, load round status and task history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import events, monitor, reliability
from landfall.plans.event_log import append_events
from landfall.plans.monitoring import monitor_rounds
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import PERIOD_END, read_table, read_tables
from landfall.sources.lake import Lake


def _read_feeds_log_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    feeds, raw_events, *tables = read_tables(
        spark, data_dir, "feeds", "procedure_log", *table_names
    )
    return [feeds, events.parse_events(raw_events), *tables]


def _read_rounds_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    feeds, event_log, *tables = _read_feeds_log_and_tables(
        spark, data_dir, *table_names
    )
    return [monitor.get_latest_rounds(feeds, event_log), *tables]


_EVENTS = """(
    SELECT feed_id, event_timestamp,
           if(json_type(payload -> 'SP_NAME') = 'VARCHAR', payload ->> 'SP_NAME', NULL) AS sp_name,
           if(json_type(payload -> 'ENV') = 'VARCHAR', payload ->> 'ENV', NULL) AS env,
           if(json_type(payload -> 'STATUS') = 'VARCHAR', payload ->> 'STATUS', NULL) AS status
    FROM (SELECT *, try_cast(log_info AS JSON) AS payload FROM procedure_log WHERE json_valid(log_info)))"""
_ROUND_STARTS = f"""(
    SELECT DISTINCT feed_id, event_timestamp AS start_time FROM {_EVENTS} JOIN feeds USING (feed_id)
    WHERE sp_name = 'SP_EXECUTE_ALL_RAW_TASKS' AND event_timestamp IS NOT NULL)"""
_LATEST_ROUND_STARTS = f"(SELECT feed_id, max(start_time) AS start_time FROM {_ROUND_STARTS} GROUP BY feed_id)"
_FEED_RUNS = """(
    SELECT feed_id, t.*
    FROM feeds f JOIN task_history t ON t.database_name = f.database_name AND schema_name = raw_schema
    WHERE state <> 'SCHEDULED')"""
_ROUND_RUNS = f"(FROM {_FEED_RUNS} JOIN {_LATEST_ROUND_STARTS} USING (feed_id) WHERE scheduled_time >= start_time)"


def append_event_log(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Append events with valid JSON payloads to a new log and return it with the common fields extracted."""
    lake = Lake.scratch(spark)
    append_events(lake, read_table(spark, data_dir, "procedure_log"), as_of)
    fields = map(events.event_field, ("SP_NAME", "ENV", "STATUS"))
    return lake.event_log.read().select("feed_id", "event_timestamp", *fields)


APPEND_EVENT_LOG_SQL = f"""
SELECT * REPLACE (coalesce(event_timestamp, {sql.NOW}) AS event_timestamp) FROM {_EVENTS}
"""


def latest_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event timestamp and the event count per feed and procedure."""
    return events.get_latest_events(
        events.parse_events(read_table(spark, data_dir, "procedure_log"))
    )


LATEST_LOG_EVENTS_SQL = f"""
SELECT feed_id, sp_name, first(event_timestamp ORDER BY event_timestamp DESC NULLS FIRST) AS event_timestamp,
       count(*) AS n_events
FROM {_EVENTS} WHERE sp_name IS NOT NULL GROUP BY feed_id, sp_name
"""


def latest_task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each load task in its feed's latest load round."""
    return monitor.get_latest_task_status(
        *_read_rounds_and_tables(spark, data_dir, "task_history")
    )


LATEST_TASK_STATUS_SQL = f"""
SELECT feed_id, name, run_id, state, error_code, error_message FROM {_ROUND_RUNS}
QUALIFY row_number() OVER (PARTITION BY feed_id, name ORDER BY {sql.LATEST_RUN_FIRST}) = 1
"""


def task_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by state in each feed's latest load round."""
    return monitor.count_tasks_by_status(
        *_read_rounds_and_tables(spark, data_dir, "task_history")
    )


TASK_STATUS_COUNTS_SQL = f"""
SELECT feed_id, state, count(*) AS n_tasks FROM ({LATEST_TASK_STATUS_SQL}) GROUP BY ALL
"""


def expected_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw tables each feed is expected to load per round, omitting feeds with none."""
    return monitor.count_expected_tables(
        *read_tables(spark, data_dir, "feeds", "catalog_tables")
    )


EXPECTED_TABLE_COUNTS_SQL = f"""
SELECT feed_id, count(DISTINCT table_name) AS n_expected FROM {sql.RAW_TABLES}
WHERE table_name <> 'HEARTBEAT' GROUP BY feed_id
"""


def retryable_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tasks that failed with the retryable error code in their feed's latest load round."""
    return monitor.find_retryable_tasks(
        *_read_rounds_and_tables(spark, data_dir, "task_history")
    )


RETRYABLE_TASKS_SQL = f"""
SELECT feed_id, name, run_id, query_start_time, count(*) OVER (PARTITION BY feed_id, name) AS n_failures
FROM {_ROUND_RUNS} WHERE {sql.HAS_FAILED} AND error_code = '110000'
QUALIFY row_number() OVER (PARTITION BY feed_id, name ORDER BY {sql.LATEST_RUN_FIRST}) = 1
"""


def monitor_load_run(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Evaluate each feed's latest load round, request any required restarts and return the statuses."""
    inputs = _read_feeds_log_and_tables(
        spark, data_dir, "catalog_tables", "task_history"
    )
    return monitor_rounds(Lake.scratch(spark), *inputs, as_of)


MONITOR_LOAD_RUN_SQL = f"""
WITH tallies AS (
    SELECT feed_id, start_time, coalesce(n_expected, 0) AS n_expected, count(name) AS n_seen,
           min(name) FILTER ({sql.HAS_FAILED} AND error_code IS DISTINCT FROM '110000') AS fatal,
           min(name) FILTER ({sql.HAS_FAILED}) AS failed, min(name) FILTER (state = 'EXECUTING') AS running
    FROM feeds LEFT JOIN {_LATEST_ROUND_STARTS} USING (feed_id)
    LEFT JOIN ({EXPECTED_TABLE_COUNTS_SQL}) USING (feed_id)
    LEFT JOIN ({LATEST_TASK_STATUS_SQL}) USING (feed_id) GROUP BY ALL)
SELECT feed_id, start_time, n_expected, n_seen,
       CASE WHEN n_seen = 0 AND n_expected > 0 THEN 'NOT_STARTED' WHEN n_expected > n_seen THEN 'WAITING'
            WHEN fatal IS NOT NULL THEN 'FAILED' WHEN failed IS NOT NULL THEN 'RETRY'
            WHEN running IS NOT NULL THEN 'EXECUTING' ELSE 'SUCCEEDED' END AS status,
       CASE status WHEN 'FAILED' THEN fatal WHEN 'RETRY' THEN failed WHEN 'EXECUTING' THEN running
       END AS task_name,
       status IN ('RETRY', 'EXECUTING', 'SUCCEEDED') AS passes
FROM tallies
"""


def missing_load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw tables whose load task has not run in the latest load round."""
    return monitor.find_missing_tasks(
        *_read_rounds_and_tables(spark, data_dir, "catalog_tables", "task_history")
    )


MISSING_LOAD_TASKS_SQL = f"""
SELECT feed_id, table_name,
       (SELECT max(completed_time) FROM {_FEED_RUNS} r
        WHERE r.feed_id = t.feed_id AND name = table_name || '_COPY_TASK' AND state = 'SUCCEEDED'
       ) AS last_success_time
FROM {sql.RAW_TABLES} t
WHERE table_name <> 'HEARTBEAT'
  AND NOT EXISTS (FROM {_ROUND_RUNS} r WHERE r.feed_id = t.feed_id AND name = table_name || '_COPY_TASK')
"""


def monitor_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls until all tasks in each feed's latest load round had started."""
    return monitor.count_polls_until_started(
        *_read_feeds_log_and_tables(spark, data_dir, "catalog_tables", "task_history")
    )


MONITOR_POLLS_SQL = f"""
WITH polls AS (
    SELECT feed_id, coalesce(n_expected, 0) AS n_expected, unnest([1, 2, 3, 4]) AS n_polls,
           coalesce((SELECT min(event_timestamp) FROM {_EVENTS} e
                     WHERE e.feed_id = s.feed_id AND sp_name = 'SP_MONITOR_CDA_TASKS'
                       AND event_timestamp >= start_time), start_time) AS first_poll
    FROM {_LATEST_ROUND_STARTS} s LEFT JOIN ({EXPECTED_TABLE_COUNTS_SQL}) USING (feed_id)),
seen AS (
    SELECT *, (SELECT count(DISTINCT name) FROM {_ROUND_RUNS} r
               WHERE r.feed_id = p.feed_id
                 AND query_start_time <= first_poll + to_seconds(300 * (n_polls - 1))) AS n_seen
    FROM polls p)
SELECT feed_id, first_poll, n_expected, n_polls, n_seen,
       if(n_seen >= n_expected, 'COMPLETED', 'LONG_RUNNING') AS outcome
FROM seen WHERE n_seen >= n_expected OR n_polls = 4
QUALIFY n_polls = min(n_polls) OVER (PARTITION BY feed_id)
"""


def load_round_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the task runs of every past load round."""
    return monitor.build_round_history(
        *_read_feeds_log_and_tables(spark, data_dir, "task_history")
    )


LOAD_ROUND_HISTORY_SQL = f"""
WITH assigned AS (
    SELECT r.*, start_time, row_number() OVER (
        PARTITION BY r.feed_id, start_time, name ORDER BY {sql.LATEST_RUN_FIRST}) AS place
    FROM {_FEED_RUNS} r ASOF JOIN {_ROUND_STARTS} s ON r.feed_id = s.feed_id AND scheduled_time >= start_time)
SELECT feed_id, start_time, count(run_id) AS n_runs, count(DISTINCT name) AS n_tasks,
       count(*) FILTER (place = 1 AND {sql.HAS_FAILED}) AS n_failed_tasks, max(completed_time) AS finished_at
FROM {_ROUND_STARTS} LEFT JOIN assigned USING (feed_id, start_time) GROUP BY ALL
"""


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each load task's streaks of consecutive failures and when the task recovered."""
    return reliability.find_failure_streaks(read_table(spark, data_dir, "task_history"))


TASK_FAILURE_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER w AS place, count(*) FILTER (state = 'SUCCEEDED') OVER w AS successes,
           lead(completed_time) OVER w AS next_completed
    FROM task_history WHERE query_start_time IS NOT NULL AND (state = 'SUCCEEDED' OR {sql.HAS_FAILED})
    WINDOW w AS (PARTITION BY database_name, schema_name, name
                 ORDER BY query_start_time, completed_time NULLS LAST, run_id))
SELECT arg_min(run_id, place) AS first_run_id, database_name, schema_name, name,
       min(query_start_time) AS started_at, count(*) AS n_failures,
       count(*) FILTER (error_code = '110000') AS n_retryable,
       last(next_completed ORDER BY place) AS recovered_at
FROM runs WHERE {sql.HAS_FAILED} GROUP BY database_name, schema_name, name, successes
"""


def task_reliability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, failure counts, execution time and queue time per raw schema and day."""
    return reliability.compute_daily_reliability(
        read_table(spark, data_dir, "task_history")
    )


TASK_RELIABILITY_DAILY_SQL = f"""
SELECT database_name, schema_name, scheduled_time::DATE AS run_date, count(*) AS n_runs,
       count(*) FILTER (state = 'SUCCEEDED') AS n_succeeded, count(*) FILTER ({sql.HAS_FAILED}) AS n_failed,
       count(*) FILTER ({sql.HAS_FAILED} AND error_code = '110000') AS n_retryable,
       coalesce(sum(busy) FILTER (busy >= 0), 0) / 1e6 AS busy_seconds,
       coalesce(max(queued) FILTER (queued >= 0), 0) / 1e6 AS max_queue_seconds
FROM (SELECT *, epoch_us(completed_time) - epoch_us(query_start_time) AS busy,
             epoch_us(query_start_time) - epoch_us(scheduled_time) AS queued
      FROM task_history WHERE state <> 'SCHEDULED')
GROUP BY ALL
"""


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures across all feeds by error code, with affected task counts and the latest message."""
    return reliability.summarize_errors(read_table(spark, data_dir, "task_history"))


LOAD_ERROR_SUMMARY_SQL = f"""
SELECT error_code, error_code IS NOT DISTINCT FROM '110000' AS retryable, count(*) AS n_runs,
       count(DISTINCT (database_name, schema_name, name)) AS n_tasks,
       count(DISTINCT database_name) AS n_databases,
       min(scheduled_time) AS first_seen, max(scheduled_time) AS last_seen,
       last(error_message ORDER BY scheduled_time, run_id) AS latest_message
FROM task_history WHERE {sql.HAS_FAILED} GROUP BY error_code
"""
