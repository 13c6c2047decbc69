"""Streaming queries that replay full tables in micro-batches. See ``ReplaySource`` for ``in_place``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    DELETE_FLAG,
    ID,
    OPERATION,
    REQUIRED_COLUMNS,
    SENT_MS,
)
from landfall.functions.clock import timestamp_literal
from landfall.operators.merge import union_tables
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import CHANGE_TABLES, PERIOD_END, read_tables
from landfall.sources.replay import ReplaySource, replay
from landfall.sources.storage import Folder
from landfall.streaming.changes import (
    ChangeWindows,
    DeduplicatedChanges,
    LiveTotals,
    MergedRecords,
    VersionHistory,
)
from landfall.streaming.operations import (
    HeartbeatUptime,
    LoadedRowCounts,
    OverdueFiles,
    TaskStatusBoard,
)


def stream_merged_accounts(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Upsert each micro-batch of account changes into a merged table and return it."""
    job = MergedRecords(Folder.scratch(spark))
    replay(
        job.start, ReplaySource(spark, data_dir, "account_changes", in_place=in_place)
    )
    value_columns = ["publicid", "createtime", "parentid", "accountname", "segment"]
    return job.read().select(ID, ARRIVAL, OPERATION, *value_columns, DELETE_FLAG)


STREAM_MERGED_ACCOUNTS_SQL = f"""
SELECT id, arrival_no, gwcbi___operation, publicid, createtime, parentid, accountname, segment,
       {sql.DELETE_FLAG} AS etl_del_fl
FROM {sql.latest_changes("account_changes")}
"""


def stream_dedupe_changes(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Deduplicate coverage changes from a source with at-least-once delivery."""
    job = DeduplicatedChanges(
        Folder.scratch(spark), ["policyid", "patterncode", "limitamount"]
    )
    replay(
        job.start, ReplaySource(spark, data_dir, "coverage_changes", in_place=in_place)
    )
    return job.read()


STREAM_DEDUPE_CHANGES_SQL = f"""
SELECT DISTINCT id, {sql.SEQUENCE} AS sequence, gwcbi___operation, policyid, patterncode, limitamount
FROM coverage_changes
"""


def stream_change_windows(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Aggregate volume and delivery delay per table in five-minute windows across the three change streams."""
    job = ChangeWindows(Folder.scratch(spark))

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return job.start(union_tables(dict(zip(CHANGE_TABLES, streams))))

    columns = [OPERATION, COMMIT_MS, SENT_MS]
    replay(
        start_query,
        *[
            ReplaySource(spark, data_dir, name, columns, in_place=in_place)
            for name in CHANGE_TABLES.values()
        ],
    )
    return job.read()


STREAM_CHANGE_WINDOWS_SQL = f"""
SELECT table_name, time_bucket(INTERVAL 5 MINUTE, epoch_ms(gwcbi___payload_ts_ms)) AS window_start,
       count(*) AS n_changes, count(*) FILTER (gwcbi___operation IN ('0', '2')) AS n_inserts,
       count(*) FILTER (gwcbi___operation = '4') AS n_updates,
       count(*) FILTER (gwcbi___operation = '1') AS n_deletes,
       max(gwcbi___connector_ts_ms - gwcbi___payload_ts_ms) AS max_delay_ms
FROM {sql.ALL_CHANGES} WHERE gwcbi___payload_ts_ms IS NOT NULL GROUP BY ALL
"""


def stream_version_history(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Maintain an SCD Type 2 history of coverages, adjusting validity periods for late-arriving changes."""
    job = VersionHistory(Folder.scratch(spark), ["policyid", "limitamount"])
    replay(
        job.start, ReplaySource(spark, data_dir, "coverage_changes", in_place=in_place)
    )
    return job.read().drop("sequence")


STREAM_VERSION_HISTORY_SQL = f"""
SELECT arrival_no, id, gwcbi___payload_ts_ms AS valid_from_ms,
       lead(gwcbi___payload_ts_ms) OVER w AS valid_to_ms, lead(arrival_no) OVER w IS NULL AS is_current,
       {sql.DELETE_FLAG} AS etl_del_fl, policyid, limitamount
FROM {sql.versions("coverage_changes")} WINDOW w AS (PARTITION BY id ORDER BY sequence NULLS LAST)
"""


def stream_live_totals(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Maintain live policy counts and premium totals per product and status, applying updates and deletes."""
    group_columns = ["productcode", "status"]
    amount_column = "totalpremium"
    job = LiveTotals(Folder.scratch(spark), group_columns, amount_column)
    columns = [ARRIVAL, *REQUIRED_COLUMNS, *group_columns, amount_column]
    replay(
        job.start,
        ReplaySource(spark, data_dir, "policy_changes", columns, in_place=in_place),
    )
    return job.read().withColumnsRenamed(
        {"n_records": "n_policies", "total": "total_premium"}
    )


STREAM_LIVE_TOTALS_SQL = f"""
SELECT productcode, status, count(*) AS n_policies,
       coalesce(sum(totalpremium), 0)::DECIMAL(28, 2) AS total_premium
FROM {sql.live_records("policy_changes")} GROUP BY ALL
"""


def stream_heartbeat_uptime(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Sessionize the heartbeat stream into continuous uptime intervals per feed."""
    job = HeartbeatUptime(Folder.scratch(spark))
    replay(job.start, ReplaySource(spark, data_dir, "heartbeat", in_place=in_place))
    return job.read()


STREAM_HEARTBEAT_UPTIME_SQL = """
WITH beats AS (
    SELECT *, date_trunc('minute', createtime) AS beat_minute,
           beat_minute - lag(beat_minute) OVER (PARTITION BY feed_id ORDER BY createtime) AS silence
    FROM heartbeat WHERE createtime IS NOT NULL),
spans AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 20 MINUTE)
                  OVER (PARTITION BY feed_id ORDER BY createtime) AS span
    FROM beats)
SELECT feed_id, min(createtime) AS first_beat, max(createtime) AS last_beat, count(*) AS n_beats
FROM spans GROUP BY feed_id, span
"""


def stream_task_status(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Track the latest state of each load task from the stream of task runs."""
    job = TaskStatusBoard(Folder.scratch(spark))
    replay(job.start, ReplaySource(spark, data_dir, "task_history", in_place=in_place))
    return job.read()


STREAM_TASK_STATUS_SQL = f"""
SELECT database_name, schema_name, name, run_id, state, error_code, count(*) OVER task AS n_runs,
       count(*) FILTER ({sql.HAS_FAILED}) OVER task AS n_failed,
       max(completed_time) FILTER (state = 'SUCCEEDED') OVER task AS last_success_time
FROM task_history WHERE state <> 'SCHEDULED'
WINDOW task AS (PARTITION BY database_name, schema_name, name)
QUALIFY row_number() OVER (task ORDER BY {sql.LATEST_RUN_FIRST}) = 1
"""


def stream_audit_counts(
    spark: SparkSession, data_dir: str, *, in_place: bool = False
) -> DataFrame:
    """Reconcile running counts of loaded rows per table folder against the latest manifest."""
    files, manifests = read_tables(spark, data_dir, "stage_files", "manifests")
    job = LoadedRowCounts(Folder.scratch(spark))
    replay(
        partial(job.start, files=files),
        ReplaySource(spark, data_dir, "load_history", in_place=in_place),
    )
    return job.read(manifests)


STREAM_AUDIT_COUNTS_SQL = f"""
SELECT c.*, src_row_count, src_row_count - loaded_rows AS audit_diff
FROM (SELECT feed_id, {sql.FOLDER} AS folder, count(*) AS n_loads, sum(rows_loaded)::BIGINT AS loaded_rows
      FROM load_history JOIN stage_files USING (file_id)
      WHERE status = 'LOADED' AND contains(relative_path, '/') GROUP BY ALL) c
LEFT JOIN {sql.LATEST_MANIFEST_ENTRIES} e ON e.feed_id = c.feed_id AND table_key = folder
"""


def stream_overdue_files(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = PERIOD_END,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Detect files not loaded within 24 hours, using the staged file and load history streams."""
    columns = ["file_id", "feed_id", "relative_path", "last_modified"]
    file_source = ReplaySource(
        spark, data_dir, "stage_files", columns, in_place=in_place
    )
    load_source = ReplaySource(spark, data_dir, "load_history", in_place=in_place)
    job = OverdueFiles(Folder.scratch(spark))
    # Loads are replayed out of order, so advance event time to ``as_of`` only after all of them are processed.
    replay(partial(job.start, loads_until=lit(None)), file_source, load_source)
    job.start(
        file_source.stream, load_source.stream, loads_until=timestamp_literal(as_of)
    ).awaitTermination()
    return job.read()


STREAM_OVERDUE_FILES_SQL = f"""
SELECT * FROM (SELECT file_id, feed_id, relative_path, last_modified + INTERVAL 24 HOUR AS deadline
               FROM stage_files WHERE {sql.IS_LOADABLE}) f
WHERE deadline < {sql.NOW} AND NOT EXISTS (
    FROM load_history l WHERE l.file_id = f.file_id AND status = 'LOADED' AND load_time <= deadline)
"""
