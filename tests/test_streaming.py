"""Tests for streaming jobs: late data, and recovery from a failure between writing and committing a batch."""

import time
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from landfall.functions.clock import timestamp_literal, utc_now
from landfall.queries import streams
from landfall.sources.dataset import SCHEMAS, read_table, table_path
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.landing import stream_files
from landfall.sources.replay import NUM_BATCHES, ReplaySource, replay
from landfall.sources.storage import Folder, store
from landfall.streaming import operations, sinks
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
from tests.support import (
    CHANGE_SCHEMA,
    assert_matches_sql,
    make_changes_df,
    make_df,
    rows,
    stop,
)

NOON = datetime(2025, 3, 10, 12)


class StreamInputFolder:
    """A file stream source that tests write input batches to."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder.create()
        self.schema = schema
        self.stream = stream_files(self.folder, schema)
        self.numbers = count(step=100)

    def send(self, *records: tuple) -> None:
        spark = self.folder.spark
        offset = next(self.numbers)
        is_cdc = self.schema == CHANGE_SCHEMA
        batch = (
            make_changes_df(spark, *records, first_arrival=offset)
            if is_cdc
            else make_df(spark, self.schema, *records)
        )
        batch.coalesce(1).write.parquet((self.folder / str(offset)).path)


@pytest.fixture
def run_with_stop(monkeypatch):
    """Return a helper that runs a job, injects a failure right after its first upsert, then restarts it."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    def run(start_query, *inputs):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            start_query(*inputs).awaitTermination()
        start_query(*inputs).awaitTermination()

    return run


@pytest.mark.parametrize(("n_files", "in_place"), [(1, False), (6, False), (6, True)])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, folder, n_files, in_place
):
    spark.range(0, 90, 1, n_files).write.parquet((folder / "numbers.parquet").path)
    batches = []

    def start_query(stream):
        return sinks.for_each_batch(
            stream, lambda batch, _: batches.append(rows(batch)), folder / "out", None
        )

    replay(start_query, ReplaySource(spark, folder.path, "numbers", in_place=in_place))
    assert len(batches) == NUM_BATCHES
    assert sorted(row for batch in batches for row in batch) == [
        (number,) for number in range(90)
    ]


@pytest.mark.parametrize(
    "name", ["stream_live_totals", "stream_version_history", "stream_overdue_files"]
)
def test_streaming_multi_file_table_in_place_matches_reference_sql(
    spark, odd_export, folder, name
):
    for table in ("policy_changes", "coverage_changes", "stage_files", "load_history"):
        read_table(spark, odd_export, table).repartition(4).write.parquet(
            table_path(folder.path, table)
        )
    result = getattr(streams, name)(spark, folder.path, in_place=True)
    assert_matches_sql(result, getattr(streams, f"{name.upper()}_SQL"), odd_export)


def test_change_windows_count_each_change_once_after_mid_batch_failure(
    folder, run_with_stop
):
    source = StreamInputFolder(folder / "in", CHANGE_SCHEMA)
    job = ChangeWindows(folder / "out")
    stream = source.stream.withColumn("table_name", lit("T"))
    for batch in (
        [(1, "1", "2", None, 0, 299_999), (2, "1", "4", None, 0, 300_000)],
        [(3, "1", "1", None, 0, 0)],
    ):
        source.send(*batch)
        run_with_stop(job.start, stream)
    assert rows(
        job.read(), "window_start", "n_changes", "n_inserts", "n_updates", "n_deletes"
    ) == [
        (datetime(1970, 1, 1), 2, 1, 0, 1),
        (datetime(1970, 1, 1, 0, 5), 1, 0, 1, 0),
    ]


def test_merged_records_ignore_late_change_with_lower_sequence(folder, run_with_stop):
    source = StreamInputFolder(folder / "in", CHANGE_SCHEMA)
    job = MergedRecords(folder / "out")
    source.send((1, "9", "1"), (2, "1", "2", "old"))
    job.start(source.stream).awaitTermination()
    source.send((1, "8", "4", "late"), (2, "2", "4", "new"))
    run_with_stop(job.start, source.stream)
    assert rows(job.read(), "id", "status", "etl_del_fl") == [
        (1, None, "Y"),
        (2, "new", "N"),
    ]


def test_changes_are_deduplicated_across_restarts_and_retried_batches(
    folder, monkeypatch
):
    def store_then_fail(*args):
        store(*args)
        raise RuntimeError("stopped")

    source = StreamInputFolder(folder / "in", CHANGE_SCHEMA)
    for batch in (
        [(1, "a", "4", "x"), (None,), (None,)],
        [(1, "00a", "4", "x"), (1, "a", "4", "X"), (None,)],
    ):
        source.send(*batch)
        job = DeduplicatedChanges(folder / "out", ["status"])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(sinks, "store", store_then_fail)
            job.start(source.stream).awaitTermination()
        job.start(source.stream).awaitTermination()
    assert rows(job.read(), "id", "status") == [(1, "X"), (1, "x"), (None, None)]


def test_version_history_inserts_late_version_and_rewrites_only_its_predecessor(
    folder, run_with_stop
):
    source = StreamInputFolder(folder / "in", CHANGE_SCHEMA)
    job = VersionHistory(folder / "out", ["status"])
    source.send(
        *[
            (1, str(version), "4", f"v{version}", 0, 10 * version)
            for version in (1, 2, 4)
        ]
    )
    job.start(source.stream).awaitTermination()
    source.send((1, "3", "4", "v3", 0, 30))
    run_with_stop(job.start, source.stream)
    assert rows(job.read(), "status", "valid_from_ms", "valid_to_ms", "is_current") == [
        ("v1", 10, 20, False),
        ("v2", 20, 30, False),
        ("v3", 30, 40, False),
        ("v4", 40, None, True),
    ]
    assert rows(job.table.upserted(1), "status") == [("v2",), ("v3",)]


def test_live_totals_retract_superseded_rows_despite_failure_between_table_writes(
    folder, run_with_stop
):
    source = StreamInputFolder(folder / "in", CHANGE_SCHEMA)
    job = LiveTotals(folder / "out", ["status"], "amount")
    source.send(
        (1, "1", "2", "draft", 10), (2, "1", "2", "draft", 5), (3, "5", "2", None, None)
    )
    run_with_stop(job.start, source.stream)
    assert rows(job.read()) == [("draft", 2, 15), (None, 1, 0)]
    source.send((1, "2", "4", "bound", 12), (2, "2", "1"), (3, "4", "4", "late", 99))
    run_with_stop(job.start, source.stream)
    assert rows(job.read()) == [("bound", 1, 12), (None, 1, 0)]


def test_late_heartbeat_merges_uptime_intervals_and_is_counted_once(
    folder, run_with_stop
):
    source = StreamInputFolder(folder / "in", SCHEMAS["heartbeat"])
    job = HeartbeatUptime(folder / "out")
    end = NOON + timedelta(minutes=40, seconds=59)
    source.send((1, NOON), (1, end), (1, None))
    job.start(source.stream).awaitTermination()
    assert rows(job.read()) == [(1, NOON, NOON, 1), (1, end, end, 1)]
    source.send((1, NOON + timedelta(minutes=20)))
    run_with_stop(job.start, source.stream)
    assert rows(job.read()) == [(1, NOON, end, 3)]


def test_task_status_board_preserves_state_across_retried_batch(folder, run_with_stop):
    source = StreamInputFolder(folder / "in", SCHEMAS["task_history"])
    job = TaskStatusBoard(folder / "out")
    source.send((1, "T", "DB", "RAW", "FAILED", "7", None, NOON, NOON, NOON))
    run_with_stop(job.start, source.stream)
    earlier = NOON - timedelta(hours=1)
    source.send(
        (2, "T", "DB", "RAW", "SUCCEEDED", None, None, earlier, earlier, earlier)
    )
    job.start(source.stream).awaitTermination()
    assert rows(job.read()) == [("DB", "RAW", "T", 1, "FAILED", "7", 2, 1, earlier)]


def test_loaded_rows_are_counted_once_per_load(spark, folder, run_with_stop):
    source = StreamInputFolder(folder / "in", SCHEMAS["load_history"])
    job = LoadedRowCounts(folder / "out")
    stage_files = make_df(spark, SCHEMAS["stage_files"], (5, 1, "t/a.parquet"))
    job.add_files(stage_files)
    start_query = partial(job.start, files=stage_files)
    for load_id in (1, 2):
        source.send(
            (load_id, 5, None, "LOADED", 4, NOON),
            (-load_id, 5, None, "LOAD_FAILED", 9, NOON),
        )
        run_with_stop(start_query, source.stream)
    manifest = make_df(
        spark,
        SCHEMAS["manifests"],
        (1, 1, NOON, '{"t": {"totalProcessedRecordsCount": 10}}'),
    )
    assert rows(job.read(manifest)) == [(1, "t", 2, 8, 10, 2)]


def test_load_is_counted_when_file_listing_arrives_late(spark, folder, run_with_stop):
    source = StreamInputFolder(folder / "in", SCHEMAS["load_history"])
    job = LoadedRowCounts(folder / "out")
    start_query = partial(
        job.start, files=make_df(spark, SCHEMAS["stage_files"], (5, 1, "t/a.parquet"))
    )
    source.send((1, 6, None, "LOADED", 30, NOON))
    start_query(source.stream).awaitTermination()
    job.add_files(make_df(spark, SCHEMAS["stage_files"], (6, 1, "t/b.parquet")))
    source.send((2, 5, None, "LOADED", 4, NOON))
    run_with_stop(start_query, source.stream)
    assert rows(job.table.read()) == [(1, "t", 2, 34)]


def test_each_overdue_file_alerts_once_regardless_of_stream_arrival_order(
    folder, monkeypatch
):
    files = StreamInputFolder(folder / "files", SCHEMAS["stage_files"])
    loads = StreamInputFolder(folder / "loads", SCHEMAS["load_history"])
    job = OverdueFiles(folder / "out")
    deadline = NOON + timedelta(hours=24)

    def run_until(now):
        job.start(
            files.stream, loads.stream, loads_until=timestamp_literal(now)
        ).awaitTermination()

    loads.send(
        (1, 1, None, "LOADED", 0, deadline),
        (2, 2, None, "LOADED", 0, deadline + timedelta(seconds=1)),
    )
    run_until(NOON)
    files.send(
        *[(file_id, 1, f"t/{file_id}.parquet", 1, NOON) for file_id in (1, 2, 3, 4)]
    )
    run_until(deadline)
    assert job.read().isEmpty()

    loads.send((3, 4, None, "LOADED", 0, NOON))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(sinks.Backlog, "hand_on", stop)
        run_until(deadline + timedelta(hours=1))
    run_until(deadline + timedelta(hours=2))
    assert rows(job.read(), "file_id", "deadline") == [(2, deadline), (3, deadline)]
    assert job.open.before(3).isEmpty()


def test_running_job_alerts_when_deadline_passes_without_new_input(folder):
    files = StreamInputFolder(folder / "files", SCHEMAS["stage_files"])
    loads = StreamInputFolder(folder / "loads", SCHEMAS["load_history"])
    job = OverdueFiles(folder / "out")
    alert_time = utc_now() + timedelta(seconds=3)
    files.send(
        (
            1,
            1,
            "t/1.parquet",
            1,
            alert_time - operations.LOAD_DEADLINE - operations.LEDGER_DELAY,
        )
    )
    query = job.start(files.stream, loads.stream, every="1 second")
    while (
        job.read().isEmpty()
        and query.isActive
        and utc_now() < alert_time + timedelta(minutes=2)
    ):
        time.sleep(0.5)
    query.stop()
    assert rows(job.read(), "file_id") == [(1,)]
