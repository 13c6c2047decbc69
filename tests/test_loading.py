"""Tests for raw tables: exactly-once file loading, schema evolution and crash recovery."""

from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, substring

from landfall import errors
from landfall.errors import ConcurrentWriteError, LoadError
from landfall.plans import loading
from landfall.plans.loading import load_new_files, read_row_lineage
from landfall.session import run_concurrently
from landfall.sources import raw_table
from landfall.sources.landing import list_files, read_files
from landfall.streaming.ingest import start_ingest
from tests.support import NO_BROADCAST_SETTINGS, rows, settings, stop


def test_recursively_loads_only_parquet_files_exactly_once(land, landing, table):
    land("a.snappy.parquet", id=[1, 1])
    land("day=1/odd [name] {50%+}/b_parquet", id=[2])
    land("c.snappy.parquet.tmp", id=[99])
    land("d.PARQUET", id=[99])
    assert load_new_files(table, landing) == 3
    assert load_new_files(table, landing) == 0
    land("e.parquet", modified=1, id=[3])
    assert load_new_files(table, landing) == 1
    assert rows(table.read(), "id") == [(1,), (1,), (2,), (3,)]
    assert (table.state().row_count, table.loaded_files().count()) == (4, 3)


def test_table_creation_uses_latest_change_file_and_fails_without_one(
    land, landing, table
):
    land("plain.parquet", modified=300, ignored=[1])
    with pytest.raises(LoadError, match="snappy"):
        load_new_files(table, landing)
    land("a/new.snappy.parquet", modified=200, ID=[1], Newer=[b"\xff"])
    land("b/old.snappy.parquet", modified=100, older=[1])
    loading.create_from_latest_file(table, landing)
    assert table.read().dtypes == [("id", "bigint"), ("newer", "binary")]


@pytest.mark.parametrize(
    "loads", ["after each file", "all at once", "one scan per file"]
)
def test_columns_match_by_name_and_are_added_and_widened(
    land, landing, table, monkeypatch, loads
):
    narrow_columns = {
        "n": pa.array([1], pa.int32()),
        "rate": pa.array([0.5], pa.float32()),
    }
    file_contents = [
        narrow_columns | {"price": [Decimal("1.5")], "gone": ["x"]},
        {"PRICE": [Decimal("100.25")], "N": [2**40]},
        narrow_columns | {"rate": [0.1], "Added": [True]},
    ]
    if loads == "one scan per file":
        monkeypatch.setattr(loading, "FILES_PER_SCAN", 1)
    for i, columns in enumerate(file_contents):
        land(f"{i}.snappy.parquet", **columns)
        if loads == "after each file":
            load_new_files(table, landing)
    load_new_files(table, landing)
    assert rows(table.read(), "n", "rate", "price", "gone", "added") == [
        (1, 0.1, None, None, True),
        (1, 0.5, Decimal("1.50"), "x", None),
        (2**40, None, Decimal("100.25"), None, None),
    ]
    assert sorted(table.read().columns) == [
        "added",
        "arrival_no",
        "file_id",
        "gone",
        "n",
        "price",
        "rate",
    ]


def test_column_names_match_case_insensitively_across_files(land, landing, table):
    land("a.snappy.parquet", id=[1], Name=["a"])
    land("b.snappy.parquet", NAME=["b"], ID=[2])
    load_new_files(table, landing)
    assert rows(table.read(), "id", "name") == [(1, "a"), (2, "b")]


def test_existing_rows_remain_readable_after_nested_schema_evolution(
    land, landing, table
):
    land(
        "a.snappy.parquet",
        limits=pa.array([{"Low": 1}], pa.struct([("Low", pa.int32())])),
    )
    load_new_files(table, landing)
    land("b.snappy.parquet", limits=[{"high": "x", "low": 2**40}])
    load_new_files(table, landing)
    assert rows(table.read(), "limits.low", "limits.high") == [(1, None), (2**40, "x")]


def test_type_conflict_or_corrupt_file_fails_entire_load_until_fixed(
    land, landing, table
):
    land("a.snappy.parquet", id=[1])
    load_new_files(table, landing)
    land("b.parquet", id=[2])
    bad_file = land("c.parquet", id=["text"])

    def get_load_error_code():
        with pytest.raises(Exception) as exc_info:
            load_new_files(table, landing)
        return errors.get_error_code(exc_info.value)

    assert get_load_error_code() == errors.SCHEMA_CONFLICT_CODE
    bad_file.write_text("made up for the test: not Parquet")
    assert get_load_error_code() == errors.CORRUPT_FILE_CODE
    assert rows(table.read(), "id") == [(1,)]
    land("c.parquet", id=[3])
    assert load_new_files(table, landing) == 2


@pytest.mark.parametrize(
    ("error", "code"),
    [
        (
            RuntimeError("Job aborted due to stage failure: ExecutorLostFailure"),
            errors.RETRYABLE_CODE,
        ),
        (
            RuntimeError(
                "[FAILED_READ_FILE.CANNOT_READ_FILE_FOOTER] SocketTimeoutException"
            ),
            errors.RETRYABLE_CODE,
        ),
        (ConcurrentWriteError(), errors.RETRYABLE_CODE),
        (PermissionError("Permission denied"), errors.ACCESS_DENIED_CODE),
        (ValueError("anything else"), errors.UNKNOWN_CODE),
    ],
)
def test_only_transient_errors_are_retryable(error, code):
    # The error messages are synthetic.
    assert errors.get_error_code(error) == code


def test_readers_ignore_uncommitted_load_and_its_orphaned_files(land, landing, table):
    land("a.snappy.parquet", id=[1])

    def crash_without_cleanup(written_df):
        assert (written_df.count(), table.read().count()) == (1, 0)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        load_new_files(table, landing, crash_without_cleanup)
    assert (table.read().count(), table.loaded_files().count()) == (0, 0)
    load_new_files(table, landing)
    assert rows(table.read(), "id") == [(1,)]


def test_only_one_of_two_concurrent_loads_commits(land, landing, table):
    land("a.snappy.parquet", id=[1])
    with pytest.raises(ConcurrentWriteError):
        load_new_files(
            table, landing, lambda _written_df: load_new_files(table, landing)
        )
    assert rows(table.read(), "id") == [(1,)]


def test_read_returns_snapshot_unaffected_by_later_loads(land, landing, table):
    count_dfs = []
    for name in "ab":
        land(f"{name}.snappy.parquet", id=[1])
        load_new_files(table, landing)
        count_dfs.append(table.read().agg(count("*")))
    assert rows(count_dfs[0].union(count_dfs[1])) == [(1,), (2,)]


def test_stream_resumes_after_failure_and_shares_ledger_with_batch_loads(
    land, landing, table
):
    land("a b.snappy.parquet", id=[1])
    load_new_files(table, landing)
    land("b.snappy.parquet", id=[2])
    start_ingest(table, landing).awaitTermination()
    land("c.snappy.parquet", id=[3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_ingest(table, landing, check=stop).awaitTermination()
    assert rows(table.read(), "id") == [(1,), (2,)]

    land("years_old.snappy.parquet", modified=1, id=[4], added=["new"])
    query = start_ingest(table, landing, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert rows(table.read(), "id", "added") == [
        (1, None),
        (2, None),
        (3, None),
        (4, "new"),
    ]

    land("_hidden.snappy.parquet", id=[5])
    start_ingest(table, landing).awaitTermination()
    assert table.state().row_count == 5


@pytest.mark.usefixtures("away_from_utc")
def test_list_files_returns_storage_metadata_without_reading_content(land, landing):
    size = land("f1/a.snappy.parquet", modified=90, id=[1]).stat().st_size
    land("f1/a.snappy.parquet.tmp", id=[1])
    land("f1/2/3/4/_empty.snappy.parquet", id=[1]).write_bytes(b"")
    empty_file, valid_file = rows(list_files(landing, ".snappy.parquet"))
    assert empty_file[:2] == ("f1/2/3/4/_empty.snappy.parquet", 0)
    assert (*valid_file[:2], valid_file[2].isoformat()) == (
        "f1/a.snappy.parquet",
        size,
        "1970-01-01T00:01:30",
    )


def test_loads_hidden_files_and_skips_only_temporary_directories(land, landing, table):
    for i, name in enumerate(["a", "_b", "_fp/c", ".d", "12:00/e+f%20"]):
        land(f"{name}.snappy.parquet", id=[i])
    for temp_dir in ("_temporary/0", "a/b/c/_temporary"):
        land(f"{temp_dir}/uncommitted.snappy.parquet", id=[99])
    load_new_files(table, landing)
    assert rows(table.read(), "id") == [(i,) for i in range(5)]
    assert load_new_files(table, landing) == 0


def test_zero_byte_file_is_named_in_error_and_failed_load_is_recorded(
    land, landing, table
):
    land("zero.parquet", id=[1]).write_bytes(b"")
    land("a.snappy.parquet", id=[1])
    with pytest.raises(LoadError, match="zero.parquet"):
        load_new_files(table, landing, run_id=7)
    assert rows(table.load_history(), "path", "run_id", "status", "rows_loaded") == [
        ("a.snappy.parquet", 7, "LOAD_FAILED", 0),
        ("zero.parquet", 7, "LOAD_FAILED", 0),
    ]
    assert rows(table.stage_files(), "relative_path", "row_count", "footer") == [
        ("landing/a.snappy.parquet", 1, [("id", "bigint", True)]),
        ("landing/zero.parquet", None, None),
    ]


def test_symlinked_directory_is_not_reloaded_and_modified_file_is_reported(
    land, folder, table, tmp_path
):
    land("a.snappy.parquet", modified=1, id=[1])
    load_new_files(table, folder / "landing")
    (tmp_path / "mount").symlink_to(tmp_path / "landing")
    assert load_new_files(table, folder / "mount", report=pytest.fail) == 0

    land("a.snappy.parquet", modified=2, id=[2])
    land("b.snappy.parquet", id=[3])
    reports = []
    assert load_new_files(table, folder / "landing", report=reports.append) == 1
    assert reports == ["Changed after they were loaded: landing/a.snappy.parquet"]


def test_preserves_source_lineage_columns_including_nulls(land, landing, table):
    land("a.snappy.parquet", modified=1, id=[1])
    land("b.snappy.parquet", modified=2, id=[2, 3], ARRIVAL_NO=[70, None])
    load_new_files(table, landing)
    assert rows(table.read(), "id", "arrival_no") == [(1, 1), (2, 70), (3, None)]


def test_lineage_tracks_load_file_and_row_number_and_ledger_is_compacted(
    land, landing, table, monkeypatch
):
    monkeypatch.setattr(loading, "FILES_PER_SCAN", 1)
    monkeypatch.setattr(raw_table, "MAX_LEDGER_PARTS", 2)
    land("y.snappy.parquet", modified=1, id=[7, 7])
    for name, ids in [("z", [3]), ("b", [2, 1]), ("a", [0])]:
        land(f"{name}.snappy.parquet", id=ids)
        load_new_files(table, landing)
    lineage_df = read_row_lineage(table).withColumn(
        "name", substring("relative_path", 9, 1)
    )
    assert rows(
        lineage_df, "arrival_no", "id", "name", "row_no", "load_no", "rows_loaded"
    ) == [
        (1, 7, "y", 1, 1, 2),
        (2, 7, "y", 2, 1, 2),
        (3, 3, "z", 1, 1, 1),
        (4, 2, "b", 1, 2, 2),
        (5, 1, "b", 2, 2, 2),
        (6, 0, "a", 1, 3, 1),
    ]
    assert (len(table.loaded_files().inputFiles()), load_new_files(table, landing)) == (
        1,
        0,
    )


@pytest.mark.parametrize("plans", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"])
def test_backlog_arrival_numbers_follow_mtime_and_path_across_scans(
    spark, land, landing, table, monkeypatch, plans
):
    monkeypatch.setattr(loading, "FILES_PER_SCAN", 40)
    expected, next_arrival_no = [], 1
    for modified, path, n_rows in sorted(
        (1 + i * 7 % 10, f"{i}.snappy.parquet", i % 3) for i in range(70)
    ):
        land(
            path,
            modified=modified,
            id=pa.array(range(next_arrival_no, next_arrival_no + n_rows), pa.int64()),
        )
        expected.append((path, next_arrival_no, n_rows))
        next_arrival_no += n_rows
    with settings(spark, plans):
        load_new_files(table, landing)
    assert rows(
        table.loaded_files(), "path", "first_arrival_no", "rows_loaded"
    ) == sorted(expected)
    assert rows(table.read(), "id", "arrival_no") == [
        (i, i) for i in range(1, next_arrival_no)
    ]
    assert table.state().next_arrival_no == next_arrival_no
    assert len(set(rows(table.load_history(), "load_id"))) == len(expected)


def test_file_listing_uses_one_task_per_core_and_restores_session_config(spark, land):
    sc = spark.sparkContext
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    paths = [
        str(land(f"{i}.parquet", id=[i])) for i in range(sc.defaultParallelism + 40)
    ]

    def read_in_job_group(job_group):
        sc.setJobGroup(job_group, "")
        return read_files(spark, paths)

    with settings(spark, {conf_key: "3"}):
        read_files(spark, paths)
        assert spark.conf.get(conf_key) == "3"
        spark.conf.unset(conf_key)
        scans = run_concurrently(spark, [partial(read_in_job_group, "lookups")] * 3)
        assert spark.conf.get(conf_key, None) is None

    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("lookups")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [scan.count() for scan in scans] == [len(paths)] * 3
    assert (
        max(tracker.getStageInfo(stage).numTasks for stage in stages)
        == sc.defaultParallelism
    )
