"""Tests that compaction, archiving and quarantine preserve every row."""

from datetime import datetime
from functools import partial
from unittest.mock import patch

import pytest

from landfall.errors import ConcurrentWriteError, RowCountError
from landfall.operators.merge import merged
from landfall.plans.loading import load_new_files
from landfall.plans.maintenance import (
    archive,
    archive_table,
    compact,
    daily_control_totals,
    quarantine,
)
from landfall.plans.repair import repair
from landfall.session import run_concurrently
from landfall.sources import append_table
from landfall.sources.append_table import AppendTable
from landfall.sources.dataset import read_table
from landfall.sources.raw_table import RawTable
from tests.support import make_df, rows

CUTOFF = datetime(2025, 3, 8)


@pytest.fixture
def coverages(spark, odd_export):
    return read_table(spark, odd_export, "coverage_changes")


@pytest.fixture
def table(folder, coverages):
    raw_table = RawTable(folder / "raw")
    coverages.repartition(8).write.parquet((folder / "landing").path)
    load_new_files(raw_table, folder / "landing")
    return raw_table


def test_compaction_writes_one_file_per_date_partition_and_preserves_rows_and_ledger(
    folder, table, coverages
):
    assert max(rows(daily_control_totals(table, "limitamount"), "n_files")) > (1,)
    compact(table)
    assert set(rows(daily_control_totals(table, "limitamount"), "n_files")) == {(1,)}
    assert all("/commit_date=" in path for path in table.read().inputFiles())
    assert rows(table.read()) == rows(coverages)
    assert load_new_files(table, folder / "landing") == 0
    compact(table)
    (obsolete_path,) = table.obsolete_folders()
    assert obsolete_path.endswith("raw/00000000")


def test_compaction_preserves_data_column_with_same_name_as_partition_column(
    spark, folder
):
    raw_table = RawTable(folder / "raw")
    make_df(spark, "commit_date string", ("someday",)).write.parquet(
        (folder / "landing").path
    )
    load_new_files(raw_table, folder / "landing")
    compact(raw_table)
    assert raw_table.obsolete_folders()
    assert rows(raw_table.read(), "commit_date") == [("someday",)]


def test_compaction_aborts_on_row_count_mismatch(table, coverages):
    coverages.limit(1).write.mode("append").parquet(
        f"{table.folder.path}/00000000/0000000001"
    )
    original_files = table.read().inputFiles()
    with pytest.raises(RowCountError):
        compact(table)
    assert sorted(table.read().inputFiles()) == sorted(original_files)


def test_append_table_compaction_preserves_rows_in_one_file_and_allows_further_appends(
    spark, folder
):
    log = AppendTable(folder, "id bigint")
    assert log.read().isEmpty()
    for start in (0, 2, 4):
        log.append(spark.range(start, start + 2))
        log.compact()
    assert rows(log.read()) == [(i,) for i in range(6)]
    (compacted_file,) = log.read().inputFiles()
    assert len(log.obsolete_folders()) == 4
    assert compacted_file.split("/")[-3] not in [
        path.split("/")[-1] for path in log.obsolete_folders()
    ]


def test_empty_append_leaves_no_files(spark, folder, tmp_path):
    assert AppendTable(folder, "id bigint").append(spark.range(0)).isEmpty()
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_concurrent_appends_all_commit_and_small_file_compaction_skips_large_file(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(append_table, "_COMMITS_PER_GROUP", 7)
    log = AppendTable(folder, "id bigint")
    (large_file,) = log.append(spark.range(30, 100_000, numPartitions=1)).inputFiles()
    run_concurrently(
        spark, [partial(log.append_records, [{"id": i}]) for i in range(30)]
    )
    log.compact_small_parts()
    assert large_file in log.read().inputFiles() and len(log.read().inputFiles()) == 2
    assert rows(log.read()) == [(i,) for i in range(100_000)]


def test_compaction_preserves_concurrent_load_and_next_compaction_is_incremental(
    folder, table, coverages
):
    def load_extra_row():
        coverages.limit(1).write.mode("append").parquet((folder / "landing").path)
        return load_new_files(table, folder / "landing")

    n_rows = coverages.count()
    original_swap = table.swap
    with patch.object(
        table, "swap", lambda *args: (load_extra_row(), original_swap(*args))
    ):
        compact(table)
    compacted_files = {
        path for path in table.read().inputFiles() if "/commit_date=" in path
    }
    assert (table.read().count(), len(table.read().inputFiles())) == (
        n_rows + 1,
        len(compacted_files) + 1,
    )

    coverages.limit(1).write.mode("append").parquet((folder / "landing").path)
    assert (
        load_new_files(
            table, folder / "landing", check=lambda _written_df: compact(table)
        )
        == 1
    )
    assert compacted_files < set(table.read().inputFiles())
    assert table.read().count() == table.state().row_count == n_rows + 2


def test_archiving_shrinks_raw_table_and_preserves_merged_view_and_audited_count(
    folder, table, coverages
):
    archive_table(table, CUTOFF)
    state = table.state()
    assert (
        table.read().count()
        == state.row_count
        < state.audited_rows
        == coverages.count()
    )
    assert rows(table.read().union(table.read_archive())) == rows(coverages)
    assert rows(merged(table.read())) == rows(merged(coverages))
    assert set(rows(repair(table, folder / "landing"), "action")) == {("KEPT",)}


def test_archiving_preserves_rows_and_merged_view_and_is_idempotent(folder, coverages):
    retained_df, archived_df = archive(coverages, CUTOFF, folder / "first")
    assert not archived_df.isEmpty()
    assert rows(retained_df.union(archived_df)) == rows(coverages)
    assert rows(merged(retained_df)) == rows(merged(coverages))
    assert archive(retained_df, CUTOFF, folder / "second").set_aside.isEmpty()


def test_quarantine_routes_each_row_intact_to_one_output_and_rejects_overwrite(
    folder, coverages
):
    valid_df, invalid_df = quarantine(coverages, folder / "checked")
    with pytest.raises(ConcurrentWriteError):
        quarantine(coverages.limit(1), folder / "checked")
    assert not valid_df.isEmpty()
    assert all(faults for (faults,) in rows(invalid_df, "faults"))
    assert rows(valid_df.union(invalid_df.drop("faults"))) == rows(coverages)
