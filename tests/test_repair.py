"""Tests for repairing a raw table from its source files."""

from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest

from landfall.operators.files import find_duplicate_loads
from landfall.plans.loading import load_new_files
from landfall.plans.maintenance import compact
from landfall.plans.repair import repair
from landfall.sources import landing as landing_zone
from landfall.sources.raw_table import LoadBatch
from tests.support import make_df, rows, stop


def test_repair_reconciles_rows_per_file_and_is_atomic_and_idempotent(
    spark, land, landing, table
):
    existing_rows = [
        (1, 1, "a"),
        (3, 3, "c"),
        (3, 3, "c"),
        (4, 4, "d"),
        (4, 4, "d"),
        (5, 6, "wrong"),
        (9, 9, "no file"),
    ]
    corrupt_df = make_df(
        spark, "file_id bigint, arrival_no bigint, value string", *existing_rows
    )
    table.create(corrupt_df.schema)
    table.append([LoadBatch(corrupt_df)])
    for file_id, arrivals, values in [
        (1, [1], "a"),
        (2, [2], "b"),
        (3, [3], "c"),
        (4, [4, 5], "dd"),
        (5, [6], "e"),
    ]:
        land(
            f"{file_id}.parquet",
            file_id=[file_id] * len(arrivals),
            arrival_no=arrivals,
            value=list(values),
        )

    with pytest.raises(RuntimeError, match="stopped"):
        repair(table, landing, check=stop)
    assert rows(table.read()) == existing_rows
    assert rows(repair(table, landing)) == [
        (1, "KEPT", 1, 1),
        (2, "LOADED", 1, 0),
        (3, "REPLACED", 1, 2),
        (4, "REPLACED", 2, 2),
        (5, "REPLACED", 1, 1),
        (9, "NO_FILE", None, 1),
    ]
    assert rows(table.read(), "arrival_no", "value") == [
        *enumerate("abcdde", start=1),
        (9, "no file"),
    ]

    state = table.state()
    assert (state.row_count, load_new_files(table, landing)) == (7, 0)
    assert set(rows(repair(table, landing), "action")) == {("KEPT",), ("NO_FILE",)}
    assert table.state() == state


def test_repair_reloads_rewritten_file_and_preserves_other_parts_and_arrival_numbers(
    land, landing, table
):
    land("a.snappy.parquet", id=[1, 2])
    load_new_files(table, landing)
    compact(table)
    compacted_files = set(table.read().inputFiles())
    land("b.parquet", modified=1, id=[3])
    land("c.parquet", modified=2, id=[4])
    load_new_files(table, landing)
    land("b.parquet", id=[5, 6])

    assert rows(repair(table, landing), "action") == [
        ("KEPT",),
        ("KEPT",),
        ("REPLACED",),
    ]
    assert rows(table.read(), "id", "arrival_no") == [
        (1, 1),
        (2, 2),
        (4, 4),
        (5, 5),
        (6, 6),
    ]
    assert compacted_files <= set(table.read().inputFiles())
    assert load_new_files(table, landing, report=pytest.fail) == 0
    assert find_duplicate_loads(table.stage_files(), table.load_history()).isEmpty()


def test_repair_records_loaded_file_missing_from_ledger_without_rereading(
    spark, land, landing, table
):
    existing_df = make_df(spark, "file_id bigint, arrival_no bigint", (1, 1))
    table.create(existing_df.schema)
    table.append([LoadBatch(existing_df)])
    land(
        "sound.parquet",
        modified=1,
        file_id=[1],
        arrival_no=[1],
        unused=pa.array([None], pa.string()),
    )
    land("missed.parquet", modified=2, file_id=[2], arrival_no=[2])

    with patch.object(
        landing_zone, "read_files", wraps=landing_zone.read_files
    ) as read_files:
        assert rows(repair(table, landing), "file_id", "action") == [
            (1, "KEPT"),
            (2, "LOADED"),
        ]
    read_counts = Counter(
        path.rpartition("/")[2]
        for call in read_files.call_args_list
        for path in call.args[1]
    )
    assert rows(table.read(), "file_id", "arrival_no", "unused") == [
        (1, 1, None),
        (2, 2, None),
    ]
    assert rows(table.loaded_files(), "first_arrival_no", "path") == [
        (1, "sound.parquet"),
        (2, "missed.parquet"),
    ]
    assert load_new_files(table, landing) == 0
    assert read_counts == {"sound.parquet": 1, "missed.parquet": 2}


def test_repair_adds_only_missing_rows_from_file_with_multiple_file_ids(
    spark, land, landing, table
):
    existing_df = make_df(spark, "file_id bigint, arrival_no bigint", (1, 1), (3, 3))
    table.create(existing_df.schema)
    table.append([LoadBatch(existing_df)])
    land("mixed.parquet", file_id=[1, 2], arrival_no=[1, 2])
    land("sound.parquet", file_id=[3], arrival_no=[3])
    repair(table, landing)
    assert rows(table.read()) == [(1, 1), (2, 2), (3, 3)]
