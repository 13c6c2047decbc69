"""Tests for upserts into keyed tables and the materialized merged table."""

import re

import pytest
from pyspark.sql.functions import assert_true, col, lit

from landfall.operators.merge import merged
from landfall.plans.loading import load_new_files
from landfall.plans.maintenance import compact
from landfall.plans.upsert import upsert_new_loads, merged_table, upsert_changes
from landfall.sources import keyed_table
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.raw_table import RawTable
from tests.support import make_changes_df, make_df, physical_plan, rows, settings


def test_upsert_replaces_all_rows_for_matching_keys_and_compaction_preserves_data(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_UPDATES", 2)
    table = KeyedTable(folder, ["key"])
    batches = [
        [(1, 0), (1, 1), (None, 0)],
        [(1, 2)],
        [(None, 3), (2, 3), (2, 4)],
        [],
        [(2, 5)],
        [(3, 6)],
    ]
    expected = []
    for version, batch in enumerate(batches):
        table.upsert(make_df(spark, "key int, value int", *batch), version)
        expected = [row for row in expected if row[0] not in dict(batch)] + batch
        assert sorted(rows(table.read()), key=str) == sorted(expected, key=str)
    assert table.obsolete_folders()
    assert not any(
        old.split("/")[-1] in path
        for old in table.obsolete_folders()
        for path in table.read().inputFiles()
    )

    table.fold()
    assert sorted(rows(table.read()), key=str) == sorted(expected, key=str)
    assert "Join" not in physical_plan(table.read())


@pytest.mark.usefixtures("as_if_large")
def test_snapshot_is_not_shuffled_and_small_lookups_prune_buckets(spark, folder):
    table = KeyedTable(folder, ["id"])
    table.upsert(spark.range(50_000).withColumn("value", lit("old")), 0)
    table.upsert(spark.range(3).withColumn("value", lit("new")), 1)

    def find_bucketed_scan_ancestors(plan, ancestors=()):
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        if plan.nodeName().startswith("Scan") and plan.bucketedScan():
            yield ancestors
        for child in children:
            yield from find_bucketed_scan_ancestors(
                child, (*ancestors, plan.nodeName())
            )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for result in (table.rows_for(spark.range(10_000), before=2), table.read()):
            (node_names,) = find_bucketed_scan_ancestors(
                result._jdf.queryExecution().executedPlan()
            )
            assert not {"Exchange", "Sort"} & set(node_names)
        pruned_df = table.rows_for(spark.range(2, 4), before=2)
        assert re.search(
            "SelectedBucketsCount: [12] out of 8", physical_plan(pruned_df)
        )
    assert rows(pruned_df) == [(2, "new"), (3, "old")]


def test_repeated_or_failed_upsert_leaves_table_unchanged(spark, folder):
    table = KeyedTable(folder, ["id"])
    table.upsert(spark.range(2), 0)
    table.upsert(spark.range(9), 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull()), 1
        )
    assert rows(table.read()) == [(0,), (1,)]
    assert table.next_version() == 1


def test_upsert_skips_stale_and_replayed_changes_and_preserves_tombstones(
    spark, folder
):
    table = merged_table(folder)
    upsert_changes(
        table,
        make_changes_df(
            spark, (1, "5", "1"), (2, "5", "2", "old"), (3, "5", "2", "untouched")
        ),
    )
    second_batch = make_changes_df(
        spark, (1, "4", "4", "late"), (2, "6", "4", "new"), first_arrival=10
    )
    upsert_changes(table, second_batch)
    upsert_changes(table, second_batch)
    assert rows(table.read(), "id", "status", "etl_del_fl") == [
        (1, None, "Y"),
        (2, "new", "N"),
        (3, "untouched", "N"),
    ]
    assert rows(table.upserted(1), "id") == [(2,)]
    assert table.upserted(2).isEmpty()


def test_merged_table_schema_evolves_with_new_columns(spark, folder):
    table = merged_table(folder)
    upsert_changes(table, make_changes_df(spark, (1, "1", "2")))
    upsert_changes(
        table,
        make_changes_df(spark, (2, "1", "2"), first_arrival=2).withColumn(
            "channel", lit("web")
        ),
    )
    assert rows(table.read(), "id", "channel") == [(1, None), (2, "web")]


def test_incremental_upsert_reads_only_new_loads_and_matches_merged_view(spark, folder):
    raw = RawTable(folder / "raw")
    landing = folder / "landing"
    table = merged_table(folder / "merged")

    def load_changes(*records):
        make_changes_df(spark, *records).coalesce(1).write.mode("append").parquet(
            landing.path
        )
        load_new_files(raw, landing)

    load_changes((1, "5", "2", "first"), (2, "5", "2", "first"))
    upsert_new_loads(table, raw)
    upsert_new_loads(table, raw)
    load_changes((1, "6", "4", "second"))
    pending_df, _ = raw.read_loads(first=table.next_version())
    assert rows(pending_df, "status") == [("second",)]

    compact(raw)
    load_changes((2, "4", "4", "late"), (3, "1", "1"))
    upsert_new_loads(table, raw)
    assert rows(table.read().drop("sequence")) == rows(merged(raw.read()))
