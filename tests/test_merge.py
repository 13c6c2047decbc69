"""Tests for CDC deduplication order and the contents of the merged view."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from landfall.errors import MissingColumnsError
from landfall.operators.merge import mark_superseded, merged, build_merged_view_query
from landfall.queries.merged import merged_policies
from landfall.sources.dataset import read_table
from tests.support import make_changes_df, physical_plan, rows, settings


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ("100", "ff"),
        (None, "f" * 32),
        ("a", "B"),
        ("1 ", "f"),
        ("1", ""),
        ("0" * 31 + "2", "0" * 31 + "1ff"),
    ],
)
def test_highest_padded_sequence_takes_precedence_over_arrival_order(
    spark, winner, loser
):
    assert rows(
        merged(
            make_changes_df(spark, (1, winner, "4", "won"), (1, loser, "4", "lost"))
        ),
        "status",
    ) == [("won",)]


def test_arrival_order_breaks_sequence_ties_and_null_ids_are_deduplicated(spark):
    changes_df = make_changes_df(
        spark, (None, "0a", "4", "first"), (None, "a", "4", "second")
    )
    assert rows(merged(changes_df), "id", "status") == [(None, "second")]


def test_delete_sets_soft_delete_flag_and_later_insert_clears_it(spark):
    changes_df = make_changes_df(
        spark,
        (1, "1", "2"),
        (1, "2", "1"),
        (2, "1", "1"),
        (2, "2", "2"),
        (3, "1", None),
    )
    assert rows(merged(changes_df), "id", "etl_del_fl") == [
        (1, "Y"),
        (2, "N"),
        (3, "N"),
    ]


def test_cdc_metadata_columns_are_dropped_case_insensitively_and_arrival_no_is_optional(
    spark,
):
    changes_df = (
        make_changes_df(spark, (1, "1", "2"))
        .drop("arrival_no")
        .withColumnRenamed("status", "a.b")
    )
    uppercase_df = changes_df.toDF(*[name.upper() for name in changes_df.columns])
    assert merged(uppercase_df).columns == [
        "ID",
        "GWCBI___OPERATION",
        "A.B",
        "AMOUNT",
        "etl_del_fl",
    ]


@pytest.mark.parametrize("column", ["id", "gwcbi___lsn", "gwcbi___operation"])
def test_missing_required_cdc_column_raises(spark, column):
    with pytest.raises(MissingColumnsError, match=column):
        merged(make_changes_df(spark).drop(column))


def test_merged_view_sql_matches_dataframe_operator(spark, odd_export):
    changes_df = read_table(spark, odd_export, "account_changes")
    assert rows(
        spark.sql(build_merged_view_query("{raw}", changes_df.columns), raw=changes_df)
    ) == rows(merged(changes_df))


def test_merge_deduplicates_before_its_only_shuffle_and_allows_predicate_pushdown(
    spark, export
):
    plan = physical_plan(
        merged_policies(spark, export).filter(col("id") == 5).select("status")
    )
    assert plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan
    assert "EqualTo(id,5)" in plan
    assert "description" not in plan


@pytest.mark.parametrize("first_arrival", [-70, 0, 2**63 - 200])
def test_changes_before_cutoff_are_superseded_except_latest_per_id(
    spark, first_arrival
):
    changes_df = make_changes_df(
        spark,
        *[(i // 3, f"{i:x}", "4", None, i, 0) for i in range(198)],
        first_arrival=first_arrival,
    )
    marked_df = mark_superseded(changes_df, datetime(2000, 1, 1))
    assert marked_df.columns == [*changes_df.columns, "superseded"]
    assert rows(marked_df, "amount", "superseded") == [
        (i, i % 3 != 2) for i in range(198)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_null_and_repeated_arrival_numbers_do_not_drop_or_duplicate_rows(spark):
    changes_df = make_changes_df(
        spark,
        (1, "1", "2", "replaced", 1, 0),
        (1, "2", "4", "no arrival", None, 0),
        (2, "1", "2", "same arrival", 2, 0),
        (3, "1", "2", "same arrival", 2, 0),
        (3, "0", "2", "undated", 3, None),
    ).withColumn("arrival_no", col("amount"))
    assert rows(
        mark_superseded(changes_df, datetime(2000, 1, 1)), "id", "status", "superseded"
    ) == [
        (1, "no arrival", False),
        (1, "replaced", True),
        (2, "same arrival", False),
        (3, "same arrival", False),
        (3, "undated", False),
    ]


def test_mark_superseded_does_not_shuffle_table_above_broadcast_threshold(
    spark, export
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = physical_plan(
            mark_superseded(
                read_table(spark, export, "policy_changes"), datetime(2025, 3, 8)
            )
        )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
