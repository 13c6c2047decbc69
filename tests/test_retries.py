"""Tests that results stay correct when tasks fail mid-partition and Spark retries them."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, count_distinct, floor, least, lit, when

from landfall.operators.ordered import position, scan_groups
from landfall.operators.skew import lookup_join
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.raw_table import LoadBatch, RawTable
from tests.support import make_df, rows

ROW_COUNT = 50_000


@pytest.fixture
def flaky_numbers(spark):
    """Return a range DataFrame whose tasks each fail on their first attempt, after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")

    df = spark.range(0, ROW_COUNT, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    return df.withColumn("key", least(col("id") % 4, lit(1)))


def test_append_writes_each_row_exactly_once(spark, folder, flaky_numbers):
    table = RawTable(folder)
    table.create(flaky_numbers.schema)
    assert table.append([LoadBatch(flaky_numbers)]) == ROW_COUNT
    assert table.read().distinct().count() == ROW_COUNT


def test_upsert_writes_each_row_exactly_once(folder, flaky_numbers):
    table = KeyedTable(folder, ["id"])
    for version in range(2):
        table.upsert(flaky_numbers, version)
    assert rows(table.read().agg(count("*"), count_distinct("id"))) == [
        (ROW_COUNT, ROW_COUNT)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sliced_windows_and_salted_joins_are_correct_after_retries(
    spark, flaky_numbers
):
    numbered = scan_groups(flaky_numbers, ["key"], ["id"], {"position": position()})
    quotient = floor(col("id") / 4)
    expected = when(col("key") == 0, quotient + 1).otherwise(col("id") - quotient)
    assert rows(numbered.groupBy(col("position") == expected).count()) == [
        (True, ROW_COUNT)
    ]

    labels = make_df(spark, "key bigint, label string", (0, "rare"), (1, "hot"))
    joined = lookup_join(flaky_numbers, labels, ["key"], spread_by=["id"])
    assert rows(joined.groupBy("label").count()) == [
        ("hot", ROW_COUNT * 3 // 4),
        ("rare", ROW_COUNT // 4),
    ]
