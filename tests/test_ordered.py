"""Tests for sliced window functions and as-of joins against pure-Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from landfall.operators import ordered, skew
from tests.support import make_df, rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate rows with two hot keys (one of them null), many rare keys, and some null values."""
    rng = random.Random(7)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(60)}"]),
            sort_key,
            rng.choice([None, rng.randrange(999)]),
        )
        for sort_key in rng.sample(range(10 * n_rows), n_rows)
    ]


@pytest.mark.parametrize(
    ("descending", "carries_fit"), [(False, True), (True, True), (False, False)]
)
def test_scans_match_python_reference(spark, monkeypatch, descending, carries_fit):
    if not carries_fit:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    data = make_skewed_rows(3000)
    scans = {
        "position": ordered.position(),
        "size": ordered.group_size(),
        "sum": ordered.running_sum("value"),
        "max": ordered.running_max("value"),
        "min": ordered.running_min("value"),
        "previous": ordered.previous_row("value"),
        "next": ordered.next_row("value"),
    }
    df = make_df(spark, "key string, place int, value int", *data)
    result = ordered.scan_groups(df, ["key"], ["place"], scans, descending=descending)

    expected = {}
    for _, group_rows in groupby(
        sorted(data, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = sorted(group_rows, key=lambda row: row[1], reverse=descending)
        padded_values = [None, *[(value,) for *_, value in group], None]
        for index, (_, sort_key, _) in enumerate(group):
            frame_values = [
                value for *_, value in group[: index + 1] if value is not None
            ]
            running_aggs = (
                sum(frame_values),
                max(frame_values, default=None),
                min(frame_values, default=None),
            )
            expected[sort_key] = (
                index + 1,
                len(group),
                *running_aggs,
                padded_values[index],
                padded_values[index + 2],
            )
    assert result.columns == [*df.columns, *scans]
    assert sorted((row.place, row[3:]) for row in result.collect()) == sorted(
        expected.items()
    )


def test_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, -1).otherwise(col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = ordered.scan_groups(
            df, ["key"], ["id"], {"position": ordered.position()}
        )
        partition_stats = rows(
            result.groupBy(spark_partition_id()).agg(count("*"), F.max("position"))
        )
    assert max(max_position for *_, max_position in partition_stats) == 40_000
    assert max(size for _, size, _ in partition_stats) < 18_000


def test_tied_rows_get_distinct_positions(spark):
    df = spark.range(500).select(
        lit("hot").alias("key"), lit(None).cast("int").alias("place")
    )
    result = ordered.scan_groups(
        df, ["key"], ["place"], {"position": ordered.position()}
    )
    assert rows(result, "position") == [(position,) for position in range(1, 501)]


@pytest.mark.parametrize("copies_of_one_place", [0, 20_000])
def test_ties_are_deduplicated_before_scan_even_with_skewed_sort_key(
    spark, copies_of_one_place
):
    id_col = col("id")
    sort_key = when(id_col < 3000, id_col % 1000).otherwise(500)
    df = spark.range(3000 + copies_of_one_place).select(
        lit("hot").alias("key"), sort_key.alias("place"), "id"
    )
    scans = {"position": ordered.position(), "previous": ordered.previous_row("id")}
    result = ordered.scan_groups(df, ["key"], ["place"], scans, of_ties_keep=["id"])
    expected_ids = [
        2999 + copies_of_one_place if i == 2500 and copies_of_one_place else i
        for i in range(2000, 3000)
    ]
    assert rows(result, "position", "id", "previous.id") == list(
        zip(range(1, 1001), expected_ids, [None, *expected_ids])
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_python_reference(spark, strictly_before):
    rng = random.Random(3)

    def make_rows(n_rows):
        times = [None, *range(40)]
        return [
            (rng.choice([1, 1, 1, 2, rng.randrange(50), None]), rng.choice(times), i)
            for i in range(n_rows)
        ]

    def get_values_as_of(key, time):
        if key is None or time is None:
            return []
        cutoff = time - 1 if strictly_before else time
        return [
            value
            for history_key, ts, value in history
            if history_key == key and ts is not None and ts <= cutoff
        ]

    facts, history = make_rows(700), make_rows(500)
    joined = ordered.as_of_join(
        make_df(spark, "key int, time int, fact int", *facts),
        make_df(spark, "key int, time int, value int", *history),
        ["key"],
        "time",
        {
            "greatest": ordered.running_max("value"),
            "total": ordered.running_sum("value"),
        },
        strictly_before=strictly_before,
    )
    expected = [
        (
            i,
            max(get_values_as_of(key, ts), default=None),
            sum(get_values_as_of(key, ts)),
        )
        for key, ts, i in facts
    ]
    assert rows(joined, "fact", "greatest", "total") == expected
