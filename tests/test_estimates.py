"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from landfall.operators import volume
from landfall.queries.sql_fragments import ALL_CHANGES
from landfall.queries.volume import approx_delivery_delay, approx_distinct_ids
from tests.support import rows, run_sql

COMMIT_DATE_SQL = "epoch_ms(gwcbi___payload_ts_ms)::DATE"


@pytest.fixture(params=["export", "odd_export", "empty_export"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_count_is_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        f"""SELECT table_name, period, count(*), count(DISTINCT id)
            FROM (SELECT *, unnest([{COMMIT_DATE_SQL}::VARCHAR, 'ALL']) AS period FROM {ALL_CHANGES})
            WHERE id IS NOT NULL AND period IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    for (*group, estimate), (*expected, exact_count) in zip(
        rows(approx_distinct_ids(spark, data_dir)), exact, strict=True
    ):
        assert group == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_count_is_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).select(
        lit("T").alias("table_name"),
        (col("id") % 400_000).alias("id"),
        lit(0).alias("gwcbi___payload_ts_ms"),
    )
    assert (
        rows(volume.estimate_distinct_ids(df), "approx_ids")
        == [(pytest.approx(400_000, rel=0.03),)] * 2
    )


def test_delay_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    _, exact = run_sql(
        f"""SELECT table_name, {COMMIT_DATE_SQL}, list_sort(list(gwcbi___connector_ts_ms - gwcbi___payload_ts_ms))
            FROM {ALL_CHANGES} WHERE gwcbi___connector_ts_ms + gwcbi___payload_ts_ms IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    for estimate, (table, day, delays) in zip(
        rows(approx_delivery_delay(spark, data_dir)), exact, strict=True
    ):
        assert (*estimate[:3], estimate[-1]) == (table, day, len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[3:6]):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert any(
                abs(rank - quantile * len(delays)) <= 0.005 * len(delays) + 1
                for rank in ranks
            )


def test_finds_hot_id_spread_across_partitions_of_mostly_unique_ids(spark):
    id_col = col("id")
    df = spark.range(0, 100_000, 1, 16).select(
        when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .otherwise(id_col)
        .alias("id")
    )
    assert rows(volume.find_hot_ids(df)) == [(-1, 1000, 100_000)]
