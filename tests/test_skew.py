"""Tests for salted joins and the size check that guards every broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from landfall.operators.relations import find_root_ancestors
from landfall.operators.skew import is_small, lookup_join
from landfall.sources.storage import store
from tests.support import make_df, physical_plan, rows, settings


@pytest.fixture
def facts(spark):
    join_key = when(col("id") % 2 == 0, 1).when(col("id") % 5 > 0, col("id") % 300)
    return spark.range(20_000).select(join_key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key bigint, label string",
        (1, "twin"),
        (None, "null"),
        *[(n, str(n)) for n in range(200)],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    assert rows(lookup_join(facts, lookup, ["key"], ["id"], how)) == rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark, facts, lookup):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = lookup_join(
            facts, lookup.dropDuplicates(["key"]), ["key"], ["id"], "left"
        )
        sizes = [
            size
            for _, size, _ in rows(
                joined.groupBy(spark_partition_id()).agg(count("*"), F.max("label"))
            )
        ]
    assert sum(sizes) == 20_000
    assert max(sizes) < 6_000


def test_lookup_is_broadcast_only_within_size_threshold(spark, facts, lookup):
    large_lookup = spark.range(10**9).withColumnRenamed("id", "key")
    assert is_small(lookup)
    assert not is_small(large_lookup)
    assert not is_small(lookup.join(large_lookup, "key").limit(1))
    assert "BuildRight" in physical_plan(
        lookup_join(facts, lookup, ["key"], ["id"], "left")
    )
    assert "Broadcast" not in physical_plan(
        lookup_join(facts, large_lookup, ["key"], ["id"], "left")
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark, folder):
    lookup_df = store(
        spark.range(1000).toDF("key").withColumn("text", lit("x" * 100_000)),
        folder / "lookup",
    )
    fact_df = spark.range(5_000_000).withColumn("key", col("id"))
    assert is_small(lookup_df)
    assert "BroadcastHashJoin" not in physical_plan(
        lookup_join(fact_df, lookup_df, ["key"], ["id"], "left")
    )
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(fact_df, lookup_df.drop("text"), ["key"], ["id"], "left")
    )


def test_find_root_ancestors_handles_long_chains_cycles_and_deleted_parents(spark):
    chain = [(n, n - 1, True) for n in range(1, 71)]
    edge_cases = [
        (0, None, False),
        (100, 101, True),
        (101, 100, True),
        (102, 100, True),
        (103, 103, True),
    ]
    resolved = find_root_ancestors(
        make_df(
            spark, "id bigint, parent_id bigint, is_live boolean", *chain, *edge_cases
        )
    )
    expected_cycle_rows = [(n, None, None, True) for n in range(100, 104)]
    assert (
        rows(resolved)
        == [(n, 1, n - 1, False) for n in range(1, 71)] + expected_cycle_rows
    )
