"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.functions.changes import COMMIT_MS, OPERATION, SEQUENCE_HEX
from landfall.session import create_local_df

# Treat every input as too large to broadcast, so joins are salted and skewed groups are split as on a cluster.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# A time zone with a DST transition within the export's date range.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}

CHANGE_SCHEMA = """
    arrival_no bigint, id bigint, gwcbi___operation string, gwcbi___seqval_hex string, gwcbi___seqval string,
    gwcbi___lsn string, gwcbi___tx_id string, gwcbi___payload_ts_ms bigint, gwcbi___connector_ts_ms bigint,
    status string, amount bigint"""


def make_df(spark: SparkSession, schema: str, *values: tuple) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(spark, [dict(zip(columns, row)) for row in values], schema)


def make_changes_df(
    spark: SparkSession, *values: tuple, first_arrival: int = 1
) -> DataFrame:
    """Build a CDC DataFrame from ``(id, sequence, operation, status, amount, commit time)`` tuples in arrival order."""
    columns = ("id", SEQUENCE_HEX, OPERATION, "status", "amount", COMMIT_MS)
    numbered_rows = enumerate(values, start=first_arrival)
    return create_local_df(
        spark,
        [dict(zip(columns, row), arrival_no=i) for i, row in numbered_rows],
        CHANGE_SCHEMA,
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, optionally selecting only ``columns``."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(value is None, value) for value in row]
    )


def stop(*_arguments) -> None:
    """Raise an error to simulate a crash."""
    raise RuntimeError("stopped")


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    actual = _to_multiset(df.collect())
    expected = _to_multiset(expected_rows)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _to_multiset(records: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_normalize_value, record)) for record in records)


def _normalize_value(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{round(value, 7):.9g}")
