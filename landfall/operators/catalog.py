"""Catalog queries for each feed's raw and merged schemas, including checks for missing or stale views."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    every,
    isnotnull,
    lit,
    some,
    sort_array,
    transform,
    upper,
)

from landfall.functions import names
from landfall.functions.changes import REQUIRED_COLUMNS, CDC_METADATA_COLUMNS
from landfall.functions.clock import timestamp_literal
from landfall.operators.ordered import position, scan_groups
from landfall.operators.skew import materialize_if_large, lookup_join

REBUILD_WINDOW = timedelta(days=1)


def get_raw_objects(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog entries in each feed's raw schema, with their ``feed_id``."""
    return _get_schema_objects(feeds, catalog, "raw_schema")


def raw_tables(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the permanent base tables in each feed's raw schema."""
    return get_raw_objects(
        feeds, catalog.filter((col("table_type") == names.BASE_TABLE) & _is_permanent())
    )


def get_merged_views(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the views in each feed's merged schema."""
    return _get_schema_objects(
        feeds, catalog.filter(col("table_type") == names.VIEW), "merged_schema"
    )


def find_views_to_rebuild(
    feeds: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Find raw tables with no merged view or with a DDL change in the last day, and assign a build order."""
    table_keys = ["feed_id", "table_name"]
    tables = get_raw_objects(
        feeds, catalog.filter(col("table_type") == names.BASE_TABLE)
    )
    to_rebuild = (
        tables.select(*table_keys, _has_recent_ddl(as_of).alias("recent"))
        .unionByName(
            get_merged_views(feeds, catalog).select(*table_keys),
            allowMissingColumns=True,
        )
        .groupBy(*table_keys)
        .agg(
            every(isnotnull("recent")).alias("no_view"),
            some("recent").alias("recent_ddl"),
        )
        .filter(col("no_view") | col("recent_ddl"))
    )
    ranked = scan_groups(
        materialize_if_large(to_rebuild),
        ["feed_id"],
        ["table_name"],
        {"build_order": position()},
        descending=True,
    )
    return ranked.withColumn("build_order", col("build_order").cast("int"))


def unmergeable_tables(feeds: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find raw tables that are missing ``id`` or a CDC column required to build a merged view."""
    missing_columns = array_except(_upper_names(REQUIRED_COLUMNS), _column_names())
    return (
        raw_tables(feeds, catalog)
        .select(
            "feed_id",
            "table_name",
            array_size(missing_columns).alias("n_missing"),
            array_join(missing_columns, ",").alias("missing_columns"),
        )
        .filter(col("n_missing") > 0)
    )


def find_stale_views(
    feeds: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Find merged views missing columns from their raw table, flagged ``overlooked`` if no rebuild is due."""
    table_keys = ["feed_id", "table_name"]
    expected = raw_tables(feeds, catalog).select(
        *table_keys,
        array_except(_column_names(), _upper_names(CDC_METADATA_COLUMNS)).alias(
            "wanted"
        ),
        (~_has_recent_ddl(as_of)).alias("overlooked"),
    )
    actual = get_merged_views(feeds, catalog.filter(_is_permanent())).select(
        *table_keys, _column_names().alias("shown")
    )
    missing_columns = sort_array(array_except("wanted", "shown"))
    return (
        expected.join(actual, table_keys)
        .filter(array_size(missing_columns) > 0)
        .select(
            *table_keys,
            array_join(missing_columns, ",").alias("missing_columns"),
            "overlooked",
        )
    )


def derived_names(feeds: DataFrame) -> DataFrame:
    """Derive each feed's environment, center and shared table names, and compare the loader and monitor rules."""
    database = col("database_name")
    schema = col("raw_schema")
    env = names.loader_environment(database)
    center = names.loader_center(schema)
    monitor_env = names.monitor_environment(database)
    monitor_center = names.monitor_center(schema)
    return feeds.select(
        "feed_id",
        env.alias("env"),
        center.alias("center"),
        concat(upper(center), lit(names.LOG_TABLE_SUFFIX)).alias("log_table"),
        concat(upper(center), lit(names.AUDIT_TABLE_SUFFIX)).alias("audit_table"),
        monitor_env.alias("monitor_env"),
        monitor_center.alias("monitor_center"),
        ((env == monitor_env) & upper(center).eqNullSafe(monitor_center)).alias(
            "rules_agree"
        ),
    )


def _get_schema_objects(
    feeds: DataFrame, catalog: DataFrame, schema_column: str
) -> DataFrame:
    schemas = feeds.select(
        "feed_id",
        col("database_name").alias("table_catalog"),
        col(schema_column).alias("table_schema"),
    )
    return lookup_join(
        catalog, schemas, ["table_catalog", "table_schema"], spread_by=["table_name"]
    )


def _is_permanent() -> Column:
    return col("is_temporary") == "NO"


def _has_recent_ddl(as_of: datetime) -> Column:
    return coalesce(
        col("last_ddl") > timestamp_literal(as_of - REBUILD_WINDOW), lit(False)
    )


def _column_names() -> Column:
    return transform(
        coalesce(array_compact("column_names"), array()), lambda name: upper(name)
    )


def _upper_names(columns: tuple[str, ...]) -> Column:
    return lit([name.upper() for name in columns])
