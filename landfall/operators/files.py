"""Queries over landed files and the load ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc_nulls_first,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from landfall.functions.amounts import total
from landfall.functions.clock import timestamp_literal, minutes_between, seconds_between
from landfall.functions.names import (
    INFERABLE_SUFFIX,
    LOADABLE_SUFFIX,
    is_table_file,
    second_segment,
    table_name_from_path,
    top_folder,
)
from landfall.operators.latest import top_n_per_group
from landfall.operators.ordered import group_size, position, scan_groups
from landfall.operators.skew import materialize_if_large

# File load attempt statuses.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"

SMALL_FILE_BYTES = 1 << 20


def newest_first_order() -> list[Column]:
    """Return the sort order for selecting a schema file: newest first, with the path as tiebreaker."""
    return [desc_nulls_first("last_modified"), asc("relative_path")]


def filter_successful_loads(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to successful load attempts."""
    return ledger.filter(col("status") == LOADED)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Summarize the loadable, schema-inferable, small and unreadable files in each table folder."""
    is_loadable = is_table_file(LOADABLE_SUFFIX)
    size = col("size_bytes")
    return (
        files.filter(is_table_file())
        .groupBy("feed_id", top_folder().alias("folder"))
        .agg(
            count("*").alias("n_files"),
            count_if(is_table_file(INFERABLE_SUFFIX)).alias("n_inferable"),
            count_if(is_loadable).alias("n_loadable"),
            total(when(is_loadable, size)).alias("total_bytes"),
            total(when(is_loadable, col("row_count"))).alias("total_rows"),
            count_if(is_loadable & (size < SMALL_FILE_BYTES)).alias("n_small"),
            count_if(is_loadable & isnull("footer")).alias("n_unreadable"),
            F.max(when(is_loadable, col("last_modified"))).alias("newest_modified"),
        )
    )


def get_latest_file_per_subfolder(files: DataFrame) -> DataFrame:
    """Return the latest CDC file in each schema fingerprint subfolder of each table."""
    candidates = _filter_inferable_files(files).withColumn(
        "subfolder", second_segment()
    )
    group_keys = ["feed_id", "folder", "subfolder"]
    latest = top_n_per_group(
        candidates, group_keys, [*newest_first_order(), asc("file_id")]
    )
    return latest.select(*group_keys, "file_id", "relative_path", "last_modified")


def select_schema_files(files: DataFrame) -> DataFrame:
    """Select the latest CDC file in each table folder; its footer defines the table's schema."""
    latest = top_n_per_group(
        _filter_inferable_files(files),
        ["feed_id", "folder"],
        [*newest_first_order(), asc("file_id")],
    )
    return latest.select(
        "feed_id", "folder", col("relative_path").alias("schema_file"), "footer"
    )


def aggregate_attempts_per_file(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger to one row per file so that heavily retried files do not skew joins."""
    status = col("status")
    return ledger.groupBy("file_id").agg(
        count_if(status == LOADED).alias("n_loads"),
        count_if(status == LOAD_FAILED).alias("n_failed"),
    )


def pending(files: DataFrame, ledger: DataFrame, as_of: datetime) -> DataFrame:
    """Return loadable files that have not been loaded yet, with their failed attempt count and wait time."""
    return (
        files.filter(is_table_file(LOADABLE_SUFFIX))
        .join(aggregate_attempts_per_file(ledger), "file_id", "left")
        .fillna(0, ["n_loads", "n_failed"])
        .filter(col("n_loads") == 0)
        .select(
            "file_id",
            "feed_id",
            table_name_from_path(),
            "relative_path",
            "size_bytes",
            "n_failed",
            minutes_between(col("last_modified"), timestamp_literal(as_of)).alias(
                "waiting_minutes"
            ),
        )
    )


def find_duplicate_loads(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find files loaded more than once, with the number of rows added by loads after the first."""
    first_load_rows = min_by("rows_loaded", struct("load_time", "load_id"))
    duplicates = (
        filter_successful_loads(ledger)
        .groupBy("file_id")
        .agg(
            count("*").alias("n_loads"),
            F.min("load_time").alias("first_load_time"),
            F.max("load_time").alias("last_load_time"),
            (F.sum("rows_loaded") - first_load_rows).alias("surplus_rows"),
        )
        .filter(col("n_loads") > 1)
    )
    return files.select("file_id", "feed_id", "relative_path").join(
        duplicates, "file_id", "right"
    )


def compute_load_latency(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from file arrival to first successful load, per raw table."""
    first_loads = (
        filter_successful_loads(ledger)
        .groupBy("file_id")
        .agg(F.min("load_time").alias("load_time"))
    )
    latencies = (
        files.filter(is_table_file() & isnotnull("last_modified"))
        .join(first_loads, "file_id")
        .select(
            "feed_id",
            table_name_from_path(),
            "file_id",
            seconds_between("last_modified", "load_time").alias("wait"),
        )
    )
    table_keys = ["feed_id", "table_name"]
    rank_scans = {"rank": position(), "size": group_size()}

    def percentile(percent: int) -> Column:
        reaches_percentile = col("rank") * 100 >= col("size") * percent
        return F.min(when(reaches_percentile, col("wait"))).cast("double")

    return (
        scan_groups(
            materialize_if_large(latencies), table_keys, ["wait", "file_id"], rank_scans
        )
        .groupBy(*table_keys)
        .agg(
            count("*").alias("n_files"),
            percentile(50).alias("p50_seconds"),
            percentile(95).alias("p95_seconds"),
            percentile(100).alias("max_seconds"),
        )
    )


def _filter_inferable_files(files: DataFrame) -> DataFrame:
    return files.filter(is_table_file(INFERABLE_SUFFIX)).withColumn(
        "folder", top_folder()
    )
