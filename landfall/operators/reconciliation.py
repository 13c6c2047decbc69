"""Trace row count discrepancies to redelivered changes, the load ledger or individual files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    try_subtract,
    when,
    zeroifnull,
)

from landfall.functions.changes import ARRIVAL, COMMIT_MS, ID, is_delete, sequence
from landfall.functions.names import (
    LOADABLE_SUFFIX,
    is_table_file,
    table_name_from_path,
    top_folder,
)
from landfall.operators.catalog import raw_tables
from landfall.operators.files import aggregate_attempts_per_file
from landfall.operators.manifests import source_counts
from landfall.operators.skew import materialize_if_large, lookup_join


def profile_table(changes: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a raw table, even if the table is empty."""
    return changes.select(
        count("*").alias("row_count"),
        lit(len(changes.columns)).alias("n_columns"),
        count_distinct("file_id").alias("n_files"),
        count_distinct(ID).alias("n_ids"),
        count_if(is_delete()).alias("n_deletes"),
        F.max(COMMIT_MS).alias("last_commit_ms"),
    )


def delivered_rows(
    changes: DataFrame, files: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Compare manifest counts with delivered rows and distinct changes, since duplicates can mask missing rows.

    ``changes`` may contain rows from multiple raw tables, identified by ``table_name``.
    """
    join_keys = ["feed_id", "table_key"]
    # Materialized without the footers, this lookup is often small enough to avoid shuffling the changes.
    feed_lookup = materialize_if_large(files.select("file_id", "feed_id"))
    delivered_counts = (
        lookup_join(changes, feed_lookup, ["file_id"], spread_by=[ARRIVAL])
        .groupBy("feed_id", "table_name", ID, sequence())
        .count()
        .groupBy("feed_id", lower("table_name").alias("table_key"))
        .agg(
            F.sum("count").alias("delivered_rows"), count("*").alias("distinct_changes")
        )
    )
    return delivered_counts.join(source_counts(manifests), join_keys, "left").select(
        *join_keys,
        "src_row_count",
        "delivered_rows",
        "distinct_changes",
        try_subtract("src_row_count", "delivered_rows").alias("audit_diff"),
    )


def reconcile_ledger(
    feeds: DataFrame, catalog: DataFrame, files: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Reconcile each raw table's row count with its staged, pending and reloaded files, and report the difference."""
    join_keys = ["feed_id", "table_name"]
    row_count = col("row_count")
    n_loads = zeroifnull("n_loads")
    metrics = {
        "staged_rows": row_count,
        "pending_rows": when(n_loads == 0, row_count),
        "reloaded_rows": when(n_loads > 1, row_count * (n_loads - 1)),
    }
    staged_counts = (
        files.filter(is_table_file(LOADABLE_SUFFIX))
        .join(aggregate_attempts_per_file(ledger), "file_id", "left")
        .groupBy("feed_id", table_name_from_path())
        .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
    )
    expected = col("staged_rows") - col("pending_rows") + col("reloaded_rows")
    return (
        raw_tables(feeds, catalog)
        .join(staged_counts, join_keys, "left")
        .fillna(0, list(metrics))
        .select(
            *join_keys,
            *metrics,
            row_count.alias("tgt_raw_count"),
            (row_count - expected).alias("unexplained_rows"),
        )
    )


def find_file_row_mismatches(
    changes: DataFrame, files: DataFrame, folders: list[str]
) -> DataFrame:
    """Find files whose delivered row count doesn't match the declared count of an expected file in ``folders``."""
    expected_files = files.filter(
        is_table_file(LOADABLE_SUFFIX) & top_folder().isin(folders)
    ).select(
        "file_id",
        col("row_count").alias("declared_rows"),
        lit(True).alias("is_expected"),
    )
    declared_count = col("declared_rows")
    actual_count = zeroifnull("count")
    mismatch_type = (
        when(isnull("is_expected"), "UNLISTED")
        .when(declared_count.isNull(), "UNREADABLE")
        .when(actual_count < declared_count, "SHORT")
        .when(actual_count > declared_count, "SURPLUS")
    )
    return (
        expected_files.join(changes.groupBy("file_id").count(), "file_id", "full")
        .select(
            "file_id",
            declared_count,
            actual_count.alias("found_rows"),
            mismatch_type.alias("fault"),
        )
        .filter(isnotnull("fault"))
    )
