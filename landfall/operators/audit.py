"""Row-count audit that reconciles source manifest counts with raw table counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    bitwise_not,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    sort_array,
    struct,
    try_subtract,
    upper,
    when,
    zeroifnull,
)

from landfall.functions.amounts import percent_of
from landfall.functions.clock import timestamp_literal
from landfall.functions.names import HEARTBEAT_TABLE
from landfall.operators import manifests as manifest_operators
from landfall.operators.catalog import get_raw_objects
from landfall.operators.latest import top_n_per_group, latest_by
from landfall.operators.ordered import position, running_min, scan_groups
from landfall.operators.skew import materialize_if_large, lookup_join

TABLE_NAME = "cda_raw_table_name"
AUDIT_KEY = ("feed_id", TABLE_NAME)
AUDIT_RECORD_COLUMNS = ("target_load_timestamp", "src_row_count", "tgt_raw_count")
MAX_TABLES_IN_REPORT = 3


def build_audit_records(
    feeds: DataFrame, manifests: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Build audit records by joining the latest manifest entries to raw tables on case-insensitive name."""
    source = manifest_operators.typed(manifests).withColumn(
        TABLE_NAME, upper("table_key")
    )
    target = get_raw_objects(feeds, catalog).select(
        "feed_id",
        upper("table_name").alias(TABLE_NAME),
        col("row_count").alias("tgt_raw_count"),
    )
    audit_records = source.join(target, list(AUDIT_KEY)).select(
        *AUDIT_KEY,
        "src_row_count",
        "tgt_raw_count",
        "parquet_write_timestamp",
        "schemahistory",
        timestamp_literal(as_of).alias("target_load_timestamp"),
    )
    return with_row_count_differences(audit_records)


def with_row_count_differences(audit_records: DataFrame) -> DataFrame:
    """Add the missing row count and its percentage of the source (null if undefined or its magnitude is >= 10000%)."""
    percent = _percent_missing().try_cast("decimal(8,4)")
    return audit_records.withColumns(
        {"audit_diff": _rows_missing(), "audit_diff_percent": percent}
    )


def get_latest_audit_records(history: DataFrame) -> DataFrame:
    """Return each table's latest audit record and row-count differences, including tables no longer audited."""
    order_by = (
        [*AUDIT_RECORD_COLUMNS, "audit_id"]
        if "audit_id" in history.columns
        else AUDIT_RECORD_COLUMNS
    )
    return with_row_count_differences(latest_by(history, AUDIT_KEY, order_by))


def find_threshold_breaches(
    feeds: DataFrame,
    history: DataFrame,
    *,
    two_sided: bool = False,
    beyond_percent_range: bool = False
) -> DataFrame:
    """Find tables whose latest audit shows a shortfall above the feed's threshold, or rows despite an empty source.

    Args:
        two_sided: Apply the threshold to surplus rows as well as missing rows.
        beyond_percent_range: Also check percentages that overflow ``audit_diff_percent``.
    """
    audit_records = history.filter(col(TABLE_NAME) != HEARTBEAT_TABLE).select(
        *AUDIT_KEY, *AUDIT_RECORD_COLUMNS
    )
    mismatches = materialize_if_large(
        get_latest_audit_records(audit_records).filter(col("audit_diff") != 0)
    )
    thresholds = feeds.select(
        "feed_id", zeroifnull("threshold_percent").alias("threshold")
    )
    percent = _percent_missing() if beyond_percent_range else col("audit_diff_percent")
    deviation = F.abs(percent) if two_sided else percent
    return (
        lookup_join(mismatches, thresholds, ["feed_id"], spread_by=[TABLE_NAME])
        .filter((col("src_row_count") == 0) | (deviation > col("threshold")))
        .select(*AUDIT_KEY, "audit_diff", "audit_diff_percent")
    )


def rank_breaches(breaches: DataFrame) -> DataFrame:
    """Rank each feed's breaches by missing row count in descending order."""
    most_missing_first = bitwise_not("audit_diff")
    ranked = scan_groups(
        breaches,
        ["feed_id"],
        [most_missing_first, TABLE_NAME],
        {"breach_rank": position()},
    )
    return ranked.withColumn("breach_rank", col("breach_rank").cast("int"))


def build_breach_report(feeds: DataFrame, breaches: DataFrame) -> DataFrame:
    """Add each feed's breach count and a text summary, limited to the top three breaches to fit in an alert."""
    line = concat(
        TABLE_NAME, lit(" audit_diff: "), col("audit_diff").cast("string")
    ).alias("line")
    lines = sort_array(
        collect_list(struct(bitwise_not("audit_diff"), TABLE_NAME, line))
    )["line"]
    top_breaches = top_n_per_group(
        breaches,
        ["feed_id"],
        [desc("audit_diff"), asc(TABLE_NAME)],
        MAX_TABLES_IN_REPORT,
    )
    summaries = top_breaches.groupBy("feed_id").agg(
        array_join(lines, "\n").alias("top3")
    )
    counts = breaches.groupBy("feed_id").agg(count("*").alias("n_breaches"))
    return feeds.join(counts.join(summaries, "feed_id"), "feed_id", "left").fillna(
        {"n_breaches": 0, "top3": ""}
    )


def find_shortfall_periods(history: DataFrame) -> DataFrame:
    """Find periods of consecutive audits where a raw table had fewer rows than its source, and when each ended."""
    audit_time = col("target_load_timestamp")
    valid_records = (
        history.filter(col(TABLE_NAME) != HEARTBEAT_TABLE)
        .select(*AUDIT_KEY, *AUDIT_RECORD_COLUMNS)
        .dropna()
    )
    has_shortfall = col("src_row_count") > col("tgt_raw_count")
    # Gaps and islands: each period is identified by the time of the next audit with no shortfall.
    with_resolved_at = scan_groups(
        valid_records,
        AUDIT_KEY,
        [audit_time],
        {"resolved_at": running_min(when(~has_shortfall, audit_time))},
        descending=True,
        of_ties_keep=["src_row_count", "tgt_raw_count"],
    )
    return (
        with_resolved_at.filter(has_shortfall)
        .groupBy(*AUDIT_KEY, "resolved_at")
        .agg(
            F.min(audit_time).alias("started_at"),
            F.max(audit_time).alias("last_seen_at"),
            count("*").alias("n_readings"),
            F.max(_rows_missing()).alias("peak_diff"),
        )
        .select(
            *AUDIT_KEY,
            "started_at",
            "last_seen_at",
            "n_readings",
            "peak_diff",
            "resolved_at",
        )
    )


def _rows_missing() -> Column:
    return try_subtract("src_row_count", "tgt_raw_count")


def _percent_missing() -> Column:
    return percent_of(_rows_missing(), col("src_row_count"))
