"""Change volume and delivery latency metrics, computed from counts and mergeable sketches.

Except in :func:`find_hot_ids`, ``changes`` may contain multiple raw tables, identified by ``table_name``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    isnotnull,
    lit,
    median,
    percentile_approx,
    zeroifnull,
)

from landfall.functions.changes import (
    COMMIT_MS,
    DELETE,
    ID,
    INSERT,
    OPERATION,
    SNAPSHOT,
    UPDATE,
    delivery_delay_ms,
)
from landfall.functions.clock import (
    HOUR,
    MILLISECOND,
    epoch_millis,
    from_epoch_millis,
    period_start,
    utc_date,
)

LOAD_CADENCE = timedelta(minutes=5)

# 2^14 HyperLogLog registers have a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ANOMALY_SPREADS = 5


def aggregate_changes_by_window(
    changes: DataFrame, window_duration: timedelta = LOAD_CADENCE
) -> DataFrame:
    """Compute operation counts and the maximum delay per table and commit-time window. Supports streaming input."""
    operation = col(OPERATION)
    return (
        changes.filter(isnotnull(COMMIT_MS))
        .groupBy(
            "table_name",
            period_start(col(COMMIT_MS), window_duration).alias("window_start"),
        )
        .agg(
            count("*").alias("n_changes"),
            count_if(operation.isin(SNAPSHOT, INSERT)).alias("n_inserts"),
            count_if(operation == UPDATE).alias("n_updates"),
            count_if(operation == DELETE).alias("n_deletes"),
            F.max(delivery_delay_ms()).alias("max_delay_ms"),
        )
        .withColumn("window_start", from_epoch_millis(col("window_start")))
    )


def estimate_distinct_ids(changes: DataFrame) -> DataFrame:
    """Estimate distinct changed ids per table and day, merging the daily HLL sketches for the 'ALL' period."""
    periods = array_compact(array(col("day").cast("string"), lit("ALL")))
    return (
        changes.filter(isnotnull(ID))
        .groupBy("table_name", utc_date(col(COMMIT_MS)).alias("day"))
        .agg(
            count("*").alias("rows"), hll_sketch_agg(ID, HLL_LOG_REGISTERS).alias("ids")
        )
        .withColumn("period", explode(periods))
        .groupBy("table_name", "period")
        .agg(
            F.sum("rows").alias("n_changes"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def delivery_delay_stats(changes: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum delivery delay per table and day."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx("delay", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        changes.withColumn("delay", delivery_delay_ms())
        .filter(isnotnull("delay"))
        .groupBy("table_name", utc_date(col(COMMIT_MS)).alias("commit_date"))
        .agg(
            count("*").alias("n_changes"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
            F.max("delay").alias("max_ms"),
        )
    )


def find_hot_ids(changes: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find the ids with at least ``min_fraction`` of a table's changes, without a full shuffle by id.

    A frequent-items summary yields at most ``2 / min_fraction`` candidates with no false negatives. A second
    pass counts only those candidates.
    """
    ids = changes.select(ID).dropna()
    candidates = ids.freqItems([ID], min_fraction / 2).select(
        explode(f"{ID}_freqItems").alias(ID)
    )
    return (
        ids.join(broadcast(candidates), ID)
        .groupBy(ID)
        .agg(count("*").alias("approx_changes"))
        .withColumn("total_changes", ids.agg(count("*")).scalar())
        .filter(col("approx_changes") / col("total_changes") >= min_fraction)
    )


def detect_hourly_anomalies(
    changes: DataFrame, tables: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Count hourly changes for ``tables`` and flag outliers by median absolute deviation per table and hour of day."""
    start_ms = epoch_millis(start)
    end_ms = epoch_millis(end)
    hours = changes.sparkSession.range(start_ms, end_ms, HOUR // MILLISECOND, 1).select(
        explode(lit(list(tables))).alias("table_name"), col("id").alias("hour")
    )
    counts = (
        changes.filter(col(COMMIT_MS).between(start_ms, end_ms - 1))
        .groupBy("table_name", period_start(col(COMMIT_MS), HOUR).alias("hour"))
        .count()
    )
    hour_of_day_window = Window.partitionBy("table_name", "hour_of_day")
    deviation = F.abs(col("n_changes") - col("usual"))
    return (
        hours.join(counts, ["table_name", "hour"], "left")
        .select(
            "table_name", from_epoch_millis(col("hour")).alias("hour_start"), "count"
        )
        .withColumns(
            {"n_changes": zeroifnull("count"), "hour_of_day": hour("hour_start")}
        )
        .withColumn("usual", median("n_changes").over(hour_of_day_window))
        .withColumn("spread", median(deviation).over(hour_of_day_window))
        .withColumn(
            "is_anomaly", deviation > ANOMALY_SPREADS * greatest("spread", lit(1.0))
        )
        .drop("count", "hour_of_day")
    )
