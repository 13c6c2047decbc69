"""Linear growth forecasts for raw tables, fitted on row counts from the audit history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    regr_intercept,
    regr_slope,
    when,
)

from landfall.functions.clock import DAY, timestamp_literal, seconds_between
from landfall.operators.audit import AUDIT_KEY

MIN_POINTS = 3


def forecast_growth(history: DataFrame, horizon: datetime) -> DataFrame:
    """Estimate each table's growth in rows per day by least squares and forecast its row count at ``horizon``."""
    # Time is measured relative to the horizon, so the regression intercept is the forecast.
    days = (
        seconds_between(timestamp_literal(horizon), "target_load_timestamp").cast(
            "double"
        )
        / DAY.total_seconds()
    )
    is_constant = F.min("rows") == F.max("rows")
    return (
        history.filter(isnotnull("tgt_raw_count") & isnotnull("target_load_timestamp"))
        .groupBy(*AUDIT_KEY, "target_load_timestamp")
        .agg(F.max("tgt_raw_count").alias("rows"))
        .withColumn("days", days)
        .groupBy(*AUDIT_KEY)
        .agg(
            count("*").alias("n_points"),
            when(is_constant, 0.0)
            .otherwise(regr_slope("rows", "days"))
            .alias("rows_per_day"),
            regr_intercept("rows", "days").alias("forecast_rows"),
        )
        .filter(col("n_points") >= MIN_POINTS)
    )
