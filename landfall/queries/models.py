"""Forecasts and machine learning models built on the audit and task histories."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.clock import timestamp_literal
from landfall.models import causes, duration, failure, growth
from landfall.sources.dataset import PERIOD_END, read_table, read_tables
from landfall.sources.storage import Folder, materialize

FORECAST_HORIZON = PERIOD_END + timedelta(weeks=1)
TRAINING_END = datetime(2025, 3, 11)


def table_growth_forecast(
    spark: SparkSession, data_dir: str, horizon: datetime = FORECAST_HORIZON
) -> DataFrame:
    """Estimate each raw table's daily growth and forecast its row count at ``horizon``."""
    return growth.forecast_growth(read_table(spark, data_dir, "audit_history"), horizon)


TABLE_GROWTH_FORECAST_SQL = """
WITH points AS (
    SELECT feed_id, cda_raw_table_name, max(tgt_raw_count) AS size,
           (epoch_us(target_load_timestamp) - epoch_us(TIMESTAMP '2025-03-22')) / 86400e6 AS day
    FROM audit_history WHERE tgt_raw_count IS NOT NULL AND target_load_timestamp IS NOT NULL GROUP BY ALL)
SELECT feed_id, cda_raw_table_name, count(*) AS n_points, regr_slope(size, day) AS rows_per_day,
       regr_intercept(size, day) AS forecast_rows
FROM points GROUP BY ALL HAVING n_points >= 3
"""


def load_duration_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a load duration model on runs before ``training_end`` and predict durations for the remaining runs."""
    inputs = read_tables(spark, data_dir, "task_history", "load_history", "stage_files")
    train_df, test_df = _train_test_split(
        duration.build_training_examples(*inputs), training_end
    )
    model_folder = Folder.scratch(spark) / "duration_model"
    duration.train(train_df, model_folder)
    return duration.predict(test_df, model_folder).select(
        "run_id", "actual_seconds", "predicted_seconds"
    )


def task_failure_model(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train a task failure model on runs before ``training_end`` and score the remaining runs."""
    train_df, test_df = _train_test_split(
        failure.examples(read_table(spark, data_dir, "task_history")), training_end
    )
    model_folder = Folder.scratch(spark) / "failure_model"
    failure.train(train_df, model_folder)
    return failure.predict(test_df, model_folder).select(
        "run_id", "failed", "failure_probability"
    )


def error_message_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed loads across all feeds by likely cause, so that each incident is reported once."""
    return causes.group_failures_by_cause(read_table(spark, data_dir, "task_history"))


def _train_test_split(
    examples: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples)
    is_training = col("scheduled_time") < timestamp_literal(training_end)
    return materialized.filter(is_training), materialized.filter(~is_training)
