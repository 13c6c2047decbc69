"""Regression model that predicts a load's duration from its file, row and byte counts.

Duration is a fixed overhead plus time proportional to the workload, with noise that grows with both. The
model therefore regresses log duration on log-transformed workload features at several scales. Each
feature is flat below its scale and increases above it. Training takes a single pass over the examples.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
)

from landfall.functions.clock import seconds_between
from landfall.functions.runs import has_succeeded
from landfall.operators.files import filter_successful_loads
from landfall.operators.skew import lookup_join
from landfall.sources.storage import Folder

WORK_SCALES = {
    "n_files": (1,),
    "n_rows": (1e2, 1e3, 1e4, 1e5),
    "n_bytes": (1e5, 1e6, 1e7),
}
RIDGE = 1e-3
MIN_DURATION_SECONDS = 1e-6
MAX_DURATION_SECONDS = 1e7


def build_training_examples(
    runs: DataFrame, ledger: DataFrame, files: DataFrame
) -> DataFrame:
    """Return successful runs with their ``actual_seconds`` and the number of files, rows and bytes loaded."""
    loads = filter_successful_loads(ledger).filter(isnotnull("run_id"))
    workload = (
        lookup_join(
            loads,
            files.select("file_id", "size_bytes"),
            ["file_id"],
            spread_by=["load_id"],
            how="left",
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("n_files"),
            F.sum("rows_loaded").alias("n_rows"),
            F.sum("size_bytes").alias("n_bytes"),
        )
    )
    seconds = seconds_between("query_start_time", "completed_time").cast("double")
    return (
        runs.filter(has_succeeded() & (col("completed_time") > col("query_start_time")))
        .select("run_id", "scheduled_time", seconds.alias("actual_seconds"))
        .join(workload, "run_id", "left")
    )


def train(training_data: DataFrame, model_dir: Folder) -> None:
    """Fit the model on :func:`build_training_examples` output and save it to ``model_dir``; skip empty input."""
    if training_data.isEmpty():
        return
    labelled = training_data.select(
        _build_features(), log("actual_seconds").alias("label")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(labelled)
    with model_dir.publishing() as staging_dir:
        model.save(staging_dir.path)


def predict(loads: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``predicted_seconds`` using only the workload columns, or null if ``model_dir`` has no model."""
    if not model_dir.exists():
        return loads.withColumn("predicted_seconds", lit(None).cast("double"))
    scored = LinearRegressionModel.load(model_dir.path).transform(
        loads.select("*", _build_features())
    )
    clamped = least(
        greatest("prediction", lit(math.log(MIN_DURATION_SECONDS))),
        lit(math.log(MAX_DURATION_SECONDS)),
    )
    # Round off floating-point noise, which depends on the order in which partial sums were merged.
    return scored.select(
        *loads.columns, exp(F.round(clamped, 4)).alias("predicted_seconds")
    )


def _build_features() -> Column:
    log_features = [
        log1p(greatest(name, lit(0)) / scale)
        for name, scales in WORK_SCALES.items()
        for scale in scales
    ]
    return array_to_vector(array(*log_features)).alias("features")
