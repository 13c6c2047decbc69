"""Model that predicts a load run's failure probability from its task's history at scheduling time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    isnotnull,
    lit,
    log,
    struct,
    zeroifnull,
)

from landfall.functions.runs import TASK_KEY, has_failed, has_succeeded, is_retryable
from landfall.operators.ordered import as_of_join, running_max, running_sum
from landfall.sources.storage import Folder, materialize

# Each task's failure rate is smoothed toward PRIOR_RATE, weighted as PRIOR_RUNS observations.
PRIOR_RATE = 0.05
PRIOR_RUNS = 4
RIDGE = 1e-3
MAX_PASSES = 25


def with_run_history(scheduled_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add point-in-time features from the same task's ``runs`` before each ``scheduled_time``.

    An outcome becomes available at the later of its completion and scheduled times, so clock skew
    cannot leak a run's own outcome into its features.
    """
    available_at = greatest("completed_time", "scheduled_time")
    outcomes = runs.filter(_has_outcome() & isnotnull("completed_time")).select(
        *TASK_KEY,
        available_at.alias("scheduled_time"),
        lit(1).alias("past_runs"),
        has_failed().cast("int").alias("past_failures"),
        struct(
            available_at,
            "run_id",
            has_failed().alias("failed"),
            is_retryable().alias("retryable"),
        ).alias("last_run"),
    )
    running_aggs = {
        "past_runs": running_sum("past_runs"),
        "past_failures": running_sum("past_failures"),
        "last_run": running_max("last_run"),
    }
    return as_of_join(
        scheduled_runs,
        outcomes,
        TASK_KEY,
        "scheduled_time",
        running_aggs,
        strictly_before=True,
    )


def examples(runs: DataFrame) -> DataFrame:
    """Return successful and failed runs with a ``failed`` label and their task's run history."""
    labelled = runs.filter(_has_outcome()).select(
        "run_id", *TASK_KEY, "scheduled_time", has_failed().alias("failed")
    )
    return with_run_history(labelled, runs).drop(*TASK_KEY)


def train(training_data: DataFrame, model_dir: Folder) -> None:
    """Fit a logistic regression on :func:`examples` and save it to ``model_dir`` if both classes are present.

    The features have low cardinality, so identical examples are aggregated into weighted rows in one
    pass. The optimizer then iterates over a few thousand rows regardless of the size of the history.
    """
    label = col("failed").cast("double").alias("label")
    example_counts = materialize(
        training_data.groupBy(_build_features().alias("values"), label).count()
    )
    if example_counts.select("label").distinct().count() < 2:
        return
    weighted = example_counts.withColumn("features", array_to_vector(col("values")))
    model = LogisticRegression(
        weightCol="count", regParam=RIDGE, maxIter=MAX_PASSES, tol=1e-4
    ).fit(weighted)
    with model_dir.publishing() as staging_dir:
        model.save(staging_dir.path)


def predict(scheduled_runs: DataFrame, model_dir: Folder) -> DataFrame:
    """Add ``failure_probability`` from run history, using the task's smoothed failure rate if no model exists."""
    if not model_dir.exists():
        return scheduled_runs.withColumn(
            "failure_probability", _smoothed_failure_rate()
        )
    model = LogisticRegressionModel.load(model_dir.path)
    scored = model.transform(
        scheduled_runs.withColumn("features", array_to_vector(_build_features()))
    )
    # Round off floating-point noise, which depends on the order in which partial sums were merged.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return scored.select(
        *scheduled_runs.columns, probability.alias("failure_probability")
    )


def _has_outcome() -> Column:
    return has_succeeded() | has_failed()


def _smoothed_failure_rate() -> Column:
    return (col("past_failures") + PRIOR_RATE * PRIOR_RUNS) / (
        col("past_runs") + PRIOR_RUNS
    )


def _build_features() -> Column:
    rate = _smoothed_failure_rate()
    flags = [
        zeroifnull(col("last_run")[name].cast("double"))
        for name in ("failed", "retryable")
    ]
    return array(F.round(log(rate / (1 - rate)), 2), *flags)
