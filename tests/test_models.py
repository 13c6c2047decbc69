"""Tests for ML models: holdout accuracy, data leakage, and edge-case input."""

import math
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from landfall.models import causes, duration, failure
from landfall.queries.models import (
    error_message_groups,
    load_duration_model,
    task_failure_model,
)
from landfall.sources.dataset import SCHEMAS
from tests.support import make_df, rows, run_sql

NOON = datetime(2025, 3, 10, 12)


def test_duration_model_beats_median_baseline_and_is_deterministic(spark, export):
    predictions = rows(load_duration_model(spark, export))
    _, [(median, n_holdout)] = run_sql(
        """SELECT median(epoch(completed_time - query_start_time)) FILTER (scheduled_time < '2025-03-11'),
                  count(*) FILTER (scheduled_time >= '2025-03-11')
           FROM task_history WHERE state = 'SUCCEEDED' AND completed_time > query_start_time""",
        export,
    )
    model_error = fmean(
        abs(math.log(predicted / actual)) for _, actual, predicted in predictions
    )
    baseline_error = fmean(
        abs(math.log(median / actual)) for _, actual, _ in predictions
    )
    assert len(predictions) == n_holdout
    assert model_error < 0.6 * baseline_error
    assert rows(load_duration_model(spark, export)) == predictions


def test_failure_model_exceeds_auc_threshold_and_is_deterministic(spark, export):
    scores = rows(task_failure_model(spark, export))
    failures, successes = (
        [score for _, failed, score in scores if failed == label]
        for label in (True, False)
    )
    assert (
        fmean((pos > neg) + 0.5 * (pos == neg) for pos in failures for neg in successes)
        > 0.68
    )
    assert rows(task_failure_model(spark, export)) == scores


@pytest.mark.usefixtures("as_if_large")
def test_predictions_stay_in_range_on_edge_case_data(spark, odd_export):
    assert all(
        0 < seconds < math.inf
        for *_, seconds in rows(load_duration_model(spark, odd_export))
    )
    assert all(
        0 <= probability <= 1
        for *_, probability in rows(task_failure_model(spark, odd_export))
    )


def test_history_features_use_only_other_runs_completed_strictly_earlier(spark):
    def make_run(run_id, state, scheduled, completed):
        times = [
            None if hours is None else NOON + timedelta(hours=hours)
            for hours in (scheduled, None, completed)
        ]
        return run_id, "T", "DB", "RAW", state, None, None, *times

    runs = [
        make_run(1, "FAILED", 0, 1),
        make_run(2, "SUCCEEDED", 1, None),
        make_run(3, "FAILED", 2, 9),
        make_run(4, "FAILED", 3, -5),
    ]
    examples = failure.examples(make_df(spark, SCHEMAS["task_history"], *runs))
    assert rows(examples, "run_id", "past_runs", "past_failures") == [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, 1, 1),
    ]


@pytest.mark.parametrize(
    ("n_examples", "expected"), [(0, None), (1, pytest.approx(2.0, rel=1e-3))]
)
def test_duration_model_handles_insufficient_training_data(
    spark, folder, n_examples, expected
):
    loads = make_df(
        spark,
        "actual_seconds double, n_files bigint, n_rows bigint, n_bytes bigint",
        (2.0, 1, 5, None),
    )
    duration.train(loads.limit(n_examples), folder / "model")
    assert rows(duration.predict(loads, folder / "model"), "predicted_seconds") == [
        (expected,)
    ]


def test_failure_model_falls_back_to_prior_when_trained_without_failures(spark, folder):
    runs = make_df(
        spark,
        SCHEMAS["task_history"],
        (1, "T", "DB", "RAW", "SUCCEEDED", None, None, NOON, NOON, NOON),
    )
    failure.train(failure.examples(runs), folder / "model")
    scored = failure.predict(failure.examples(runs), folder / "model")
    assert rows(scored, "failure_probability") == [(pytest.approx(failure.PRIOR_RATE),)]


def test_error_messages_are_grouped_by_template(spark):
    # Synthetic error messages.
    failures = [
        *[
            ("3", f"Role {role} may not write to {table}")
            for role, table in zip("abcd", ["X_A", "X_B", "X_C", "D"])
        ],
        ("1", "Worker 17 was lost\n  at step 0 (read)\n  at step 1 (write)"),
        (None, "Worker 9 was lost"),
        ("1", "Lease 9 was revoked"),
        (
            "2",
            "Value 'a b' in s3://bucket/t/1.parquet isn't valid\nCaused by: overflow",
        ),
        ("2", "Value '' in /tmp/2.parquet isn't valid\nCaused by: overflow"),
        ("4", "Cannot open PC_POLICY"),
        ("4", "Cannot open HEARTBEAT"),
        ("5", " "),
        (None, None),
    ]
    task = ("HEARTBEAT_COPY_TASK", "DB", "RAW")
    runs = [
        (run_id, *task, "FAILED", code, message, NOON)
        for run_id, (code, message) in enumerate(failures)
    ]
    groups = causes.group_failures_by_cause(
        make_df(spark, SCHEMAS["task_history"], *runs)
    )
    assert rows(groups, "cause", "error_code", "n_runs") == [
        ("(no message)", None, 1),
        ("(no message) 5", "5", 1),
        ("Cannot open <*>", "4", 2),
        ("Lease <*> was revoked", "1", 1),
        ("Role <*> may not write to <*>", "3", 4),
        ("Value <*> in <*> isn't valid Caused by: overflow", "2", 2),
        ("Worker <*> was lost", "1", 2),
    ]


def test_error_groups_have_low_cardinality_and_cover_all_failures(spark, export):
    sizes = [size for (size,) in rows(error_message_groups(spark, export), "n_runs")]
    _, [(n_failures, n_codes)] = run_sql(
        "SELECT count(*), count(DISTINCT error_code) FROM task_history WHERE state LIKE 'FAILED%'",
        export,
    )
    assert sum(sizes) == n_failures
    assert n_codes <= len(sizes) <= 3 * n_codes
