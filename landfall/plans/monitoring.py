"""Monitoring: evaluate a load round, restart retryable tasks and report the remaining failures."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, format_string, nvl2

from landfall.functions.clock import utc_now
from landfall.functions.runs import SUCCEEDED, is_retryable
from landfall.operators import monitor
from landfall.operators.events import build_monitor_start_events
from landfall.plans.tasks import TaskCheck, get_latest_round, run_tasks
from landfall.session import run_concurrently, create_local_df
from landfall.sources.lake import Feed, Lake
from landfall.sources.storage import materialize

MAX_RESTARTS = monitor.MAX_POLLS - 1


def monitor_rounds(
    lake: Lake,
    feeds: DataFrame,
    event_log: DataFrame,
    catalog: DataFrame,
    runs: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Evaluate the latest round of each feed whose tasks run externally, and return the results.

    Retryable tasks are queued in ``lake.restart_requests``, once per failed run, and feeds that
    don't pass are reported as errors.
    """
    results, _ = run_concurrently(
        lake.spark,
        [
            lambda: materialize(
                monitor.evaluate_rounds(
                    monitor.get_latest_rounds(feeds, event_log), catalog, runs
                )
            ),
            lambda: lake.event_log.append(build_monitor_start_events(feeds, as_of)),
        ],
    )
    feeds_to_retry = feeds.join(
        results.filter(col("status") == monitor.RETRY), "feed_id"
    )
    retryable_tasks = monitor.find_retryable_tasks(feeds_to_retry, runs)
    run_concurrently(
        lake.spark,
        [
            lambda: lake.restart_requests.append_unseen(
                retryable_tasks, ["feed_id", "run_id"]
            ),
            lambda: lake.report_errors(
                "monitor", _to_error_rows(results.filter(~col("passes"))), as_of
            ),
        ],
    )
    return results


def round_verdict(lake: Lake, feed: Feed) -> DataFrame:
    """Evaluate the feed's latest round in this lake using only persisted state, even if it is still running."""
    rounds, runs = get_latest_round(lake, feed)
    return monitor.evaluate_rounds(rounds, lake.catalog(feed), runs)


def supervise_round(
    lake: Lake, feed: Feed, as_of: datetime, check: TaskCheck | None = None
) -> Row:
    """Evaluate a round that ran in this lake, restart its retryable tasks, and return the final result.

    A task is restarted up to ``MAX_RESTARTS`` times, even if another task's failure needs manual intervention.
    Any final status other than success is reported as an error.
    """
    lake, feeds = lake.of(feed), feed.as_frame(lake.spark)
    lake.event_log.append(build_monitor_start_events(feeds, utc_now()))
    catalog = lake.catalog(feed)
    for restarts_left in reversed(range(MAX_RESTARTS + 1)):
        rounds, runs = get_latest_round(lake, feed)
        results = monitor.evaluate_rounds(rounds, catalog, runs)
        (result,) = results.collect()
        if result.status == SUCCEEDED or not restarts_left:
            break
        retryable_tasks = (
            monitor.get_latest_task_status(rounds, runs)
            .filter(is_retryable())
            .select("name")
            .collect()
        )
        if not retryable_tasks:
            break
        run_tasks(
            lake, feed, {task.name for task in retryable_tasks}, check, as_of=as_of
        )
    if result.status != SUCCEEDED:
        lake.report_errors(
            "monitor",
            _to_error_rows(create_local_df(lake.spark, [result], results.schema)),
            as_of,
        )
    return result


def _to_error_rows(results: DataFrame) -> DataFrame:
    failure_message = format_string("Load task %s failed", "task_name")
    delay_message = format_string(
        "Only %d of %d load tasks have started", "n_seen", "n_expected"
    )
    return results.select(
        "feed_id", nvl2("task_name", failure_message, delay_message).alias("message")
    )
