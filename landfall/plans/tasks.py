"""Load rounds: run every table's load task, record the start and end of each run, and recover crashed rounds."""

import logging
import secrets
from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from landfall.errors import RETRYABLE_CODE, get_error_code
from landfall.functions.clock import timestamp_literal, utc_now
from landfall.functions.runs import EXECUTING, FAILED, SUCCEEDED
from landfall.operators import monitor
from landfall.operators.events import build_load_start_events
from landfall.plans.loading import load_new_files
from landfall.session import run_concurrently, create_local_df
from landfall.sources.lake import Feed, Lake
from landfall.sources.storage import Folder

type TaskCheck = Callable[[str, DataFrame], None]

ABANDONED_RUN_MESSAGE = "The run was abandoned before its load was published"

_log = logging.getLogger(__name__)


def run_load_round(
    lake: Lake,
    feed: Feed,
    check: TaskCheck | None = None,
    *,
    as_of: datetime | None = None,
    on_loaded: Callable[[str], None] | None = None,
) -> DataFrame:
    """Log the start of a load round, then call :func:`run_tasks` for all of the feed's tables."""
    lake.of(feed).event_log.append(
        build_load_start_events(feed.as_frame(lake.spark), utc_now())
    )
    return run_tasks(lake, feed, check=check, as_of=as_of, on_loaded=on_loaded)


def run_tasks(
    lake: Lake,
    feed: Feed,
    task_names: Collection[str] | None = None,
    check: TaskCheck | None = None,
    *,
    as_of: datetime | None = None,
    on_loaded: Callable[[str], None] | None = None,
) -> DataFrame:
    """Run the feed's load tasks, or only ``task_names``, concurrently and return their task history rows.

    Each run is recorded when it starts and ends, so a hung or failed run doesn't block the others. ``check``
    receives each task's name and new rows before they are published, and can raise to fail the task.
    ``on_loaded`` receives the task name once the rows are readable. ``as_of`` is the timestamp used when
    reporting changed files.
    """
    lake, scheduled_time = lake.of(feed), utc_now()
    report_error = partial(
        lake.report_error, "load", feed, as_of=as_of or scheduled_time
    )

    def run_task(task: Row) -> dict:
        # Use a separate fair scheduler pool per task so small loads don't queue behind large ones.
        lake.spark.sparkContext.setLocalProperty("spark.scheduler.pool", task.name)
        timestamps = {"scheduled_time": scheduled_time, "query_start_time": utc_now()}
        run = (
            task.asDict()
            | timestamps
            | {"run_id": secrets.randbits(63), "state": EXECUTING}
        )
        lake.task_history.append_records([run])
        try:
            table = lake.raw_table(feed, task.table_name)
            landing = Folder(lake.spark, feed.landing_root) / task.folder
            load_check = partial(check, task.name) if check else None
            outcome = _success_result(
                load_new_files(
                    table,
                    landing,
                    load_check,
                    run_id=run["run_id"],
                    report=report_error,
                )
            )
        except Exception as error:
            outcome = _failure_result(get_error_code(error), str(error))
            _log.warning(
                "%s failed with code %s; the task history has the message",
                task.name,
                outcome["error_code"],
            )
        else:
            if on_loaded:
                on_loaded(task.name)
        lake.task_history.append_records([run | outcome])
        return run | outcome

    tasks = [
        task
        for name, task in _get_tasks_by_name(lake, feed).items()
        if task_names is None or name in task_names
    ]
    runs = run_concurrently(lake.spark, [partial(run_task, task) for task in tasks])
    return create_local_df(lake.spark, runs, lake.task_history.schema)


def get_latest_round(lake: Lake, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return the feed with its latest round's ``start_time``, and the runs since then. Earlier runs aren't read."""
    lake = lake.of(feed)
    rounds = monitor.get_latest_rounds(
        feed.as_frame(lake.spark), lake.event_log.read().filter(feed.has_id())
    )
    (latest,) = rounds.collect()
    in_round = (
        col("scheduled_time") >= timestamp_literal(latest.start_time)
        if latest.start_time
        else lit(False)
    )
    runs = lake.task_history.read().filter(feed.has_raw_schema() & in_round)
    return create_local_df(lake.spark, [latest], rounds.schema), runs


def recover_round(lake: Lake, feed: Feed) -> DataFrame:
    """Resume the feed's latest round after a crash, using only persisted state, and return the new runs.

    Call this only when no job is running for the feed. An unfinished run is marked as succeeded if its load
    is in the table's ledger. Otherwise it is marked as failed and its task is retried, along with any tasks
    the round never started. Recovery is idempotent and does not log a new round.
    """
    lake = lake.of(feed)
    lake.restore_catalog(feed)
    tasks = _get_tasks_by_name(lake, feed)

    def finalize_run(run: Row) -> None:
        loaded_files = lake.raw_table(feed, tasks[run.name].table_name).loaded_files()
        (n_rows,) = (
            loaded_files.filter(col("run_id") == run.run_id)
            .agg(F.sum("rows_loaded"))
            .first()
        )
        outcome = (
            _failure_result(RETRYABLE_CODE, ABANDONED_RUN_MESSAGE)
            if n_rows is None
            else _success_result(n_rows)
        )
        lake.task_history.append_records([run.asDict() | outcome])

    unfinished_runs = lake.task_history.read().filter(
        feed.has_raw_schema() & (col("state") == EXECUTING)
    )
    run_concurrently(
        lake.spark,
        [
            partial(finalize_run, run)
            for run in unfinished_runs.collect()
            if run.name in tasks
        ],
    )

    rounds, runs = get_latest_round(lake, feed)
    finished_tasks = {
        run.name
        for run in monitor.get_latest_task_status(rounds, runs).collect()
        if run.error_message != ABANDONED_RUN_MESSAGE
    }
    return run_tasks(
        lake, feed, tasks.keys() - finished_tasks if rounds.first().start_time else ()
    )


def _get_tasks_by_name(lake: Lake, feed: Feed) -> dict[str, Row]:
    return {
        task.name: task
        for task in lake.load_tasks.read().filter(feed.has_raw_schema()).collect()
    }


def _success_result(n_rows: int) -> dict:
    return {"state": SUCCEEDED, "rows_loaded": n_rows, "completed_time": utc_now()}


def _failure_result(code: str, message: str) -> dict:
    error = {"error_code": code, "error_message": message}
    return {"state": FAILED, "rows_loaded": 0, "completed_time": utc_now(), **error}
