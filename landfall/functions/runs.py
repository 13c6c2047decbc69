"""Load task run states and related column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from landfall.errors import RETRYABLE_CODE

# Run states recorded in the task history.
SCHEDULED = "SCHEDULED"
EXECUTING = "EXECUTING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SUSPENDED = "FAILED_AND_AUTO_SUSPENDED"

TASK_KEY = ("database_name", "schema_name", "name")
RUN_ORDER = ("query_start_time", "completed_time", "run_id")


def is_past_scheduled_state() -> Column:
    """Return whether the run is in a state other than ``SCHEDULED``."""
    return col("state") != SCHEDULED


def has_succeeded() -> Column:
    """Return whether the run succeeded."""
    return col("state") == SUCCEEDED


def has_failed() -> Column:
    """Return whether the run failed, including failures that auto-suspended the task."""
    return col("state").isin(FAILED, SUSPENDED)


def has_retryable_code() -> Column:
    """Return whether ``error_code`` indicates a retryable error; never null."""
    return col("error_code").eqNullSafe(RETRYABLE_CODE)


def is_retryable() -> Column:
    """Return whether the run failed with the retryable error code."""
    return has_failed() & has_retryable_code()


def last_success_time() -> Column:
    """Aggregate: return the completion time of the group's latest successful run."""
    return F.max(when(has_succeeded(), col("completed_time"))).alias(
        "last_success_time"
    )
