"""UTC time arithmetic on ``timestamp_ntz`` and epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    try_subtract,
    when,
)

EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, the representation used throughout the library."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return expr(f"timestamp_ntz '{moment.isoformat()}'")


def epoch_millis(moment: datetime) -> int:
    """Convert ``moment`` to milliseconds since the Unix epoch."""
    return (moment - EPOCH) // MILLISECOND


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, or null if outside years 1 to 9999."""
    in_range = millis.between(epoch_millis(datetime.min), epoch_millis(datetime.max))
    return when(
        in_range, timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))
    )


def period_start(millis: Column, interval: timedelta) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval``."""
    return try_subtract(millis, pmod(millis, lit(interval // MILLISECOND)))


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / (DAY // MILLISECOND)).try_cast("int"))


def minute_number(timestamp: Column) -> Column:
    """Return whole minutes since year 1, an origin chosen so that pre-1970 timestamps also round down."""
    return (
        (timestamp - timestamp_literal(datetime.min))
        .cast("interval minute")
        .cast("bigint")
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Count minute boundaries crossed from ``start`` to ``end``; e.g. 00:00:59 to 00:01:01 counts as one."""
    return minute_number(end) - minute_number(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums are independent of row order."""
    return try_subtract(end, start).cast("decimal(18,6)")
