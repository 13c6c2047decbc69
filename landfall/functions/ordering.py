"""Shared ordering for selecting the latest row: take the greatest sort key, treating null as greatest."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct, when


def nulls_last_keys(*order_by: Column | str) -> list[Column]:
    """Return sort keys that put nulls last in ascending order, including inside a struct."""
    return [key for column in order_by for key in (isnull(column), as_column(column))]


def recency_key(order_by: Sequence[Column | str]) -> Column:
    """Return a composite sort key that is greater for more recent rows."""
    return sort_key(nulls_last_keys(*order_by))


def sort_key(keys: Sequence[Column | str]) -> Column:
    """Combine ``keys`` into a struct with positional field names, so it is comparable across DataFrames."""
    return struct(
        *[as_column(key).alias(f"key{index}") for index, key in enumerate(keys)]
    )


def latest_row(
    columns: Sequence[Column | str],
    order_by: Sequence[Column | str],
    among: Column | None = None,
) -> Column:
    """Aggregate: return a struct of ``columns`` from the latest row matching the optional filter ``among``."""
    order_key = recency_key(order_by)
    return max_by(
        struct(*columns), order_key if among is None else when(among, order_key)
    )


def latest_time(timestamp_col: str) -> Column:
    """Aggregate: return the maximum timestamp, or null if any timestamp in the group is null."""
    return when(count(timestamp_col) == count("*"), F.max(timestamp_col))


def as_column(column: Column | str) -> Column:
    """Normalize a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column
