"""Merge a raw table's CDC changes into the latest state of each record."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from landfall.errors import MissingColumnsError
from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    DELETE_FLAG,
    DELETE_FLAG_EXPRESSION,
    ID,
    REQUIRED_COLUMNS,
    CDC_METADATA_COLUMNS,
    change_order_columns,
    delete_flag,
    is_delete,
    change_order_expressions,
)
from landfall.functions.clock import epoch_millis
from landfall.functions.names import quoted
from landfall.functions.ordering import latest_row
from landfall.operators.latest import latest_by
from landfall.operators.skew import materialize_if_large, lookup_join


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, adding ``table_name`` to identify each row's source."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def get_merged_columns(
    columns: Sequence[str], table_name: str = "the raw table"
) -> list[str]:
    """Return the raw table columns included in the merged view. Raise if a required column is missing."""
    present = {name.lower() for name in columns}
    if missing := [name for name in REQUIRED_COLUMNS if name not in present]:
        raise MissingColumnsError(
            f"Cannot merge {table_name}: it lacks {', '.join(missing)}"
        )
    return [name for name in columns if name.lower() not in CDC_METADATA_COLUMNS]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per id with all columns, ranked by sequence rather than arrival time."""
    return latest_by(changes, [ID], change_order_columns(changes.columns))


def merged(changes: DataFrame) -> DataFrame:
    """Return the merged view: the latest change per id, without CDC metadata. Deletes are kept and flagged."""
    output_columns = get_merged_columns(changes.columns)
    return get_latest_changes(changes).select(
        *map(quoted, output_columns), delete_flag()
    )


def build_merged_view_query(table: str, columns: Sequence[str]) -> str:
    """Build the SQL equivalent of :func:`merged` for a view on ``table``."""
    select_list = ", ".join(map(quoted, get_merged_columns(columns, table)))
    order = ", ".join(
        f"{expression} DESC NULLS FIRST"
        for expression in change_order_expressions(columns)
    )
    ranked = f"SELECT {select_list}, row_number() OVER (PARTITION BY {ID} ORDER BY {order}) AS _place FROM {table}"
    return f"SELECT {select_list}, {DELETE_FLAG_EXPRESSION} AS {DELETE_FLAG} FROM ({ranked}) WHERE _place = 1"


def records(changes: DataFrame) -> DataFrame:
    """Return the latest change for each non-null id."""
    return get_latest_changes(changes.filter(isnotnull(ID)))


def get_live_records(changes: DataFrame) -> DataFrame:
    """Return the :func:`records` that aren't deleted."""
    return records(changes).filter(~is_delete())


def committed_before(cutoff: datetime) -> Column:
    """Return whether the source committed the change before ``cutoff``; null if the commit time is null."""
    return col(COMMIT_MS) < epoch_millis(cutoff)


def get_merged_as_of(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the merged view of changes committed before ``cutoff``, including late-arriving ones."""
    return merged(changes.filter(committed_before(cutoff)))


def compute_net_changes(
    changes: DataFrame, since: datetime, until: datetime, columns: Sequence[str]
) -> DataFrame:
    """Compute the inserts, updates and deletes that take a snapshot of ``columns`` from ``since`` to ``until``."""

    def live_values_as_of(cutoff: datetime) -> Column:
        values = when(~is_delete(), struct(*columns)).alias("values")
        return latest_row(
            [values],
            change_order_columns(changes.columns),
            among=committed_before(cutoff),
        )["values"]

    change_type = (
        when(isnull("old"), "INSERT").when(isnull("new"), "DELETE").otherwise("UPDATE")
    )
    return (
        changes.filter(isnotnull(ID) & committed_before(max(since, until)))
        .groupBy(ID)
        .agg(
            live_values_as_of(since).alias("old"), live_values_as_of(until).alias("new")
        )
        .filter(~equal_null("old", "new"))
        .select(
            ID,
            change_type.alias("change"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in columns
                for side in ("old", "new")
            ],
        )
    )


def get_last_values_before_delete(
    changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each deleted record with ``columns`` from its latest non-delete change."""
    order = change_order_columns(changes.columns)
    return (
        changes.filter(isnotnull(ID))
        .groupBy(ID)
        .agg(
            latest_row([is_delete().alias("is_delete"), COMMIT_MS], order).alias(
                "latest"
            ),
            latest_row(
                [col(ARRIVAL).alias("last_arrival_no"), *columns], order, ~is_delete()
            ).alias("alive"),
        )
        .filter("latest.is_delete")
        .select(ID, col("latest")[COMMIT_MS].alias("deleted_at_ms"), "alive.*")
    )


def mark_superseded(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Add a ``superseded`` flag, true for changes committed before ``cutoff`` except the latest of those per id.

    Dropping the flagged rows leaves the merged view unchanged, both now and as of any time from ``cutoff`` on.
    A change is never superseded if its arrival number is null or shared with one of those latest changes.

    The latest changes are computed from a few narrow columns and stored in a bitmap indexed by arrival number.
    If its measured size fits a broadcast, no full rows are shuffled; otherwise, the rows before ``cutoff`` are.
    """
    is_old = committed_before(cutoff)
    word_index = shiftright(ARRIVAL, 6).alias("_word")
    bit_mask = expr(f"shiftleft(1L, int({ARRIVAL} & 63))")
    bitmap = (
        get_latest_changes(changes.filter(is_old))
        .groupBy(word_index)
        .agg(bit_or(bit_mask).alias("_latest_bits"))
    )

    old_changes = changes.filter(is_old & isnotnull(ARRIVAL)).select("*", word_index)
    joined = lookup_join(
        old_changes, materialize_if_large(bitmap), ["_word"], [ID, ARRIVAL], "left"
    )
    marked = joined.withColumn(
        "superseded", zeroifnull("_latest_bits").bitwiseAND(bit_mask) == 0
    )
    retained = changes.filter(~is_old | isnull(COMMIT_MS) | isnull(ARRIVAL)).withColumn(
        "superseded", lit(False)
    )
    return retained.unionByName(marked.drop("_word", "_latest_bits"))
