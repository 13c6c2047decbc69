"""Reconstruction of record history from CDC events."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from landfall.functions.amounts import money_total, total
from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    ID,
    SENT_MS,
    TRANSACTION,
    change_order_columns,
    delete_flag,
    is_delete,
    sequence,
)
from landfall.functions.clock import DAY, epoch_millis, utc_date
from landfall.functions.ordering import nulls_last_keys, recency_key
from landfall.operators.merge import committed_before
from landfall.operators.ordered import (
    Scan,
    as_of_join,
    next_row,
    position,
    previous_row,
    running_max,
    scan_groups,
)


def scan_versions(
    changes: DataFrame, scans: Mapping[str, Scan], record_key: Sequence[str] = (ID,)
) -> DataFrame:
    """Return each record's versions, with ``scans`` computed over them in sequence order.

    Changes are deduplicated by record key and sequence, keeping the latest arrival.
    """
    changes_with_id = changes.filter(isnotnull(ID))
    return scan_groups(
        changes_with_id,
        record_key,
        nulls_last_keys(sequence()),
        scans,
        of_ties_keep=[ARRIVAL],
    )


def build_scd2_history(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with each version's number, validity period and ``columns``."""
    return scan_versions(
        changes, {"version_no": position(), "successor": next_row(COMMIT_MS)}
    ).select(
        ID,
        "version_no",
        ARRIVAL,
        col(COMMIT_MS).alias("valid_from_ms"),
        col("successor")[COMMIT_MS].alias("valid_to_ms"),
        isnull("successor").alias("is_current"),
        delete_flag(),
        *columns,
    )


def find_column_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the old and new values, as strings, of ``columns`` that changed between consecutive versions."""

    def build_column_diff(name: str) -> Column:
        old, new = col("previous")[name], col(name)
        diff = struct(
            lit(name).alias("column_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return when(~old.eqNullSafe(new), diff)

    return (
        scan_versions(
            changes,
            {"previous": previous_row(is_delete().alias("is_delete"), *columns)},
        )
        .filter(~is_delete() & ~col("previous.is_delete"))
        .select(ARRIVAL, ID, COMMIT_MS, inline(array(*map(build_column_diff, columns))))
        .filter(isnotnull("column_name"))
        .select(
            ARRIVAL,
            "column_name",
            ID,
            col(COMMIT_MS).alias("changed_at_ms"),
            "old_value",
            "new_value",
        )
    )


def compute_daily_totals(
    changes: DataFrame, amount_column: str, first_day: date, last_day: date
) -> DataFrame:
    """Compute end-of-day counts of live and deleted records, and the sum of ``amount_column`` over live records.

    To avoid one merge per day, this computes each record's delta on the days it changed and takes the
    cumulative sum. Changes are aggregated to at most one row per record and day before the window sort.
    """
    start = datetime.combine(first_day, time())
    end = datetime.combine(last_day, time()) + DAY
    measures = {
        "live": (~is_delete()).cast("bigint"),
        "deleted": is_delete().cast("bigint"),
        "amount": zeroifnull(when(~is_delete(), col(amount_column))),
    }
    state = struct(
        recency_key(change_order_columns(changes.columns)),
        *[m.alias(n) for n, m in measures.items()],
    )
    record_window = Window.partitionBy(ID).orderBy("day")
    daily_deltas = (
        changes.filter(isnotnull(ID) & committed_before(end))
        .groupBy(
            ID, utc_date(greatest(COMMIT_MS, lit(epoch_millis(start)))).alias("day")
        )
        .agg(F.max(state).alias("state"))
        .select(
            "day",
            F.max("state")
            .over(record_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("after"),
            F.max("state")
            .over(record_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("before"),
        )
        .groupBy("day")
        .agg(
            *[
                F.sum(col(f"after.{name}") - zeroifnull(f"before.{name}")).alias(name)
                for name in measures
            ]
        )
    )
    seed_row = changes.sparkSession.range(0, 1, 1, 1).select(
        lit(first_day).alias("day")
    )
    return (
        daily_deltas.unionByName(seed_row, allowMissingColumns=True)
        .withColumn("as_of_date", explode(F.sequence("day", lit(last_day))))
        .groupBy("as_of_date")
        .agg(
            total("live").alias("n_live"),
            total("deleted").alias("n_deleted"),
            money_total("amount").alias("total"),
        )
    )


def reconstruct_transactions(
    changes: DataFrame, count_columns: Mapping[str, str]
) -> DataFrame:
    """Reconstruct source transactions, including the time between their first and last sent changes.

    ``changes`` contains rows from several raw tables, identified by ``table_name``. ``count_columns`` maps
    each table to the output column for its distinct change count.
    """
    change_keys = [col(name) for name in ("tx_id", "table_name", ID, "sequence")]
    file_keys = [col("tx_id"), col("file_id")]
    # Pre-aggregate by change and by file in one pass, so even the largest transaction is distributed across tasks.
    partial_aggs = (
        changes.filter(isnotnull(TRANSACTION))
        .withColumns({"tx_id": col(TRANSACTION), "sequence": sequence()})
        .groupingSets([change_keys, file_keys], *change_keys, "file_id")
        .agg(
            (grouping("file_id") == 0).alias("is_file"),
            count("*").alias("rows"),
            F.min(COMMIT_MS).alias("commit_ms"),
            F.min(SENT_MS).alias("first_sent"),
            F.max(SENT_MS).alias("last_sent"),
        )
    )
    return partial_aggs.groupBy("tx_id").agg(
        *[
            count_if(col("table_name") == table).alias(name)
            for table, name in count_columns.items()
        ],
        F.sum(when(col("is_file"), col("rows"))).alias("n_rows"),
        count_if("is_file").alias("n_files"),
        F.min("commit_ms").alias("commit_ms"),
        try_subtract(F.max("last_sent"), F.min("first_sent")).alias("spread_ms"),
    )


def with_parent_at_commit(
    changes: DataFrame,
    parent_key: str,
    parent_changes: DataFrame,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Add a ``parent`` struct of ``columns`` from the parent's latest version as of each change's commit time."""
    state = struct(
        recency_key(change_order_columns(parent_changes.columns)),
        struct(*columns).alias("values"),
    )
    parent_states = parent_changes.select(
        col(ID).alias(parent_key), COMMIT_MS, state.alias("parent")
    )
    joined = as_of_join(
        changes,
        parent_states,
        [parent_key],
        COMMIT_MS,
        {"parent": running_max("parent")},
    )
    return joined.withColumn("parent", col("parent.values"))
