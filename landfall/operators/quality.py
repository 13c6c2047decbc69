"""Data quality checks on raw changes for issues that silently corrupt a merged view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    DELETE,
    ID,
    INSERT,
    OPERATION,
    SENT_MS,
    SEQUENCE_HEX,
    SNAPSHOT,
    UPDATE,
    change_order_columns,
    delivery_delay_ms,
    sequence,
)
from landfall.functions.ordering import latest_row
from landfall.operators.history import scan_versions
from landfall.operators.merge import records
from landfall.operators.ordered import previous_row, running_max, scan_groups
from landfall.operators.skew import materialize_if_large, lookup_join

_WELL_FORMED_SEQUENCE = r"\A[0-9a-f]{1,32}\z"


def with_failed_checks(changes: DataFrame) -> DataFrame:
    """Add ``faults``: the comma-separated names of the checks that a change fails, empty if all pass."""
    checks = {
        "NULL_ID": isnull(ID),
        "BAD_SEQUENCE": isnull(SEQUENCE_HEX)
        | ~col(SEQUENCE_HEX).rlike(_WELL_FORMED_SEQUENCE),
        "BAD_OPERATION": isnull(OPERATION)
        | ~col(OPERATION).isin(SNAPSHOT, DELETE, INSERT, UPDATE),
        "NO_TIME": isnull(COMMIT_MS) | isnull(SENT_MS),
        "CLOCK_SKEW": col(SENT_MS) < col(COMMIT_MS),
    }
    failed_checks = [when(condition, name) for name, condition in checks.items()]
    return changes.select("*", concat_ws(",", *failed_checks).alias("faults"))


def sequence_conflicts(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find changes that share an id and a sequence but differ in their operation or in ``columns``."""
    conflicts = (
        changes.filter(isnotnull(ID))
        .groupBy(ID, sequence().alias("sequence"), OPERATION, *columns)
        .agg(count("*").alias("rows"), F.max(ARRIVAL).alias("last_arrival"))
        .groupBy(ID, "sequence")
        .agg(
            F.sum("rows").alias("n_rows"),
            count("*").alias("n_variants"),
            F.max("last_arrival").alias("winner_arrival_no"),
        )
        .filter(col("n_variants") > 1)
    )
    merged_arrivals = records(changes).select(
        col(ARRIVAL).alias("winner_arrival_no"), lit(True).alias("in_view")
    )
    return conflicts.join(merged_arrivals, "winner_arrival_no", "left").select(
        *conflicts.columns, isnotnull("in_view").alias("decides_view")
    )


def find_ordering_conflicts(changes: DataFrame) -> DataFrame:
    """Find records with changes committed later than the row selected for the merged view."""
    merged_row_columns = [
        col(ARRIVAL).alias("merged_arrival_no"),
        col(SEQUENCE_HEX).alias("merged_seqval_hex"),
        col(COMMIT_MS).alias("merged_commit_ms"),
    ]
    keyed_changes = changes.filter(isnotnull(ID))
    conflicts = (
        keyed_changes.groupBy(ID)
        .agg(
            latest_row(merged_row_columns, change_order_columns(changes.columns)).alias(
                "winner"
            ),
            F.max(COMMIT_MS).alias("newest"),
        )
        .select(ID, "winner.*", col("newest").alias("newest_commit_ms"))
        .filter(col("newest_commit_ms") > col("merged_commit_ms"))
    )
    return (
        lookup_join(
            keyed_changes, materialize_if_large(conflicts), [ID], spread_by=[ARRIVAL]
        )
        .filter(col(COMMIT_MS) > col("merged_commit_ms"))
        .groupBy(*conflicts.columns)
        .agg(count("*").alias("n_hidden"))
    )


def late_changes(changes: DataFrame) -> DataFrame:
    """Find changes that arrived out of order, after a change to the same record with a higher sequence."""
    sequenced_changes = changes.filter(isnotnull(ID) & isnotnull(SEQUENCE_HEX)).select(
        ARRIVAL, ID, sequence().alias("sequence"), delivery_delay_ms().alias("delay_ms")
    )
    return (
        scan_groups(
            sequenced_changes,
            [ID],
            [ARRIVAL],
            {"overtaken_by": running_max("sequence")},
        )
        .filter(col("overtaken_by") > col("sequence"))
        .select(ARRIVAL, ID, "sequence", "overtaken_by", "delay_ms")
    )


def operation_order_faults(changes: DataFrame) -> DataFrame:
    """Find invalid operation transitions between consecutive versions, which suggest a missing change.

    ``changes`` may contain rows from multiple raw tables, identified by ``table_name``.
    """
    operation = col(OPERATION)
    previous_op = col("previous")[OPERATION]
    requires_existing_record = operation.isin(UPDATE, DELETE)
    violation = (
        when(requires_existing_record & isnull("previous"), "NO_INSERT")
        .when(requires_existing_record & (previous_op == DELETE), "AFTER_DELETE")
        .when(
            (operation == INSERT) & previous_op.isin(SNAPSHOT, INSERT, UPDATE),
            "INSERT_ON_LIVE",
        )
    )
    return (
        scan_versions(
            changes,
            {"previous": previous_row(OPERATION)},
            record_key=[ID, "table_name"],
        )
        .withColumn("fault", violation)
        .filter(isnotnull("fault"))
        .select(
            "table_name",
            ARRIVAL,
            ID,
            operation.alias("operation"),
            previous_op.alias("previous_operation"),
            "fault",
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
        )
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
