"""Tables maintained from a CDC stream. Results don't depend on batch boundaries or arrival order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.amounts import money_total
from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    DELETE_FLAG,
    ID,
    OPERATION,
    REQUIRED_COLUMNS,
    delete_flag,
    sequence,
)
from landfall.functions.ordering import nulls_last_keys
from landfall.operators.ordered import next_row, scan_groups
from landfall.operators.skew import materialize_if_large
from landfall.operators.volume import aggregate_changes_by_window
from landfall.plans.upsert import merged_table, upsert_changes
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.storage import Folder
from landfall.streaming.sinks import (
    accumulate,
    append_batches,
    for_each_batch,
    upsert_aggregate,
)

DEDUP_SALT_BUCKETS = 1024


class MergedRecords:
    """Maintain the latest change for each id, with its delete flag."""

    def __init__(self, folder: Folder):
        self.table = merged_table(folder)

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts each micro-batch of ``changes_df``."""
        return for_each_batch(
            changes_df, partial(upsert_changes, self.table), self.table.folder, every
        )

    def read(self) -> DataFrame:
        """Read the merged table."""
        return self.table.read()


class DeduplicatedChanges:
    """Deduplicate changes, no matter how late the source redelivers them.

    The deduplication key is the id, padded sequence, operation and ``columns``. Spark's state store
    retains every key, so large tables need the RocksDB provider.

    A single ``dropDuplicates`` would send all duplicates of a change to one task. To avoid that skew, rows are
    salted by arrival number into ``DEDUP_SALT_BUCKETS`` buckets and deduplicated per bucket, then globally.
    """

    def __init__(self, folder: Folder, columns: Sequence[str]):
        self.folder = folder
        self.columns = columns

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that appends the first occurrence of each change."""
        salt = pmod(xxhash64(ARRIVAL), lit(DEDUP_SALT_BUCKETS)).alias("_salt")
        salted_df = changes_df.select(
            ID, sequence().alias("sequence"), OPERATION, *self.columns, salt
        )
        return append_batches(
            salted_df.dropDuplicates().drop("_salt").dropDuplicates(),
            self.folder,
            every,
        )

    def read(self) -> DataFrame:
        """Read the deduplicated changes written so far."""
        return self.folder.spark.read.parquet(
            self.folder.pattern, recursiveFileLookup=True
        )


class ChangeWindows:
    """Track change volume and maximum delivery lag per table and five-minute window of commit time."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, ["table_name", "window_start"])

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that aggregates ``changes_df``, whose ``table_name`` column identifies the raw table."""
        return upsert_aggregate(
            aggregate_changes_by_window(changes_df), self.table, every
        )

    def read(self) -> DataFrame:
        """Read the windows that contain changes."""
        return self.table.read()


class VersionHistory:
    """Maintain an SCD Type 2 history of ``columns``, inserting late-arriving changes in sequence order."""

    def __init__(self, folder: Folder, columns: Sequence[str]):
        self.table = KeyedTable(folder, [ID, "sequence"])
        self.columns = columns

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each micro-batch of ``changes_df`` into the history."""
        return for_each_batch(
            changes_df.filter(isnotnull(ID)), self.splice, self.table.folder, every
        )

    def read(self) -> DataFrame:
        """Read the history, with one row per version."""
        return self.table.read()

    def splice(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert only the batch's new versions and the existing versions whose validity period they close."""
        versions_df = changes_df.select(
            ARRIVAL,
            ID,
            sequence().alias("sequence"),
            col(COMMIT_MS).alias("valid_from_ms"),
            lit(None).cast("bigint").alias("valid_to_ms"),
            lit(None).cast("boolean").alias("is_current"),
            delete_flag(),
            *self.columns,
        )
        existing_df = self.table.rows_for_ids(changes_df, before=batch_id)
        if existing_df is not None:
            versions_df = versions_df.unionByName(materialize_if_large(existing_df))
        is_stored = isnotnull("is_current")
        successor_spec = {"successor": next_row("valid_from_ms")}
        valid_to = col("successor.valid_from_ms")
        is_current = isnull("successor")
        updates_df = (
            scan_groups(
                versions_df,
                [ID],
                nulls_last_keys("sequence"),
                successor_spec,
                of_ties_keep=[ARRIVAL, is_stored],
            )
            .filter(
                ~(
                    equal_null(valid_to, "valid_to_ms")
                    & equal_null(is_current, "is_current")
                )
            )
            .withColumns({"valid_to_ms": valid_to, "is_current": is_current})
        )
        self.table.upsert(updates_df.drop("successor"), batch_id)


class LiveTotals:
    """Maintain the count and total ``amount`` of non-deleted records, grouped by ``group_columns``.

    A merged table tracks each record's contribution. Totals are updated incrementally: each batch retracts
    the contributions of the rows it replaces and adds those of their replacements.
    """

    def __init__(self, folder: Folder, group_columns: Sequence[str], amount: str):
        self.folder = folder
        self.amount = amount
        self.records = merged_table(folder / "records")
        self.totals = KeyedTable(folder / "totals", group_columns)

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that applies each micro-batch of ``changes_df``."""
        projected_df = changes_df.select(
            *REQUIRED_COLUMNS, ARRIVAL, *self.totals.keys, self.amount
        )
        return for_each_batch(
            projected_df.filter(isnotnull(ID)), self.apply, self.folder, every
        )

    def read(self) -> DataFrame:
        """Read ``n_records`` and ``total`` for the groups that have non-deleted records."""
        return self.totals.read().filter(col("n_records") > 0)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update both tables. After a failure between the writes, a retry finds the same rows and completes."""
        upsert_changes(
            self.records,
            changes_df,
            batch_id,
            remembered=[*self.totals.keys, self.amount, DELETE_FLAG],
        )
        upserted_df = self.records.upserted(batch_id)
        retractions_df = self._contributions(upserted_df.select("replaced.*"), -1)
        deltas_df = self._contributions(upserted_df, 1).unionByName(retractions_df)
        accumulate(self.totals, self._add_up(deltas_df), self._add_up, batch_id)

    def _contributions(self, records_df: DataFrame, sign: int) -> DataFrame:
        return records_df.filter(col(DELETE_FLAG) == "N").select(
            *self.totals.keys,
            lit(sign).alias("n_records"),
            (col(self.amount) * sign).alias("total"),
        )

    def _add_up(self, contributions_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("n_records").alias("n_records"),
            money_total("total").alias("total"),
        ]
        return contributions_df.groupBy(*self.totals.keys).agg(*agg_exprs)
