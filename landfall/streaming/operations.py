"""Streaming health monitors for the landing zone, as an alternative to polling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    try_subtract,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.clock import from_epoch_millis, timestamp_literal
from landfall.functions.names import LOADABLE_SUFFIX, is_table_file, top_folder
from landfall.functions.runs import TASK_KEY
from landfall.operators.files import filter_successful_loads
from landfall.operators.heartbeat import bucket_heartbeats, unite_spans
from landfall.operators.manifests import source_counts
from landfall.operators.reliability import summarize_task_status
from landfall.sources.append_table import AppendTable
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.storage import Folder, materialize
from landfall.streaming.sinks import (
    Backlog,
    accumulate,
    for_each_batch,
    upsert_aggregate,
)

LOAD_DEADLINE = timedelta(hours=24)
# Maximum expected delay before a load appears in the load history stream.
LEDGER_DELAY = timedelta(minutes=10)


class HeartbeatUptime:
    """Tracks contiguous uptime intervals per feed. A late heartbeat may merge two stored intervals."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, ["feed_id"])

    def start(self, heartbeats: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that merges each micro-batch of ``heartbeats`` into the stored intervals."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            accumulate(self.table, bucket_heartbeats(batch_df), unite_spans, batch_id)

        return for_each_batch(heartbeats, process_batch, self.table.folder, every)

    def read(self) -> DataFrame:
        """Return one row per uptime interval, including the ongoing one."""
        return self.table.read()


class TaskStatusBoard:
    """Tracks the latest state and running totals of each load task."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder, TASK_KEY)

    def start(self, runs: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that upserts the status of the tasks in each micro-batch of ``runs``."""
        return upsert_aggregate(summarize_task_status(runs), self.table, every)

    def read(self) -> DataFrame:
        """Return one row per task."""
        return self.table.read()


class LoadedRowCounts:
    """Maintains running counts of loads and loaded rows per table folder for continuous auditing."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "counts", ["feed_id", "folder"])
        self.places = KeyedTable(folder / "places", ["file_id"])
        self.unplaced = Backlog(
            folder / "unplaced", "file_id bigint, n_loads bigint, loaded_rows bigint"
        )

    def start(
        self, loads: DataFrame, files: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that adds each micro-batch of ``loads`` to the per-folder counts.

        Each batch is joined to a narrow, bucketed lookup table built from the ``files`` listing. Unmatched loads
        stay in the backlog until :meth:`add_files` or a restart registers their files.
        """
        self.add_files(files)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            file_counts = batch_df.groupBy("file_id").agg(
                count("*").alias("n_loads"), F.sum("rows_loaded").alias("loaded_rows")
            )
            file_counts = file_counts.unionByName(self.unplaced.before(batch_id))
            folder_lookup = self.places.rows_for(
                file_counts, before=self.places.next_version()
            )
            joined_df = materialize(file_counts.join(folder_lookup, "file_id", "left"))
            self.unplaced.hand_on(joined_df.filter(isnull("folder")), batch_id)
            accumulate(
                self.table,
                self._add_up(joined_df.filter(isnotnull("folder"))),
                self._add_up,
                batch_id,
            )

        return for_each_batch(
            filter_successful_loads(loads).select("file_id", "rows_loaded"),
            process_batch,
            self.table.folder,
            every,
        )

    def add_files(self, files: DataFrame) -> None:
        """Add new ``files`` to the file-to-folder lookup table. Safe to call while the query is running."""
        folder_lookup = files.filter(is_table_file()).select(
            "file_id", "feed_id", top_folder().alias("folder")
        )
        version = self.places.next_version()
        new_files = (
            folder_lookup.join(self.places.read(), "file_id", "left_anti")
            if version
            else folder_lookup
        )
        if not version or not new_files.isEmpty():
            self.places.upsert(new_files, version)

    def read(self, manifests: DataFrame) -> DataFrame:
        """Reconcile the counts with the latest manifest, so folders with no new loads also show their lag."""
        source_df = source_counts(manifests).withColumnRenamed("table_key", "folder")
        joined_df = self.table.read().join(source_df, self.table.keys, "left")
        return joined_df.withColumn(
            "audit_diff", try_subtract("src_row_count", "loaded_rows")
        )

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.table.keys).agg(
            *[F.sum(name).alias(name) for name in ("n_loads", "loaded_rows")]
        )


class OverdueFiles:
    """Alerts on landed files that weren't loaded within a day.

    A stream-stream outer join requires watermarks and drops late rows. Instead, both streams are unioned
    and aggregated per file, which gives the same result regardless of arrival order. Each micro-batch
    re-evaluates only the files whose deadline is still pending.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        schema = "file_id bigint, feed_id bigint, relative_path string, deadline timestamp_ntz"
        self.open = Backlog(folder / "open", schema)
        self.alerts = AppendTable(folder / "alerts", schema)

    def start(
        self,
        files: DataFrame,
        loads: DataFrame,
        every: str | None = None,
        loads_until: Column | None = None,
    ) -> StreamingQuery:
        """Start a query over the ``files`` and ``loads`` streams that writes an alert for each missed deadline.

        Every trigger produces a micro-batch, even without new rows. ``loads_until`` is the time up to which a
        batch has seen all loads. It defaults to the batch timestamp minus ``LEDGER_DELAY``, which assumes each
        batch reads all available data. Pass a null column while the streams are still catching up.
        """
        if loads_until is None:
            loads_until = from_epoch_millis(unix_millis(current_timestamp())) - lit(
                LEDGER_DELAY
            )
        ticks = files.sparkSession.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        deadline = (col("last_modified") + lit(LOAD_DEADLINE)).alias("deadline")
        landed_files = files.filter(
            is_table_file(LOADABLE_SUFFIX) & isnotnull("last_modified")
        )
        load_status_df = (
            landed_files.select(
                "file_id", struct("feed_id", "relative_path", deadline).alias("file")
            )
            .unionByName(
                filter_successful_loads(loads).select("file_id", "load_time"),
                allowMissingColumns=True,
            )
            .unionByName(
                ticks.select(loads_until.cast("timestamp_ntz").alias("now")),
                allowMissingColumns=True,
            )
            .groupBy("file_id")
            .agg(
                F.max("file").alias("file"),
                F.min("load_time").alias("first_load_time"),
                F.max("now").alias("now"),
            )
            .select("file_id", "file.*", "first_load_time", "now")
        )
        return for_each_batch(load_status_df, self._judge, self.folder, every)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()

    def _judge(self, changed_df: DataFrame, batch_id: int) -> None:
        changed_df = materialize(changed_df)
        (cutoff,) = changed_df.agg(F.max("now")).first()
        is_overdue = (
            col("deadline") < timestamp_literal(cutoff) if cutoff else lit(False)
        )
        unchanged_df = self.open.before(batch_id).join(
            changed_df, "file_id", "left_anti"
        )
        unloaded_or_late_df = changed_df.filter(
            "deadline IS NOT NULL AND (first_load_time IS NULL OR first_load_time > deadline)"
        )
        pending_df = unchanged_df.unionByName(
            unloaded_or_late_df.select(unchanged_df.columns)
        )
        if cutoff:
            self.alerts.append_unseen(pending_df.filter(is_overdue), ["file_id"])
            self.alerts.compact_small_parts()
        self.open.hand_on(pending_df.filter(~is_overdue), batch_id)
