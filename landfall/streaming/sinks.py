"""Idempotent streaming sinks that write each micro-batch exactly once across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.skew import materialize_if_large
from landfall.session import create_local_df
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.storage import Folder, scratch_scope, store


class Backlog:
    """Stores rows carried over to the next micro-batch, in one folder per batch ID."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self.schema = schema

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows carried over from the batch preceding ``batch_id``."""
        if batch_id == 0:
            return create_local_df(self.folder.spark, [], self.schema)
        return (self.folder / f"{batch_id - 1:012d}").read_parquet(self.schema)

    def hand_on(self, rows: DataFrame, batch_id: int) -> None:
        """Save ``rows`` for the next batch. Replaying a batch is a no-op."""
        if not (target := self.folder / f"{batch_id:012d}").exists():
            store(rows, target)

    def obsolete_folders(self) -> list[str]:
        """Return the folders a retention job can delete without preventing a replay of the latest batch."""
        return [(self.folder / name).path for name in self.folder.names()[:-2]]


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    The checkpoint is stored in ``folder`` alongside the output, so both are deleted together.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_with_cleanup)
        .option("checkpointLocation", f"{folder.path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def upsert_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups changed in each micro-batch."""

    def process_batch(changed_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            _commit_state_only(changed_df)
        else:
            table.upsert(changed_df, batch_id)

    return for_each_batch(aggregate_df, process_batch, table.folder, every)


def append_batches(
    stream_df: DataFrame, folder: Folder, every: str | None
) -> StreamingQuery:
    """Write the output of a stateful stream to one subfolder of ``folder`` per batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        target = folder / f"{batch_id:012d}"
        if target.exists():
            _commit_state_only(batch_df)
        else:
            store(batch_df, target)

    return for_each_batch(stream_df, process_batch, folder, every)


def accumulate(
    table: KeyedTable,
    increment_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge ``increment_df`` with the existing rows for its keys using ``combine``, and upsert once per batch."""
    increment_df = materialize_if_large(increment_df)
    existing_df = table.rows_for(increment_df, before=batch_id)
    rows = (
        increment_df
        if existing_df is None
        else increment_df.unionByName(existing_df.select(*increment_df.columns))
    )
    table.upsert(combine(rows), batch_id)


def _commit_state_only(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink, since the state store commits only when it is consumed."""
    batch_df.write.save(format="noop", mode="append")
