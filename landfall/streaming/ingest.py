"""Streaming ingestion of landing zone files into a raw table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from landfall.plans.loading import load_new_files
from landfall.sources.landing import HIDDEN_PATH, stream_files
from landfall.sources.raw_table import LoadCheck, RawTable
from landfall.sources.storage import Folder
from landfall.streaming.sinks import for_each_batch

LOAD_INTERVAL = "5 minutes"


def start_ingest(
    table: RawTable,
    landing_folder: Folder,
    every: str | None = None,
    check: LoadCheck | None = None,
) -> StreamingQuery:
    """Append the files in ``landing_folder`` to ``table``, once or periodically with ``every=LOAD_INTERVAL``.

    The folder is streamed with the table's schema, but a stream's schema is fixed at startup and would
    silently drop columns that the source adds later. A micro-batch therefore only triggers the regular batch
    load, which evolves the schema and uses its ledger to stay idempotent if a batch is retried or a load task
    has already ingested the files. Hidden and empty files, which Spark's file stream ignores, are picked up
    at startup and with every batch.
    """
    load_new_files(
        table,
        landing_folder,
        check,
        among=col("relative_path").rlike(HIDDEN_PATH) | (col("size_bytes") == 0),
    )

    def process_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        load_new_files(table, landing_folder, check)
        table.listing.compact_small_parts()

    return for_each_batch(
        stream_files(landing_folder, table.state().schema),
        process_batch,
        table.folder,
        every,
    )
