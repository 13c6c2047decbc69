"""Replay stored tables through streaming jobs, for backfills or testing on historical data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from landfall.sources.dataset import read_table, table_path
from landfall.sources.landing import file_stream_reader, stream_files
from landfall.sources.storage import Folder

NUM_BATCHES = 3


class ReplaySource:
    """An exported table, optionally limited to ``columns``, exposed as a ``stream`` of several batches.

    Rows are hash-partitioned into batches in scratch space and released one batch at a time, so they arrive out
    of order. ``in_place`` skips that copy and streams the table's own files, in as many batches as they allow.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        name: str,
        columns: Sequence[str] = ("*",),
        *,
        in_place: bool = False,
    ):
        table_df = read_table(spark, data_dir, name)
        self._copy = (
            None if in_place else _write_replay_batches(table_df.select(*columns))
        )
        if self._copy:
            self.stream = stream_files(
                self._copy / "arrived", table_df.select(*columns).schema
            )
        else:
            reader = file_stream_reader(
                spark,
                table_df.schema,
                math.ceil(len(table_df.inputFiles()) / NUM_BATCHES),
            )
            self.stream = reader.parquet(table_path(data_dir, name)).select(*columns)

    def deliver(self, batch_no: int) -> bool:
        """Release batch ``batch_no`` to the stream and return whether it was pending."""
        if not (
            self._copy
            and (pending_folder := self._copy / f"waiting/delivery={batch_no}").exists()
        ):
            return False
        pending_folder.move_to(self._copy / f"arrived/{batch_no}")
        return True


def replay(start_query: Callable[..., StreamingQuery], *sources: ReplaySource) -> None:
    """Replay ``sources`` through a streaming job.

    ``start_query`` takes their streams and starts a query that stops after processing the available data. It is
    called once per batch, so the job resumes from its checkpoint as it would under a scheduler.
    """
    for batch_no in range(NUM_BATCHES):
        delivered = [source.deliver(batch_no) for source in sources]
        if batch_no == 0 or any(delivered):
            start_query(*[source.stream for source in sources]).awaitTermination()


def _write_replay_batches(df: DataFrame) -> Folder:
    folder = Folder.scratch(df.sparkSession)
    pending_folder = folder / "waiting"
    input_folder = (folder / "arrived").create()
    batched_df = df.withColumn(
        "delivery", pmod(xxhash64(*df.columns), lit(NUM_BATCHES))
    )
    batched_df.write.partitionBy("delivery").parquet(pending_folder.path)
    if not pending_folder.names():
        # Write an empty file; otherwise the job would never run a batch or create its output.
        df.write.parquet((input_folder / "empty").path)
    return folder
