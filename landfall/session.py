"""Spark session configuration and helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "512",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, large memory pages, many listing tasks and a process fork per file rename slow down small jobs.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

MAX_CONCURRENT_JOBS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, applying ``settings`` as overrides."""
    defaults = RECOMMENDED_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("landfall").config(
        map=defaults | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def to_arrow_table(rows: Iterable[Mapping | Row], schema: StructType | str) -> pa.Table:
    """Convert a few control rows to an Arrow table. Missing fields become null and extra fields are ignored."""
    records = [row.asDict() if isinstance(row, Row) else row for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(_parse_schema(schema)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping | Row], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows using :func:`to_arrow_table`.

    Arrow gives the optimizer the exact data size and lets Spark read the rows without a Python worker.
    """
    schema = _parse_schema(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def _parse_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
