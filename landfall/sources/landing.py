"""A feed's landing zone: ``manifest.json`` and one folder of Parquet change files per source table.

Spark's built-in listing skips empty files and names that start with ``_`` or ``.``, and collects the results
on the driver. This module lists folders on the executors instead and keeps the listing as a DataFrame.
"""

import re
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, lit, replace, url_decode
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from landfall.errors import CORRUPT_FILE_CODE, LoadError
from landfall.functions.clock import epoch_millis, from_epoch_millis, timestamp_literal
from landfall.functions.names import INFERABLE_SUFFIX, LOADABLE_SUFFIX
from landfall.session import create_local_df
from landfall.sources.evolution import evolve, normalize_schema
from landfall.sources.executors import resolve_filesystem, ship_package
from landfall.sources.storage import Folder, literal_pattern

MANIFEST_FILE = "manifest.json"
# Paths that Spark's listing skips or can't represent, and paths that it won't read even when given explicitly.
HIDDEN_PATH = r"(^|/)[_.]|:"
_UNREADABLE_PATH = re.compile(r"(^|/)[_.][^/]*$|:")

# Staging folders where Spark and Hadoop writers keep uncommitted files.
_STAGING_FOLDER = re.compile(r"(^|/)(_temporary|\.spark-staging-[^/]*|__magic[^/]*)/")
# Subfolders are distributed across tasks down to this depth: schema fingerprint, then delivery time.
_SPREAD_DEPTH = 2
_ENTRY_SCHEMA = "relative_path string, size_bytes bigint, modified_ms bigint"
_FOOTER_SCHEMA = "row_count bigint, footer array<struct<name: string, type: string, nullable: boolean>>"
# By default a file stream skips files a week older than its newest one, which would drop late-arriving files.
_ANY_AGE = "36500d"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listing_limit_lock = threading.Lock()
_listing_limit_ref_counts: Counter[SparkSession] = Counter()


def read_manifest(root: Folder, feed_id: int, as_of: datetime) -> DataFrame:
    """Read the feed's manifest as a single snapshot row."""
    return root.spark.read.text(
        f"{root.pattern}/{MANIFEST_FILE}", wholetext=True
    ).select(
        lit(epoch_millis(as_of)).alias("manifest_id"),
        lit(feed_id).cast("bigint").alias("feed_id"),
        timestamp_literal(as_of).alias("fetched_at"),
        col("value").alias("body"),
    )


def file_location() -> Column:
    """Return each row's source file path, in the same format as the ``path`` of a :class:`Folder`."""
    return url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
        "file_location"
    )


def list_files(folder: Folder, ending: str) -> DataFrame:
    """Recursively list ``relative_path``, ``size_bytes`` and ``last_modified`` for files with the given suffix.

    Only writer staging folders are excluded. No file is opened, and a missing folder gives an empty listing.
    """
    spark = folder.spark
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    entries_df = create_local_df(spark, [{"relative_path": ""}], _ENTRY_SCHEMA)
    for depth in range(_SPREAD_DEPTH + 1):
        if depth:
            entries_df = entries_df.repartition(
                spark.sparkContext.defaultParallelism, "relative_path"
            )
        expand_fn = partial(
            _expand_directories, folder.path, ending, depth == _SPREAD_DEPTH, schema
        )
        entries_df = entries_df.mapInArrow(expand_fn, _ENTRY_SCHEMA)
    return entries_df.select(
        "relative_path",
        "size_bytes",
        from_epoch_millis(col("modified_ms")).alias("last_modified"),
    )


def with_footers(files: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``row_count`` and column metadata from the footer of each ``path``; null for non-Parquet files."""
    ship_package(folder.spark)
    root = folder.path
    footer_schema = StructType.fromDDL(_FOOTER_SCHEMA)
    arrow_schema = to_arrow_schema(footer_schema)

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            footer_records = [
                _read_footer(filesystem, f"{base_path}/{path}")
                for path in batch["path"].to_pylist()
            ]
            footers = pa.RecordBatch.from_pylist(footer_records, arrow_schema)
            yield pa.record_batch(
                batch.columns + footers.columns,
                batch.column_names + footers.column_names,
            )

    repartitioned_df = files.repartition(
        folder.spark.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        read_footers, StructType([*files.schema.toNullable(), *footer_schema])
    )


def find_latest_change_file(folder: Folder) -> Row | None:
    """Return the :func:`list_files` row of the latest file to infer a new table's schema from, if any."""
    return (
        list_files(folder, INFERABLE_SUFFIX)
        .orderBy(desc("last_modified"), "relative_path")
        .first()
    )


def infer_file_schema(folder: Folder, file: Row) -> StructType:
    """Infer a normalized table schema from one file returned by :func:`list_files`."""
    if not file.size_bytes:
        raise LoadError(
            CORRUPT_FILE_CODE, f"{folder.path}/{file.relative_path} is empty"
        )
    return normalize_schema(
        read_files(
            folder.spark, ensure_readable_paths(folder, [file.relative_path])
        ).schema
    )


def ensure_readable_paths(folder: Folder, paths: Sequence[str]) -> list[str]:
    """Return a readable path for each file, copying it to scratch space if Spark would skip its name."""
    copy_names = {
        path: f"{uuid.uuid4().hex}.parquet"
        for path in paths
        if _UNREADABLE_PATH.search(path)
    }
    root = folder.path
    scratch_path = Folder.scratch(folder.spark).path if copy_names else None

    def copy_to_scratch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_dir), (target_fs, target_dir) = resolve_filesystem(
            root
        ), resolve_filesystem(scratch_path)
        for batch in batches:
            for path, name in zip(batch["path"].to_pylist(), batch["name"].to_pylist()):
                temp_path = f"{target_dir}/_{uuid.uuid4().hex}"
                fs.copy_files(f"{source_dir}/{path}", temp_path, source_fs, target_fs)
                target_fs.move(temp_path, f"{target_dir}/{name}")
            yield batch

    if copy_names:
        ship_package(folder.spark)
        copies_df = create_local_df(
            folder.spark,
            (Row(path=p, name=n) for p, n in copy_names.items()),
            "path string, name string",
        )
        copies_df.mapInArrow(copy_to_scratch, copies_df.schema).write.save(
            format="noop", mode="append"
        )
    return [
        f"{scratch_path}/{copy_names[path]}" if path in copy_names else f"{root}/{path}"
        for path in paths
    ]


def read_files(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Read Parquet files with a merged schema. Footers are read on the executors.

    Spark only merges schemas whose column types match. On a conflict, the file list is split in half recursively
    until they do. Sorting the paths keeps files with the same schema version together, so few splits are needed.
    """
    locations = sorted(locations)
    patterns = list(map(literal_pattern, locations))
    with _limit_listing_parallelism(spark):
        try:
            return spark.read.parquet(
                *patterns, mergeSchema=True, recursiveFileLookup=True
            )
        except (Py4JJavaError, PySparkException) as error:
            if len(locations) == 1 or "CANNOT_MERGE" not in str(error):
                raise
        midpoint = len(locations) // 2
        schema = evolve(
            read_files(spark, locations[:midpoint]).schema,
            read_files(spark, locations[midpoint:]).schema,
        )
        return spark.read.schema(schema).parquet(*patterns, recursiveFileLookup=True)


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader that picks up every file, regardless of its age on arrival."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_files(
    folder: Folder, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Recursively read a folder's Parquet files as a streaming DataFrame."""
    reader = file_stream_reader(folder.spark, schema, files_per_batch)
    return reader.parquet(
        folder.pattern, recursiveFileLookup=True, pathGlobFilter=f"*{LOADABLE_SUFFIX}"
    )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap the number of listing tasks. Spark's default of one per path costs more than reading a small file.

    The cap can only be set in the session config. A user-defined value takes precedence; otherwise the cap
    applies for as long as any thread is inside this context.
    """
    with _listing_limit_lock:
        manages_limit = (
            spark in _listing_limit_ref_counts
            or spark.conf.get(_LISTING_TASKS, None) is None
        )
        if manages_limit:
            spark.conf.set(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
            _listing_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _listing_limit_lock:
                _listing_limit_ref_counts[spark] -= 1
                if not _listing_limit_ref_counts[spark]:
                    del _listing_limit_ref_counts[spark]
                    spark.conf.unset(_LISTING_TASKS)


def _expand_directories(
    root: str,
    ending: str,
    recursive: bool,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace directory entries (null size) with their contents."""
    filesystem, base_path = resolve_filesystem(root)

    def list_entries(folder: str) -> Iterator[dict]:
        selector = fs.FileSelector(
            f"{base_path}/{folder}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        for info in filesystem.get_file_info(selector):
            path = info.path[len(base_path) + 1 :]
            if (
                info.is_file
                and path.endswith(ending)
                and not _STAGING_FOLDER.search(path)
            ):
                yield {
                    "relative_path": path,
                    "size_bytes": info.size,
                    "modified_ms": info.mtime_ns // 1_000_000,
                }
            elif (
                info.type == fs.FileType.Directory
                and not recursive
                and not _STAGING_FOLDER.search(f"{path}/")
            ):
                yield {"relative_path": path}

    for batch in batches:
        is_file = batch["size_bytes"].is_valid()
        yield batch.filter(is_file).cast(schema)
        folders = batch.filter(batch["size_bytes"].is_null())[
            "relative_path"
        ].to_pylist()
        for entries in batched(
            (entry for folder in folders for entry in list_entries(folder)), 10_000
        ):
            yield pa.RecordBatch.from_pylist(entries, schema)


def _read_footer(filesystem: fs.FileSystem, path: str) -> dict:
    with filesystem.open_input_file(path) as file:
        try:
            metadata = pq.read_metadata(file)
        except pa.ArrowInvalid:
            return {}
    columns = [
        (column.name, _type_name(column.type), column.nullable)
        for column in metadata.schema.to_arrow_schema()
    ]
    return {"row_count": metadata.num_rows, "footer": columns}


def _type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except PySparkException:
        return str(arrow_type)
