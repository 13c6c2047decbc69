"""Loading: append each landed file to its raw table exactly once, and track row-level lineage."""

import logging
import secrets
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    raise_error,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.errors import CORRUPT_FILE_CODE, FILE_NOT_FOUND_CODE, LoadError
from landfall.functions.changes import ARRIVAL, FILE_ID
from landfall.functions.clock import timestamp_literal, utc_now
from landfall.functions.names import INFERABLE_SUFFIX, LOADABLE_SUFFIX
from landfall.operators.files import LOAD_FAILED, LOADED
from landfall.operators.ordered import running_sum, scan_groups
from landfall.operators.skew import materialize_if_large, lookup_join
from landfall.session import create_local_df
from landfall.sources import landing as landing_zone
from landfall.sources.raw_table import LoadBatch, LoadCheck, RawTable, TableState
from landfall.sources.storage import Folder, materialize, scratch_scope

# Spark plans a scan from a list of paths, so a backlog is read in scans of at most this many files.
FILES_PER_SCAN = 20_000
FILES_IN_REPORT = 10
# Temporary column in each batch, not persisted: the id of the listed file that the row was read from.
SOURCE_FILE = "_source_file_id"

_NO_SCAN = -1

_log = logging.getLogger(__name__)


def create_from_latest_file(table: RawTable, landing: Folder) -> None:
    """Create ``table`` if it doesn't exist, using the schema of the latest change file in ``landing``."""
    if table.exists():
        return
    latest_file = landing_zone.find_latest_change_file(landing)
    if latest_file is None:
        raise LoadError(
            FILE_NOT_FOUND_CODE,
            f"No {INFERABLE_SUFFIX} file in {landing.path} to create a table from",
        )
    table.create(landing_zone.infer_file_schema(landing, latest_file))


@scratch_scope()
def load_new_files(
    table: RawTable,
    landing: Folder,
    check: LoadCheck | None = None,
    *,
    run_id: int | None = None,
    among: Column | None = None,
    report: Callable[[str], None] = _log.warning,
) -> int:
    """Atomically append the files in ``landing`` that aren't in the table's ledger; return the number of rows added.

    Files are identified by their path relative to ``landing``. Invalid Parquet files, including empty ones, fail
    the load with an error naming them. Files whose size or modification time changed after loading are passed to
    ``report`` and left for a repair. Rows get a ``file_id`` and an ``arrival_no`` (increasing by load, file and
    row position) unless the source file provides them. ``among`` is an optional filter on the file listing.
    """
    create_from_latest_file(table, landing)
    state = table.state()
    files = compare_with_ledger(table, landing, among).filter(~col("is_recorded"))
    discovered_files = table.listing.append(landing_zone.with_footers(files, landing))
    if not discovered_files.inputFiles():
        return 0
    if (
        modified_files := discovered_files.filter("was_loaded")
        .select("relative_path")
        .take(FILES_IN_REPORT)
    ):
        report(
            f"Changed after they were loaded: {', '.join(sorted(path for (path,) in modified_files))}"
        )
    pending_files = discovered_files.filter("NOT was_loaded").withColumn(
        "first_arrival_no", lit(None)
    )
    try:
        batches = prepare_load_batches(pending_files, landing, state, run_id)
        return table.append(
            (batch._replace(rows=batch.rows.drop(SOURCE_FILE)) for batch in batches),
            check,
            planned_on=state,
        )
    except Exception:
        _record_failure(table, pending_files, run_id)
        raise


def compare_with_ledger(
    table: RawTable, landing: Folder, among: Column | None = None
) -> DataFrame:
    """List the files in ``landing``, flagging ``was_loaded`` (in the ledger) and ``is_recorded`` (also unchanged)."""
    if not landing.exists():
        raise LoadError(FILE_NOT_FOUND_CODE, f"{landing.path} doesn't exist")
    listing = landing_zone.list_files(landing, LOADABLE_SUFFIX).filter(
        lit(True) if among is None else among
    )
    version = struct("size_bytes", "last_modified")
    ledger = table.loaded_files().select(
        "path", "first_arrival_no", "rows_loaded", version.alias("recorded")
    )
    metadata_columns = {
        FILE_ID: xxhash64(lit(f"{table.feed_id}/{table.folder.name}"), "path"),
        "feed_id": lit(table.feed_id),
        "relative_path": concat(lit(f"{landing.name}/"), "path"),
        "listed_at": timestamp_literal(utc_now()),
        "was_loaded": isnotnull("recorded"),
        "is_recorded": version.eqNullSafe(col("recorded")),
    }
    joined = listing.withColumnRenamed("relative_path", "path").join(
        ledger, "path", "left"
    )
    return joined.withColumns(metadata_columns).drop("recorded")


def prepare_load_batches(
    files: DataFrame,
    landing: Folder,
    state: TableState,
    run_id: int | None = None,
    *,
    to_read: Column | None = None,
) -> Iterator[LoadBatch]:
    """Yield batches of rows with lineage and ledger entries for ``files``, preserving any ``first_arrival_no``.

    Ledger entries stay on the cluster. The driver collects only per-scan totals and one scan's paths at a time.
    Files not matching ``to_read`` aren't opened: their batch has ledger entries and no rows, with ``state.schema``.
    """
    if (
        corrupt_files := files.filter(isnull("row_count"))
        .select("path")
        .orderBy("path")
        .take(FILES_IN_REPORT)
    ):
        names = ", ".join(path for (path,) in corrupt_files)
        raise LoadError(CORRUPT_FILE_CODE, f"Not Parquet, in {landing.path}: {names}")
    to_read = lit(True) if to_read is None else to_read
    ledger = materialize(
        _build_ledger_rows(
            files.withColumn("to_read", to_read), state.next_arrival_no, run_id
        )
    )
    scans = ledger.groupBy("scan_no").agg(
        F.sum("rows_loaded"), collect_set("own_lineage")
    )
    for scan_no, n_rows, source_lineages in sorted(scans.collect()):
        entries = ledger.filter(col("scan_no") == scan_no)
        if scan_no == _NO_SCAN:
            yield LoadBatch(
                create_local_df(landing.spark, [], state.schema), entries, 0
            )
        else:
            yield LoadBatch(
                _read_with_lineage(landing, entries, source_lineages), entries, n_rows
            )


def read_row_lineage(table: RawTable) -> DataFrame:
    """Return the rows with load-assigned lineage, adding the source ``relative_path``, ``row_no`` and load details."""
    loads = table.loaded_files().select(
        FILE_ID, "run_id", "load_no", "rows_loaded", "first_arrival_no"
    )
    files = table.stage_files().select(FILE_ID, "relative_path").join(loads, FILE_ID)
    with_lineage = lookup_join(
        table.read(), materialize_if_large(files), [FILE_ID], spread_by=[ARRIVAL]
    )
    return with_lineage.withColumn(
        "row_no", col(ARRIVAL) - col("first_arrival_no") + 1
    ).drop("first_arrival_no")


def _build_ledger_rows(
    files: DataFrame, next_arrival_no: int, run_id: int | None
) -> DataFrame:
    """Build one ledger row per file, assigning arrival numbers and ``scan_no`` by modification time, then path."""
    columns = transform("footer", lambda column: lower(column["name"]))
    source_lineage = array_intersect(columns, lit([FILE_ID, ARRIVAL])).alias(
        "own_lineage"
    )
    new_rows = when(isnull("first_arrival_no"), col("row_count")).alias("new_rows")
    file_columns = [FILE_ID, "path", "size_bytes", "last_modified", "was_loaded"]
    projected = files.select(
        *file_columns,
        "feed_id",
        "row_count",
        "first_arrival_no",
        "to_read",
        source_lineage,
        new_rows,
    )
    # All files share one feed_id, so a large listing is a skewed group, which is summed in parallel ranges.
    running_sums = {
        "place": running_sum(col("to_read").cast("int")),
        "new_rows_so_far": running_sum("new_rows"),
    }
    start_arrival_no = lit(next_arrival_no) + col("new_rows_so_far") - col("new_rows")
    return scan_groups(
        projected, ["feed_id"], ["last_modified", "path"], running_sums
    ).select(
        *file_columns,
        "own_lineage",
        when(col("to_read"), expr(f"(place - 1) DIV {FILES_PER_SCAN}"))
        .otherwise(_NO_SCAN)
        .alias("scan_no"),
        coalesce("first_arrival_no", start_arrival_no).alias("first_arrival_no"),
        shiftrightunsigned(xxhash64(FILE_ID, lit(secrets.randbits(63))), 1).alias(
            "load_id"
        ),
        lit(run_id).cast("bigint").alias("run_id"),
        lit(LOADED).alias("status"),
        col("row_count").alias("rows_loaded"),
    )


def _read_with_lineage(
    landing: Folder, entries: DataFrame, source_lineages: Sequence[Sequence[str]]
) -> DataFrame:
    # At most FILES_PER_SCAN rows are collected and broadcast.
    paths = [path for (path,) in entries.select("path").collect()]
    locations = landing_zone.ensure_readable_paths(landing, paths)
    rows = landing_zone.read_files(landing.spark, locations)
    location_rows = (
        {"path": path, "_location": location}
        for path, location in zip(paths, locations)
    )
    with_location = entries.join(
        broadcast(
            create_local_df(
                landing.spark, location_rows, "path string, _location string"
            )
        ),
        "path",
    )
    fields = struct(FILE_ID, "first_arrival_no", "own_lineage")
    file_lookup = broadcast(with_location.select("_location", fields.alias("_file")))
    metadata_columns = landing_zone.file_location().alias("_location"), col(
        "_metadata.row_index"
    ).alias("_index")

    file = col("_file")
    source_file_id = coalesce(
        file[FILE_ID], raise_error(concat(lit("Read an unlisted file: "), "_location"))
    )
    lineage_columns = {SOURCE_FILE: source_file_id}
    for name, default in {
        FILE_ID: source_file_id,
        ARRIVAL: file["first_arrival_no"] + col("_index"),
    }.items():
        present_in_source = [
            name in source_lineage for source_lineage in source_lineages
        ]
        if not any(present_in_source):
            lineage_columns[name] = default
        elif not all(present_in_source):
            lineage_columns[name] = when(
                array_contains(file["own_lineage"], name), col(name)
            ).otherwise(default)
    with_lineage = (
        rows.select("*", *metadata_columns)
        .join(file_lookup, "_location", "left")
        .withColumns(lineage_columns)
    )
    return with_lineage.drop("_location", "_index", "_file")


def _record_failure(
    table: RawTable, pending_files: DataFrame, run_id: int | None
) -> None:
    attempt_columns = {
        "load_id": xxhash64(FILE_ID, lit(secrets.randbits(63))),
        "run_id": lit(run_id).cast("bigint"),
        "status": lit(LOAD_FAILED),
        "rows_loaded": lit(0),
        "load_time": timestamp_literal(utc_now()),
    }
    table.failed_attempts.append(
        pending_files.drop("first_arrival_no").withColumns(attempt_columns)
    )
