"""Repair: reconcile a raw table with the files in its landing folder."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from landfall.functions.changes import ARRIVAL, FILE_ID
from landfall.functions.names import quoted
from landfall.operators.skew import lookup_join
from landfall.plans.loading import (
    SOURCE_FILE,
    compare_with_ledger,
    prepare_load_batches,
)
from landfall.plans.maintenance import rewrite_parts
from landfall.sources.evolution import evolve
from landfall.sources.landing import with_footers
from landfall.sources.raw_table import (
    LoadBatch,
    LoadCheck,
    RawTable,
    PartReplacement,
    TableState,
)
from landfall.sources.storage import Folder, materialize

# Per-file repair actions.
NO_FILE = "NO_FILE"
KEPT = "KEPT"
LOADED = "LOADED"
REPLACED = "REPLACED"

_CHECKSUM_SCHEMA = f"{FILE_ID} bigint, n_rows bigint, digest decimal(38,0)"


def repair(
    table: RawTable, landing: Folder, check: LoadCheck | None = None
) -> DataFrame:
    """Ensure ``table`` contains the rows of every file in ``landing`` exactly once, regardless of its ledger.

    Source and table are compared by row count and checksum per ``file_id``, which avoids shuffling data rows.
    Missing files are loaded. Mismatched files are reloaded, and only the parts containing their old rows are
    rewritten. Rows with no source file are retained. All changes, including the ledger update, are committed
    atomically, after ``check`` validates the rows to add. Archived rows count as loaded and are never modified.
    A file that already matches the table is read only once, even if it is missing from the ledger.

    Returns the ``action``, ``file_rows`` and ``rows_before`` for each ``file_id``.
    """
    state = table.state()
    # Reuse a file's arrival numbers unless it now has more rows than were loaded.
    first_arrival_no = when(
        col("row_count") <= col("rows_loaded"), col("first_arrival_no")
    )
    file_listing = with_footers(compare_with_ledger(table, landing), landing)
    files = materialize(file_listing.withColumn("first_arrival_no", first_arrival_no))
    source_checksums, schema = _source_checksums(files, landing, state)
    table_checksums = _table_checksums(table, state)
    actions = materialize(_plan_repair_actions(source_checksums, table_checksums))

    ids_to_load = actions.filter(col("action").isin(LOADED, REPLACED)).select(FILE_ID)
    source_files = source_checksums.join(ids_to_load, FILE_ID).select(
        col(SOURCE_FILE).alias(FILE_ID), lit(True).alias("faulty")
    )
    affected_files = files.join(source_files.distinct(), FILE_ID, "left").filter(
        "faulty OR NOT is_recorded"
    )
    table.listing.append(affected_files)
    # A file with its own file_id column may contain both ids that need loading and ids that don't.
    affected_checksums = source_checksums.join(
        source_files.withColumnRenamed(FILE_ID, SOURCE_FILE), SOURCE_FILE, "left_semi"
    )
    has_mixed_files = not affected_checksums.join(
        ids_to_load, FILE_ID, "left_anti"
    ).isEmpty()

    def filter_batch(batch: LoadBatch) -> LoadBatch:
        rows = batch.rows
        if has_mixed_files:
            rows = lookup_join(
                rows, ids_to_load, [FILE_ID], spread_by=[ARRIVAL], how="left_semi"
            )
        if state.archives:
            rows = rows.join(table.read_archive(), [FILE_ID, ARRIVAL], "left_anti")
        return LoadBatch(rows.drop(SOURCE_FILE), batch.files)

    replacement = _rewrite_excluding_files(
        table,
        actions.filter(col("action") == REPLACED).select(FILE_ID),
        table_checksums,
    )
    batches = prepare_load_batches(
        affected_files,
        landing,
        replace(state, schema=schema),
        to_read=isnotnull("faulty"),
    )
    table.append(map(filter_batch, batches), check, planned_on=state, swap=replacement)
    return actions


def _compute_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count and sum of row hashes per group. A missing column hashes the same as a null."""
    value_columns = sorted(set(df.columns) - set(keys))
    values = (
        concat(lit(f"{name}="), col(quoted(name)).cast("string"))
        for name in value_columns
    )
    checksum = F.sum(xxhash64(*values).cast("decimal(28,0)"))
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), checksum.alias("digest"))


def _materialize_checksums(
    folder: Folder, checksum_dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    for df in checksum_dfs:
        df.write.mode("append").parquet(folder.path)
    return folder.read_parquet(schema)


def _source_checksums(
    files: DataFrame, landing: Folder, state: TableState
) -> tuple[DataFrame, StructType]:
    """Return the checksums of ``files`` and the table schema evolved to include all their columns."""
    schemas = []

    def iter_checksums() -> Iterator[DataFrame]:
        for rows, *_ in prepare_load_batches(files, landing, state):
            schemas.append(rows.drop(SOURCE_FILE).schema)
            yield _compute_checksums(
                rows.to(evolve(state.schema, rows.schema)), [SOURCE_FILE, FILE_ID]
            )

    checksums = _materialize_checksums(
        Folder.scratch(landing.spark),
        iter_checksums(),
        f"{SOURCE_FILE} bigint, {_CHECKSUM_SCHEMA}",
    )
    return checksums, reduce(evolve, schemas, state.schema)


def _table_checksums(table: RawTable, state: TableState) -> DataFrame:
    checksum_dfs = (
        _compute_checksums(
            table.read_parts([part], state.schema), [FILE_ID]
        ).withColumn("part", lit(part.name))
        for part in [*state.parts, state.open_part, *state.archives]
        if part.n_rows
    )
    return _materialize_checksums(
        Folder.scratch(table.folder.spark),
        checksum_dfs,
        f"part string, {_CHECKSUM_SCHEMA}",
    )


def _plan_repair_actions(
    source_checksums: DataFrame, table_checksums: DataFrame
) -> DataFrame:
    def sum_by_file(checksums: DataFrame, alias: str) -> DataFrame:
        totals = struct(
            F.sum("n_rows").alias("n_rows"), F.sum("digest").alias("digest")
        )
        return checksums.groupBy(FILE_ID).agg(totals.alias(alias))

    source, target = col("stored"), col("held")
    action = (
        when(source.isNull(), NO_FILE)
        .when(source == target, KEPT)
        .when(target.isNull(), LOADED)
        .otherwise(REPLACED)
    )
    compared = sum_by_file(source_checksums, "stored").join(
        sum_by_file(table_checksums, "held"), FILE_ID, "full"
    )
    counts = source["n_rows"].alias("file_rows"), zeroifnull(target["n_rows"]).alias(
        "rows_before"
    )
    return compared.select(FILE_ID, action.alias("action"), *counts)


def _rewrite_excluding_files(
    table: RawTable, file_ids: DataFrame, table_checksums: DataFrame
) -> PartReplacement | None:
    part_names = {
        row.part
        for row in table_checksums.join(file_ids, FILE_ID)
        .select("part")
        .distinct()
        .collect()
    }
    state = table.seal() if part_names else table.state()
    parts = [part for part in state.parts if part.name in part_names]
    if not parts:
        return None
    rows = table.read_parts(parts, state.schema)
    return rewrite_parts(
        table,
        parts,
        lookup_join(rows, file_ids, [FILE_ID], spread_by=[ARRIVAL], how="left_anti"),
    )
