"""Raw table maintenance: compaction, archiving and quarantine."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from landfall.errors import RowCountError
from landfall.functions.amounts import money_total
from landfall.functions.changes import ARRIVAL, COMMIT_MS, ID
from landfall.functions.clock import utc_date
from landfall.operators.merge import mark_superseded
from landfall.operators.quality import with_failed_checks
from landfall.session import run_concurrently
from landfall.sources.append_table import AppendTable
from landfall.sources.lake import Feed, Lake
from landfall.sources.raw_table import Part, RawTable, PartReplacement
from landfall.sources.storage import Folder

# Limits the number of folders listed in a raw table's catalog entry.
MAX_PARTS = 64


class SplitOutput(NamedTuple):
    """The two persisted outputs of a job that routes each row to exactly one of them."""

    kept: DataFrame
    set_aside: DataFrame


def compact(table: RawTable) -> None:
    """Compact the small files loaded since the last compaction, partitioning the output by commit date.

    Loads can run concurrently. Previously compacted parts are left untouched until there are at least
    ``MAX_PARTS`` of them, at which point the smaller half is compacted again.
    """
    state = table.seal()
    compacted_parts = sorted(
        (part for part in state.parts if part.is_rewritten),
        key=lambda part: part.n_rows,
    )
    if parts := [part for part in state.parts if not part.is_rewritten]:
        parts += (
            compacted_parts[: MAX_PARTS // 2]
            if len(compacted_parts) >= MAX_PARTS
            else []
        )
        table.swap(rewrite_parts(table, parts, table.read_parts(parts, state.schema)))


def rewrite_parts(
    table: RawTable, parts: Sequence[Part], rows: DataFrame
) -> PartReplacement:
    """Write ``rows`` as well-sized files and return them as a replacement for ``parts``."""
    return PartReplacement(
        parts, table.write_part(partial(_write_by_date, rows), parts)
    )


def _write_by_date(
    rows: DataFrame, folder: Folder, split_by: Sequence[str] = ()
) -> None:
    """Write ``rows`` partitioned by commit date, sorting each file by id for data skipping in merged view lookups."""
    # Partition values aren't read back from folder names, so the column must not collide with a table column.
    date_column = "commit_date"
    while date_column in rows.columns:
        date_column += "_"
    with_date = rows.withColumn(
        date_column,
        utc_date(col(COMMIT_MS) if COMMIT_MS in rows.columns else lit(None)),
    )
    # Unlike a repartition, a rebalance lets Spark split oversized partitions.
    rebalanced = with_date.hint("rebalance", *split_by, date_column)
    sorted_rows = rebalanced.sortWithinPartitions(
        *split_by, date_column, *{ID} & set(rows.columns)
    )
    sorted_rows.write.partitionBy(*split_by, date_column).parquet(folder.path)


def archive_table(table: RawTable, cutoff: datetime) -> None:
    """Archive the changes in ``table`` superseded before ``cutoff``, leaving its merged view unchanged.

    They remain readable in the table's archive and still count in the audit. Loads can run concurrently.
    """
    state = table.seal()
    if not state.parts:
        return
    with table.folder.drafting() as staging:
        _write_by_date(
            mark_superseded(table.read_parts(state.parts, state.schema), cutoff),
            staging,
            ["superseded"],
        )
        partitions = (
            (staging / f"superseded={value}").create() for value in ("false", "true")
        )
        retained, archived = (
            table.write_part(partition.move_to, state.parts) for partition in partitions
        )
    table.swap(PartReplacement(state.parts, retained), [archived])


def compact_logs(lake: Lake, feed: Feed) -> None:
    """Compact the feed's log tables that have accumulated many small parts across cycles."""
    run_concurrently(
        lake.spark, [log.compact_small_parts for log in _log_tables(lake, feed)]
    )


def compact_lake(lake: Lake, feed: Feed) -> list[str]:
    """Compact a feed's raw tables and logs, and return the obsolete folders."""
    raw_tables = list(lake.raw_tables(feed).values())
    logs = _log_tables(lake, feed)
    run_concurrently(
        lake.spark,
        [partial(compact, table) for table in raw_tables]
        + [log.compact for log in logs],
    )
    return [path for table in raw_tables + logs for path in table.obsolete_folders()]


def _log_tables(lake: Lake, feed: Feed) -> list[AppendTable]:
    raw_table_logs = (
        log
        for table in lake.raw_tables(feed).values()
        for log in (table.listing, table.failed_attempts)
    )
    return [*lake.of(feed).shared_tables, *raw_table_logs]


def daily_control_totals(table: RawTable, amount_column: str) -> DataFrame:
    """Compute the control totals that compaction must preserve, plus the file count, per commit date."""
    return (
        table.read()
        .select("*", col("_metadata.file_path").alias("_file"))
        .groupBy(utc_date(col(COMMIT_MS)).alias("commit_date"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(ID).alias("n_ids"),
            F.min(ARRIVAL).alias("min_arrival_no"),
            F.max(ARRIVAL).alias("max_arrival_no"),
            money_total(amount_column).alias("total"),
            count_distinct("_file").alias("n_files"),
        )
    )


def archive(changes: DataFrame, cutoff: datetime, target: Folder) -> SplitOutput:
    """Write changes superseded before ``cutoff`` to ``target/superseded=true`` and the rest to ``superseded=false``.

    The audit counts both partitions, so nothing is published unless their combined row count matches the input.
    """

    def read_partitions(folder: Folder) -> SplitOutput:
        partitions = (
            (folder / f"superseded={value}").create() for value in ("false", "true")
        )
        return SplitOutput(
            *[partition.read_parquet(changes.schema) for partition in partitions]
        )

    with target.publishing() as staging:
        mark_superseded(changes, cutoff).write.partitionBy("superseded").parquet(
            staging.path
        )
        retained, archived = read_partitions(staging)
        expected, actual = run_concurrently(
            target.spark, [changes.count, retained.union(archived).count]
        )
        if actual != expected:
            raise RowCountError(
                f"Archiving to {target.path} gave {actual} rows, not {expected}"
            )
    return read_partitions(target)


def quarantine(changes: DataFrame, target: Folder) -> SplitOutput:
    """Write invalid changes with their ``faults`` to ``target/quarantine`` and valid ones as is to ``target/sound``.

    Each output is a filtered copy, so no shuffle or sort is needed.
    """
    checked = with_failed_checks(changes)
    is_valid = col("faults") == ""
    outputs = {
        "sound": checked.filter(is_valid).drop("faults"),
        "quarantine": checked.filter(~is_valid),
    }
    with target.publishing() as staging:
        run_concurrently(
            target.spark,
            [
                partial(rows.write.parquet, (staging / name).path)
                for name, rows in outputs.items()
            ],
        )
    return SplitOutput(
        *[(target / name).read_parquet(rows.schema) for name, rows in outputs.items()]
    )
