"""Onboarding: create a raw table and a load task for each table listed in a manifest."""

import logging
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lower, transform
from pyspark.sql.types import DataType, StructType

from landfall.errors import LoadError
from landfall.functions.names import quoted, task_name_from_table
from landfall.operators.discovery import (
    CREATED,
    EXISTS,
    find_new_tables,
    evaluate_onboarding,
)
from landfall.operators.latest import latest_by
from landfall.operators.skew import lookup_join
from landfall.session import run_concurrently, create_local_df
from landfall.sources.dataset import SCHEMAS
from landfall.sources.lake import Feed, Lake
from landfall.sources.landing import find_latest_change_file, infer_file_schema
from landfall.sources.storage import Folder, materialize

_TABLE_KEY = ("database_name", "schema_name", "table_name")
_INVALID_FOLDER_NAMES = ("", ".", "..")
_log = logging.getLogger(__name__)


def onboard(
    lake: Lake,
    feeds: DataFrame,
    new_tables: DataFrame,
    catalog: DataFrame,
    files: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Register ``new_tables`` and their load tasks for any number of feeds, and return each table's outcome.

    Tables that can't be defined are reported as errors. Existing registrations are left unchanged, so
    the job is safe to rerun after an interruption.
    """
    outcomes = materialize(evaluate_onboarding(new_tables, feeds, catalog, files))
    status = col("status")
    raw_schemas = feeds.select(
        "feed_id", "database_name", col("raw_schema").alias("schema_name")
    )
    valid_tables = lookup_join(
        outcomes.filter(status.isin(CREATED, EXISTS)),
        raw_schemas,
        ["feed_id"],
        spread_by=["folder"],
    )
    # Folders that differ only in case map to the same table; prefer lowercase, which is the usual spelling.
    tables = latest_by(valid_tables, _TABLE_KEY, ["folder", "feed_id"])
    columns = transform(
        "footer", lambda column: column.withField("name", lower(column["name"]))
    )
    definitions = tables.filter(status == CREATED).withColumn("columns", columns)
    errors = outcomes.filter(~status.isin(CREATED, EXISTS)).select(
        "feed_id",
        format_string("Table %s was not created: %s", "table_name", status).alias(
            "message"
        ),
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.table_definitions.append_unseen(definitions, _TABLE_KEY),
            lambda: lake.load_tasks.append_unseen(
                tables.withColumn("name", task_name_from_table("table_name")),
                _TABLE_KEY,
            ),
            lambda: lake.report_errors("onboarding", errors, as_of),
        ],
    )
    return outcomes.drop("footer")


def onboard_feed(
    lake: Lake, feed: Feed, manifest: DataFrame, as_of: datetime
) -> list[str]:
    """Onboard one feed directly from its landing zone, and return the names of the raw tables created.

    Lists only the folders of new tables and reads one Parquet footer per folder, regardless of how many
    files the landing zone contains.
    """
    lake, feeds, catalog = lake.of(feed), feed.as_frame(lake.spark), lake.catalog(feed)
    discovered = find_new_tables(feeds, manifest, catalog)
    new_tables = []
    for table in discovered.collect():
        if table.folder in _INVALID_FOLDER_NAMES or "\0" in table.folder:
            message = f"Table {table.table_name} was not created: it names no folder within the landing zone"
            lake.report_error("onboarding", feed, message, as_of)
        else:
            new_tables.append(table)
    if not new_tables:
        return []
    latest_files = run_concurrently(
        lake.spark,
        [partial(_describe_latest_file, lake, feed, row.folder) for row in new_tables],
    )
    files = create_local_df(
        lake.spark, filter(None, latest_files), SCHEMAS["stage_files"]
    )
    onboard(
        lake,
        feeds,
        create_local_df(lake.spark, new_tables, discovered.schema),
        catalog,
        files,
        as_of,
    )
    return create_registered_tables(lake, feed)


def create_registered_tables(lake: Lake, feed: Feed) -> list[str]:
    """Create storage and catalog entries for the feed's registered tables that don't exist yet; return their names."""
    created = []
    for definition in (
        lake.of(feed).table_definitions.read().filter(feed.has_raw_schema()).collect()
    ):
        table = lake.raw_table(feed, definition.table_name)
        if not table.exists():
            table.create(
                StructType.fromDDL(
                    ", ".join(
                        f"{quoted(name)} {dtype}" for name, dtype in definition.columns
                    )
                )
            )
            created.append(definition.table_name)
    return sorted(created)


def _describe_latest_file(lake: Lake, feed: Feed, folder: str) -> dict | None:
    """Return a file listing row for the folder's latest change file, omitting the footer if schema inference fails."""
    landing = Folder(lake.spark, feed.landing_root) / folder
    latest_file = find_latest_change_file(landing)
    if latest_file is None:
        return None
    file_record = {
        "feed_id": feed.feed_id,
        "relative_path": f"{folder}/{latest_file.relative_path}",
    }
    try:
        schema = infer_file_schema(landing, latest_file)
    except (LoadError, PySparkException, Py4JJavaError):
        _log.warning(
            "Cannot infer a schema from %s", file_record["relative_path"], exc_info=True
        )
        return file_record
    return file_record | {
        "footer": [
            {"name": field.name, "type": _type_to_ddl(field.dataType)}
            for field in schema
        ]
    }


def _type_to_ddl(data_type: DataType) -> str:
    """Return the type as DDL. Unlike ``simpleString``, this quotes nested field names, so it can always be parsed."""
    return StructType().add("c", data_type).toDDL().removeprefix("c ")
