"""Discovery of exported source tables that are new or only partially onboarded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnull,
    least,
    lit,
    lower,
    some,
    substring_index,
    upper,
    when,
)

from landfall.functions.names import (
    LOADABLE_SUFFIX,
    VIEW,
    is_table_file,
    table_name_from_path,
    table_name_from_task,
    top_folder,
)
from landfall.functions.runs import TASK_KEY
from landfall.operators.catalog import get_merged_views, get_raw_objects, raw_tables
from landfall.operators.files import select_schema_files
from landfall.operators.manifests import newest_entries
from landfall.operators.monitor import get_feed_runs
from landfall.operators.schemas import is_valid_footer
from landfall.operators.skew import materialize_if_large, lookup_join

ALL_TABLES = "ALL"

# Table onboarding statuses.
CREATED = "CREATED"
EXISTS = "EXISTS"
NO_FILE = "NO_FILE"
BAD_SCHEMA = "BAD_SCHEMA"


def find_new_tables(
    feeds: DataFrame, manifests: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the folders of manifest keys that match the feed's table prefix and have no raw table yet."""
    manifest_keys = materialize_if_large(
        newest_entries(manifests).select("feed_id", "table_key")
    )
    existing = get_raw_objects(feeds, catalog.filter(col("table_type") != VIEW))
    prefix = col("table_prefix")
    return (
        lookup_join(
            manifest_keys,
            feeds.select("feed_id", prefix),
            ["feed_id"],
            spread_by=["table_key"],
        )
        .filter(
            (prefix == ALL_TABLES)
            | (substring_index("table_key", "_", 1) == lower(prefix))
        )
        .join(
            existing.select("feed_id", lower("table_name").alias("table_key")),
            manifest_keys.columns,
            "left_anti",
        )
        .select("feed_id", top_folder("table_key").alias("folder"))
        .distinct()
        .withColumn("table_name", upper("folder"))
    )


def evaluate_onboarding(
    new_tables: DataFrame, feeds: DataFrame, catalog: DataFrame, files: DataFrame
) -> DataFrame:
    """Determine the schema file and onboarding status of each table from :func:`find_new_tables`."""
    table_keys = ["feed_id", "table_name"]
    existing = (
        get_raw_objects(feeds, catalog)
        .select(*table_keys, lit(True).alias("is_taken"))
        .distinct()
    )
    status = (
        when(isnull("schema_file"), NO_FILE)
        .when(col("is_taken"), EXISTS)
        .when(is_valid_footer(col("footer")), CREATED)
        .otherwise(BAD_SCHEMA)
    )
    return (
        new_tables.join(select_schema_files(files), ["feed_id", "folder"], "left")
        .join(existing, table_keys, "left")
        .select(
            "feed_id",
            "folder",
            "table_name",
            "schema_file",
            array_size("footer").alias("n_columns"),
            status.alias("status"),
            "footer",
        )
    )


def find_onboarding_gaps(
    feeds: DataFrame,
    manifests: DataFrame,
    files: DataFrame,
    catalog: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Find tables present in some but not all of the manifest, storage, raw schema, load tasks and merged schema."""
    tasks = (
        runs.filter(table_name_from_task("name").isNotNull())
        .select(*TASK_KEY)
        .distinct()
    )
    sources = {
        "in_manifest": (newest_entries(manifests), table_name_from_path("table_key")),
        "has_files": (
            files.filter(is_table_file(LOADABLE_SUFFIX)),
            table_name_from_path(),
        ),
        "has_raw_table": (raw_tables(feeds, catalog), upper("table_name")),
        "has_task": (
            get_feed_runs(feeds, materialize_if_large(tasks), spread_by="name"),
            upper(table_name_from_task("name")),
        ),
        "has_view": (get_merged_views(feeds, catalog), upper("table_name")),
    }
    tables_per_source = (
        df.select("feed_id", table_name.alias("table_name"), lit(source).alias("place"))
        for source, (df, table_name) in sources.items()
    )
    gaps = (
        reduce(DataFrame.unionByName, tables_per_source)
        .groupBy("feed_id", "table_name")
        .agg(*[some(col("place") == source).alias(source) for source in sources])
        .filter(~least(*sources))
    )
    return lookup_join(
        materialize_if_large(gaps),
        feeds.select("feed_id"),
        ["feed_id"],
        spread_by=["table_name"],
    )
