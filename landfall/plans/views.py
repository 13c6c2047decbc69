"""Publishing merged views in Spark's catalog."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from landfall.errors import MissingColumnsError
from landfall.functions.changes import DELETE_FLAG
from landfall.operators.catalog import find_views_to_rebuild
from landfall.operators.merge import build_merged_view_query, union_tables
from landfall.sources.catalog import qualified_name
from landfall.sources.lake import Feed, Lake


def publish_views(lake: Lake, feed: Feed, as_of: datetime) -> list[str]:
    """Create or replace the view of each raw table that has none or had a recent DDL change; return the table names.

    Views are not materialized, so they reflect new loads immediately and follow the table's type widening.
    Tables that can't be merged are listed in a single error, raised after all other views are published.
    """
    raw_namespace = lake.namespace(feed.database_name, feed.raw_schema)
    views_to_rebuild = find_views_to_rebuild(
        feed.as_frame(lake.spark), lake.catalog(feed), as_of
    )
    published, failures = [], []
    for _, table_name in sorted(
        views_to_rebuild.select("build_order", "table_name").collect()
    ):
        table = qualified_name(raw_namespace, table_name)
        try:
            query = build_merged_view_query(table, lake.spark.table(table).columns)
        except MissingColumnsError as error:
            failures.append(str(error))
        else:
            view = view_name(lake, feed, table_name)
            lake.spark.sql(
                f"CREATE OR REPLACE VIEW {view} WITH SCHEMA TYPE EVOLUTION AS {query}"
            )
            published.append(table_name)
    if failures:
        raise MissingColumnsError("\n".join(failures))
    return published


def view_name(lake: Lake, feed: Feed, table_name: str) -> str:
    """Return the qualified name of a raw table's merged view."""
    return qualified_name(
        lake.namespace(feed.database_name, feed.merged_schema), table_name
    )


def summarize_views(lake: Lake, feed: Feed, table_names: Iterable[str]) -> DataFrame:
    """Query each published view for its row count, deleted row count and column names."""

    def summarize(view: DataFrame) -> DataFrame:
        return view.select(
            count("*").alias("n_rows"),
            count_if(col(DELETE_FLAG) == "Y").alias("n_deleted"),
            lit(",".join(view.columns).lower()).alias("column_names"),
        )

    return union_tables(
        {
            name: summarize(lake.spark.table(view_name(lake, feed, name)))
            for name in table_names
        }
    )
