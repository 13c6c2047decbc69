"""The onboarding job, and queries that check whether each feed's tables are fully onboarded."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import catalog, discovery
from landfall.plans.onboarding import onboard
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import PERIOD_END, read_table, read_tables
from landfall.sources.lake import Lake


def new_manifest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manifest tables that have no raw table yet. This is an onboarding dry run that lists no files."""
    return discovery.find_new_tables(
        *read_tables(spark, data_dir, "feeds", "manifests", "catalog_tables")
    )


NEW_MANIFEST_TABLES_SQL = f"""
SELECT DISTINCT feed_id, split_part(table_key, '/', 1) AS folder, upper(folder) AS table_name
FROM feeds f JOIN {sql.LATEST_MANIFEST_ENTRIES} USING (feed_id)
WHERE (table_prefix = 'ALL' OR split_part(table_key, '_', 1) = lower(table_prefix))
  AND NOT EXISTS (FROM {sql.RAW_OBJECTS} r
                  WHERE r.feed_id = f.feed_id AND table_type <> 'VIEW' AND lower(r.table_name) = table_key)
"""


def onboard_new_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Define each new manifest table from its latest file, register its load task and return the outcomes."""
    feeds, manifests, catalog_tables, files = read_tables(
        spark, data_dir, "feeds", "manifests", "catalog_tables", "stage_files"
    )
    new_tables = discovery.find_new_tables(feeds, manifests, catalog_tables)
    return onboard(Lake.scratch(spark), feeds, new_tables, catalog_tables, files, as_of)


ONBOARD_NEW_TABLES_SQL = f"""
SELECT feed_id, folder, table_name, schema_file, len(footer)::INT AS n_columns,
       CASE WHEN schema_file IS NULL THEN 'NO_FILE'
            WHEN EXISTS (FROM {sql.RAW_OBJECTS} r
                         WHERE r.feed_id = n.feed_id AND r.table_name = n.table_name) THEN 'EXISTS'
            WHEN is_usable THEN 'CREATED' ELSE 'BAD_SCHEMA' END AS status
FROM ({NEW_MANIFEST_TABLES_SQL}) n LEFT JOIN {sql.SCHEMA_FILES} USING (feed_id, folder)
"""


def table_wiring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partially onboarded tables, which the audit does not detect."""
    table_names = (
        "feeds",
        "manifests",
        "stage_files",
        "catalog_tables",
        "task_history",
    )
    return discovery.find_onboarding_gaps(*read_tables(spark, data_dir, *table_names))


TABLE_WIRING_GAPS_SQL = f"""
WITH sightings(feed_id, name, place) AS (
    SELECT feed_id, split_part(table_key, '/', 1), 1 FROM {sql.LATEST_MANIFEST_ENTRIES}
    UNION SELECT feed_id, {sql.FOLDER}, 2 FROM stage_files WHERE {sql.IS_LOADABLE}
    UNION SELECT feed_id, table_name, 3 FROM {sql.RAW_TABLES}
    UNION SELECT feed_id, left(name, -10), 4
          FROM feeds f JOIN task_history t ON t.database_name = f.database_name AND schema_name = raw_schema
          WHERE ends_with(name, '_COPY_TASK')
    UNION SELECT feed_id, table_name, 5 FROM {sql.MERGED_VIEWS})
SELECT feed_id, upper(name) AS table_name, bool_or(place = 1) AS in_manifest, bool_or(place = 2) AS has_files,
       bool_or(place = 3) AS has_raw_table, bool_or(place = 4) AS has_task, bool_or(place = 5) AS has_view
FROM sightings JOIN feeds USING (feed_id) GROUP BY ALL HAVING count(DISTINCT place) < 5
"""


def views_to_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return raw tables whose merged view is missing or whose definition changed within the last day."""
    return catalog.find_views_to_rebuild(
        *read_tables(spark, data_dir, "feeds", "catalog_tables"), as_of
    )


VIEWS_TO_REBUILD_SQL = f"""
WITH tables AS (
    SELECT feed_id, table_name,
           NOT EXISTS (FROM {sql.MERGED_VIEWS} v
                       WHERE v.feed_id = r.feed_id AND v.table_name = r.table_name) AS no_view,
           coalesce(max(last_ddl) > {sql.NOW} - INTERVAL 1 DAY, false) AS recent_ddl
    FROM {sql.RAW_OBJECTS} r WHERE table_type = 'BASE TABLE' GROUP BY feed_id, table_name)
SELECT *, (row_number() OVER (PARTITION BY feed_id ORDER BY table_name DESC))::INT AS build_order
FROM tables WHERE no_view OR recent_ddl
"""


def unmergeable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw tables that lack ``id`` or a CDC column, with the missing column names."""
    return catalog.unmergeable_tables(
        *read_tables(spark, data_dir, "feeds", "catalog_tables")
    )


_CDC_METADATA_COLUMNS = """['GWCBI___SEQVAL_HEX', 'GWCBI___SEQVAL', 'GWCBI___LSN', 'GWCBI___TX_ID',
                       'GWCBI___PAYLOAD_TS_MS', 'GWCBI___CONNECTOR_TS_MS']"""
_COLUMN_NAMES = "list_distinct([upper(n) FOR n IN coalesce(column_names, [])])"

UNMERGEABLE_TABLES_SQL = f"""
SELECT feed_id, table_name, len(missing)::INT AS n_missing, array_to_string(missing, ',') AS missing_columns
FROM (SELECT *, {_COLUMN_NAMES} AS present,
             [c FOR c IN ['ID', 'GWCBI___OPERATION'] || {_CDC_METADATA_COLUMNS} IF c NOT IN present] AS missing
      FROM {sql.RAW_TABLES})
WHERE len(missing) > 0
"""


def stale_merged_views(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return merged views that lack columns of their raw tables, and whether the daily rebuild would miss them."""
    return catalog.find_stale_views(
        *read_tables(spark, data_dir, "feeds", "catalog_tables"), as_of
    )


STALE_MERGED_VIEWS_SQL = f"""
SELECT feed_id, table_name, string_agg(c, ',' ORDER BY c) AS missing_columns,
       coalesce(last_ddl <= {sql.NOW} - INTERVAL 1 DAY, true) AS overlooked
FROM (SELECT feed_id, table_name, last_ddl, unnest({_COLUMN_NAMES}) AS c FROM {sql.RAW_TABLES})
JOIN (SELECT feed_id, table_name, {_COLUMN_NAMES} AS shown FROM {sql.MERGED_VIEWS} WHERE is_temporary = 'NO')
USING (feed_id, table_name)
WHERE NOT list_contains(shown || {_CDC_METADATA_COLUMNS}, c) GROUP BY ALL
"""


def derived_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's environment, center, log and audit table names, and whether loader and monitor agree."""
    return catalog.derived_names(read_table(spark, data_dir, "feeds"))


DERIVED_NAMES_SQL = """
SELECT feed_id, if(contains(database_name, '_'), split_part(database_name, '_', 1), '') AS env,
       if(len(string_split(raw_schema, '_')) > 2, split_part(raw_schema, '_', 2), NULL) AS center,
       upper(center) || '_CDA_LOGGING' AS log_table,
       upper(center) || '_CDA_AUDIT_METRIC_RAW_ABC' AS audit_table,
       replace(database_name[:4], '_', '') AS monitor_env, upper(raw_schema[5:6]) AS monitor_center,
       coalesce(env = monitor_env AND upper(center) = monitor_center, false) AS rules_agree
FROM feeds
"""
