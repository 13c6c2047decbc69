"""Queries on landed files, their schemas and their load history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import files, schemas
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import PERIOD_END, read_table, read_tables


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each table's folder, with counts of small and unreadable files."""
    return files.build_file_inventory(read_table(spark, data_dir, "stage_files"))


STAGE_INVENTORY_SQL = f"""
SELECT feed_id, {sql.FOLDER} AS folder, count(*) AS n_files,
       count(*) FILTER {sql.IS_INFERABLE} AS n_inferable,
       count(*) FILTER {sql.IS_LOADABLE} AS n_loadable,
       coalesce(sum(size_bytes) FILTER {sql.IS_LOADABLE}, 0)::BIGINT AS total_bytes,
       coalesce(sum(row_count) FILTER {sql.IS_LOADABLE}, 0)::BIGINT AS total_rows,
       count(*) FILTER ({sql.IS_LOADABLE} AND size_bytes < 1048576) AS n_small,
       count(*) FILTER ({sql.IS_LOADABLE} AND footer IS NULL) AS n_unreadable,
       max(last_modified) FILTER {sql.IS_LOADABLE} AS newest_modified
FROM stage_files WHERE contains(relative_path, '/') GROUP BY ALL
"""


def newest_file_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change file in each schema folder. These are the candidates for schema inference."""
    return files.get_latest_file_per_subfolder(
        read_table(spark, data_dir, "stage_files")
    )


NEWEST_FILE_PER_FOLDER_SQL = f"""
SELECT feed_id, {sql.FOLDER} AS folder, split_part(relative_path, '/', 2) AS subfolder, file_id,
       relative_path, last_modified
FROM stage_files WHERE {sql.IS_INFERABLE}
QUALIFY row_number() OVER (
    PARTITION BY feed_id, folder, subfolder
    ORDER BY last_modified DESC NULLS FIRST, relative_path, file_id) = 1
"""


def pending_files(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Return files with no successful load recorded in the ledger."""
    return files.pending(
        *read_tables(spark, data_dir, "stage_files", "load_history"), as_of
    )


PENDING_FILES_SQL = f"""
SELECT file_id, feed_id, upper({sql.FOLDER}) AS table_name, relative_path, size_bytes,
       (SELECT count(*) FROM load_history l
        WHERE l.file_id = f.file_id AND status = 'LOAD_FAILED') AS n_failed,
       datediff('minute', date_trunc('minute', last_modified), {sql.NOW}) AS waiting_minutes
FROM stage_files f
WHERE {sql.IS_LOADABLE} AND file_id NOT IN (SELECT file_id FROM load_history WHERE status = 'LOADED')
"""


def files_loaded_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that were loaded more than once, with the resulting duplicate row counts."""
    return files.find_duplicate_loads(
        *read_tables(spark, data_dir, "stage_files", "load_history")
    )


FILES_LOADED_TWICE_SQL = """
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY load_time, load_id) AS place
    FROM load_history WHERE status = 'LOADED')
SELECT file_id, feed_id, relative_path, count(*) AS n_loads, min(load_time) AS first_load_time,
       max(load_time) AS last_load_time, (sum(rows_loaded) FILTER (place > 1))::BIGINT AS surplus_rows
FROM loads LEFT JOIN stage_files USING (file_id) GROUP BY ALL HAVING n_loads > 1
"""


def file_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from file arrival to first load for each raw table."""
    return files.compute_load_latency(
        *read_tables(spark, data_dir, "stage_files", "load_history")
    )


FILE_LOAD_LATENCY_SQL = f"""
WITH waits AS (
    SELECT feed_id, upper({sql.FOLDER}) AS table_name, file_id,
           min(epoch_us(load_time) - epoch_us(last_modified)) / 1e6 AS wait
    FROM stage_files JOIN load_history USING (file_id)
    WHERE status = 'LOADED' AND contains(relative_path, '/') AND last_modified IS NOT NULL GROUP BY ALL)
SELECT feed_id, table_name, count(*) AS n_files, quantile_disc(wait, 0.5) AS p50_seconds,
       quantile_disc(wait, 0.95) AS p95_seconds, max(wait) AS max_seconds
FROM waits GROUP BY ALL
"""


def inferred_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's columns, inferred from its latest change file."""
    return schemas.infer_schemas(read_table(spark, data_dir, "stage_files"))


INFERRED_SCHEMAS_SQL = f"""
SELECT feed_id, folder, ordinal::INT AS ordinal, lower(c.name) AS column_name, c.type AS column_type,
       c.nullable AS is_nullable, schema_file
FROM (SELECT *, unnest(footer) AS c, generate_subscripts(footer, 1) AS ordinal
      FROM {sql.SCHEMA_FILES} WHERE is_usable)
"""


def evolved_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's schema merged across all its files, flagging type conflicts."""
    return schemas.compute_evolved_schemas(read_table(spark, data_dir, "stage_files"))


EVOLVED_SCHEMAS_SQL = f"""
WITH files AS (
    SELECT *, upper({sql.FOLDER}) AS table_name, count(*) OVER (PARTITION BY feed_id, table_name) AS n_all
    FROM stage_files WHERE {sql.IS_LOADABLE} AND footer IS NOT NULL),
seen AS (
    SELECT feed_id, table_name, n_all, lower(c.name) AS column_name,
           list_sort(list(DISTINCT c.type)) AS types, count(DISTINCT file_id) AS n_files
    FROM (SELECT *, unnest(footer) AS c FROM files)
    WHERE c.name IS NOT NULL AND c.type IS NOT NULL GROUP BY ALL)
SELECT feed_id, table_name, column_name,
       CASE WHEN len(types) = 1 THEN types[1] WHEN types = ['bigint', 'int'] THEN 'bigint'
            WHEN types = ['double', 'float'] THEN 'double' END AS column_type,
       column_type IS NULL AS conflict, n_files, n_all - n_files AS n_files_without
FROM seen
"""


def schema_drift_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in which a table's columns were added, dropped or changed type."""
    return schemas.detect_schema_drift(read_table(spark, data_dir, "stage_files"))


SCHEMA_DRIFT_EVENTS_SQL = f"""
WITH files AS (
    SELECT *, upper({sql.FOLDER}) AS table_name, lag(file_id) OVER (
        PARTITION BY feed_id, table_name ORDER BY last_modified, relative_path, file_id) AS previous_id
    FROM stage_files WHERE {sql.IS_LOADABLE} AND footer IS NOT NULL AND last_modified IS NOT NULL),
typed AS (
    SELECT file_id, lower(c.name) AS column_name, arg_min(c.type, place) AS column_type
    FROM (SELECT file_id, unnest(footer) AS c, generate_subscripts(footer, 1) AS place FROM files)
    WHERE c.name IS NOT NULL AND c.type IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT f.file_id, column_name, column_type FROM files f JOIN typed t ON t.file_id = f.previous_id)
SELECT file_id, column_name, feed_id, table_name,
       CASE WHEN e.column_type IS NULL THEN 'ADDED' WHEN t.column_type IS NULL THEN 'DROPPED'
            ELSE 'RETYPED' END AS change,
       e.column_type AS old_type, t.column_type AS new_type
FROM earlier e FULL JOIN typed t USING (file_id, column_name) JOIN files USING (file_id)
WHERE previous_id IS NOT NULL AND e.column_type IS DISTINCT FROM t.column_type
"""
