"""Queries on the manifests published by the source systems."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import manifests
from landfall.operators.audit import TABLE_NAME
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import read_table, read_tables


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each manifest snapshot to one row per source table, without validating the entries."""
    return manifests.flattened(read_table(spark, data_dir, "manifests"))


MANIFEST_ENTRIES_SQL = f"""
SELECT manifest_id, table_key, feed_id,
       CASE WHEN json_type(entry) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(entry) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(entry)) END AS value_kind,
       json_normalize(entry)::VARCHAR AS value_json
FROM {sql.MANIFEST_ENTRIES}
"""


def manifest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed's latest manifest into typed row count, write timestamp and schema history columns."""
    return manifests.typed(read_table(spark, data_dir, "manifests")).withColumnRenamed(
        "table_key", TABLE_NAME
    )


MANIFEST_TYPED_SQL = f"""
SELECT feed_id, table_key AS cda_raw_table_name, src_row_count, parquet_write_timestamp, schemahistory,
       len(json_keys({sql.json_object_or_null("schemahistory")}))::INT AS n_schemas
FROM {sql.LATEST_MANIFEST_ENTRIES}
"""


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each manifest snapshot for errors that would cause onboarding or the audit to fail or be incorrect."""
    return manifests.validation(read_table(spark, data_dir, "manifests"))


MANIFEST_VALIDATION_SQL = f"""
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY manifest_id, lower(table_key)) AS spellings
    FROM {sql.MANIFEST_ENTRIES})
SELECT manifest_id, feed_id,
       CASE WHEN coalesce(body, '') = '' THEN 'MISSING'
            WHEN NOT json_valid(body) THEN 'MALFORMED'
            WHEN {sql.json_object_or_null("body")} IS NULL THEN 'NOT_OBJECT'
            ELSE 'OBJECT' END AS form,
       count(table_key) AS n_entries,
       count(table_key) FILTER (src_row_count IS NULL OR src_row_count < 0) AS n_bad_counts,
       count(*) FILTER (table_key <> lower(table_key)) AS n_mixed_case,
       count(*) FILTER (spellings > 1) AS n_case_twins,
       count(*) FILTER (contains(table_key, '/')) AS n_nested
FROM manifests LEFT JOIN entries USING (manifest_id, feed_id)
GROUP BY ALL
"""


def manifest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export's row count grew, was unchanged or was reset between consecutive snapshots."""
    return manifests.progress(read_table(spark, data_dir, "manifests"))


MANIFEST_PROGRESS_SQL = f"""
SELECT manifest_id, table_key, feed_id, lag(manifest_id) OVER w AS previous_manifest_id, src_row_count,
       src_row_count - lag(src_row_count) OVER w AS added_rows,
       CASE sign(added_rows) WHEN 1 THEN 'GREW' WHEN 0 THEN 'IDLE' ELSE 'RESET' END AS trend
FROM {sql.MANIFEST_ENTRIES} WHERE src_row_count IS NOT NULL
WINDOW w AS (PARTITION BY feed_id, table_key ORDER BY manifest_id)
QUALIFY previous_manifest_id IS NOT NULL
"""


def manifest_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's schema versions with their validity periods and file counts."""
    return manifests.schema_versions(
        *read_tables(spark, data_dir, "manifests", "stage_files")
    )


MANIFEST_SCHEMA_VERSIONS_SQL = f"""
WITH versions AS (
    SELECT feed_id, table_key, h.key AS fingerprint, {sql.json_integer("h.value")} AS valid_from_ms
    FROM {sql.LATEST_MANIFEST_ENTRIES}, LATERAL json_each({sql.json_object_or_null("schemahistory")}) AS h)
SELECT feed_id, table_key, fingerprint, (row_number() OVER w)::INT AS version_no, valid_from_ms,
       lead(valid_from_ms) OVER w AS valid_to_ms,
       (SELECT count(*) FROM stage_files f
        WHERE f.feed_id = v.feed_id AND {sql.IS_LOADABLE} AND {sql.FOLDER} = table_key
          AND split_part(relative_path, '/', 2) = fingerprint) AS n_files
FROM versions v WHERE valid_from_ms IS NOT NULL
WINDOW w AS (PARTITION BY feed_id, table_key ORDER BY valid_from_ms, fingerprint)
"""
