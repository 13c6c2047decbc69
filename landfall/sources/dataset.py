"""Read an exported landing zone, stored in a single folder with one Parquet table per relation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

# The period that an export covers. Its end is the default as-of time for every query.
PERIOD_START = datetime(2025, 3, 1)
MID_PERIOD = datetime(2025, 3, 8)
PERIOD_END = datetime(2025, 3, 15)

# Maps each raw table to its exported change table.
CHANGE_TABLES = {
    "PC_ACCOUNT": "account_changes",
    "PC_POLICY": "policy_changes",
    "PC_COVERAGE": "coverage_changes",
}

# Schemas of the landing zone's metadata tables. Change table schemas evolve, so they are inferred from the files.
SCHEMAS = {
    "feeds": """
        feed_id bigint, database_name string, raw_schema string, merged_schema string,
        table_prefix string, threshold_percent decimal(5,2)""",
    "manifests": "manifest_id bigint, feed_id bigint, fetched_at timestamp_ntz, body string",
    "stage_files": """
        file_id bigint, feed_id bigint, relative_path string, size_bytes bigint, last_modified timestamp_ntz,
        row_count bigint, footer array<struct<name: string, type: string, nullable: boolean>>""",
    "load_history": """
        load_id bigint, file_id bigint, run_id bigint, status string, rows_loaded bigint,
        load_time timestamp_ntz""",
    "catalog_tables": """
        table_catalog string, table_schema string, table_name string, table_type string, is_temporary string,
        row_count bigint, last_ddl timestamp_ntz, column_names array<string>""",
    "task_history": """
        run_id bigint, name string, database_name string, schema_name string, state string, error_code string,
        error_message string, scheduled_time timestamp_ntz, query_start_time timestamp_ntz,
        completed_time timestamp_ntz""",
    "procedure_log": "feed_id bigint, log_info string, event_timestamp timestamp_ntz",
    "audit_history": """
        audit_id bigint, feed_id bigint, cda_raw_table_name string, src_row_count bigint,
        tgt_raw_count bigint, parquet_write_timestamp timestamp_ntz, schemahistory string,
        target_load_timestamp timestamp_ntz""",
    "heartbeat": "feed_id bigint, createtime timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_change_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all change tables, keyed by raw table name."""
    return {
        raw_table: read_table(spark, data_dir, name)
        for raw_table, name in CHANGE_TABLES.items()
    }
