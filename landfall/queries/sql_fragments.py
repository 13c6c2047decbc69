"""DuckDB SQL fragments shared by the query definitions."""

NOW = "TIMESTAMP '2025-03-15 00:00:00'"
MID_PERIOD_MS = "epoch_ms(TIMESTAMP '2025-03-08 00:00:00')"

SEQUENCE = "lpad(gwcbi___seqval_hex, 32, '0')"
LATEST_CHANGE_FIRST = f"{SEQUENCE} DESC NULLS FIRST, arrival_no DESC"
IS_LIVE = "gwcbi___operation IS DISTINCT FROM '1'"
DELETE_FLAG = f"if({IS_LIVE}, 'N', 'Y')"
ALL_CHANGES = """(
    SELECT 'PC_ACCOUNT' AS table_name, * FROM account_changes
    UNION ALL BY NAME SELECT 'PC_POLICY' AS table_name, * FROM policy_changes
    UNION ALL BY NAME SELECT 'PC_COVERAGE' AS table_name, * FROM coverage_changes)"""

FOLDER = "split_part(relative_path, '/', 1)"
IS_LOADABLE = "(contains(relative_path, '/') AND ends_with(relative_path, 'parquet'))"
IS_INFERABLE = (
    "(contains(relative_path, '/') AND ends_with(relative_path, '.snappy.parquet'))"
)
SCHEMA_FILES = f"""(
    SELECT feed_id, {FOLDER} AS folder, relative_path AS schema_file, footer,
           len(footer) > 0 AND len(footer) = len(list_distinct([lower(c.name) FOR c IN footer])) AS is_usable
    FROM stage_files WHERE {IS_INFERABLE}
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, {FOLDER}
        ORDER BY last_modified DESC NULLS FIRST, relative_path, file_id) = 1)"""

RAW_OBJECTS = "(FROM feeds JOIN catalog_tables ON table_catalog = database_name AND table_schema = raw_schema)"
RAW_TABLES = (
    f"(FROM {RAW_OBJECTS} WHERE table_type = 'BASE TABLE' AND is_temporary = 'NO')"
)
MERGED_VIEWS = """(
    FROM feeds JOIN catalog_tables ON table_catalog = database_name AND table_schema = merged_schema
    WHERE table_type = 'VIEW')"""

HAS_FAILED = "state IN ('FAILED', 'FAILED_AND_AUTO_SUSPENDED')"
LATEST_RUN_FIRST = (
    "query_start_time DESC NULLS FIRST, completed_time DESC NULLS FIRST, run_id DESC"
)


def latest_changes(table: str, condition: str = "true") -> str:
    """Return a subquery for the latest change per id among the rows matching ``condition``."""
    return f"""(
        FROM {table} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_CHANGE_FIRST}) = 1)"""


def live_records(table: str) -> str:
    """Return a subquery for the latest change per non-null id, excluding deleted records."""
    return f"(FROM {latest_changes(table, 'id IS NOT NULL')} WHERE {IS_LIVE})"


def versions(table: str, key_columns: str = "id") -> str:
    """Return a subquery that deduplicates changes by ``key_columns`` and sequence, keeping the last arrival."""
    return f"""(
        SELECT *, {SEQUENCE} AS sequence FROM {table} WHERE id IS NOT NULL
        QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY {key_columns}, sequence))"""


def json_integer(value: str) -> str:
    """Return an expression that casts a JSON integer or digit string to BIGINT, or null if invalid or out of range."""
    is_integer = f"""regexp_full_match(({value})::VARCHAR, '-?[0-9]+|"[0-9]+"')"""
    return f"CASE WHEN {is_integer} THEN try_cast(({value}) ->> '$' AS BIGINT) END"


def json_object_or_null(text: str) -> str:
    """Return an expression that parses ``text`` as a JSON object, or null if it is not one."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN try_cast({text} AS JSON) END"


_WRITE_TIME = "e.value -> 'lastSuccessfulWriteTimestamp'"
MANIFEST_ENTRIES = rf"""(
    SELECT manifest_id, feed_id, is_newest, e.key AS table_key, e.value AS entry,
           {json_integer("e.value -> 'totalProcessedRecordsCount'")} AS src_row_count,
           {json_integer(_WRITE_TIME)} AS write_ms, ({_WRITE_TIME}) ->> '$' AS write_text,
           CASE WHEN write_ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(write_ms)
                WHEN regexp_full_match(write_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
                 AND write_text >= '0001' THEN try_cast(rtrim(write_text, 'Z') AS TIMESTAMP)
           END AS parquet_write_timestamp,
           nullif(json_normalize(e.value -> 'schemaHistory')::VARCHAR, 'null') AS schemahistory
    FROM (SELECT *, manifest_id = max(manifest_id) OVER (PARTITION BY feed_id) AS is_newest FROM manifests),
         LATERAL json_each({json_object_or_null("body")}) AS e)"""
LATEST_MANIFEST_ENTRIES = f"(FROM {MANIFEST_ENTRIES} WHERE is_newest)"
