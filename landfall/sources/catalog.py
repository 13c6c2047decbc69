"""Register raw tables in the Spark catalog and read catalog metadata as a DataFrame."""

import re
import uuid
from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    upper,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from landfall.errors import LandfallError
from landfall.functions.names import BASE_TABLE, VIEW, quoted
from landfall.sources.storage import Folder

_DEFINED_AT_PROPERTY = "landfall.defined_at"
_FOLDER_PROPERTY = "landfall.folder"
_ROW_COUNT_PROPERTY = "landfall.row_count"
_ESCAPE_PATTERN = "0X([0-9A-F]{2})"


def encode_table_name(table_name: str) -> str:
    """Encode a table name for its folder and catalog entry: upper case, with unsafe characters as ``0X`` hex codes."""

    def escape_match(match: re.Match) -> str:
        return "".join(f"0X{byte:02X}" for byte in match[0].encode())

    return re.sub(r"^_|0(?=X)|[^A-Z0-9_]", escape_match, table_name.upper())


def decode_table_name(encoded_name: str) -> str:
    """Decode a name produced by :func:`encode_table_name`."""
    return unquote(re.sub(_ESCAPE_PATTERN, r"%\1", encoded_name.upper()))


def qualified_name(namespace: str, table_name: str) -> str:
    """Return the quoted, namespace-qualified SQL identifier of a table or view."""
    return f"{quoted(namespace)}.{quoted(encode_table_name(table_name))}"


def create_namespace(namespace: str, location: Folder) -> None:
    """Create a namespace if it doesn't exist."""
    location.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {sql_string_literal(location.path)}"
    )


def register_table(
    name: str,
    folder: Folder,
    schema: StructType,
    defined_at: datetime,
    row_count: int | None = None,
    subfolders: Sequence[str] = (),
) -> None:
    """Register ``name`` as an external table over the current Parquet files in ``folder`` or its ``subfolders``.

    ``defined_at`` must change whenever ``schema`` does. An up-to-date entry is left unchanged, because
    Spark lists all of a table's files whenever it is created or moved.
    """
    spark = folder.spark
    location = (
        f"{folder.pattern}/{{{','.join(subfolders)}}}" if subfolders else folder.pattern
    )
    new_props = {
        _DEFINED_AT_PROPERTY: defined_at.isoformat(),
        _FOLDER_PROPERTY: location,
        _ROW_COUNT_PROPERTY: str(row_count),
    }
    props_sql = ", ".join(
        f"{sql_string_literal(key)} = {sql_string_literal(value)}"
        for key, value in new_props.items()
    )
    existing_props = _get_table_properties(spark, name)
    if existing_props.get(_DEFINED_AT_PROPERTY) != new_props[_DEFINED_AT_PROPERTY]:
        # Parquet tables can't alter a column's type, so create a replacement table and then rename it.
        new_table = (
            f"{name.rpartition('.')[0]}.successor_{uuid.uuid4().hex}"
            if existing_props
            else name
        )
        spark.sql(
            f"CREATE TABLE {new_table} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"LOCATION {sql_string_literal(location)} TBLPROPERTIES ({props_sql})"
        )
        if existing_props:
            # Dropping an external table doesn't delete its files.
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"ALTER TABLE {new_table} RENAME TO {name}")
    elif not new_props.items() <= existing_props.items():
        if existing_props[_FOLDER_PROPERTY] != location:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(location)}")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props_sql})")
        invalidate_file_cache(spark, name)


def invalidate_file_cache(spark: SparkSession, name: str) -> None:
    """Invalidate the session's cached file listing for a table. Unlike a refresh, this defers listing to the next use."""
    state = spark._jsparkSession.sessionState()
    state.catalog().invalidateCachedTable(state.sqlParser().parseTableIdentifier(name))


def describe_namespace(
    spark: SparkSession, namespace: str, database: str, schema: str
) -> DataFrame:
    """Return one catalog row per table or view in ``namespace``, labeled with ``database`` and ``schema``."""

    def extract_property(key: str) -> Column:
        return regexp_extract("information", rf"\Q{key}\E=([^,\]]*)", 1)

    is_view = col("information").rlike("(?m)^Type: VIEW$")
    columns = regexp_extract_all(
        upper("information"), lit(r"(?m)^ \|-- (.*): .* \(NULLABLE")
    )
    return (
        spark.sql(f"SHOW TABLE EXTENDED IN {quoted(namespace)} LIKE '*'")
        .filter(~col("isTemporary"))
        .select(
            lit(database).alias("table_catalog"),
            lit(schema).alias("table_schema"),
            url_decode(
                regexp_replace(upper("tableName"), _ESCAPE_PATTERN, "%$1")
            ).alias("table_name"),
            when(is_view, VIEW).otherwise(BASE_TABLE).alias("table_type"),
            lit("NO").alias("is_temporary"),
            extract_property(_ROW_COUNT_PROPERTY).try_cast("bigint").alias("row_count"),
            extract_property(_DEFINED_AT_PROPERTY)
            .try_cast("timestamp_ntz")
            .alias("last_ddl"),
            columns.alias("column_names"),
        )
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return a table's properties, or an empty dict if it doesn't exist. Raises if landfall didn't register it."""
    if not spark.catalog.tableExists(name):
        return {}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _DEFINED_AT_PROPERTY not in properties:
        raise LandfallError(f"{name} already exists and isn't a raw table")
    return properties


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
