"""Naming conventions that map between paths, tables, tasks, environments and centers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    endswith,
    get,
    left,
    length,
    lit,
    regexp_extract,
    split,
    split_part,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

# Suffixes of the files eligible for loading and for schema inference, respectively.
LOADABLE_SUFFIX = "parquet"
INFERABLE_SUFFIX = ".snappy.parquet"

# Fixed components of object names.
HEARTBEAT_TABLE = "HEARTBEAT"
TASK_SUFFIX = "_COPY_TASK"
OTHER_CENTER = "OTHER"
LOG_TABLE_SUFFIX = "_CDA_LOGGING"
AUDIT_TABLE_SUFFIX = "_CDA_AUDIT_METRIC_RAW_ABC"

# Values of the catalog's table_type column.
BASE_TABLE = "BASE TABLE"
VIEW = "VIEW"


def top_folder(path: Column | str = "relative_path") -> Column:
    """Return the first path segment, or the whole path if it contains no '/'."""
    return substring_index(path, "/", 1)


def second_segment(path: Column | str = "relative_path") -> Column:
    """Return the second path segment: a schema fingerprint or the name of a file directly in the table folder."""
    return split_part(path, lit("/"), lit(2))


def table_name_from_path(path: Column | str = "relative_path") -> Column:
    """Derive the raw table name from a path or manifest key."""
    return upper(top_folder(path)).alias("table_name")


def is_table_file(suffix: str = "") -> Column:
    """Return whether ``relative_path`` is under a table folder and ends with ``suffix``."""
    path = col("relative_path")
    return path.contains("/") & path.endswith(suffix)


def task_name_from_table(table_name: Column | str) -> Column:
    """Return the load task name for a raw table."""
    return concat(table_name, lit(TASK_SUFFIX))


def table_name_from_task(task_name: Column | str) -> Column:
    """Return the raw table name for a load task, or null for any other task."""
    is_load_task = endswith(task_name, lit(TASK_SUFFIX))
    return when(is_load_task, left(task_name, length(task_name) - len(TASK_SUFFIX)))


def loader_environment(database: Column) -> Column:
    """Return the database name's prefix before the first underscore, or an empty string if it has none."""
    return regexp_extract(database, r"\A([^_]*)_", 1)


def loader_center(schema: Column) -> Column:
    """Return the text between the schema name's first two underscores, or null if it has fewer than two."""
    parts = split(schema, "_", 3)
    return when(array_size(parts) == 3, get(parts, 1))


def control_center(schema: Column) -> Column:
    """Return the center for a feed's log and audit tables: the uppercased loader center if alphanumeric, else OTHER."""
    center = loader_center(schema)
    return (
        when(center.rlike(r"\A[A-Za-z0-9]+\z"), upper(center))
        .otherwise(OTHER_CENTER)
        .alias("center")
    )


def monitor_environment(database: Column) -> Column:
    """Return the environment logged by the monitor: the database name's first four characters, minus underscores."""
    return translate(left(database, lit(4)), "_", "")


def monitor_center(schema: Column) -> Column:
    """Extract the center at a fixed offset. Only correct for schema names like ``SRC_PC_RAW``."""
    return upper(substring(schema, 5, 2))


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
