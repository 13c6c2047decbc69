"""Schema inference, evolution and drift detection from the Parquet footers in a file listing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    count,
    equal_null,
    every,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
)

from landfall.functions.names import (
    LOADABLE_SUFFIX,
    is_table_file,
    table_name_from_path,
)
from landfall.operators.files import select_schema_files
from landfall.operators.ordered import previous_row, scan_groups

# Supported type widenings: a column with both types across files resolves to the wider one.
WIDER_TYPE = {"int": "bigint", "float": "double"}


def is_valid_footer(footer: Column) -> Column:
    """Check that a footer is non-empty with non-null, case-insensitively unique column names. Never null."""
    names = array_distinct(
        array_compact(transform(footer["name"], lambda name: lower(name)))
    )
    n_columns = array_size(footer)
    return coalesce((n_columns > 0) & (array_size(names) == n_columns), lit(False))


def infer_schemas(files: DataFrame) -> DataFrame:
    """Infer each table's schema from its latest change file only."""
    return (
        select_schema_files(files)
        .filter(is_valid_footer(col("footer")))
        .select(
            "feed_id",
            "folder",
            "schema_file",
            posexplode("footer").alias("place", "column"),
        )
        .select(
            "feed_id",
            "folder",
            (col("place") + 1).alias("ordinal"),
            lower("column.name").alias("column_name"),
            col("column.type").alias("column_type"),
            col("column.nullable").alias("is_nullable"),
            "schema_file",
        )
    )


def compute_evolved_schemas(files: DataFrame) -> DataFrame:
    """Merge the schemas of each raw table's files and flag type conflicts.

    Most files of a table have the same footer, so files are counted per distinct footer before the footers
    are exploded. The final window holds one row per column of a table.
    """
    table_keys = ["feed_id", "table_name"]

    def with_file_count(column: Column, index: Column) -> Column:
        is_first = array_position("names", column["name"]) == index + 1
        return column.withField("files", when(is_first, col("files")))

    # A null-named sentinel column added to every footer carries the table's file count through the aggregation.
    null_string = lit(None).cast("string")
    sentinel_column = struct(
        null_string.alias("name"), null_string.alias("type"), "files"
    )
    footer_type = col("type")
    column_type = when(F.min(footer_type) == F.max(footer_type), F.min(footer_type))
    for narrow, wide in WIDER_TYPE.items():
        column_type = column_type.when(every(footer_type.isin(narrow, wide)), wide)
    total_files = F.max("n_files").over(Window.partitionBy(*table_keys))
    return (
        _filter_files_with_footer(files)
        .groupBy(*table_keys, "footer")
        .agg(count("*").alias("files"))
        .withColumn("columns", _normalize_footer_columns(col("footer")))
        .withColumn("names", col("columns.name"))
        .select(
            *table_keys,
            inline(array_append(transform("columns", with_file_count), sentinel_column))
        )
        .groupBy(*table_keys, col("name").alias("column_name"))
        .agg(
            column_type.alias("column_type"),
            column_type.isNull().alias("conflict"),
            F.sum("files").alias("n_files"),
        )
        .withColumn("n_files_without", total_files - col("n_files"))
        .filter(isnotnull("column_name"))
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped in each file, compared with the table's previous file."""
    table_keys = ["feed_id", "table_name"]
    with_previous = scan_groups(
        _filter_files_with_footer(files).filter(isnotnull("last_modified")),
        table_keys,
        ["last_modified", "relative_path", "file_id"],
        {"previous": previous_row("footer")},
    )
    before = col("previous.footer")
    after = col("footer")
    changed = with_previous.filter(before != after).select(
        "file_id",
        *table_keys,
        _normalize_footer_columns(before).alias("old"),
        _normalize_footer_columns(after).alias("new")
    )

    def get_column_type(columns: str) -> Column:
        first_position = array_position(col(columns)["name"], col("column_name"))
        return get(columns, first_position.cast("int") - 1)["type"]

    change = (
        when(isnull("old_type"), "ADDED")
        .when(isnull("new_type"), "DROPPED")
        .otherwise("RETYPED")
    )
    return (
        changed.withColumn("column_name", explode(array_union("old.name", "new.name")))
        .withColumns(
            {"old_type": get_column_type("old"), "new_type": get_column_type("new")}
        )
        .filter(~equal_null("old_type", "new_type"))
        .select(
            "file_id",
            "column_name",
            *table_keys,
            change.alias("change"),
            "old_type",
            "new_type"
        )
    )


def _filter_files_with_footer(files: DataFrame) -> DataFrame:
    return files.filter(is_table_file(LOADABLE_SUFFIX) & isnotnull("footer")).select(
        "*", table_name_from_path()
    )


def _normalize_footer_columns(footer: Column) -> Column:
    """Drop footer fields with a null name or type and lowercase the remaining names."""
    valid_fields = F.filter(
        footer, lambda field: field["name"].isNotNull() & field["type"].isNotNull()
    )
    return transform(
        valid_fields,
        lambda field: struct(
            lower(field["name"]).alias("name"), field["type"].alias("type")
        ),
    )
