"""Schema evolution: match column names case-insensitively, add new columns and widen types."""

from collections import Counter

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from landfall.errors import SCHEMA_CONFLICT_CODE, LoadError

# Spark can read a Parquet column as any later type in the same chain.
_WIDENING_CHAINS = (
    [ByteType(), ShortType(), IntegerType(), LongType()],
    [FloatType(), DoubleType()],
)
_MAX_DECIMAL_PRECISION = 38


def normalize_schema(schema: StructType) -> StructType:
    """Lowercase the column names and make all columns nullable. Raises if names collide, ignoring case."""
    fields = [
        StructField(field.name.lower(), field.dataType) for field in schema.toNullable()
    ]
    if duplicates := [
        name
        for name, count in Counter(field.name for field in fields).items()
        if count > 1
    ]:
        raise LoadError(
            SCHEMA_CONFLICT_CODE, f"Columns named twice: {', '.join(duplicates)}"
        )
    return StructType(fields)


def evolve(current: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, preserving column order and never dropping or narrowing a column."""
    types = {field.name: field.dataType for field in normalize_schema(current)}
    for field in normalize_schema(incoming):
        types[field.name] = _widen_type(
            field.name, types.get(field.name, field.dataType), field.dataType
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _widen_type(column: str, left: DataType, right: DataType) -> DataType:
    match left, right:
        case _ if left == right:
            return left
        case StructType(), StructType():
            return evolve(left, right)
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(column, left.elementType, right.elementType))
        case DecimalType(), DecimalType():
            scale = max(left.scale, right.scale)
            precision = scale + max(
                left.precision - left.scale, right.precision - right.scale
            )
            if precision <= _MAX_DECIMAL_PRECISION:
                return DecimalType(precision, scale)
    for chain in _WIDENING_CHAINS:
        if left in chain and right in chain:
            return max(left, right, key=chain.index)
    raise LoadError(
        SCHEMA_CONFLICT_CODE,
        f"Column {column} can't be both {left.simpleString()} and {right.simpleString()}",
    )
