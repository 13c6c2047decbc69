"""CDC metadata columns that the source adds to every change record, and expressions derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_subtract

# CDC column names in the source files.
ID = "id"
OPERATION = "gwcbi___operation"
SEQUENCE_HEX = "gwcbi___seqval_hex"
SEQUENCE_DECIMAL = "gwcbi___seqval"
LOG_POSITION = "gwcbi___lsn"
TRANSACTION = "gwcbi___tx_id"
COMMIT_MS = "gwcbi___payload_ts_ms"
SENT_MS = "gwcbi___connector_ts_ms"

# CDC operation codes.
SNAPSHOT = "0"
DELETE = "1"
INSERT = "2"
UPDATE = "4"

CDC_METADATA_COLUMNS = (
    SEQUENCE_HEX,
    SEQUENCE_DECIMAL,
    LOG_POSITION,
    TRANSACTION,
    COMMIT_MS,
    SENT_MS,
)
REQUIRED_COLUMNS = (ID, OPERATION, *CDC_METADATA_COLUMNS)

# Lineage columns, added at load time if missing.
ARRIVAL = "arrival_no"
FILE_ID = "file_id"

DELETE_FLAG = "etl_del_fl"

# Defined as SQL strings so that published views and DataFrames share the same expressions.
SEQUENCE_EXPRESSION = f"lpad({SEQUENCE_HEX}, 32, '0')"
DELETE_FLAG_EXPRESSION = f"if({OPERATION} = '{DELETE}', 'Y', 'N')"


def sequence() -> Column:
    """Return the hex sequence number, zero-padded so that a record's changes sort lexicographically."""
    return expr(SEQUENCE_EXPRESSION)


def change_order_expressions(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that order a record's changes by sequence, then by arrival number if present."""
    has_arrival = ARRIVAL in (name.lower() for name in columns)
    return [SEQUENCE_EXPRESSION, ARRIVAL] if has_arrival else [SEQUENCE_EXPRESSION]


def change_order_columns(columns: Sequence[str]) -> list[Column]:
    """Return :func:`change_order_expressions` as columns."""
    return [expr(expression) for expression in change_order_expressions(columns)]


def is_delete() -> Column:
    """Return whether the change is a delete operation; never null."""
    return col(OPERATION).eqNullSafe(DELETE)


def delete_flag() -> Column:
    """Return the soft-delete flag for merged rows: 'Y' for a delete, otherwise 'N'."""
    return expr(DELETE_FLAG_EXPRESSION).alias(DELETE_FLAG)


def delivery_delay_ms() -> Column:
    """Return the latency in milliseconds between the source commit and the connector sending the change."""
    return try_subtract(SENT_MS, COMMIT_MS)
