"""Job exceptions and the error codes recorded in the task history for failed loads."""

# Load task error codes. Only the first can be retried without manual intervention.
RETRYABLE_CODE = "110000"
SCHEMA_CONFLICT_CODE = "204117"
CORRUPT_FILE_CODE = "204230"
FILE_NOT_FOUND_CODE = "204404"
ACCESS_DENIED_CODE = "305009"
UNKNOWN_CODE = "999999"

# Substrings of Spark and Hadoop error messages, keyed by error code. The first match takes precedence.
_ERROR_PATTERNS = {
    ACCESS_DENIED_CODE: ("AccessDenied", "AccessControlException", "Permission denied"),
    RETRYABLE_CODE: (
        "ExecutorLostFailure",
        "FetchFailed",
        "TimeoutException",
        "Connection reset",
    ),
    CORRUPT_FILE_CODE: (
        "CANNOT_READ_FILE_FOOTER",
        "is not a Parquet file",
        "ParquetDecodingException",
    ),
    SCHEMA_CONFLICT_CODE: (
        "PARQUET_COLUMN_DATA_TYPE_MISMATCH",
        "COLUMN_ALREADY_EXISTS",
    ),
}


class LandfallError(Exception):
    """Base class for all errors explicitly raised by the library."""


class LoadError(LandfallError):
    """A load failed; ``code`` identifies the cause."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


class InvalidNameError(LandfallError):
    """A database, schema or table name is invalid."""


class MissingColumnsError(LandfallError):
    """A raw table is missing columns required by its merged view."""


class RowCountError(LandfallError):
    """A rewrite was aborted because of a row count mismatch."""


class ConcurrentWriteError(LandfallError):
    """A concurrent writer modified the table first, so no part of this write was committed."""


def get_error_code(error: Exception) -> str:
    """Return the error code to record for a load that raised ``error``."""
    if isinstance(error, LoadError):
        return error.code
    if isinstance(error, ConcurrentWriteError):
        return RETRYABLE_CODE
    message = str(error)
    matching_codes = (
        code
        for code, patterns in _ERROR_PATTERNS.items()
        if any(pattern in message for pattern in patterns)
    )
    return next(matching_codes, UNKNOWN_CODE)
