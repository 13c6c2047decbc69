"""Host extraction from a document's source URL or site name."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract, trim


def extract_host(source_col: str) -> Column:
    """Extract the lower-case host, without ``www.``, from a column of URLs or site names; null if there is none."""
    normalized = lower(trim(col(source_col).cast("string")))
    host = regexp_extract(
        normalized,
        r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return nullif(host, lit("")).alias("host")
