"""A materialized merged table, for consumers where merge-on-read is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from landfall.functions.changes import ARRIVAL, ID, delete_flag, sequence
from landfall.functions.names import quoted
from landfall.functions.ordering import recency_key
from landfall.operators.latest import latest_by
from landfall.operators.merge import get_merged_columns
from landfall.operators.skew import null_safe_join
from landfall.sources.keyed_table import KeyedTable
from landfall.sources.raw_table import RawTable
from landfall.sources.storage import Folder


def merged_table(folder: Folder) -> KeyedTable:
    """Return the table in ``folder``, which stores the merged view's columns and each row's padded ``sequence``."""
    return KeyedTable(folder, [ID])


def upsert_changes(
    table: KeyedTable,
    changes: DataFrame,
    version: int | None = None,
    remembered: Sequence[str] = (),
) -> None:
    """Upsert the batch's latest change for each id, replacing an existing row only if the change is newer.

    Deleted ids are kept as tombstones, so a late-arriving older change can't restore them. Replaying a batch
    writes no rows. ``version`` is the batch version and defaults to the table's next version. If ``remembered``
    columns are given, their previous values are stored in a ``replaced`` struct, which is null for inserts.
    """
    version = table.next_version() if version is None else version
    merged_columns = map(quoted, get_merged_columns(changes.columns))
    order_by = ["sequence", ARRIVAL] if ARRIVAL in changes.columns else ["sequence"]
    incoming = changes.select(
        *merged_columns, sequence().alias("sequence"), delete_flag()
    )
    existing = table.rows_for(incoming, before=version)
    existing_recency = (incoming.limit(0) if existing is None else existing).select(
        ID,
        recency_key(order_by).alias("_rival"),
        *([struct(*remembered).alias("replaced")] if remembered else []),
    )
    joined = null_safe_join(
        latest_by(incoming, [ID], order_by), existing_recency, [ID], "left"
    )
    table.upsert(
        joined.filter(isnull("_rival") | (recency_key(order_by) > col("_rival"))).drop(
            "_rival"
        ),
        version,
    )


def upsert_new_loads(table: KeyedTable, raw_table: RawTable) -> None:
    """Read and upsert only the loads added to ``raw_table`` since the last call. Both tables share version numbers."""
    if new_loads := raw_table.read_loads(first=table.next_version()):
        upsert_changes(table, *new_loads)
