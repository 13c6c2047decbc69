"""Merge-on-read Parquet tables whose upserts write and shuffle only the incoming batch."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    pmod,
    rank,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.operators.skew import is_small
from landfall.sources.catalog import sql_string_literal
from landfall.sources.evolution import evolve
from landfall.sources.storage import Folder

# Updates are compacted into a new snapshot once their count, or size relative to the snapshot, hits these limits.
MAX_UPDATES = 288
MAX_UPDATE_SHARE = 0.1
MIN_FOLD_BYTES = 128 << 20
BUCKET_BYTES = 256 << 20
# Up to this many keys are pushed down to the scan of a large snapshot, enabling bucket pruning and page skipping.
MAX_LISTED_KEYS = 5_000
MAX_BROADCAST_IDS = 4_000_000

_LAYOUT_FILE = "_layout.json"
_HASH = "_key_hash"
_SNAPSHOT = "snapshot"
_UPDATE = "replacements"


class _Part(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.version:012d}-{self.kind}"


class KeyedTable:
    """A single-writer table in which each upsert replaces all rows for the keys in its batch.

    It is stored as a snapshot followed by versioned updates, each published atomically. An upsert writes
    only its own rows; the snapshot is rewritten when the updates reach a compaction threshold. The
    snapshot is bucketed by key hash, so key joins shuffle only the lookup keys and never the snapshot.
    """

    def __init__(self, folder: Folder, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)

    def next_version(self) -> int:
        """Return the latest stored version plus one, or 0 for a new table."""
        return max((part.version + 1 for part in self._parts()), default=0)

    def has_version(self, version: int) -> bool:
        """Return whether ``version`` has already been committed."""
        return version < self.next_version()

    def read(self) -> DataFrame:
        """Return the current rows."""
        rows = self.read_before(self.next_version())
        if rows is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return rows

    def read_before(self, version: int) -> DataFrame | None:
        """Return the rows as they were before ``version``, or ``None`` if there is no earlier version."""
        parts = self._live_parts(before=version)
        return self._combine(parts) if parts else None

    def rows_for(self, lookup_df: DataFrame, before: int) -> DataFrame | None:
        """Return :meth:`read_before` filtered to the keys in ``lookup_df``."""
        parts = self._live_parts(before=before)
        if not parts:
            return None
        snapshot, updates = self._snapshot_and_updates(parts)
        keys = self._hashed(lookup_df.select(*self.keys).distinct())
        if (
            not is_small(snapshot)
            and len(hashes := keys.select(_HASH).take(MAX_LISTED_KEYS + 1))
            <= MAX_LISTED_KEYS
        ):
            snapshot = snapshot.filter(
                f"{_HASH} IN ({', '.join(f'{key}L' for (key,) in hashes)})"
                if hashes
                else "false"
            )
        if updates is None:
            return self._matching(snapshot, keys, "left_semi").drop(_HASH)
        unchanged = self._matching(
            self._matching(snapshot, keys, "left_semi"), updates, "left_anti"
        )
        return unchanged.unionByName(
            self._newest(self._matching(updates, keys, "left_semi"))
        ).drop(_HASH)

    def rows_for_ids(self, lookup_df: DataFrame, before: int) -> DataFrame | None:
        """Return :meth:`read_before` filtered to the numeric ids (first key column) in ``lookup_df``.

        An id can have any number of rows across all buckets, so the ids are broadcast in chunks of bounded size.
        """
        rows = self.read_before(before)
        if rows is None:
            return None
        key = self.keys[0]
        ids = lookup_df.select(key).distinct()
        n_chunks = max(1, math.ceil(ids.count() / MAX_BROADCAST_IDS))
        chunks = (
            ids.filter(pmod(xxhash64(key), lit(n_chunks)) == index)
            for index in range(n_chunks)
        )
        return reduce(
            DataFrame.union,
            (rows.join(broadcast(chunk), key, "left_semi") for chunk in chunks),
        )

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` as ``version``. Repeating a committed version is a no-op."""
        if self.has_version(version):
            return
        parts = self._live_parts()
        if not parts:
            self._write(
                _Part(version, _SNAPSHOT), rows, rows.schema, self._n_buckets(parts)
            )
            return
        if self._is_due_for_folding(parts):
            self.fold()
        self._write(
            _Part(version, _UPDATE), rows, evolve(self._schema(parts[-1]), rows.schema)
        )

    def upserted(self, version: int) -> DataFrame:
        """Return the rows written by the upsert at ``version``."""
        part = next(part for part in self._parts() if part.version == version)
        return (self.folder / part.name).read_parquet(self._schema(part))

    def fold(self) -> None:
        """Compact the current rows into a new snapshot, so that reads become a plain scan."""
        parts = self._live_parts()
        if len(parts) > 1:
            snapshot = _Part(parts[-1].version, _SNAPSHOT)
            self._write(
                snapshot,
                self._combine(parts),
                self._schema(parts[-1]),
                self._n_buckets(parts),
            )

    def obsolete_folders(self) -> list[str]:
        """List folders that a retention job may delete, as neither readers nor a retry of the last upsert need them."""
        required = self._live_parts(before=self.next_version() - 1)
        return [
            (self.folder / part.name).path
            for part in self._parts()
            if required and part < required[0]
        ]

    def _parts(self) -> list[_Part]:
        pairs = (name.split("-") for name in self.folder.names())
        return [_Part(int(version), kind) for version, kind in pairs]

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the latest snapshot and later updates. A snapshot sorts after the update with the same version."""
        parts = [
            part for part in self._parts() if before is None or part.version < before
        ]
        snapshot_index = max(
            (index for index, part in enumerate(parts) if part.kind == _SNAPSHOT),
            default=0,
        )
        return parts[snapshot_index:]

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        snapshot, updates = self._snapshot_and_updates(parts)
        if updates is not None:
            snapshot = self._matching(snapshot, updates, "left_anti").unionByName(
                self._newest(updates)
            )
        return snapshot.drop(_HASH)

    def _snapshot_and_updates(
        self, parts: Sequence[_Part]
    ) -> tuple[DataFrame, DataFrame | None]:
        spark = self.folder.spark
        schema = self._schema(parts[-1]).toNullable().add(_HASH, "long")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({_HASH}) INTO {self._layout(parts[0])['n_buckets']} BUCKETS "
                f"LOCATION {sql_string_literal((self.folder / parts[0].name).pattern)}"
            )
            snapshot = spark.table(name).select("*")
        update_dirs = [part.name for part in parts[1:]]
        return snapshot, (
            self.folder.read_parquet(schema.add("_version", "long"), update_dirs)
            if update_dirs
            else None
        )

    def _newest(self, updates: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(_HASH, *self.keys).orderBy(desc("_version"))
        )
        return (
            updates.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .drop("_age", "_version")
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Add the key hash column. Keys are hashed as strings, so that type widening doesn't change a row's bucket."""
        return rows.withColumn(
            _HASH, xxhash64(*(col(key).cast("string") for key in self.keys))
        )

    def _matching(self, rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns."""
        left = struct(*self.keys)
        right = col("_other_keys")
        keys_df = lookup_df.select(
            col(_HASH).alias("_other_hash"), left.alias("_other_keys")
        ).hint("shuffle_hash")
        # Use <= and >= because == would add the key columns to the join key and shuffle the bucketed side too.
        return rows.join(
            keys_df,
            (col(_HASH) == col("_other_hash")) & (left <= right) & (left >= right),
            how,
        )

    def _n_buckets(self, parts: Sequence[_Part]) -> int:
        n_bytes = sum((self.folder / part.name).size_bytes() for part in parts)
        return max(
            int(self.folder.spark.conf.get("spark.sql.shuffle.partitions")),
            math.ceil(n_bytes / BUCKET_BYTES),
        )

    def _is_due_for_folding(self, parts: Sequence[_Part]) -> bool:
        base_size, *update_sizes = (
            (self.folder / part.name).size_bytes() for part in parts
        )
        return len(update_sizes) >= MAX_UPDATES or sum(update_sizes) > max(
            MAX_UPDATE_SHARE * base_size, MIN_FOLD_BYTES
        )

    def _layout(self, part: _Part) -> dict:
        return json.loads(self.folder.read_text(f"{part.name}/{_LAYOUT_FILE}"))

    def _schema(self, part: _Part) -> StructType:
        return StructType.fromJson(self._layout(part)["schema"])

    def _write(
        self,
        part: _Part,
        rows: DataFrame,
        schema: StructType,
        n_buckets: int | None = None,
    ) -> None:
        rows = self._hashed(rows).withColumn(
            "_version", lit(part.version).cast("bigint")
        )
        with (self.folder / part.name).publishing() as staging_dir:
            if n_buckets is None:
                rows.write.parquet(staging_dir.path)
            else:
                writer = (
                    rows.repartition(n_buckets, _HASH)
                    .write.bucketBy(n_buckets, _HASH)
                    .sortBy(_HASH)
                )
                with _temporary_table_name(rows.sparkSession) as name:
                    writer.saveAsTable(name, format="parquet", path=staging_dir.path)
            staging_dir.write_text(
                _LAYOUT_FILE,
                json.dumps({"schema": schema.jsonValue(), "n_buckets": n_buckets}),
            )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog, so snapshots are briefly registered as external tables.
    """
    name = f"landfall_snapshot_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
