"""Append-only Parquet tables for logs and histories."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from landfall.errors import ConcurrentWriteError
from landfall.functions.clock import EPOCH
from landfall.operators.latest import latest_by
from landfall.session import create_local_df
from landfall.sources.catalog import invalidate_file_cache, register_table
from landfall.sources.commits import commit, read_latest_state
from landfall.sources.storage import Folder

COMMON_LANE = "all"
# Above MAX_PARTS, compact the smallest parts, stopping at one that exceeds MERGE_FACTOR times their total size.
MAX_PARTS = 24
MERGE_FACTOR = 4

_COMMITS_PER_GROUP = 200
_ROWS, _REPLACED = "rows", "replaced"


@dataclass(frozen=True)
class AppendTable:
    """A table that commits one part per append, so appends are atomic and can run concurrently.

    Parts are stored in partitions called lanes. An instance with its own ``lane`` writes to it and reads only it
    and the common lane; an instance on the common lane reads all lanes. If ``latest_per`` is set, rows are
    deduplicated on those keys, keeping the row with the highest values of the ``latest_by`` SQL expressions.
    ``catalog_name`` is the name of the published view.
    """

    folder: Folder
    schema: str
    catalog_name: str | None = None
    latest_per: Sequence[str] = ()
    latest_by: Sequence[str] = ()
    lane: str = COMMON_LANE

    def read(self) -> DataFrame:
        """Return the current rows of all readable lanes."""
        return self._current(self._read(self._readable_parts()))

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows``, matching columns by name, and return them as stored. Empty input creates no commit."""
        with self._lane.drafting() as staging_dir:
            _write(
                rows.to(StructType.fromDDL(self.schema)).withColumn("kind", lit(_ROWS)),
                staging_dir,
            )
            return self._read(
                [self._commit(staging_dir)] if staging_dir.names() else []
            )

    def append_records(self, records: Iterable[Mapping]) -> None:
        """Append a few control rows without a Spark job, so that a busy cluster can't delay the write."""
        with self._lane.drafting() as staging_dir:
            staging_dir.write_records(
                f"kind={_ROWS}/records.parquet", records, self.schema
            )
            self._commit(staging_dir)

    def append_unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the ``rows`` whose ``keys`` aren't stored yet, so that reruns are idempotent."""
        parts = self._readable_parts()
        return self.append(
            rows.join(self._read(parts), list(keys), "left_anti") if parts else rows
        )

    def compact(self) -> None:
        """Compact the lane's parts into one. Concurrent appends are preserved."""
        self._merge(list(self._sizes(self.lane)))

    def compact_small_parts(self) -> None:
        """Compact the lane's small parts. Large parts are skipped, so this is cheap enough to run every cycle."""
        sizes = self._sizes(self.lane)
        if len(sizes) > MAX_PARTS:
            small_parts = []
            for part in sorted(sizes, key=sizes.get):
                if len(small_parts) < MAX_PARTS // 2 or sizes[
                    part
                ] <= MERGE_FACTOR * sum(map(sizes.get, small_parts)):
                    small_parts.append(part)
            self._merge(small_parts)

    def publish(self) -> None:
        """Create the view ``catalog_name`` over the current and future rows of all lanes.

        A compacted part records the parts it replaces in its own files, so the view needs no maintenance.
        """
        schema = StructType.fromDDL(self.schema)
        columns = ", ".join(schema.names)
        files_table = f"{self.catalog_name}_files"
        register_table(
            files_table,
            self.folder.create(),
            schema.add("replaced_part", "string"),
            defined_at=EPOCH,
        )
        # Even a no-op CREATE VIEW IF NOT EXISTS would list the files of all lanes.
        if self.folder.spark.catalog.tableExists(self.catalog_name):
            return
        # Broadcast the replaced part names (one per commit): a shuffle by part would send a compacted table to one task.
        # File paths end in <lane>/<group>/<version>/kind=<kind>/<name>; the first three segments identify the part.
        query = f"""
            SELECT /*+ BROADCAST(replaced) */ {columns} FROM (
                SELECT *, substring_index(substring_index(_metadata.file_path, '/', -5), '/', 3) AS part
                FROM {files_table} WHERE replaced_part IS NULL)
            ANTI JOIN (SELECT replaced_part AS part FROM {files_table} WHERE replaced_part IS NOT NULL) AS replaced
            USING (part)"""
        if self.latest_per:
            order_by = ", ".join(
                f"{expression} DESC NULLS FIRST" for expression in self.latest_by
            )
            row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self.latest_per)} ORDER BY {order_by})"
            query = f"SELECT {columns} FROM (SELECT *, {row_number_sql} AS place FROM ({query})) WHERE place = 1"
        self.folder.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.catalog_name} AS {query}"
        )

    def obsolete_folders(self) -> list[str]:
        """List the lane's replaced parts. A retention job may delete them, in this order, once readers finish."""
        lane_dir = self._lane
        all_parts = [
            f"{group}/{version}"
            for group in lane_dir.names()
            for version in (lane_dir / group).names()
        ]
        live_parts = self._sizes(self.lane)
        return [
            f"{lane_dir.path}/{part}" for part in all_parts if part not in live_parts
        ]

    @property
    def _lane(self) -> Folder:
        return self.folder / self.lane

    def _sizes(self, lane: str) -> dict[str, int]:
        """Return the size in bytes of each live part in ``lane``."""
        state = read_latest_state(self.folder / lane)
        return state["parts"] if state else {}

    def _readable_parts(self) -> list[str]:
        lanes = (
            self.folder.names()
            if self.lane == COMMON_LANE
            else [COMMON_LANE, self.lane]
        )
        return [f"{lane}/{part}" for lane in lanes for part in self._sizes(lane)]

    def _read(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.folder.spark, [], self.schema)
        paths = [f"{self.folder.pattern}/{part}/kind={_ROWS}" for part in parts]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _current(self, rows: DataFrame) -> DataFrame:
        return (
            latest_by(rows, self.latest_per, list(map(expr, self.latest_by)))
            if self.latest_per
            else rows
        )

    def _merge(self, parts: Sequence[str]) -> None:
        if len(parts) < 2:
            return
        part_paths = [f"{self.lane}/{part}" for part in parts]
        rows = (
            self._current(self._read(part_paths))
            .hint("rebalance")
            .withColumn("kind", lit(_ROWS))
        )
        tombstones = [{"replaced_part": path, "kind": _REPLACED} for path in part_paths]
        tombstones_df = create_local_df(
            self.folder.spark, tombstones, "replaced_part string, kind string"
        ).coalesce(1)
        with self._lane.drafting() as staging_dir:
            _write(
                rows.unionByName(tombstones_df, allowMissingColumns=True), staging_dir
            )
            self._commit(staging_dir, replacing=parts)

    def _commit(self, staging_dir: Folder, replacing: Sequence[str] = ()) -> str:
        size = staging_dir.size_bytes()

        def update_state(old_state: dict | None, new_part: str) -> dict:
            parts, n_commits = (
                (old_state["parts"], old_state["version"] + 2) if old_state else ({}, 1)
            )
            if not parts.keys() >= set(replacing):
                raise ConcurrentWriteError(
                    f"{self._lane.path} was compacted by someone else"
                )
            retained_parts = {
                part: part_size
                for part, part_size in parts.items()
                if part not in replacing
            }
            return {
                "group": n_commits // _COMMITS_PER_GROUP,
                "parts": retained_parts | {new_part: size},
            }

        *_, part = commit(self._lane, staging_dir, update_state)["parts"]
        if self.catalog_name:
            invalidate_file_cache(self.folder.spark, f"{self.catalog_name}_files")
        return f"{self.lane}/{part}"


def _write(rows: DataFrame, staging_dir: Folder) -> None:
    rows.write.partitionBy("kind").parquet(staging_dir.path)
