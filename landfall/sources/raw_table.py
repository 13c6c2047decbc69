"""Raw tables: the append-only history of all changes delivered for a source table."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit
from pyspark.sql.types import StructType

from landfall.errors import ConcurrentWriteError, RowCountError
from landfall.functions.clock import timestamp_literal, utc_now
from landfall.operators.files import filter_successful_loads
from landfall.session import create_local_df
from landfall.sources.append_table import AppendTable
from landfall.sources.catalog import register_table
from landfall.sources.commits import commit, group_name, read_latest_state
from landfall.sources.dataset import SCHEMAS
from landfall.sources.evolution import evolve, normalize_schema
from landfall.sources.storage import Folder

type LoadCheck = Callable[[DataFrame], None]

# ``path`` is relative to the table's landing folder, so it doesn't depend on how that folder is accessed.
LISTING_SCHEMA = f"{SCHEMAS['stage_files']}, path string, was_loaded boolean, listed_at timestamp_ntz"
LEDGER_SCHEMA = f"""
    {SCHEMAS["load_history"]}, path string, size_bytes bigint, last_modified timestamp_ntz, load_no int,
    first_arrival_no bigint"""
# Status assigned to a file's earlier load after a repair reloads the file.
SUPERSEDED = "SUPERSEDED"
MAX_LEDGER_PARTS = 16

_LEDGER = "ledger"
_ROWS = "rows"


class LoadBatch(NamedTuple):
    """Rows to append, ledger entries for the files they complete, and the expected row count if known."""

    rows: DataFrame
    files: DataFrame | None = None
    n_rows: int | None = None


class Part(NamedTuple):
    """An immutable folder of rows, all committed at or before table version ``version``."""

    name: str
    n_rows: int
    version: int

    @property
    def is_rewritten(self) -> bool:
        """Whether the part was produced by a rewrite rather than by individual loads."""
        return not self.name.isdigit()


class PartReplacement(NamedTuple):
    """Parts to remove from a table and the part that replaces them."""

    old: Sequence[Part]
    new: Part


@dataclass(frozen=True)
class TableState:
    """A raw table's state at one commit. Its data consists of ``parts`` and the loads in the open ``group``."""

    schema: StructType
    defined_at: datetime
    version: int = 0
    group: int = 0
    load_no: int = 0
    row_count: int = 0
    next_arrival_no: int = 1
    parts: list[Part] = field(default_factory=list)
    archives: list[Part] = field(default_factory=list)
    ledger_parts: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)

    @property
    def open_part(self) -> Part:
        """The part containing the loads committed since the table was last sealed."""
        return Part(
            group_name(self.group),
            self.row_count - sum(part.n_rows for part in self.parts),
            self.version,
        )

    @property
    def audited_rows(self) -> int:
        """The row count to reconcile against the source, including archived rows."""
        return self.row_count + sum(part.n_rows for part in self.archives)


class RawTable:
    """A Parquet table with one folder per load, until a rewrite compacts the loads into larger files.

    A load's rows, ledger entries and evolved schema are committed atomically by a single rename, so a crash can't
    leave the data and the ledger out of sync. A rewrite first seals the existing loads and then replaces only
    those, so new loads can run concurrently.

    If ``catalog_name`` is set, the table is kept registered under that name in the Spark catalog.
    """

    def __init__(
        self, folder: Folder, catalog_name: str | None = None, feed_id: int = 0
    ):
        self.folder = folder
        self.catalog_name = catalog_name
        self.feed_id = feed_id
        self.listing = AppendTable(
            folder / "listing",
            LISTING_SCHEMA,
            latest_per=["file_id"],
            latest_by=["listed_at"],
        )
        self.failed_attempts = AppendTable(folder / "failed_attempts", LEDGER_SCHEMA)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return read_latest_state(self.folder) is not None

    def state(self) -> TableState:
        """Return the current state, including schema and row count, without reading any data files."""
        return _deserialize_state(read_latest_state(self.folder))

    def read(self) -> DataFrame:
        """Read all rows using the current schema."""
        state = self.state()
        return self.read_parts([*state.parts, state.open_part], state.schema)

    def read_archive(self) -> DataFrame:
        """Read the rows archived from the table."""
        state = self.state()
        return self.read_parts(state.archives, state.schema)

    def read_parts(self, parts: Iterable[Part], schema: StructType) -> DataFrame:
        """Read the rows of the given parts."""
        return self._read([part.name for part in parts], schema)

    def read_loads(self, first: int) -> tuple[DataFrame, int] | None:
        """Return rows added from version ``first`` on and the current version; ``None`` if the table is older.

        Rewritten parts don't preserve load boundaries, so the result may include earlier rows.
        """
        state = self.state()
        if state.version < max(first, 1):
            return None
        folders = []
        for part in (
            part for part in [*state.parts, state.open_part] if part.version >= first
        ):
            versions = [] if part.is_rewritten else (self.folder / part.name).names()
            load_folders = [
                f"{part.name}/{version}"
                for version in versions
                if first <= int(version) <= state.version
            ]
            folders += [part.name] if part.is_rewritten else load_folders
        return self._read(folders, state.schema), state.version

    def stage_files(self) -> DataFrame:
        """Return the latest listing entry for every file discovered by a load."""
        return self.listing.read().to(StructType.fromDDL(SCHEMAS["stage_files"]))

    def load_history(self) -> DataFrame:
        """Return the ledger, with one row per file load attempt."""
        return self._ledger(self.state().ledger_parts).unionByName(
            self.failed_attempts.read()
        )

    def loaded_files(self) -> DataFrame:
        """Return the ledger entry of every successfully loaded file."""
        return filter_successful_loads(self._ledger(self.state().ledger_parts))

    def create(self, schema: StructType) -> None:
        """Create an empty table with case-folded column names, unless the table already exists."""
        if not self.exists():
            with self.folder.drafting() as staging:
                commit(
                    self.folder,
                    staging,
                    lambda existing, _: existing
                    or _serialize_state(
                        TableState(normalize_schema(schema), utc_now())
                    ),
                )
        self.register()

    def append(
        self,
        batches: Iterable[LoadBatch],
        check: LoadCheck | None = None,
        *,
        planned_on: TableState | None = None,
        swap: PartReplacement | None = None,
    ) -> int:
        """Append all ``batches`` as one load, evolving the schema, and return the number of rows added.

        ``check`` validates the staged rows before they are visible and can raise to abort the load. The load also
        aborts if another has committed since the ``planned_on`` state. ``swap`` is applied in the same commit.
        """
        base_state = planned_on or self.state()
        batches = iter(batches)
        first_batch = next(batches, None)
        if first_batch is None:
            return 0
        load_no, schema, next_arrival_no, expected_counts = (
            base_state.load_no + 1,
            base_state.schema,
            base_state.next_arrival_no,
            [],
        )
        new_ledger = self._new_ledger_part(load_no).create()
        has_reloads = False
        with self.folder.drafting() as staging:
            for batch_no, (batch_df, files_df, n_rows) in enumerate(
                chain([first_batch], batches)
            ):
                schema = evolve(schema, batch_df.schema)
                batch_df.to(schema).write.mode("append").parquet((staging / _ROWS).path)
                if files_df is not None:
                    end_arrival_no, batch_has_reloads = _write_ledger(
                        files_df, new_ledger, load_no
                    )
                    next_arrival_no, has_reloads = (
                        max(next_arrival_no, end_arrival_no),
                        has_reloads or batch_has_reloads,
                    )
                expected_counts.append(n_rows)
            staged_df = (staging / _ROWS).read_parquet(schema)
            added_count = staged_df.count()
            if None not in expected_counts and added_count != sum(expected_counts):
                raise RowCountError(
                    f"Loading {self.folder.path} gave {added_count} rows; its files declare {sum(expected_counts)}"
                )
            if check:
                check(staged_df)
            ledger_parts = [*base_state.ledger_parts, new_ledger.name]
            if has_reloads or len(ledger_parts) > MAX_LEDGER_PARTS:
                ledger_parts = [self._merge_ledger(ledger_parts, load_no)]

            def update_state(state: TableState) -> TableState:
                if state.load_no != base_state.load_no:
                    raise ConcurrentWriteError(
                        f"{self.folder.path} was loaded by someone else"
                    )
                state = self._swapped(state, swap) if swap else state
                return replace(
                    state,
                    schema=schema,
                    defined_at=(
                        state.defined_at if schema == state.schema else utc_now()
                    ),
                    load_no=load_no,
                    row_count=state.row_count + added_count,
                    next_arrival_no=next_arrival_no,
                    ledger_parts=ledger_parts,
                )

            self._commit(staging, update_state)
        return added_count

    def seal(self) -> TableState:
        """Close the open part so it can be rewritten, and direct later loads to a new folder."""

        def update_state(state: TableState) -> TableState:
            (self.folder / group_name(state.group + 1)).create()
            return replace(
                state, parts=[*state.parts, state.open_part], group=state.group + 1
            )

        state = self.state()
        if not state.open_part.n_rows:
            return state
        with self.folder.drafting() as staging:
            return self._commit(staging, update_state)

    def write_part(
        self, write_fn: Callable[[Folder], None], source_parts: Sequence[Part]
    ) -> Part:
        """Write a new part with ``write_fn``. It isn't visible in the table until it is swapped in."""
        folder = self.folder / f"part-{uuid.uuid4().hex[:12]}"
        with folder.publishing() as staging:
            write_fn(staging)
        n_rows = folder.read_parquet(self.state().schema).count()
        return Part(folder.name, n_rows, max(part.version for part in source_parts))

    def swap(self, swap: PartReplacement, archived_parts: Sequence[Part] = ()) -> None:
        """Replace parts after checking that their row count equals that of the new part plus ``archived_parts``."""
        expected_count, actual_count = (
            sum(part.n_rows for part in parts)
            for parts in (swap.old, [swap.new, *archived_parts])
        )
        if actual_count != expected_count:
            raise RowCountError(
                f"Rewriting {self.folder.path} gave {actual_count} rows, not {expected_count}"
            )
        with self.folder.drafting() as staging:
            self._commit(
                staging,
                lambda state: replace(
                    self._swapped(state, swap),
                    archives=[*state.archives, *archived_parts],
                ),
            )

    def register(self) -> None:
        """Update the table's entry in the Spark catalog if ``catalog_name`` is set."""
        registered_state = None
        # Repeat until the state is stable, so a concurrent writer's newer entry isn't left overwritten by a stale one.
        while self.catalog_name and (state := self.state()) != registered_state:
            part_names = [part.name for part in [*state.parts, state.open_part]]
            register_table(
                self.catalog_name,
                self.folder,
                state.schema,
                state.defined_at,
                state.audited_rows,
                part_names,
            )
            registered_state = state

    def obsolete_folders(self) -> list[str]:
        """List replaced data and ledger parts, which a retention job may delete once their readers finish."""
        state = self.state()
        ledger_names = (
            name
            for name in (self.folder / _LEDGER).names()
            if int(name.partition("-")[0]) <= state.load_no
        )
        names = [
            *state.replaced,
            *(
                f"{_LEDGER}/{name}"
                for name in ledger_names
                if name not in state.ledger_parts
            ),
        ]
        return [
            folder.path for name in names if (folder := self.folder / name).exists()
        ]

    def _commit(
        self, staging: Folder, update_state: Callable[[TableState], TableState]
    ) -> TableState:
        committed = commit(
            self.folder,
            staging,
            lambda current, _: _serialize_state(
                update_state(_deserialize_state(current))
            ),
        )
        self.register()
        return _deserialize_state(committed)

    def _swapped(self, state: TableState, swap: PartReplacement) -> TableState:
        if not set(swap.old) <= set(state.parts):
            raise ConcurrentWriteError(
                f"{self.folder.path} was rewritten by someone else"
            )
        pending_cleanup = sorted(set(state.replaced) & set(self.folder.names()))
        return replace(
            state,
            parts=[*(part for part in state.parts if part not in swap.old), swap.new],
            row_count=state.row_count
            + swap.new.n_rows
            - sum(part.n_rows for part in swap.old),
            replaced=[*pending_cleanup, *(part.name for part in swap.old)],
        )

    def _read(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        return (
            self.folder.read_parquet(schema, folders)
            if folders
            else create_local_df(self.folder.spark, [], schema)
        )

    def _ledger(self, parts: Sequence[str]) -> DataFrame:
        return self._read([f"{_LEDGER}/{part}" for part in parts], LEDGER_SCHEMA)

    def _new_ledger_part(self, load_no: int) -> Folder:
        return self.folder / f"{_LEDGER}/{load_no:08d}-{uuid.uuid4().hex[:12]}"

    def _merge_ledger(self, parts: Sequence[str], load_no: int) -> str:
        """Compact ``parts`` into one, marking earlier loads of the files in the last part as superseded."""
        latest_df = self._ledger(parts[-1:])
        reloaded_df = latest_df.select("path", lit(SUPERSEDED).alias("new_status"))
        previous_df = self._ledger(parts[:-1]).join(reloaded_df, "path", "left")
        previous_df = previous_df.withColumn(
            "status", coalesce("new_status", "status")
        ).drop("new_status")
        merged_part = self._new_ledger_part(load_no)
        previous_df.unionByName(latest_df).hint("rebalance").write.parquet(
            merged_part.path
        )
        return merged_part.name


def _write_ledger(files: DataFrame, part: Folder, load_no: int) -> tuple[int, bool]:
    """Append ``files`` to a ledger part; return the next arrival number and whether any file was reloaded."""
    entries_df = files.withColumns(
        {"load_no": lit(load_no), "load_time": timestamp_literal(utc_now())}
    )
    entries_df.to(StructType.fromDDL(LEDGER_SCHEMA)).write.mode("append").parquet(
        part.path
    )
    next_arrival_no, has_reloads = files.agg(
        F.max(col("first_arrival_no") + col("rows_loaded")), bool_or("was_loaded")
    ).first()
    return next_arrival_no or 0, bool(has_reloads)


def _serialize_state(state: TableState) -> dict:
    return vars(state) | {
        "schema": state.schema.jsonValue(),
        "defined_at": state.defined_at.isoformat(),
    }


def _deserialize_state(serialized: dict) -> TableState:
    parts = {
        name: [Part(*part) for part in serialized[name]]
        for name in ("parts", "archives")
    }
    schema = StructType.fromJson(serialized["schema"])
    defined_at = datetime.fromisoformat(serialized["defined_at"])
    return TableState(
        **serialized | parts | {"schema": schema, "defined_at": defined_at}
    )
