"""A versioned commit log that serializes writes to a table."""

import json
import threading
from collections.abc import Callable

from landfall.errors import ConcurrentWriteError
from landfall.sources.storage import Folder

_writer_locks: dict[str, threading.Lock] = {}


def group_name(group: int) -> str:
    """Return the folder name for a commit group."""
    return f"{group:08d}"


def read_latest_state(table_dir: Folder) -> dict | None:
    """Return the state of the table's latest commit, or ``None`` if there is none. Only the newest group is listed."""
    for group in reversed(list(filter(str.isdigit, table_dir.names()))):
        if versions := (table_dir / group).names():
            return json.loads(
                table_dir.read_text(
                    f"{group}/{versions[-1]}/_state-{int(versions[-1])}.json"
                )
            )
    return None


def commit(
    table_dir: Folder,
    staging_dir: Folder,
    update_state: Callable[[dict | None, str], dict],
) -> dict:
    """Commit ``staging_dir`` and the new table state as ``<group>/<version>`` with a single rename.

    ``update_state`` builds the new state from the previous state and the folder name. Its ``group`` determines
    where the next commit goes. Only one writer can commit each version; conflicting writers retry by calling
    ``update_state`` again, which may raise to abort.
    """
    with _writer_locks.setdefault(table_dir.path, threading.Lock()):
        while True:
            old_state = read_latest_state(table_dir)
            group, version = (
                (old_state["group"], old_state["version"] + 1) if old_state else (0, 0)
            )
            target_dir = (table_dir / group_name(group)).create() / f"{version:010d}"
            new_state = update_state(
                old_state, f"{group_name(group)}/{target_dir.name}"
            ) | {"version": version}
            staging_dir.write_text(f"_state-{version}.json", json.dumps(new_state))
            try:
                staging_dir.move_to(target_dir)
            except ConcurrentWriteError:
                if not target_dir.exists():
                    raise
            else:
                return new_state
