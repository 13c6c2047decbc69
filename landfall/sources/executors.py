"""Package distribution and file system access for Python tasks on executors."""

import io
import re
import threading
import zipfile
from contextvars import Context
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyarrow import fs
from pyspark.sql import SparkSession

from landfall.sources.storage import Folder

_ARCHIVE_NAME = "landfall-modules.zip"
_ship_lock = threading.Lock()
_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so that it doesn't have to be installed there."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files("landfall"), "landfall")
        # Executors that start later also fetch the archive, so store it outside any scratch scope.
        folder = Context().run(Folder.scratch, spark)
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :class:`Folder` path to an Arrow file system and a path within it. Requires no Spark session."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    base_uri, subpath = re.fullmatch(
        r"(\w+://[^/]*)(.*)", re.sub("^s3a:", "s3:", path), re.DOTALL
    ).groups()
    filesystem, root = fs.FileSystem.from_uri(base_uri)
    return filesystem, root.rstrip("/") + subpath


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
