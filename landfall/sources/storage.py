"""Folder operations on any Hadoop-compatible file system, and shared scratch space."""

import io
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

import pyarrow.parquet as pq
from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import ConcurrentWriteError, LandfallError
from landfall.session import to_arrow_table

_scratch_in_scope: ContextVar[list["Folder"] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def literal_pattern(path: str) -> str:
    """Escape ``path`` for Spark readers, which treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials.

    Pass ``path`` to Spark writers and ``pattern`` to Spark readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()
        self.pattern = literal_pattern(self.path)
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._location)

    def create(self) -> "Folder":
        """Create the folder and its parents if they don't exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark readers; empty if the folder doesn't exist."""
        if not self.exists():
            return []
        # Fetching one string from the JVM is much faster than fetching one object per entry.
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = (
            _java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self) -> int:
        """Return the total size of all files, including those in subfolders."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the folder."""
        with closing(self._files.open(self._location.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to the folder, failing if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file to the folder, failing if the file already exists."""
        with closing(
            self._files.create(self._location.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(content)

    def write_records(self, name: str, records: Iterable[Mapping], schema: str) -> None:
        """Write a few control records to a new Parquet file in the folder without running a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(records, schema), buffer)
        self.write_bytes(name, buffer.getvalue())

    def read_parquet(
        self, schema: StructType | str, subfolders: Sequence[str] = ("",)
    ) -> DataFrame:
        """Recursively read the currently visible Parquet files in the folder or the given ``subfolders``."""
        # Make each scan unique: Spark treats scans with equal paths and options as identical, even if files were added.
        reader = self.spark.read.schema(schema).option("listing", uuid.uuid4().hex)
        return reader.parquet(
            *(f"{self.pattern}/{name}" for name in subfolders), recursiveFileLookup=True
        )

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``. If the target exists, raise and leave the folder in place."""
        moved = not target.exists() and self._files.rename(
            self._location, target._location
        )
        # If the target was created concurrently, Hadoop moves the folder inside it instead of failing.
        if moved and (nested := target / self.name).exists():
            moved = False
            self._files.rename(nested._location, self._location)
        if not moved:
            raise ConcurrentWriteError(f"{target.path} was written by someone else")

    @contextmanager
    def drafting(self) -> Iterator["Folder"]:
        """Yield a new hidden staging subfolder, which is deleted on exit unless it has been moved."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        except Exception:
            staging._discard()
            raise
        staging._discard()

    @contextmanager
    def publishing(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and atomically rename it to this folder if the block succeeds.

        Readers never see a partial write. The staging folder is deleted on failure.
        """
        if self.exists():
            raise ConcurrentWriteError(f"{self.path} exists already")
        with Folder(
            self.spark, self._location.getParent().toString()
        ).drafting() as staging:
            yield staging
            staging.move_to(self)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Folder":
        """Create a scratch folder under the cluster's shared checkpoint directory.

        It is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
        """
        folder = cls(
            spark, f"{checkpoint_root(spark)}/landfall-{uuid.uuid4().hex}"
        ).create()
        scoped_folders = _scratch_in_scope.get()
        if scoped_folders is None:
            folder._files.deleteOnExit(folder._location)
        else:
            scoped_folders.append(folder)
        return folder

    def _discard(self) -> None:
        """Delete recursively. Use only for randomly named staging and scratch folders created by this run."""
        self._files.delete(self._location, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit, so they don't accumulate in long-running jobs."""
    scoped_folders: list[Folder] = []
    token = _scratch_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for folder in scoped_folders:
            folder._discard()


def _java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, create a temporary one in local mode or raise on a cluster."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise LandfallError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def store(df: DataFrame, folder: Folder) -> DataFrame:
    """Atomically write ``df`` to a new folder and read it back."""
    with folder.publishing() as staging:
        df.write.parquet(staging.path)
    return folder.read_parquet(df.schema)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch space to truncate its lineage and survive executor loss."""
    folder = Folder.scratch(df.sparkSession)
    df.write.mode("append").parquet(folder.path)
    return folder.read_parquet(df.schema)
