import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from landfall.session import build_session
from landfall.sources.raw_table import RawTable
from landfall.sources.storage import Folder
from tests.odd_export import write_edge_case_export
from tests.support import NO_BROADCAST_SETTINGS, NON_UTC_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def export() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_export(export, tmp_path_factory) -> str:
    return write_edge_case_export(export, tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_export(export, tmp_path_factory) -> str:
    return write_edge_case_export(
        export, tmp_path_factory.mktemp("empty"), seed=1, scale=0
    )


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def away_from_utc(spark) -> Iterator[None]:
    with settings(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def land(tmp_path):
    def write_landing_file(name: str, modified: int | None = None, **columns) -> Path:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), path)
        if modified is not None:
            os.utime(path, (modified, modified))
        return path

    return write_landing_file


@pytest.fixture
def landing(folder):
    return (folder / "landing").create()


@pytest.fixture
def table(folder):
    return RawTable(folder / "raw")
