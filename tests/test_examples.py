"""Tests comparing queries with hand-computed results to catch bugs shared by the Spark code and reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.queries import all_queries
from landfall.sources.dataset import CHANGE_TABLES, SCHEMAS, table_path
from tests.examples import EXAMPLES
from tests.support import rows


@pytest.fixture(scope="module")
def results(request, spark, export, tmp_path_factory) -> dict[str, Future]:
    """Return a future of each selected example's rows. Small queries are mostly idle, so they run concurrently."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_example(name: str, data_dir: Path) -> list[tuple]:
        tables, columns, _, condition = EXAMPLES[name]
        for table in [*SCHEMAS, *CHANGE_TABLES.values()]:
            schema = pq.read_schema(table_path(export, table))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(table, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(str(data_dir), table)
            )
        return rows(
            all_queries()[name](spark, str(data_dir))
            .filter(condition)
            .selectExpr(*columns.split())
        )

    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
