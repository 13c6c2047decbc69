"""Integration tests for onboarding, load tasks, views and the full cycle on a real file system."""

import json
import uuid
from datetime import datetime

import pytest

from landfall.cli import main
from landfall.errors import RETRYABLE_CODE
from landfall.operators.discovery import find_new_tables
from landfall.operators.events import event_field
from landfall.plans.maintenance import compact
from landfall.queries.history import policies_as_of
from tests.support import rows, stop


def test_cli_writes_point_in_time_query_result(spark, export, tmp_path):
    output = str(tmp_path / "policies")
    assert (
        main(
            [
                "query",
                "policies_as_of",
                "--data",
                export,
                "--output",
                output,
                "--time",
                "moment=2025-03-02",
            ]
        )
        == 0
    )
    assert (
        rows(spark.read.parquet(output))
        == rows(policies_as_of(spark, export, datetime(2025, 3, 2)))
        != []
    )
