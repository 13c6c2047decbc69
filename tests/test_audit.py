"""Tests for manifests, heartbeats and the row-count audit using handwritten rows."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from landfall.operators import audit, heartbeat
from landfall.sources.dataset import SCHEMAS
from tests.support import make_df, rows

NOW = datetime(2025, 3, 15)
READINGS_SCHEMA = """feed_id bigint, cda_raw_table_name string, src_row_count bigint, tgt_raw_count bigint,
              target_load_timestamp timestamp_ntz"""


def make_manifest_snapshots(spark, *bodies):
    return make_df(
        spark,
        SCHEMAS["manifests"],
        *[(i, i, NOW, body) for i, body in enumerate(bodies, start=1)],
    )


def feeds(spark, count, threshold=None):
    values = [
        (feed_id, "DB", f"RAW{feed_id}", "MERGED", "ALL", threshold)
        for feed_id in range(1, count + 1)
    ]
    return make_df(spark, SCHEMAS["feeds"], *values)


def test_heartbeat_age_counts_minute_boundaries(spark):
    cutoff = NOW - timedelta(minutes=20)
    heartbeat_df = make_df(
        spark,
        SCHEMAS["heartbeat"],
        (1, cutoff),
        (2, cutoff - timedelta(seconds=1)),
        (3, NOW),
        (3, None),
    )
    assert rows(
        heartbeat.check_freshness(feeds(spark, 4), heartbeat_df, NOW),
        "feed_id",
        "last_updated_mins",
        "status",
    ) == [
        (1, 20, "FRESH"),
        (2, 21, "STALE"),
        (3, None, "UNKNOWN"),
        (4, None, "NO_HEARTBEAT"),
    ]


def test_diff_percent_rounds_to_six_then_four_places_and_is_null_if_undefined_or_out_of_range(
    spark,
):
    expected_percents = {
        (3, 2): Decimal("33.3333"),
        (3, 5): Decimal("-66.6667"),
        (2_010_000, 2_009_999): Decimal("0.0001"),
        (2**63 - 1, 0): Decimal("100.0000"),
        (1, 101): None,
        (0, 4): None,
        (5, None): None,
    }
    diff_df = audit.with_row_count_differences(
        make_df(
            spark, READINGS_SCHEMA, *[(1, "T", *counts) for counts in expected_percents]
        )
    )
    assert {
        row[2:4]: row.audit_diff_percent for row in diff_df.collect()
    } == expected_percents


def test_breach_requires_latest_row_count_shortfall_to_exceed_threshold(spark):
    history_df = make_df(
        spark,
        READINGS_SCHEMA,
        (1, "HEALED", 100, 0, NOW - timedelta(days=1)),
        (1, "HEALED", 100, 100, NOW),
        (1, "AT_THRESHOLD", 100, 90, NOW),
        (1, "SHORT", 100, 89, NOW),
        (1, "SURPLUS", 100, 150, NOW),
        (1, "NO_SOURCE", 0, 3, NOW),
        (1, "HEARTBEAT", 100, 0, NOW),
    )
    ranked_df = audit.rank_breaches(
        audit.find_threshold_breaches(feeds(spark, 1, Decimal(10)), history_df)
    )
    assert rows(ranked_df, "breach_rank", "cda_raw_table_name") == [
        (1, "SHORT"),
        (2, "NO_SOURCE"),
    ]
