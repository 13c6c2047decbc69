"""The ingestion cycle: turn a manifest and change files into audited, merged tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from landfall.errors import LandfallError, MissingColumnsError
from landfall.functions.clock import timestamp_literal, utc_now
from landfall.functions.json_values import json_to_variant_map
from landfall.plans.auditing import audit_feed
from landfall.plans.control_tables import publish_control_tables
from landfall.plans.maintenance import compact_logs
from landfall.plans.monitoring import supervise_round
from landfall.plans.onboarding import onboard_feed
from landfall.plans.tasks import run_load_round
from landfall.plans.views import publish_views
from landfall.sources.lake import Feed, Lake
from landfall.sources.landing import MANIFEST_FILE, read_manifest
from landfall.sources.storage import Folder, scratch_scope


@dataclass(frozen=True)
class CycleReport:
    """Summary of one cycle. ``readings`` holds its audit records and ``errors`` every error it reported."""

    created_tables: list[str]
    load_verdict: Row
    audit_result: Row
    readings: DataFrame
    errors: DataFrame


@scratch_scope()
def run_cycle(lake: Lake, feed: Feed, as_of: datetime | None = None) -> CycleReport:
    """Onboard, load, monitor, audit and publish one feed, resuming from the lake's current state.

    Failed loads, breaches and unmergeable tables are reported without stopping later steps, so healthy
    tables are still served. ``as_of`` is the audit timestamp and the reference time for heartbeat freshness.
    """
    lake, as_of = lake.of(feed), as_of or utc_now()
    manifest = fetch_manifest(lake, feed, as_of)
    publish_control_tables(lake, feed.as_frame(lake.spark))
    lake.restore_catalog(feed)
    created_tables = onboard_feed(lake, feed, manifest, as_of)
    run_load_round(lake, feed, as_of=as_of)
    load_result = supervise_round(lake, feed, as_of)
    audit_result = audit_feed(lake, feed, manifest, as_of)
    try:
        publish_views(lake, feed, as_of)
    except MissingColumnsError as error:
        lake.report_error("views", feed, str(error), as_of)
    compact_logs(lake, feed)

    audit_records = lake.audit.read().filter(
        feed.has_id() & (col("target_load_timestamp") == timestamp_literal(as_of))
    )
    errors = lake.errors.read().filter(
        feed.has_id() & (col("as_of") == timestamp_literal(as_of))
    )
    return CycleReport(created_tables, load_result, audit_result, audit_records, errors)


def fetch_manifest(lake: Lake, feed: Feed, as_of: datetime) -> DataFrame:
    """Store and return a snapshot of the feed's manifest. Raises if it is missing or isn't a JSON object.

    The source keeps overwriting the file, and a load can only be reconciled against counts captured before it ran.
    """
    root = Folder(lake.spark, feed.landing_root)
    if not (root / MANIFEST_FILE).exists():
        raise LandfallError(f"{feed.landing_root} has no {MANIFEST_FILE}")
    manifest = lake.of(feed).manifests.append(read_manifest(root, feed.feed_id, as_of))
    if manifest.filter(json_to_variant_map(col("body")).isNotNull()).isEmpty():
        raise LandfallError(f"{feed.landing_root}/{MANIFEST_FILE} isn't a JSON object")
    return manifest
