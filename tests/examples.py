"""Small synthetic exports with hand-computed expected results, covering ties, nulls and boundary values.

Rows of the fixed-schema tables follow ``SCHEMAS``; omitted fields are null.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

from landfall.functions.changes import (
    COMMIT_MS,
    OPERATION,
    REQUIRED_COLUMNS,
    SENT_MS,
    SEQUENCE_HEX,
    TRANSACTION,
)
from landfall.functions.clock import epoch_millis


class Example(NamedTuple):
    """A query's expected rows for the input ``tables``, after filtering on ``condition`` and selecting ``columns``."""

    tables: Mapping[str, Sequence]
    columns: str
    expected: list[tuple]
    condition: str = "true"


NOW = datetime(2025, 3, 15)
MID = epoch_millis(datetime(2025, 3, 8))
DAY = 86_400_000


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return datetime(2025, 3, 14) + timedelta(minutes=minutes, seconds=seconds)


def pad_sequence(sequence: str) -> str:
    return sequence.zfill(32)


def make_change_rows(columns: Sequence[str], *values: tuple) -> list[dict]:
    """Build CDC rows, assigning ``arrival_no`` in the order given."""
    return [
        dict(zip(columns, row), arrival_no=arrival_no)
        for arrival_no, row in enumerate(values, start=1)
    ]


def manifest(manifest_id: int, **counts) -> tuple:
    return (
        manifest_id,
        1,
        NOW,
        json.dumps(
            {key: {"totalProcessedRecordsCount": n} for key, n in counts.items()}
        ),
    )


def footer(**types: str | None) -> list[dict]:
    return [
        {"name": name, "type": data_type, "nullable": True}
        for name, data_type in types.items()
    ]


def raw_table(
    name: str, row_count=None, last_ddl=None, columns=None, temporary="NO"
) -> tuple:
    return "DB", "RAW", name, "BASE TABLE", temporary, row_count, last_ddl, columns


def view(name: str, columns=None) -> tuple:
    return "DB", "MERGED", name, "VIEW", "NO", None, None, columns


def run(
    run_id: int,
    table: str,
    state: str,
    scheduled,
    started=None,
    ended=None,
    error_code=None,
) -> tuple:
    return (
        run_id,
        f"{table}_COPY_TASK",
        "DB",
        "RAW",
        state,
        error_code,
        f"message {run_id}",
        scheduled,
        started,
        ended,
    )


def make_audit_reading(
    table: str,
    source_count: int | None,
    target_count: int | None,
    load_time: datetime | None,
) -> dict:
    counts = {"src_row_count": source_count, "tgt_raw_count": target_count}
    return {
        "feed_id": 1,
        "cda_raw_table_name": table,
        "target_load_timestamp": load_time,
        **counts,
    }


FEED = {"feeds": [(1, "DB", "RAW", "MERGED", "ALL", Decimal(10))]}
LOAD = '{"SP_NAME": "SP_EXECUTE_ALL_RAW_TASKS"}'
MONITOR = '{"SP_NAME": "SP_MONITOR_CDA_TASKS"}'

CHANGE_COLUMNS = ("file_id", "id", SEQUENCE_HEX, OPERATION)
CHANGES = {
    "policy_changes": make_change_rows(
        (
            *CHANGE_COLUMNS,
            "status",
            "totalpremium",
            COMMIT_MS,
            "accountid",
            SENT_MS,
            TRANSACTION,
        ),
        (1, 1, "9", "2", "draft", Decimal(10), MID - 2 * DAY, 1, None, "a"),
        (1, 1, "10", "4", "bound", Decimal(20), MID, 1, MID + 10, "b"),
        (2, 1, "a", "4", "quoted", Decimal(10), MID - 1, 1, MID + 4),
        (2, 1, "0a", "4", "Quoted", Decimal(10), MID - 1, 1),
        (2, 2, "1", "2", "draft", Decimal(5), MID - DAY, 2),
        (2, 2, "2", "1", None, None, MID + DAY),
        (2, 3, None, "4", "old", None, MID + 1, 9),
        (2, 3, "5", "4", "new", Decimal("-0.5"), MID + 2, 9),
        (2, None, "1", "2", "nameless", Decimal(1), MID - 1),
        (2, 4, "1", "1"),
        (2, 1, "10", "4", "bound", Decimal(20), MID, 1, MID + 40, "b"),
    ),
    "account_changes": make_change_rows(
        (*CHANGE_COLUMNS, "parentid", TRANSACTION),
        (3, 1, "1", "2", None, "a"),
        (3, 1, "2", "2", 2),
        (3, 2, "1", "0"),
        (3, 2, "2", "1"),
        (3, 2, "3", "1"),
    ),
    "coverage_changes": make_change_rows(
        (*CHANGE_COLUMNS, "policyid", "limitamount", COMMIT_MS, SENT_MS),
        (4, 1, "1", "2", 1, Decimal(100), MID - 1, MID - 3),
        (4, 2, "1", "0", 1, Decimal(50), MID),
        (4, 3, "1", "2", 2, Decimal(7), MID + DAY),
        (4, 4, "1", "2", 1),
    ),
    "stage_files": [
        (1, 1, "pc_policy/1.parquet", 1, NOW, 2),
        (2, 1, "pc_policy/2.parquet", 1, NOW, 10),
        (3, 1, "pc_account/3.parquet", 1, NOW, 4),
        (5, 1, "pc_coverage/5.parquet", 1, NOW),
    ],
    "manifests": [manifest(2, pc_policy="12"), manifest(1, pc_policy=3, pc_account=5)],
}

FILES = FEED | {
    "stage_files": [
        (
            1,
            1,
            "t/f/b.snappy.parquet",
            2**20,
            at(1),
            10,
            footer(Id="bigint", note="string"),
        ),
        (
            2,
            1,
            "t/f/a.snappy.parquet",
            2**20 - 1,
            at(1),
            20,
            footer(ID="int", note="int", rate="float"),
        ),
        (
            3,
            1,
            "t/f/c_parquet",
            1,
            at(2, 59),
            30,
            footer(id="bigint", note="string", added="date", untyped=None),
        ),
        (4, 1, "t/f/d.PARQUET", 1, at(3), 40, footer(ignored="int")),
        (5, 1, "u/f/dated.snappy.parquet", 1, at(4), 1, footer(id="int")),
        (6, 1, "u/f/undated.snappy.parquet", 1),
        (7, 1, "root.snappy.parquet", 1, at(5)),
    ],
    "load_history": [
        (2, 1, None, "LOADED", 10, at(2)),
        (1, 1, None, "LOADED", 7, at(2)),
        (3, 1, None, "LOADED", 10, at(9)),
        (4, 2, None, "LOADED", 20, at(1, -0.5)),
        (5, 3, None, "LOAD_FAILED", 0, at(3)),
        (6, 5, None, "LOADED", 1, at(4, 1)),
        (7, 99, None, "LOADED", 1, at(1)),
        (8, 99, None, "LOADED", 2, at(2)),
    ],
    "catalog_tables": [raw_table("T", 51), raw_table("U")],
}

RUNS = FEED | {
    "procedure_log": [
        *[(1, LOAD, at(minutes)) for minutes in (-60, 0, 0)],
        *[(1, MONITOR, time) for time in (at(-1), at(1), at(2), None)],
        (1, '{"sp_name": "SP_EXECUTE_ALL_RAW_TASKS"}', at(30)),
        (1, "plain text", at(30)),
    ],
    "catalog_tables": [
        *map(raw_table, ("A", "B", "C", "HEARTBEAT")),
        raw_table("D", temporary="YES"),
    ],
    "task_history": [
        run(1, "C", "SUCCEEDED", at(0, -1), at(0, 1), at(0, 2.5)),
        run(2, "A", "FAILED", at(0), at(1), at(2), "110000"),
        run(3, "A", "FAILED_AND_AUTO_SUSPENDED", at(0), at(2), at(3)),
        run(4, "A", "SUCCEEDED", at(0), at(2), at(4)),
        run(5, "B", "FAILED", at(0), at(6), None, "110000"),
        run(6, "B", "SUCCEEDED", at(0), at(6), at(5)),
        run(7, "HEARTBEAT", "EXECUTING", at(0), at(11)),
        run(8, "C", "SCHEDULED", at(1)),
    ],
}

CATALOG = FEED | {
    "catalog_tables": [
        raw_table("SOUND", None, at(), [*REQUIRED_COLUMNS, "b", "a", None]),
        view("SOUND", ["ID", "GWCBI___OPERATION"]),
        raw_table("FRESH", None, at(0, 1), ["id ", *REQUIRED_COLUMNS[1:-1]]),
        view("FRESH", [OPERATION]),
        raw_table("PASSING", temporary="YES"),
    ],
    "manifests": [manifest(1, gone=1), manifest(2, sound=1, **{"new/part": 1})],
    "stage_files": [(1, 1, "sound/a.parquet", 1), (2, 1, "new/a.tmp", 1)],
    "task_history": [run(1, "SOUND", "SCHEDULED", NOW)],
}

HUGE_INTEGER = "1" + "0" * 40 + "1"
EDGE_CASE_JSON = f'{{"a": 1e400, "b": -1e-400, "c": {HUGE_INTEGER}, "d": {{"7": [2.50, "3\\"4"]}}, "e": null, "f": "5"}}'
SCHEMA_HISTORY_JSON = '{"t": {"schemaHistory": {"c": 3000, "b": 2000.0, "f": "1000", "a": 1000}}, "u": {"schemaHistory": "{}"}}'

EXAMPLES = {
    "manifest_entries": Example(
        {
            "manifests": [
                (1, 1, NOW, EDGE_CASE_JSON),
                (2, 1, NOW, '{"a": 01}'),
                (3, 1, NOW, "[1]"),
            ]
        },
        "table_key value_kind value_json",
        [
            ("a", "number", "1e400"),
            ("b", "number", "-1e-400"),
            ("c", "number", HUGE_INTEGER),
            ("d", "object", '{"7":[2.50,"3\\"4"]}'),
            ("e", "null", "null"),
            ("f", "string", '"5"'),
        ],
    ),
    "manifest_progress": Example(
        {
            "manifests": [
                manifest(manifest_id, t=count)
                for manifest_id, count in enumerate([5, 6.0, "5", 9, 0])
            ]
        },
        "manifest_id previous_manifest_id added_rows trend",
        [(2, 0, 0, "IDLE"), (3, 2, 4, "GREW"), (4, 3, -9, "RESET")],
    ),
    "manifest_schema_versions": Example(
        FILES | {"manifests": [(1, 1, NOW, SCHEMA_HISTORY_JSON)]},
        "fingerprint version_no valid_from_ms valid_to_ms n_files",
        [("a", 1, 1000, 1000, 0), ("c", 3, 3000, None, 0), ("f", 2, 1000, 3000, 3)],
    ),
    "table_wiring_gaps": Example(
        CATALOG,
        "table_name in_manifest has_files has_raw_table has_task has_view",
        [
            ("FRESH", False, False, True, False, True),
            ("NEW", True, False, False, False, False),
        ],
    ),
    "unmergeable_tables": Example(
        CATALOG,
        "table_name n_missing missing_columns",
        [("FRESH", 2, "ID,GWCBI___CONNECTOR_TS_MS")],
    ),
    "stale_merged_views": Example(
        CATALOG,
        "table_name missing_columns overlooked",
        [("FRESH", "ID ", False), ("SOUND", "A,B", True)],
    ),
    "derived_names": Example(
        {
            "feeds": [
                (1, "PRD_X", "SRC_pc_RAW"),
                (2, "PRD_X", "SRC_ABC_RAW"),
                (3, "LAKE", "SRC_PC"),
            ]
        },
        "feed_id env log_table monitor_env monitor_center rules_agree",
        [
            (1, "PRD", "PC_CDA_LOGGING", "PRD", "PC", True),
            (2, "PRD", "ABC_CDA_LOGGING", "PRD", "AB", False),
            (3, "", None, "LAKE", "PC", False),
        ],
    ),
    "stage_inventory": Example(
        FILES,
        "folder n_files n_inferable n_loadable total_bytes total_rows n_small n_unreadable newest_modified",
        [("t", 4, 2, 3, 2**21, 60, 2, 0, at(2, 59)), ("u", 2, 2, 2, 2, 1, 2, 1, at(4))],
    ),
    "newest_file_per_folder": Example(
        FILES, "folder subfolder file_id", [("t", "f", 2), ("u", "f", 6)]
    ),
    "pending_files": Example(
        FILES,
        "file_id table_name n_failed waiting_minutes",
        [(3, "T", 1, 1438), (6, "U", 0, None)],
    ),
    "files_loaded_twice": Example(
        FILES,
        "file_id feed_id n_loads first_load_time last_load_time surplus_rows",
        [(1, 1, 3, at(2), at(9), 20), (99, None, 2, at(1), at(2), 2)],
    ),
    "file_load_latency": Example(
        FILES,
        "table_name n_files p50_seconds p95_seconds max_seconds",
        [("T", 2, -0.5, 60, 60), ("U", 1, 1, 1, 1)],
    ),
    "inferred_schemas": Example(
        FILES,
        "folder ordinal column_name column_type",
        [("t", 1, "id", "int"), ("t", 2, "note", "int"), ("t", 3, "rate", "float")],
    ),
    "evolved_schemas": Example(
        FILES,
        "table_name column_name column_type conflict n_files n_files_without",
        [
            ("T", "added", "date", False, 1, 2),
            ("T", "id", "bigint", False, 3, 0),
            ("T", "note", None, True, 3, 0),
            ("T", "rate", "float", False, 1, 2),
            ("U", "id", "int", False, 1, 0),
        ],
    ),
    "schema_drift_events": Example(
        FILES,
        "file_id column_name change old_type new_type",
        [
            (1, "id", "RETYPED", "int", "bigint"),
            (1, "note", "RETYPED", "int", "string"),
            (1, "rate", "DROPPED", "float", None),
            (3, "added", "ADDED", None, "date"),
        ],
    ),
    "latest_log_events": Example(
        RUNS,
        "sp_name event_timestamp n_events",
        [("SP_EXECUTE_ALL_RAW_TASKS", at(0), 3), ("SP_MONITOR_CDA_TASKS", None, 4)],
    ),
    "task_status_counts": Example(
        RUNS, "state n_tasks", [("EXECUTING", 1), ("FAILED", 1), ("SUCCEEDED", 1)]
    ),
    "missing_load_tasks": Example(
        RUNS, "table_name last_success_time", [("C", at(0, 2.5))]
    ),
    "monitor_polls": Example(
        RUNS,
        "first_poll n_expected n_polls n_seen outcome",
        [(at(1), 3, 3, 3, "COMPLETED")],
    ),
    "load_round_history": Example(
        RUNS,
        "start_time n_runs n_tasks n_failed_tasks finished_at",
        [(at(-60), 1, 1, 0, at(0, 2.5)), (at(0), 6, 3, 1, at(5))],
    ),
    "task_failure_streaks": Example(
        RUNS,
        "first_run_id started_at n_failures n_retryable recovered_at",
        [(2, at(1), 2, 1, at(4)), (5, at(6), 1, 1, None)],
    ),
    "task_reliability_daily": Example(
        RUNS,
        "run_date n_runs n_succeeded n_failed n_retryable busy_seconds max_queue_seconds",
        [
            (date(2025, 3, 13), 1, 1, 0, 0, 1.5, 2),
            (date(2025, 3, 14), 6, 2, 3, 2, 240, 660),
        ],
    ),
    "load_error_summary": Example(
        RUNS,
        "error_code retryable n_runs n_tasks latest_message",
        [("110000", True, 2, 2, "message 5"), (None, False, 1, 1, "message 3")],
    ),
    "publish_control_tables": Example(
        RUNS
        | {"feeds": [(1, "DB", "RAW"), (2, "DB", "SRC_p1_RAW")]}
        | {
            "audit_history": [
                make_audit_reading("T", 2, 1, None),
                make_audit_reading("T", 1, 1, at(-9999)),
                make_audit_reading("T", None, 1, NOW),
            ]
        },
        "feed_id log_table n_events n_starts n_readings n_unbalanced n_runs",
        [(1, "OTHER_CDA_LOGGING", 8, 3, 3, 1, 8), (2, "P1_CDA_LOGGING", 0, 0, 0, 0, 0)],
    ),
    "table_growth_forecast": Example(
        {
            "audit_history": [
                *(
                    make_audit_reading("T", 0, count, at(minutes))
                    for minutes, count in [(0, 1), (0, 10), (720, 12), (1440, 14)]
                ),
                *(
                    make_audit_reading("TWO_POINTS", 0, 1, time)
                    for time in (at(0), at(1), at(1), None)
                ),
            ]
        },
        "cda_raw_table_name n_points round(rows_per_day,6) round(forecast_rows,6)",
        [("T", 3, 4, 42)],
    ),
    "change_volume_anomalies": Example(
        {
            "policy_changes": make_change_rows(
                [COMMIT_MS], *[(MID - 1,)] * 5, *[(MID,)] * 6, (None,), (MID + 7 * DAY,)
            )
        },
        "hour_start n_changes usual spread is_anomaly",
        [
            (datetime(2025, 3, 7, 23), 5, 0, 0, False),
            (datetime(2025, 3, 8), 6, 0, 0, True),
        ],
        "n_changes > 0 OR is_anomaly",
    ),
    "policies_as_of": Example(
        CHANGES,
        "id arrival_no status",
        [(1, 4, "Quoted"), (2, 5, "draft"), (None, 9, "nameless")],
    ),
    "policy_version_history": Example(
        CHANGES,
        "id version_no arrival_no valid_from_ms valid_to_ms is_current etl_del_fl",
        [
            (1, 1, 1, MID - 2 * DAY, MID - 1, False, "N"),
            (1, 2, 4, MID - 1, MID, False, "N"),
            (1, 3, 11, MID, None, True, "N"),
            (2, 1, 5, MID - DAY, MID + DAY, False, "N"),
            (2, 2, 6, MID + DAY, None, True, "Y"),
            (3, 1, 8, MID + 2, MID + 1, False, "N"),
            (3, 2, 7, MID + 1, None, True, "N"),
            (4, 1, 10, None, None, True, "Y"),
        ],
    ),
    "policy_net_changes": Example(
        CHANGES,
        "id change old_status new_status",
        [
            (1, "UPDATE", "Quoted", "bound"),
            (2, "DELETE", "draft", None),
            (3, "INSERT", None, "old"),
        ],
    ),
    "policy_column_changes": Example(
        CHANGES,
        "arrival_no column_name old_value new_value",
        [
            (4, "status", "draft", "Quoted"),
            (7, "status", "new", "old"),
            (7, "totalpremium", "-0.50", None),
            (11, "status", "Quoted", "bound"),
            (11, "totalpremium", "10.00", "20.00"),
        ],
    ),
    "deleted_policies_last_values": Example(
        CHANGES,
        "id deleted_at_ms last_arrival_no status",
        [(2, MID + DAY, 5, "draft"), (4, None, None, None)],
    ),
    "daily_merged_totals": Example(
        CHANGES,
        "day(as_of_date) n_live n_deleted total_premium",
        [(day, 0, 0, 0) for day in range(1, 6)]
        + [(6, 1, 0, 10), (7, 2, 0, 15), (8, 3, 0, 25)]
        + [(day, 2, 1, 20) for day in range(9, 15)],
    ),
    "source_transactions": Example(
        CHANGES,
        "tx_id n_account n_policy n_coverage n_rows n_files commit_ms spread_ms",
        [("a", 1, 1, 0, 2, 2, MID - 2 * DAY, None), ("b", 0, 1, 0, 2, 2, MID, 30)],
    ),
    "coverage_policy_at_commit": Example(
        CHANGES,
        "arrival_no policy_arrival_no policy_del_fl",
        [(1, 4, "N"), (2, 11, "N"), (3, 6, "Y"), (4, None, None)],
    ),
    "sequence_conflicts": Example(
        CHANGES,
        "id sequence n_rows n_variants winner_arrival_no decides_view",
        [(1, pad_sequence("a"), 2, 2, 4, False)],
    ),
    "merge_order_disagreements": Example(
        CHANGES,
        "id merged_arrival_no merged_commit_ms newest_commit_ms n_hidden",
        [(3, 7, MID + 1, MID + 2, 1)],
    ),
    "late_changes": Example(
        CHANGES,
        "arrival_no overtaken_by delay_ms",
        [(3, pad_sequence("10"), 5), (4, pad_sequence("10"), None)],
    ),
    "operation_order_faults": Example(
        CHANGES,
        "table_name arrival_no previous_operation fault",
        [
            ("PC_ACCOUNT", 2, "2", "INSERT_ON_LIVE"),
            ("PC_ACCOUNT", 5, "1", "AFTER_DELETE"),
            ("PC_POLICY", 8, None, "NO_INSERT"),
            ("PC_POLICY", 10, None, "NO_INSERT"),
        ],
    ),
    "merged_column_profile": Example(
        CHANGES,
        "column_name n_rows n_null n_distinct",
        [
            ("accountid", 2, 0, 2),
            ("channel", 2, 2, 0),
            ("status", 2, 0, 2),
            ("totalpremium", 2, 1, 1),
        ],
        "n_distinct > 0 OR column_name = 'channel'",
    ),
    "merged_orphans": Example(
        CHANGES,
        "table_name id parent_id reason",
        [
            ("PC_ACCOUNT", 1, 2, "DELETED"),
            ("PC_COVERAGE", 3, 2, "DELETED"),
            ("PC_POLICY", 3, 9, "MISSING"),
        ],
    ),
    "account_policy_summary": Example(
        CHANGES,
        "account_id n_policies total_premium n_coverages total_limit",
        [(1, 1, 20, 3, 150)],
    ),
    "stream_change_windows": Example(
        CHANGES,
        "window_start n_changes n_inserts max_delay_ms",
        [
            (datetime(2025, 3, 7, 23, 55), 1, 1, -2),
            (datetime(2025, 3, 8), 1, 1, None),
            (datetime(2025, 3, 9), 1, 1, None),
        ],
        "table_name = 'PC_COVERAGE'",
    ),
}
