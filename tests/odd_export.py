"""A small edge-case export dominated by ties, nulls, skewed keys and malformed values.

All values are synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.functions.changes import REQUIRED_COLUMNS
from landfall.functions.clock import epoch_millis

FEED_IDS = [1, 1, 1, 2, 3, 4, 5, 99]
FEEDS = [
    (1, "PRD_A_LAKE", "SRC_PC_RAW", "SRC_PC_MERGED", "ALL", None),
    (2, "PRD_A_LAKE", "SRC_PC_RAW", "OTHER_MERGED", "PC", Decimal("50.00")),
    (3, "QA_B", "SRC_doc_RAW", "SRC_doc_RAW", "all", Decimal("-150.00")),
    (4, "LAKE", "CC_RAW", "SRC_PC_MERGED", "ALL", Decimal("0.00")),
    (5, "_", "__", "", "ALL", Decimal("33.33")),
    (6, "STAGE_C", "RAW", "MERGED", "", None),
]
TABLES = [
    "pc_policy",
    "pc_policy",
    "pc_account",
    "pc_coverage",
    "PC_Policy",
    "heartbeat",
    "cc_é",
    "note",
    "",
]
RARE_TABLES = [
    "pc_new",
    "PC_NEW",
    "pc_fresh",
    "cc_late",
    "pc_policy/old",
    "/root",
    "pc_a b",
]
TIMES = [
    datetime(2025, 2, 27, 5),
    datetime(2025, 3, 1),
    datetime(2025, 3, 6),
    datetime(2025, 3, 8),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11),
    datetime(2025, 3, 13),
    datetime(2025, 3, 14),
    datetime(2025, 3, 15),
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -0.001, 0.001, 300, 600.5, 900, -1200, -1201)
]
COUNTS = [0, 1, 3, 3, 7, 128, 200_000_001, 200_000_101, -2, None]
JSON_COUNTS = [
    *COUNTS,
    "12",
    "007",
    "-4",
    " 5",
    "5\n",
    "",
    2.5,
    True,
    2**63,
    str(2**63),
    [1],
    {"n": 1},
]
JSON_TIMES = [
    *(
        1741484000123,
        "1741484000123",
        -5,
        253402300799999,
        253402300800000,
        1.5,
        None,
        "pending",
    ),
    *(
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.123456789",
        "2025-02-30T00:00:00",
        "2025-03-09",
    ),
    *("2025-03-09 02:30:00", "2025-03-09T02:30:00+01:00", "0000-01-01T00:00:00Z"),
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "plain text",
    '{"a": 1',
    '{"a": {}}}',
    "{} {}",
    "{'a': 1}",
    "[1]]",
    "1, 2",
]
UNEXPECTED_JSON = [
    "[]",
    "null",
    '"SP_NAME"',
    "17",
    "{}",
    '[{"SP_NAME": "SP_EXECUTE_ALL_RAW_TASKS"}]',
]
STATES = (
    ["SUCCEEDED"] * 4
    + ["FAILED"] * 3
    + ["FAILED_AND_AUTO_SUSPENDED", "SCHEDULED", "EXECUTING", "failed"]
)


class EdgeCaseRowGenerator(random.Random):
    """Random row generator with one method per table, each taking a row index."""

    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value, null_probability=0.08):
        return None if self.random() < null_probability else value

    def time(self):
        return self.choice(TIMES) + self.choice(OFFSETS)

    def record_id(self):
        return self.maybe(self.one_of(1, self.randrange(12), self.randrange(90)))

    def money(self):
        return self.maybe(
            Decimal(self.one_of("0.00", "-0.50", "19.99", "9999999999999999.99"))
        )

    def change(self, row_index):
        sequence_hex = f"{self.one_of(0, 255, 256, self.randrange(4096)):x}"
        hex_variants = [
            sequence_hex.upper(),
            sequence_hex.zfill(32),
            sequence_hex.zfill(32) + "a1",
            sequence_hex + " ",
            "",
            "é",
        ]
        return {
            "arrival_no": row_index,
            "file_id": self.one_of(3, self.randrange(30), 1000 + self.randrange(3)),
            "id": self.record_id(),
            "gwcbi___operation": self.one_of("0", "1", "2", "4", "4", "4", "1 ", None),
            "gwcbi___seqval_hex": self.maybe(
                self.one_of(sequence_hex, sequence_hex, self.choice(hex_variants)), 0.03
            ),
            "gwcbi___tx_id": self.maybe(
                self.one_of("7", "07", "", str(self.randrange(40)))
            ),
            "gwcbi___payload_ts_ms": self.maybe(
                self.one_of(*[epoch_millis(self.time())] * 19, -1)
            ),
            "gwcbi___connector_ts_ms": self.maybe(epoch_millis(self.time())),
            "publicid": self.one_of("", "p:1", None),
            "createtime": self.maybe(self.time()),
        }

    def policy_changes(self, row_index):
        return self.change(row_index) | {
            "accountid": self.record_id(),
            "status": self.one_of("bound", "Bound", "bound ", "", None),
            "productcode": self.one_of("auto", "ロ", None),
            "termnumber": self.one_of(1, 2, 2**40, None),
            "totalpremium": self.money(),
            "description": self.one_of("x" * 5000, "a\nb", None),
            "channel": self.one_of("web", None),
            "riskscore": self.one_of(0.0, -0.0, float("nan"), float("inf"), 0.25, None),
            "layout": self.one_of(1, 2, 3, 7),
        }

    def coverage_changes(self, row_index):
        return self.change(row_index) | {
            "policyid": self.record_id(),
            "patterncode": self.one_of("fire", "Fire", None),
            "limitamount": self.money(),
            "termsblob": self.one_of(b"", b"\xff\x00", None),
        }

    def account_changes(self, row_index):
        change = self.change(row_index)
        parent_id = self.one_of(self.record_id(), *[(change["id"] or 0) + 1] * 4)
        return change | {
            "parentid": parent_id,
            "accountname": self.one_of("A", None),
            "segment": "s",
        }

    def manifest_entry(self):
        history = {
            self.one_of("f1", "f2", "F1", "é"): self.one_of(5, "5", 9, "x", None, 1.5)
            for _ in range(3)
        }
        fields = {
            "totalProcessedRecordsCount": self.choice(self.one_of(COUNTS, JSON_COUNTS)),
            "totalprocessedrecordscount": 99,
            "lastSuccessfulWriteTimestamp": self.choice(JSON_TIMES),
            "schemaHistory": self.one_of(
                history, history, {}, None, '{"f1": 5}', [history], 4
            ),
        }
        entry = {name: value for name, value in fields.items() if self.random() < 0.9}
        return (
            entry
            if self.random() < 0.8
            else self.one_of(None, 3, -1.5, False, [entry], json.dumps(entry))
        )

    def manifests(self, row_index):
        entries = {
            key: self.manifest_entry() for key in self.sample(TABLES + RARE_TABLES, 12)
        }
        body = json.dumps(
            entries, indent=self.one_of(None, 2), ensure_ascii=self.one_of(True, False)
        )
        return {
            "manifest_id": row_index,
            "feed_id": self.choice(FEED_IDS),
            "fetched_at": self.time(),
            "body": self.one_of(
                body,
                body,
                body,
                f"\n {body}\n",
                self.choice(MALFORMED_JSON + UNEXPECTED_JSON),
            ),
        }

    def stage_files(self, row_index):
        def make_footer_field(name):
            data_type = (
                self.one_of("int", "bigint")
                if name == "id"
                else self.one_of("float", "double", "double")
            )
            return self.maybe(
                {
                    "name": self.maybe(name, 0.03),
                    "type": self.maybe(data_type),
                    "nullable": True,
                },
                0.02,
            )

        column_names = self.one_of(
            ["id", "rate"],
            ["id", "rate"],
            ["RATE", "id", "x"],
            ["id", "x", "X"],
            ["ID"],
            [],
        )
        table = self.choice(self.one_of(TABLES, TABLES, RARE_TABLES))
        prefix = self.one_of(
            f"{table}/f1/1/", f"{table}/f1/", f"{table}/f2/1/", f"{table}/", table
        )
        suffix = self.one_of(
            *[".snappy.parquet"] * 5, ".parquet", "_parquet", ".PARQUET", ".parquet.crc"
        )
        return {
            "file_id": row_index,
            "feed_id": self.choice(FEED_IDS),
            "relative_path": f"{prefix}{row_index}{suffix}",
            "size_bytes": self.one_of(0, 1048575, 1048576),
            "last_modified": self.maybe(self.time()),
            "row_count": self.choice(COUNTS),
            "footer": self.maybe([make_footer_field(name) for name in column_names]),
        }

    def load_history(self, row_index):
        return {
            "load_id": row_index,
            "file_id": self.one_of(3, self.randrange(520), self.randrange(520)),
            "run_id": self.maybe(self.randrange(400)),
            "status": self.one_of(
                "LOADED", "LOADED", "LOADED", "LOAD_FAILED", "loaded"
            ),
            "rows_loaded": self.one_of(0, 5, 90_000, -3),
            "load_time": self.time(),
        }

    def catalog_tables(self, _row_index):
        _, database, raw_schema, merged_schema, *_ = self.choice(FEEDS[:5])
        table = self.choice(TABLES + RARE_TABLES[:2])
        columns = [*REQUIRED_COLUMNS, "status", "Status", "id ", "", None]
        sampled_columns = [
            name for name in columns if self.random() < (0.85 if name else 0.5)
        ]
        schema, default_type = self.one_of(
            (raw_schema, "BASE TABLE"), (merged_schema, "VIEW")
        )
        return {
            "table_catalog": database,
            "table_schema": schema,
            "table_name": self.one_of(table.upper(), table.upper(), table),
            "table_type": self.one_of(
                *[default_type] * 4, "BASE TABLE", "VIEW", "EXTERNAL TABLE"
            ),
            "is_temporary": self.one_of("NO", "NO", "NO", "YES"),
            "row_count": self.choice(COUNTS),
            "last_ddl": self.maybe(self.time()),
            "column_names": self.maybe(sampled_columns),
        }

    def task_history(self, row_index):
        _, database, raw_schema, *_ = self.choice(FEEDS[:5])
        scheduled_time = self.time()
        start_time = scheduled_time + self.choice(OFFSETS)
        return {
            "run_id": row_index,
            "name": self.choice(TABLES).upper()
            + self.one_of(*["_COPY_TASK"] * 9, "_copy_task"),
            "database_name": database,
            "schema_name": raw_schema,
            "state": self.choice(STATES),
            "error_code": self.one_of("110000", "110000", "110000", "305009", None),
            "error_message": self.one_of(
                f"Worker {row_index} was lost\n  at step 1", "", None
            ),
            "scheduled_time": scheduled_time,
            "query_start_time": self.maybe(start_time),
            "completed_time": self.maybe(start_time + self.choice(OFFSETS)),
        }

    def procedure_log(self, _row_index):
        name = self.one_of(
            *["SP_EXECUTE_ALL_RAW_TASKS", "SP_MONITOR_CDA_TASKS"] * 3, "sp_x ", 5, None
        )
        event = {
            self.one_of(*["SP_NAME"] * 5, "sp_name"): name,
            "ENV": self.one_of("PRD", 1),
            "env": "x",
        }
        text = json.dumps(
            event | self.one_of({}, {"STATUS": "STARTED"}, {"STATUS": {"a": "b"}})
        )
        escaped = text.replace("_", "\\u005f")
        return {
            "feed_id": self.choice(FEED_IDS),
            "log_info": self.one_of(
                text,
                text,
                escaped,
                text + "}",
                self.choice(MALFORMED_JSON + UNEXPECTED_JSON),
            ),
            "event_timestamp": self.maybe(
                self.choice(TIMES[1:-1]) + self.choice(OFFSETS)
            ),
        }

    def audit_history(self, row_index):
        return {
            "audit_id": row_index,
            "feed_id": self.choice(FEED_IDS),
            "cda_raw_table_name": self.one_of(
                "PC_POLICY", self.choice(TABLES + RARE_TABLES).upper(), "heartbeat"
            ),
            "src_row_count": self.choice(COUNTS),
            "tgt_raw_count": self.choice(COUNTS),
            "target_load_timestamp": self.maybe(self.time(), 0.03),
        }

    def heartbeat(self, _row_index):
        feed_id = self.choice(FEED_IDS)
        created_at = self.time() - timedelta(minutes=60 * (feed_id == 5))
        return {
            "feed_id": feed_id,
            "createtime": self.maybe(created_at, 0.1 * (feed_id == 2)),
        }


ROW_COUNTS = {
    "policy_changes": 500,
    "coverage_changes": 300,
    "account_changes": 400,
    "manifests": 80,
    "stage_files": 500,
    "load_history": 600,
    "catalog_tables": 260,
    "task_history": 400,
    "procedure_log": 200,
    "audit_history": 500,
    "heartbeat": 400,
}
CATALOG_KEY = ("table_catalog", "table_schema", "table_name", "is_temporary")


def write_edge_case_export(
    template_dir: str, output_dir: Path, seed: int, scale: float = 1
) -> str:
    """Write edge-case tables using the schemas in ``template_dir``; ``scale=0`` writes empty tables."""
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        name: [getattr(generator, name)(i) for i in range(int(size * scale))]
        for name, size in ROW_COUNTS.items()
    }
    catalog_by_key = {
        tuple(row[column] for column in CATALOG_KEY): row
        for row in tables["catalog_tables"]
    }
    tables["catalog_tables"] = list(catalog_by_key.values())
    feed_columns = pq.read_schema(f"{template_dir}/feeds.parquet").names
    tables["feeds"] = [dict(zip(feed_columns, feed)) for feed in FEEDS if scale]
    for name, records in tables.items():
        generator.shuffle(records)
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
