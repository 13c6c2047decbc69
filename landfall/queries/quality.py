"""Data quality checks on the raw change tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.changes import ARRIVAL, ID
from landfall.operators import quality
from landfall.operators.merge import union_tables
from landfall.plans.maintenance import quarantine
from landfall.queries import sql_fragments as sql
from landfall.queries.history import POLICY_TERM_COLUMNS
from landfall.session import run_concurrently
from landfall.sources.dataset import read_change_tables, read_table
from landfall.sources.storage import Folder


def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each table's changes into valid and quarantined rows, and return the quarantined rows."""
    tables = read_change_tables(spark, data_dir)
    folder = Folder.scratch(spark)
    splits = run_concurrently(
        spark,
        [
            partial(quarantine, changes, folder / name)
            for name, changes in tables.items()
        ],
    )
    quarantined = union_tables(
        {name: split.set_aside for name, split in zip(tables, splits)}
    )
    return quarantined.select("table_name", ARRIVAL, "file_id", ID, "faults")


VALIDATE_CHANGES_SQL = f"""
SELECT table_name, arrival_no, file_id, id, concat_ws(',',
    if(id IS NULL, 'NULL_ID', NULL),
    if(regexp_full_match(gwcbi___seqval_hex, '[0-9a-f]{{1,32}}'), NULL, 'BAD_SEQUENCE'),
    if(gwcbi___operation IN ('0', '1', '2', '4'), NULL, 'BAD_OPERATION'),
    if(gwcbi___payload_ts_ms IS NULL OR gwcbi___connector_ts_ms IS NULL, 'NO_TIME', NULL),
    if(gwcbi___connector_ts_ms < gwcbi___payload_ts_ms, 'CLOCK_SKEW', NULL)) AS faults
FROM {sql.ALL_CHANGES} WHERE faults <> ''
"""


def sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting policy changes with the same id and sequence, where only arrival order breaks the tie."""
    return quality.sequence_conflicts(
        read_table(spark, data_dir, "policy_changes"), POLICY_TERM_COLUMNS
    )


SEQUENCE_CONFLICTS_SQL = f"""
SELECT id, {sql.SEQUENCE} AS sequence, count(*) AS n_rows,
       count(DISTINCT (gwcbi___operation, {", ".join(POLICY_TERM_COLUMNS)})) AS n_variants,
       max(arrival_no) AS winner_arrival_no,
       row_number() OVER (PARTITION BY id ORDER BY sequence DESC NULLS FIRST) = 1 AS decides_view
FROM policy_changes WHERE id IS NOT NULL GROUP BY id, sequence QUALIFY n_variants > 1
"""


def merge_order_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose merged row is not their most recently committed change."""
    return quality.find_ordering_conflicts(
        read_table(spark, data_dir, "policy_changes")
    )


MERGE_ORDER_DISAGREEMENTS_SQL = f"""
SELECT id, m.arrival_no AS merged_arrival_no, m.gwcbi___seqval_hex AS merged_seqval_hex,
       m.gwcbi___payload_ts_ms AS merged_commit_ms, max(c.gwcbi___payload_ts_ms) AS newest_commit_ms,
       count(*) AS n_hidden
FROM {sql.latest_changes("policy_changes")} m JOIN policy_changes c USING (id)
WHERE c.gwcbi___payload_ts_ms > m.gwcbi___payload_ts_ms GROUP BY ALL
"""


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy changes that arrived after a higher-sequence change to the same record, with their delay."""
    return quality.late_changes(read_table(spark, data_dir, "policy_changes"))


LATE_CHANGES_SQL = f"""
SELECT arrival_no, id, {sql.SEQUENCE} AS sequence,
       max(sequence) OVER (
           PARTITION BY id ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS overtaken_by,
       gwcbi___connector_ts_ms - gwcbi___payload_ts_ms AS delay_ms
FROM policy_changes WHERE id IS NOT NULL AND gwcbi___seqval_hex IS NOT NULL QUALIFY overtaken_by > sequence
"""


def operation_order_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid orderings of insert, update and delete in any table, which indicate missing changes."""
    return quality.operation_order_faults(
        union_tables(read_change_tables(spark, data_dir))
    )


OPERATION_ORDER_FAULTS_SQL = f"""
SELECT table_name, arrival_no, id, gwcbi___operation AS operation,
       lag(operation) OVER w AS previous_operation,
       CASE WHEN operation IN ('4', '1') AND row_number() OVER w = 1 THEN 'NO_INSERT'
            WHEN operation IN ('4', '1') AND previous_operation = '1' THEN 'AFTER_DELETE'
            WHEN operation = '2' AND previous_operation IN ('0', '2', '4') THEN 'INSERT_ON_LIVE' END AS fault
FROM {sql.versions(sql.ALL_CHANGES, "table_name, id")}
WINDOW w AS (PARTITION BY table_name, id ORDER BY sequence NULLS LAST) QUALIFY fault IS NOT NULL
"""
