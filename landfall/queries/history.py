"""Point-in-time and history queries over the raw change tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.changes import (
    ARRIVAL,
    COMMIT_MS,
    DELETE_FLAG,
    ID,
    OPERATION,
    SEQUENCE_HEX,
    delete_flag,
)
from landfall.functions.clock import DAY
from landfall.operators import history, merge
from landfall.plans.maintenance import archive
from landfall.queries import sql_fragments as sql
from landfall.sources.dataset import (
    MID_PERIOD,
    PERIOD_END,
    PERIOD_START,
    read_change_tables,
    read_table,
)
from landfall.sources.storage import Folder, store

POLICY_STATE_COLUMNS = ("accountid", "status", "totalpremium")
POLICY_TERM_COLUMNS = (
    "accountid",
    "status",
    "productcode",
    "termnumber",
    "totalpremium",
)


def policies_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_PERIOD
) -> DataFrame:
    """Return a snapshot of the merged policies from the changes committed before ``cutoff``."""
    snapshot = merge.get_merged_as_of(
        read_table(spark, data_dir, "policy_changes"), cutoff
    )
    return snapshot.select(ID, ARRIVAL, *POLICY_TERM_COLUMNS, DELETE_FLAG)


POLICIES_AS_OF_SQL = f"""
SELECT id, arrival_no, {", ".join(POLICY_TERM_COLUMNS)}, {sql.DELETE_FLAG} AS etl_del_fl
FROM {sql.latest_changes("policy_changes", f"gwcbi___payload_ts_ms < {sql.MID_PERIOD_MS}")}
"""


def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with one validity period per policy version."""
    versions = history.build_scd2_history(
        read_table(spark, data_dir, "policy_changes"), POLICY_STATE_COLUMNS
    )
    return store(versions, Folder.scratch(spark) / "policy_history")


POLICY_VERSION_HISTORY_SQL = f"""
SELECT id, row_number() OVER w AS version_no, arrival_no, gwcbi___payload_ts_ms AS valid_from_ms,
       lead(gwcbi___payload_ts_ms) OVER w AS valid_to_ms, lead(arrival_no) OVER w IS NULL AS is_current,
       {sql.DELETE_FLAG} AS etl_del_fl, accountid, status, totalpremium
FROM {sql.versions("policy_changes")} WINDOW w AS (PARTITION BY id ORDER BY sequence NULLS LAST)
"""


def policy_net_changes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = MID_PERIOD,
    until: datetime = PERIOD_END,
) -> DataFrame:
    """Return the net policy inserts, updates and deletes between ``since`` and ``until``."""
    return merge.compute_net_changes(
        read_table(spark, data_dir, "policy_changes"),
        since,
        until,
        POLICY_STATE_COLUMNS,
    )


def _live_policies_before_sql(cutoff_ms: str) -> str:
    condition = f"id IS NOT NULL AND gwcbi___payload_ts_ms < {cutoff_ms}"
    return (
        f"(FROM {sql.latest_changes('policy_changes', condition)} WHERE {sql.IS_LIVE})"
    )


POLICY_NET_CHANGES_SQL = f"""
SELECT id, CASE WHEN o.id IS NULL THEN 'INSERT' WHEN n.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       o.accountid AS old_accountid, n.accountid AS new_accountid, o.status AS old_status,
       n.status AS new_status, o.totalpremium AS old_totalpremium, n.totalpremium AS new_totalpremium
FROM {_live_policies_before_sql(sql.MID_PERIOD_MS)} o
FULL JOIN {_live_policies_before_sql(f"epoch_ms({sql.NOW})")} n USING (id)
WHERE change <> 'UPDATE' OR o.accountid IS DISTINCT FROM n.accountid OR o.status IS DISTINCT FROM n.status
   OR o.totalpremium IS DISTINCT FROM n.totalpremium
"""


def policy_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a column-level audit trail of old and new values from full-row policy changes."""
    return history.find_column_changes(
        read_table(spark, data_dir, "policy_changes"), POLICY_TERM_COLUMNS
    )


POLICY_COLUMN_CHANGES_SQL = " UNION ALL ".join(
    f"""
    SELECT arrival_no, '{name}' AS column_name, id, gwcbi___payload_ts_ms AS changed_at_ms,
           (lag({name}) OVER w)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM {sql.versions("policy_changes")} WINDOW w AS (PARTITION BY id ORDER BY sequence NULLS LAST)
    QUALIFY {sql.IS_LIVE} AND lag({sql.IS_LIVE}) OVER w AND old_value IS DISTINCT FROM new_value"""
    for name in POLICY_TERM_COLUMNS
)


def deleted_policies_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known values of deleted policies, which their delete records omit."""
    changes = read_table(spark, data_dir, "policy_changes")
    return merge.get_last_values_before_delete(
        changes, ["publicid", *POLICY_STATE_COLUMNS]
    )


DELETED_POLICIES_LAST_VALUES_SQL = f"""
SELECT id, d.gwcbi___payload_ts_ms AS deleted_at_ms, v.arrival_no AS last_arrival_no, v.publicid, v.accountid,
       v.status, v.totalpremium
FROM {sql.latest_changes("policy_changes", "id IS NOT NULL")} d
LEFT JOIN {sql.latest_changes("policy_changes", sql.IS_LIVE)} v USING (id)
WHERE d.gwcbi___operation = '1'
"""


def daily_merged_totals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return end-of-day counts of live and deleted policies and the total premium of live policies."""
    changes = read_table(spark, data_dir, "policy_changes")
    totals = history.compute_daily_totals(
        changes, "totalpremium", start.date(), (end - DAY).date()
    )
    return totals.withColumnRenamed("total", "total_premium")


DAILY_MERGED_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT DATE '2025-03-{day:02}' AS as_of_date, count(*) FILTER ({sql.IS_LIVE}) AS n_live,
           count(*) - n_live AS n_deleted,
           coalesce(sum(totalpremium) FILTER ({sql.IS_LIVE}), 0)::DECIMAL(28, 2) AS total_premium
    FROM {sql.latest_changes("policy_changes", f"epoch_ms(gwcbi___payload_ts_ms) < '2025-03-{day + 1:02}'")}
    WHERE id IS NOT NULL""" for day in range(1, 15))


def source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct source transactions across the three tables, with file counts and arrival time spans."""
    count_columns = {
        "PC_ACCOUNT": "n_account",
        "PC_POLICY": "n_policy",
        "PC_COVERAGE": "n_coverage",
    }
    return history.reconstruct_transactions(
        merge.union_tables(read_change_tables(spark, data_dir)), count_columns
    )


SOURCE_TRANSACTIONS_SQL = f"""
SELECT gwcbi___tx_id AS tx_id,
       count(DISTINCT (id, {sql.SEQUENCE})) FILTER (table_name = 'PC_ACCOUNT') AS n_account,
       count(DISTINCT (id, {sql.SEQUENCE})) FILTER (table_name = 'PC_POLICY') AS n_policy,
       count(DISTINCT (id, {sql.SEQUENCE})) FILTER (table_name = 'PC_COVERAGE') AS n_coverage,
       count(*) AS n_rows, count(DISTINCT file_id) AS n_files, min(gwcbi___payload_ts_ms) AS commit_ms,
       max(gwcbi___connector_ts_ms) - min(gwcbi___connector_ts_ms) AS spread_ms
FROM {sql.ALL_CHANGES} WHERE gwcbi___tx_id IS NOT NULL GROUP BY ALL
"""


def coverage_policy_at_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each coverage change to the state of its policy as of the change's commit time."""
    coverages = read_table(spark, data_dir, "coverage_changes").select(
        ARRIVAL, ID, "policyid", COMMIT_MS
    )
    fields = [
        col(ARRIVAL).alias("policy_arrival_no"),
        col("status").alias("policy_status"),
        col("totalpremium").alias("policy_premium"),
        delete_flag().alias("policy_del_fl"),
    ]
    joined = history.with_parent_at_commit(
        coverages, "policyid", read_table(spark, data_dir, "policy_changes"), fields
    )
    return joined.select(ARRIVAL, ID, "policyid", "parent.*")


COVERAGE_POLICY_AT_COMMIT_SQL = f"""
WITH policies AS (SELECT *, {sql.SEQUENCE} AS sequence, {sql.DELETE_FLAG} AS flag FROM policy_changes)
SELECT c.arrival_no, c.id, policyid, p.arrival_no AS policy_arrival_no, status AS policy_status,
       totalpremium AS policy_premium, flag AS policy_del_fl
FROM coverage_changes c
LEFT JOIN policies p ON p.id = policyid AND p.gwcbi___payload_ts_ms <= c.gwcbi___payload_ts_ms
QUALIFY row_number() OVER (
    PARTITION BY c.arrival_no ORDER BY sequence DESC NULLS FIRST, p.arrival_no DESC) = 1
"""


def archive_raw_history(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_PERIOD
) -> DataFrame:
    """Archive the policy changes superseded before ``cutoff`` and return the retained rows."""
    retained, _ = archive(
        read_table(spark, data_dir, "policy_changes"),
        cutoff,
        Folder.scratch(spark) / "policies",
    )
    return retained.select(
        ARRIVAL, ID, OPERATION, SEQUENCE_HEX, COMMIT_MS, "status", "totalpremium"
    )


ARCHIVE_RAW_HISTORY_SQL = f"""
SELECT arrival_no, id, gwcbi___operation, gwcbi___seqval_hex, gwcbi___payload_ts_ms, status, totalpremium
FROM (FROM policy_changes WHERE (gwcbi___payload_ts_ms < {sql.MID_PERIOD_MS}) IS NOT true
      UNION ALL FROM {sql.latest_changes("policy_changes", f"gwcbi___payload_ts_ms < {sql.MID_PERIOD_MS}")})
"""
