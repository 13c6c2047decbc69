"""Queries that build, materialize and join the merged views."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from landfall.functions.changes import ARRIVAL, DELETE_FLAG, ID, SENT_MS
from landfall.functions.clock import epoch_millis
from landfall.operators import merge, relations
from landfall.operators.quality import profile_columns
from landfall.plans.upsert import merged_table, upsert_changes
from landfall.plans.views import publish_views, summarize_views
from landfall.queries import sql_fragments as sql
from landfall.sources.catalog import qualified_name, register_table
from landfall.sources.dataset import (
    CHANGE_TABLES,
    PERIOD_END,
    read_change_tables,
    read_table,
    read_tables,
    table_path,
)
from landfall.sources.lake import Feed, Lake
from landfall.sources.storage import Folder

UPSERT_BATCH_LIMITS = (datetime(2025, 3, 6), datetime(2025, 3, 11))
POLICY_BUSINESS_COLUMNS = (
    "publicid",
    "createtime",
    "accountid",
    "status",
    "productcode",
    "termnumber",
    "totalpremium",
    "description",
    "channel",
    "riskscore",
)


def merged_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged policy view: the latest change per id, with deletes retained as soft deletes."""
    return merge.merged(read_table(spark, data_dir, "policy_changes"))


def _merged_view_sql(table: str) -> str:
    return f"""
        SELECT * EXCLUDE (gwcbi___seqval_hex, gwcbi___seqval, gwcbi___lsn, gwcbi___tx_id,
                          gwcbi___payload_ts_ms, gwcbi___connector_ts_ms), {sql.DELETE_FLAG} AS etl_del_fl
        FROM {sql.latest_changes(table)}"""


MERGED_POLICIES_SQL = _merged_view_sql("policy_changes")


def build_merged_views(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Register the change tables in place, publish a merged view for each and return a summary of the views."""
    lake = Lake.scratch(spark)
    feed = Feed(data_dir, "EXPORT", "RAW", "MERGED", feed_id=1)
    raw_namespace = lake.namespace(feed.database_name, feed.raw_schema)
    for name, changes in read_change_tables(spark, data_dir).items():
        location = Folder(spark, table_path(data_dir, CHANGE_TABLES[name]))
        register_table(
            qualified_name(raw_namespace, name),
            location,
            changes.schema,
            defined_at=as_of,
        )
    return summarize_views(lake, feed, publish_views(lake, feed, as_of))


BUILD_MERGED_VIEWS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows, count(*) FILTER (etl_del_fl = 'Y') AS n_deleted,
           (SELECT lower(string_agg(column_name, ',')) FROM (DESCRIBE {_merged_view_sql(table)})) AS column_names
    FROM ({_merged_view_sql(table)})""" for name, table in CHANGE_TABLES.items())


def merged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the policy changes in three batches by send time, replay the second batch and return the table."""
    changes = read_table(spark, data_dir, "policy_changes")
    first_cutoff_ms, second_cutoff_ms = map(epoch_millis, UPSERT_BATCH_LIMITS)
    sent_ms = col(SENT_MS)
    first_batch = changes.filter(sent_ms.isNull() | (sent_ms < first_cutoff_ms))
    second_batch = changes.filter(
        (sent_ms >= first_cutoff_ms) & (sent_ms < second_cutoff_ms)
    )
    third_batch = changes.filter(sent_ms >= second_cutoff_ms)
    table = merged_table(Folder.scratch(spark))
    for batch in (first_batch, second_batch, third_batch, second_batch):
        upsert_changes(table, batch)
    value_columns = ["accountid", "status", "productcode", "totalpremium"]
    return table.read().select(ID, ARRIVAL, "sequence", *value_columns, DELETE_FLAG)


MERGED_UPSERT_SQL = f"""
SELECT id, arrival_no, {sql.SEQUENCE} AS sequence, accountid, status, productcode, totalpremium,
       {sql.DELETE_FLAG} AS etl_del_fl
FROM {sql.latest_changes("policy_changes")}
"""


def merged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the business columns of live policies, including columns added by schema evolution."""
    policies = merge.get_live_records(read_table(spark, data_dir, "policy_changes"))
    return profile_columns(policies, POLICY_BUSINESS_COLUMNS)


MERGED_COLUMN_PROFILE_SQL = f"WITH live AS {sql.live_records('policy_changes')}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(DISTINCT {name}) AS n_distinct
    FROM live""" for name in POLICY_BUSINESS_COLUMNS
)


def merged_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live accounts, policies and coverages whose parent is deleted or missing."""
    changes = read_change_tables(spark, data_dir)
    accounts = relations.links(changes["PC_ACCOUNT"], "parentid")
    policies = relations.links(changes["PC_POLICY"], "accountid")
    coverages = relations.links(changes["PC_COVERAGE"], "policyid")
    return merge.union_tables(
        {
            "PC_ACCOUNT": relations.find_orphans(accounts, accounts),
            "PC_POLICY": relations.find_orphans(policies, accounts),
            "PC_COVERAGE": relations.find_orphans(coverages, policies),
        }
    )


MERGED_ORPHANS_SQL = f"""
WITH records AS (
    SELECT table_name, id, coalesce(parentid, accountid, policyid) AS parent_id, {sql.IS_LIVE} AS is_live,
           if(table_name = 'PC_COVERAGE', 'PC_POLICY', 'PC_ACCOUNT') AS parent_table
    FROM {sql.ALL_CHANGES} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY {sql.LATEST_CHANGE_FIRST}) = 1)
SELECT c.table_name, c.id, c.parent_id, if(p.id IS NULL, 'MISSING', 'DELETED') AS reason
FROM records c LEFT JOIN records p ON p.table_name = c.parent_table AND p.id = c.parent_id
WHERE c.is_live AND c.parent_id IS NOT NULL AND p.is_live IS NOT true
"""


def account_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live policies and their live coverages for each live account."""
    changes = read_tables(
        spark, data_dir, "account_changes", "policy_changes", "coverage_changes"
    )
    return relations.compute_account_totals(*changes)


ACCOUNT_POLICY_SUMMARY_SQL = f"""
WITH policies AS {sql.live_records("policy_changes")},
coverages AS (
    SELECT accountid, limitamount
    FROM {sql.live_records("coverage_changes")} JOIN policies p ON p.id = policyid)
SELECT id AS account_id, accountname, segment,
       (SELECT count(*) FROM policies WHERE accountid = a.id) AS n_policies,
       (SELECT coalesce(sum(totalpremium), 0) FROM policies WHERE accountid = a.id)::DECIMAL(28, 2)
           AS total_premium,
       (SELECT count(*) FROM coverages WHERE accountid = a.id) AS n_coverages,
       (SELECT coalesce(sum(limitamount), 0) FROM coverages WHERE accountid = a.id)::DECIMAL(28, 2)
           AS total_limit
FROM {sql.live_records("account_changes")} a
"""


def account_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live account's root ancestor and depth, flagging parent chains that reach a cycle."""
    return relations.find_root_ancestors(
        relations.links(read_table(spark, data_dir, "account_changes"), "parentid")
    )


ACCOUNT_HIERARCHY_SQL = f"""
WITH RECURSIVE accounts AS MATERIALIZED {sql.live_records("account_changes")},
rooted AS (
    SELECT id, id AS root_id, 0 AS depth FROM accounts
    WHERE parentid IS NULL OR parentid NOT IN (SELECT id FROM accounts)
    UNION ALL SELECT a.id, root_id, depth + 1 FROM accounts a JOIN rooted r ON a.parentid = r.id)
SELECT id, root_id, depth, root_id IS NULL AS reaches_cycle FROM accounts LEFT JOIN rooted USING (id)
"""
