"""Parent-child relationships between records in merged views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from landfall.functions.amounts import MONEY_TOTAL
from landfall.functions.changes import ID, is_delete
from landfall.operators.merge import get_live_records, records
from landfall.operators.skew import materialize_if_large, lookup_join
from landfall.sources.storage import materialize


def links(changes: DataFrame, parent_key: str) -> DataFrame:
    """Return each record's ``id``, ``parent_id`` and ``is_live``, materialized for reuse if large."""
    parent_links = records(changes).select(
        ID, col(parent_key).alias("parent_id"), (~is_delete()).alias("is_live")
    )
    return materialize_if_large(parent_links)


def find_orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Find live children whose parent is deleted or missing. Both inputs come from :func:`links`."""
    joined = _with_parent_state(
        children.filter(col("is_live") & isnotnull("parent_id")), parents
    )
    reason = when(isnull("parent_is_live"), "MISSING").when(
        ~col("parent_is_live"), "DELETED"
    )
    return joined.select(ID, "parent_id", reason.alias("reason")).filter(
        isnotnull("reason")
    )


def find_root_ancestors(hierarchy: DataFrame) -> DataFrame:
    """Find each live record's topmost live ancestor and depth, given the :func:`links` of a self-referencing table.

    Uses pointer jumping: each iteration points every unresolved record at its ancestor's ancestor, so a chain
    of length n takes log n iterations, and only the updated records are rewritten. If an iteration resolves
    nothing, the remaining records must lead into cycles.
    """
    has_live_parent = coalesce("parent_is_live", lit(False))
    frontier = materialize(
        _with_parent_state(hierarchy.filter("is_live"), hierarchy).select(
            ID,
            when(has_live_parent, col("parent_id"))
            .otherwise(col(ID))
            .alias("ancestor"),
            has_live_parent.cast("bigint").alias("steps"),
            (~has_live_parent).alias("resolved"),
        )
    )
    is_resolved = col("resolved")
    pointers, prev_n_unresolved = frontier, None
    while (n_unresolved := frontier.filter(~is_resolved).count()) not in (
        0,
        prev_n_unresolved,
    ):
        frontier = materialize(
            _advance_ancestor_pointers(frontier.filter(~is_resolved), pointers)
        )
        pointers = pointers.filter(is_resolved).unionByName(frontier)
        prev_n_unresolved = n_unresolved
    return pointers.select(
        ID,
        when(is_resolved, col("ancestor")).alias("root_id"),
        when(is_resolved, col("steps").cast("int")).alias("depth"),
        (~is_resolved).alias("reaches_cycle"),
    )


def compute_account_totals(
    accounts: DataFrame, policies: DataFrame, coverages: DataFrame
) -> DataFrame:
    """Compute each live account's totals over its live policies and their live coverages.

    The inputs are the three tables' raw changes. Children are aggregated per parent before each join, so
    every join is one-to-one regardless of how many children a parent has.
    """
    policy_totals = (
        get_live_records(coverages)
        .groupBy(col("policyid").alias(ID))
        .agg(count("*").alias("coverages"), F.sum("limitamount").alias("limits"))
    )
    account_totals = (
        get_live_records(policies)
        .join(policy_totals, ID, "left")
        .groupBy(col("accountid").alias(ID))
        .agg(
            count("*").alias("policies"),
            F.sum("totalpremium").alias("premiums"),
            F.sum("coverages").alias("coverages"),
            F.sum("limits").alias("limits"),
        )
    )
    return (
        get_live_records(accounts)
        .join(account_totals, ID, "left")
        .select(
            col(ID).alias("account_id"),
            "accountname",
            "segment",
            zeroifnull("policies").alias("n_policies"),
            zeroifnull("premiums").cast(MONEY_TOTAL).alias("total_premium"),
            zeroifnull("coverages").alias("n_coverages"),
            zeroifnull("limits").cast(MONEY_TOTAL).alias("total_limit"),
        )
    )


def _with_parent_state(children: DataFrame, parents: DataFrame) -> DataFrame:
    parent_states = parents.select(
        col(ID).alias("parent_id"), col("is_live").alias("parent_is_live")
    )
    return lookup_join(
        children, parent_states, ["parent_id"], spread_by=[ID], how="left"
    )


def _advance_ancestor_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    next_hops = pointers.select(
        col(ID).alias("ancestor"), struct("ancestor", "steps", "resolved").alias("next")
    )
    return lookup_join(unresolved, next_hops, ["ancestor"], spread_by=[ID]).select(
        ID,
        "next.ancestor",
        (col("steps") + col("next.steps")).alias("steps"),
        "next.resolved",
    )
