"""Resolve each account's root shop in the account hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from toolcast.functions.common import to_flag, null_as_false
from toolcast.operators.graph import walk_to_roots
from toolcast.operators.joins import flag_matching_keys
from toolcast.sources.inputs import read_input


def resolve_shop_roots(accounts: DataFrame) -> DataFrame:
    """Traverse `shopref` links and return each account's root, depth and resolution status.

    The status is `rooted` if the chain ends in a null or self-reference, `dangling` if it ends in
    a reference to an unknown account, and `loop` if it enters a cycle.
    """
    shop_refs = accounts.select("client_key", "clientguid", "shopref").distinct()
    known_accounts = accounts.select("client_key", F.col("clientguid").alias("shopref"))
    has_parent_ref = null_as_false(F.col("shopref") != F.col("clientguid"))
    has_valid_parent = has_parent_ref & F.col("is_found")
    nodes = flag_matching_keys(
        shop_refs, known_accounts, ["client_key", "shopref"], "is_found"
    ).select(
        _account_key("clientguid").alias("node"),
        F.when(has_valid_parent, _account_key("shopref")).alias("parent"),
        to_flag(has_valid_parent).alias("depth"),
        to_flag(has_parent_ref & ~F.col("is_found")).alias("loose_ends"),
    )
    status = (
        F.when(F.col("root").isNull(), "loop")
        .when(F.col("loose_ends") > 0, "dangling")
        .otherwise("rooted")
    )
    return walk_to_roots(nodes, ["depth", "loose_ends"]).select(
        "node.client_key",
        F.col("node.guid").alias("clientguid"),
        status.alias("status"),
        F.col("root.guid").alias("root_guid"),
        "depth",
    )


def account_shop_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every account to its root shop, and flag dangling references and cycles."""
    return resolve_shop_roots(read_input(spark, data_dir, "accounts"))


def _account_key(guid_column: str) -> Column:
    return F.struct("client_key", F.col(guid_column).alias("guid"))
