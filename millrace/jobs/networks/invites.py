"""Invite chain traversal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from millrace.operators.aggregates import count_by
from millrace.operators.graphs import find_chain_roots
from millrace.operators.joins import enrich
from millrace.sources.tables import load


def trace_invites(user_profiles: DataFrame) -> DataFrame:
    """Trace each user's invite chain to its root, at any depth, and return ``root_id``, ``depth`` and the tree size.

    Users whose chain is part of a cycle or leads into one are flagged ``in_loop`` and have nulls for all three.
    """
    edges = user_profiles.select(
        col("user_id").alias("node"), col("invited_by").alias("parent")
    )
    user_roots = find_chain_roots(edges).withColumnsRenamed(
        {"node": "user_id", "root": "root_id"}
    )
    users = user_profiles.select("user_id").join(user_roots, "user_id", "left")
    with_tree_size = enrich(
        users, count_by(user_roots, ["root_id"], "tree_users"), "root_id"
    )
    return with_tree_size.select(
        "user_id", "root_id", "depth", "tree_users", isnull("root_id").alias("in_loop")
    )


def invite_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with the root of their invite chain."""
    return trace_invites(load(spark, data_dir, "user_profiles"))
