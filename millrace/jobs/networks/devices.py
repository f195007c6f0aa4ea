"""Account linking through shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull

from millrace.operators.graphs import connected_components
from millrace.operators.joins import enrich
from millrace.plans.lineage import Workspace, materialise
from millrace.sources.tables import load


def link_accounts(user_events: DataFrame) -> DataFrame:
    """Return each user's connected component in the shared-device graph, with the component's size.

    Each user of a device is linked only to its owner, the device's minimum ``user_id``. This gives the same components
    as linking all pairs, with one edge per user even on heavily shared devices. ``group_id`` is the component's
    minimum ``user_id``.
    """
    with Workspace(user_events.sparkSession) as workspace:
        identified_events = user_events.filter(isnotnull("user_id"))
        user_devices = workspace.materialise(
            identified_events.select("user_id", "device_id").distinct()
        )
        owners = (
            user_devices.filter(isnotnull("device_id"))
            .groupBy("device_id")
            .agg(F.min("user_id").alias("owner"))
        )
        edges = workspace.materialise(
            enrich(user_devices, owners, "device_id").select("user_id", "owner")
        )

        components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
            "node", "user_id"
        )
        # Count each device only for its owner, so that summing per group does not double-count.
        users = edges.groupBy("user_id").agg(
            count_if(col("owner") == col("user_id")).alias("devices")
        )
        members = materialise(
            users.join(components, "user_id", "left").withColumn(
                "component", coalesce("component", "user_id")
            )
        )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return enrich(members.drop("devices"), groups, "component", "inner").drop(
        "component"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by shared devices, so that households and duplicate accounts can be counted once."""
    return link_accounts(load(spark, data_dir, "user_events"))
