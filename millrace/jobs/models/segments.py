"""User segmentation by event category distribution."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, isnotnull

from millrace.jobs.enrichment.lookups import with_category
from millrace.plans.lineage import materialise
from millrace.sources.tables import empty_table, read_tables

_SCHEMA = "user_id bigint, event_rows bigint, segment int, squared_distance double"
_USERS_PER_TASK = 200_000
_MIN_TASKS = 4


def segment_users(
    user_events: DataFrame,
    event_kinds: DataFrame,
    segments: int = 5,
    min_events: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Cluster users with at least ``min_events`` catalogued events by their category shares, using k-means.

    ``squared_distance`` is the squared Euclidean distance from a user's shares to their segment's centroid.
    """
    categories = sorted(
        row.category for row in event_kinds.select("category").distinct().collect()
    )
    shares = materialise(
        _compute_category_shares(user_events, event_kinds, categories).filter(
            col("event_rows") >= min_events
        )
    )
    user_count = shares.count()
    if not user_count:
        return empty_table(user_events.sparkSession, _SCHEMA)

    features = shares.withColumn("features", array_to_vector("mix"))
    # k-means samples its initial centroids per partition. Partitioning based only on the data makes a given seed
    # reproducible on any Spark cluster.
    num_partitions = max(_MIN_TASKS, ceil(user_count / _USERS_PER_TASK))
    train_df = features.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    clustered = (
        KMeans(k=segments, seed=seed, tol=1e-3, predictionCol="segment")
        .fit(train_df)
        .transform(features)
    )

    # Average as decimals so that the result does not depend on the order of addition.
    means = [
        avg(col("mix")[i].cast("decimal(18,15)")).cast("double")
        for i in range(len(categories))
    ]
    centroids = clustered.groupBy("segment").agg(array(*means).alias("centre"))
    squared_distance = sum(
        (col("mix")[i] - col("centre")[i]) ** 2 for i in range(len(categories))
    )
    # The centroids are small enough to broadcast: one row per segment.
    with_centroids = clustered.join(broadcast(centroids), "segment")
    return with_centroids.select(
        "user_id", "event_rows", "segment", squared_distance.alias("squared_distance")
    )


def _compute_category_shares(
    user_events: DataFrame, event_kinds: DataFrame, categories: Sequence[str]
) -> DataFrame:
    shares = [
        count_if(col("category") == category) / count("*") for category in categories
    ]
    return (
        with_category(user_events.filter(isnotnull("user_id")), event_kinds, "inner")
        .groupBy("user_id")
        .agg(
            count("*").alias("event_rows"),
            array(*shares).cast("array<double>").alias("mix"),
        )
    )


def user_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by event category distribution."""
    return segment_users(*read_tables(spark, data_dir, "user_events", "event_kinds"))
