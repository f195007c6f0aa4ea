"""Incrementally maintain user counts per country from the profile change stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.jobs.incremental.profiles import (
    SEED_LOAD,
    build_update_versions,
    deciding_versions,
    get_current_profiles,
    profile_table,
    seed_lookup,
)
from millrace.operators.aggregates import count_by
from millrace.sources.tables import load
from millrace.storage import files
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.snapshots import SnapshotTable
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer


def _open_count_table(spark: SparkSession, output_uri: str) -> SnapshotTable:
    """Return the table of user counts per country."""
    return SnapshotTable(
        spark, files.join(output_uri, "counts"), "country_id bigint, user_count bigint"
    )


def populations_stream(
    profile_updates: DataFrame, user_profiles: DataFrame, output_uri: str
) -> StreamJob:
    """Maintain a table of user counts per country from inserts, updates and deletes arriving in any order.

    The first call seeds the lookup table and its counts. Each batch then decrements the old country and increments
    the new country of every changed user; other users are not recounted.
    """
    spark = profile_updates.sparkSession
    lookup_uri = files.join(output_uri, "lookup")
    seed_lookup(user_profiles, lookup_uri)
    _open_count_table(spark, output_uri).replace(
        SEED_LOAD, count_by(user_profiles, ["country_id"], "user_count")
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        lookup = profile_table(batch_df.sparkSession, lookup_uri)
        counts = _open_count_table(batch_df.sparkSession, output_uri)
        changes = build_update_versions(batch_df)
        before = lookup.read(only=changes.select("user_id"))
        after = deciding_versions(before.unionByName(changes))
        combined = (
            counts.read()
            .unionByName(_build_count_deltas(before, -1))
            .unionByName(_build_count_deltas(after, 1))
        )
        totals = combined.groupBy("country_id").agg(
            F.sum("user_count").alias("user_count")
        )
        # Write the counts first, because they depend on the pre-merge lookup table.
        # If the job fails between the two writes, the retry skips the counts.
        counts.replace(load_id, totals.filter(col("user_count") > 0))
        lookup.merge(load_id, changes)

    return StreamJob(spark, [batch_writer(profile_updates, output_uri, process_batch)])


def _build_count_deltas(versions: DataFrame, delta: int) -> DataFrame:
    return get_current_profiles(versions).select(
        "country_id", lit(delta).alias("user_count")
    )


def populations_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the current user count for each country with at least one user."""
    return _open_count_table(spark, output_uri).read()


def stream_users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed and return the resulting user counts per country."""
    user_profiles = load(spark, data_dir, "user_profiles")
    output_uri = create_scratch_folder(spark, "populations")
    replay(
        spark,
        data_dir,
        ["profile_updates"],
        lambda changes: populations_stream(changes, user_profiles, output_uri),
    )
    return populations_so_far(spark, output_uri)
