"""The user lookup table, maintained from a CDC feed with late-arriving changes, duplicates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from millrace.jobs.enrichment.history import DELETE
from millrace.operators.versions import compare_versions
from millrace.sources.loads import iter_monthly_loads
from millrace.sources.tables import load, read_tables
from millrace.storage.merging import DEFAULT_COMPACTION_THRESHOLD, MergeTable
from millrace.storage.scratch import create_scratch_folder

SEED_LOAD = "seed"

_SCHEMA = (
    "user_id bigint, country string, country_id bigint, invited_by bigint, changed_at timestamp_ntz, "
    "update_id bigint, is_deleted boolean"
)


def profile_table(
    spark: SparkSession, uri: str, fold_at: float = DEFAULT_COMPACTION_THRESHOLD
) -> MergeTable:
    """Open the table of each user's latest version. Tombstones stop older, late changes from undoing a delete."""
    return MergeTable(spark, uri, _SCHEMA, deciding_versions, fold_at=fold_at)


def build_seed_versions(user_profiles: DataFrame) -> DataFrame:
    """Convert the lookup rows to initial versions that any change supersedes."""
    null_metadata = {
        "changed_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("bigint"),
    }
    return user_profiles.withColumns({**null_metadata, "is_deleted": lit(False)})


def build_update_versions(profile_updates: DataFrame) -> DataFrame:
    """Convert each change record to a profile version."""
    extra_columns = {
        "invited_by": lit(None).cast("bigint"),
        "is_deleted": col("op") == DELETE,
    }
    return profile_updates.withColumns(extra_columns).drop("op", "received_at")


def deciding_versions(versions: DataFrame) -> DataFrame:
    """Return each user's latest version, breaking ties by highest ``update_id``. Changes never alter ``invited_by``."""
    latest = F.max(
        struct("changed_at", "update_id", "is_deleted", "country", "country_id")
    )
    per_user = versions.groupBy("user_id").agg(
        F.max("invited_by").alias("invited_by"), latest.alias("latest")
    )
    return per_user.select("user_id", "invited_by", "latest.*")


def get_current_profiles(versions: DataFrame) -> DataFrame:
    """Return the current profiles, given each user's latest version, by filtering out tombstones."""
    return versions.filter(~col("is_deleted")).select(
        "user_id", "country", "country_id", "invited_by", "changed_at"
    )


def seed_lookup(user_profiles: DataFrame, lookup_uri: str) -> None:
    """Write the initial snapshot of the lookup, from before the change feed began. Repeated calls are no-ops."""
    profile_table(user_profiles.sparkSession, lookup_uri).merge(
        SEED_LOAD, build_seed_versions(user_profiles)
    )


def apply_profile_changes(
    profile_updates: DataFrame,
    load_id: str,
    lookup_uri: str,
    fold_at: float = DEFAULT_COMPACTION_THRESHOLD,
) -> None:
    """Merge one load of inserts, updates and deletes into the lookup table. Changes may arrive out of order.

    The table is compacted only when its accumulated changes exceed the fraction ``fold_at`` of its size.
    """
    profile_table(profile_updates.sparkSession, lookup_uri, fold_at).merge(
        load_id, build_update_versions(profile_updates)
    )


def current_profiles(spark: SparkSession, lookup_uri: str) -> DataFrame:
    """Read the non-deleted profiles from the lookup table. Partially applied loads are never visible."""
    return get_current_profiles(profile_table(spark, lookup_uri).read())


def upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in monthly loads and return the updated lookup."""
    lookup_uri = create_scratch_folder(spark, "lookup")
    seed_lookup(load(spark, data_dir, "user_profiles"), lookup_uri)
    for load_id, changes in iter_monthly_loads(
        "received_at", load(spark, data_dir, "profile_updates")
    ):
        apply_profile_changes(changes, load_id, lookup_uri)
    return current_profiles(spark, lookup_uri)


def preview_profile_changes(
    user_profiles: DataFrame, profile_updates: DataFrame
) -> DataFrame:
    """Return the users that a change feed would insert, delete or update, without writing anything.

    No-op changes and changes that cancel out are omitted.
    """
    versions = build_seed_versions(user_profiles).unionByName(
        build_update_versions(profile_updates)
    )
    return compare_versions(
        user_profiles, get_current_profiles(deciding_versions(versions)), "user_id"
    )


def lookup_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change per user from applying the full change feed to the lookup."""
    return preview_profile_changes(
        *read_tables(spark, data_dir, "user_profiles", "profile_updates")
    )
