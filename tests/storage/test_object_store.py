"""Object store tests using dummy endpoints and credentials. No real store is contacted."""

import re

import pytest

from millrace.jobs.counts.events import publish_type_counts
from millrace.jobs.counts.sql import EVENT_COUNTS_REPORT, EVENT_TYPE_COUNTS_TO_STORE
from millrace.jobs.incremental.counts_merge import merge_event_counts, merged_counts
from millrace.jobs.incremental.daily_folders import take_in_delivery
from millrace.jobs.landing.report_run import published_report, run_landing_to_report
from millrace.jobs.landing.sql import LANDING_TO_REPORT_RUN
from millrace.jobs.upkeep.compaction import compact_folders
from millrace.sources.tables import load, table_uri
from millrace.storage.object_store import Bucket
from tests.support.frames import (
    query_duckdb,
    to_multiset,
    list_parquet_files,
    read_parquet_rows,
)

BUCKET = Bucket("reports", "http://store.invalid:9000", "made-up-id", "made-up-phrase")
BUCKET_CONFIG_PREFIX = "fs.s3a.bucket.reports."


def test_options_are_bucket_scoped_with_path_style_and_no_tls():
    assert BUCKET.uri("/daily/counts") == "s3a://reports/daily/counts"
    assert {
        key.removeprefix(BUCKET_CONFIG_PREFIX): value
        for key, value in BUCKET.options().items()
    } == {
        "endpoint": "http://store.invalid:9000",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
        "access.key": "made-up-id",
        "secret.key": "made-up-phrase",
        "aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
    }


def test_uses_default_credential_providers_without_keys():
    options = Bucket("reports", "https://store.invalid", path_style=False).options()
    assert sorted(options.values()) == ["false", "https://store.invalid", "true"]
    assert options[f"{BUCKET_CONFIG_PREFIX}connection.ssl.enabled"] == "true"


def test_credentials_are_redacted_from_output(spark):
    session = spark.newSession()
    BUCKET.attach(session)
    session_conf = dict(session.sql("SET").collect())
    assert session_conf[f"{BUCKET_CONFIG_PREFIX}endpoint"] == BUCKET.endpoint
    assert not re.search("made-up", f"{BUCKET} {session_conf}")


def test_reads_credentials_from_environment(monkeypatch):
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", BUCKET.access_key)
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", BUCKET.secret_key)
    assert Bucket.from_environment(BUCKET.name, BUCKET.endpoint) == BUCKET


def test_rejects_invalid_bucket_name_or_incomplete_credentials():
    with pytest.raises(ValueError, match="bucket name"):
        Bucket("Not a name", BUCKET.endpoint)
    with pytest.raises(ValueError, match="both"):
        Bucket(BUCKET.name, BUCKET.endpoint, BUCKET.access_key)


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a session that maps the bucket's URIs to a local directory using Hadoop ViewFs."""
    session = spark.newSession()
    session.conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    session.conf.set("fs.s3a.impl.disable.cache", "true")
    session.conf.set(
        f"fs.viewfs.mounttable.{BUCKET.name}.link./mounted", tmp_path.as_uri()
    )
    return session


def test_counts_and_reports_are_published_to_bucket_uris(mounted, data_dirs, at):
    data_dir = data_dirs["odd"]
    publish_type_counts(
        load(mounted, data_dir, "user_events"), BUCKET.uri("mounted/counts"), BUCKET
    )
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("counts")))
    ) == to_multiset(query_duckdb(data_dir, EVENT_TYPE_COUNTS_TO_STORE))

    root_uri = BUCKET.uri("mounted/run")
    run_landing_to_report(
        mounted,
        table_uri(data_dir, "raw_events"),
        table_uri(data_dir, "user_profiles"),
        root_uri,
    )
    assert to_multiset(published_report(mounted, root_uri)) == to_multiset(
        query_duckdb(data_dir, LANDING_TO_REPORT_RUN)
    )


def test_incremental_loads_and_compaction_support_bucket_uris(mounted, data_dirs, at):
    events_df = load(mounted, data_dirs["odd"], "user_events")
    counts_uri = BUCKET.uri("mounted/counts")
    for load_id, condition in {
        "low": "event_id < 700",
        "high": "event_id >= 700",
    }.items():
        merge_event_counts(events_df.filter(condition), load_id, counts_uri)
        take_in_delivery(
            events_df.filter(condition), load_id, BUCKET.uri("mounted/daily")
        )
    compaction_stats_df = compact_folders(
        mounted, BUCKET.uri("mounted/daily"), ["event_day"]
    )

    counts_df = merged_counts(mounted, counts_uri).select(
        "user_id", "event_type", "cnt"
    )
    assert to_multiset(counts_df) == to_multiset(
        query_duckdb(data_dirs["odd"], EVENT_COUNTS_REPORT)
    )
    assert {row.files_after for row in compaction_stats_df.collect()} == {1}
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("daily")))
    ) == to_multiset(events_df)
