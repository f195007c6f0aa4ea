"""Versioned Parquet tables that commit one load at a time, exactly once.

A load writes new data folders and then a commit file, which records the load ID and the folders in the new snapshot.
Until that file exists, readers and a restarted writer see the previous version. Concurrent writers are not supported.

    <table>/data/<version>-<id>/
    <table>/commits/<version>
    <table>/loads/<id of each load before the latest>
"""

import logging
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import run_concurrently
from millrace.storage import files
from millrace.storage.parquet import append_load, read_folders, read_loads

log = logging.getLogger(__name__)

# A version stays readable for this many subsequent commits, so in-flight readers can finish.
RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class Commit:
    """A table version: the load that created it, its data folders, and writer-defined metadata in ``notes``."""

    version: int = 0
    load_id: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class SnapshotTable:
    """A table that gives readers snapshot isolation and tracks which loads have been committed."""

    def __init__(self, spark: SparkSession, uri: str, schema: str):
        self.spark = spark
        self.uri = uri
        self.schema = schema
        self._data = files.join(uri, "data")

    def latest(self) -> Commit:
        """Find the latest commit by binary search, since a stream creates too many commits to list on every batch."""

        def is_uncommitted(version: int) -> bool:
            return not files.exists(self.spark, self._commit_uri(version))

        upper_bound = next(2**power for power in count() if is_uncommitted(2**power))
        return self._commit_at(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def base_for(self, load_id: str) -> Commit | None:
        """Return the base commit for a load, or None if the load is already committed."""
        latest = self.latest()
        if latest.load_id == load_id or files.exists(
            self.spark, self._load_uri(load_id)
        ):
            log.info("%s already holds the load %s", self.uri, load_id)
            return None
        return latest

    def has_load(self, load_id: str) -> bool:
        """Return whether this load is already committed."""
        return self.base_for(load_id) is None

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of ``commit``, which defaults to the latest."""
        return self._read((commit or self.latest()).folders)

    def replace(self, load_id: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless this load is already committed."""
        if base := self.base_for(load_id):
            self._commit(base, load_id, self._write(base, df))

    def unused_folders(self, keep_versions: int = RETAINED_VERSIONS + 1) -> list[str]:
        """Return the data folders, or period partitions within them, that no retained version references.

        A writer deletes only the folders it created; the table's owner must clean up the rest.
        """
        latest_version = self.latest().version
        retained_commits = [
            self._commit_at(version)
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
        ]
        referenced = {
            folder for commit in retained_commits for folder in commit.folders
        }
        partially_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for name in files.children(self.spark, self._data):
            if name in partially_referenced:
                periods = files.children(self.spark, files.join(self._data, name))
                candidates += [files.join(name, period) for period in periods]
            elif int(name.partition("-")[0]) <= latest_version:
                candidates.append(name)
        return [
            files.join(self._data, folder)
            for folder in candidates
            if folder not in referenced
        ]

    def _commit_uri(self, version: int) -> str:
        return files.join(self.uri, "commits", _format_version(version))

    def _load_uri(self, load_id: str) -> str:
        return files.join(self.uri, "loads", quote(load_id, safe=""))

    def _commit_at(self, version: int) -> Commit:
        return (
            Commit(**files.read_marker(self.spark, self._commit_uri(version)))
            if version
            else Commit()
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark,
            [files.join(self._data, folder) for folder in folders],
            self.schema,
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        return df.select(*target_schema.names).to(target_schema)

    def _new_folder(self, base: Commit) -> str:
        return files.create_unique_owned_folder(
            self.spark, self._data, _format_version(base.version + 1)
        )

    def _write(self, base: Commit, df: DataFrame) -> list[str]:
        """Write data for the version after ``base`` and return its folders. Readers cannot see it until the commit."""
        folder = self._new_folder(base)
        self._conform(df).write.parquet(folder, "append")
        return [files.get_basename(folder)]

    def _commit(
        self,
        base: Commit,
        load_id: str,
        folders: list[str],
        metadata: dict | None = None,
    ) -> None:
        if base.version and not files.exists(self.spark, self._load_uri(base.load_id)):
            files.write_marker(self.spark, self._load_uri(base.load_id))
        commit = Commit(base.version + 1, load_id, folders, metadata or {})
        files.write_marker(self.spark, self._commit_uri(commit.version), asdict(commit))
        log.info(
            "%s took in the load %s as version %d", self.uri, load_id, commit.version
        )
        if commit.version % RETAINED_VERSIONS == 0:
            for folder in self.unused_folders():
                files.remove_owned_folder(self.spark, folder)


class OpenClosedTable(SnapshotTable):
    """A table whose rows are mutable while open and immutable once closed (settled).

    Each load overwrites the open rows and appends the newly closed ones, so its cost does not grow with history.
    """

    def __init__(
        self, spark: SparkSession, uri: str, open_schema: str, closed_schema: str
    ):
        super().__init__(spark, uri, open_schema)
        self._settled_uri = files.join(uri, "settled")
        self._settled_schema = closed_schema

    def open_and_settled(self) -> tuple[DataFrame, DataFrame]:
        """Return the open rows and the closed rows as of the same commit."""
        commit = self.latest()
        closed_df = read_loads(
            self.spark,
            self._settled_uri,
            self._settled_schema,
            up_to=_format_version(commit.version),
        )
        return self.read(commit), closed_df

    def advance(
        self,
        load_id: str,
        open_df: DataFrame,
        closed_df: DataFrame,
        metadata: dict | None = None,
    ) -> None:
        """Atomically commit a load's open rows, closed rows and ``metadata``, unless it is already committed."""
        if base := self.base_for(load_id):
            folders, _ = run_concurrently(
                self.spark,
                lambda: self._write(base, open_df),
                lambda: append_load(
                    closed_df, self._settled_uri, _format_version(base.version + 1)
                ),
            )
            self._commit(base, load_id, folders, metadata)


def _format_version(version: int) -> str:
    return f"{version:010d}"
