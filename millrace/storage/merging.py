"""A merge-on-read snapshot table with one row per key, where merge cost scales with the load rather than the table.

A load's keys are scattered across the table: user activity is random, and rows can arrive weeks late. Rewriting every
affected file would therefore rewrite nearly everything. Instead, each load is stored as a delta next to the base
data, readers merge the two, and compaction runs once the deltas are large enough to justify a rewrite.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from millrace.functions.clock import period_start
from millrace.operators.joins import filter_by_keys
from millrace.plans.reuse import shared
from millrace.plans.sizing import is_auto_broadcastable, choose_shuffle_partitions
from millrace.storage import files
from millrace.storage.snapshots import Commit, SnapshotTable

DEFAULT_DAYS_PER_FOLDER = 1
DEFAULT_COMPACTION_THRESHOLD = 0.2
# Once this many small deltas accumulate, they are compacted together to bound the number of folders readers scan.
MAX_PENDING_LOADS = 10

_PERIOD_COLUMN = "period"
# Spark's folder name for a null partition value.
_NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PeriodPartitioning:
    """Partitions a table whose key includes ``time`` into periods of ``days`` days, each compacted independently."""

    time: str
    days: int = DEFAULT_DAYS_PER_FOLDER

    def start(self) -> Column:
        return period_start(self.time, self.days)


class MergeTable(SnapshotTable):
    """A table in which ``combine`` reduces rows with the same key to a single row.

    ``combine`` must be associative, as sum, min and last-write-wins are. Deltas are compacted when their size in bytes
    exceeds the fraction ``fold_at`` of their base data. A value of 0 selects copy-on-write: every load is merged
    before it is written, so the stored files never contain duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        periods: PeriodPartitioning | None = None,
        fold_at: float = DEFAULT_COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, uri, schema)
        self._combine = combine
        self._periods = periods
        self._fold_at = fold_at

    def read(
        self, commit: Commit | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per key. If given, ``only`` is a DataFrame of keys to filter on before combining."""

        def read_groups(groups: list[list[str]]) -> DataFrame:
            df = self._read([folder for group in groups for folder in group])
            return df if only is None else filter_by_keys(df, only)

        groups = _group_folders_by_period((commit or self.latest()).folders)
        df = read_groups([group for group in groups if len(group) == 1])
        if uncompacted_groups := [group for group in groups if len(group) > 1]:
            df = df.unionByName(
                self._conform(self._combine(read_groups(uncompacted_groups)))
            )
        return df

    def merge(self, load_id: str, changes: DataFrame) -> None:
        """Upsert ``changes``, which must have the table's columns, unless this load is already committed."""
        base = self.base_for(load_id)
        if base is None:
            return
        layout = {"days_per_folder": self._periods.days if self._periods else None}
        if base.version and base.notes != layout:
            raise ValueError(
                f"{self.uri} is laid out with {base.notes}, not with {layout}"
            )

        write_load = self._store_beside if self._fold_at else self._fold_in
        self._commit(base, load_id, write_load(base, self._combine(changes)), layout)

    def _fold_in(self, base: Commit, load_df: DataFrame) -> list[str]:
        """Merge a load by rewriting the affected periods (copy-on-write), and return the table's folders."""
        if not base.folders:
            return self._write(base, load_df)
        with shared(self._conform(load_df)) as load_df:
            affected_folders = set(base.folders)
            if self._periods:
                period = coalesce(
                    self._periods.start().cast("string"), lit(_NULL_PERIOD)
                )
                periods = {
                    name for (name,) in load_df.select(period).distinct().collect()
                }
                affected_folders = {
                    folder
                    for folder in affected_folders
                    if folder.rpartition("=")[2] in periods
                }
            merged_folders = self._write(
                base,
                self._combine(
                    self._read(sorted(affected_folders)).unionByName(load_df)
                ),
            )
        return [
            folder for folder in base.folders if folder not in affected_folders
        ] + merged_folders

    def _store_beside(self, base: Commit, load_df: DataFrame) -> list[str]:
        """Write a load as a delta (merge-on-read), compact periods that need it, and return the table's folders."""
        folders = base.folders + self._write(base, load_df)
        if to_compact := {
            folder
            for group in _group_folders_by_period(folders)
            for folder in self._due_for_folding(group)
        }:
            compacted_folders = self._write(
                base, self._combine(self._read(sorted(to_compact)))
            )
            folders = [
                folder for folder in folders if folder not in to_compact
            ] + compacted_folders
        return folders

    def _due_for_folding(self, folders: Sequence[str]) -> Sequence[str]:
        """Given one period's folders, oldest first, return those that need compaction."""
        if len(folders) == 1:
            return []
        base_size, *delta_sizes = [
            files.size(self.spark, files.join(self._data, folder)) for folder in folders
        ]
        if sum(delta_sizes) > self._fold_at * base_size:
            return folders
        return folders[1:] if len(delta_sizes) >= MAX_PENDING_LOADS else []

    def _write(self, base: Commit, df: DataFrame) -> list[str]:
        if self._periods is None:
            return super()._write(base, df)
        folder = self._new_folder(base)
        df_with_period = self._conform(df).withColumn(
            _PERIOD_COLUMN, self._periods.start()
        )
        _repartition_by_period(df_with_period).write.parquet(
            folder, "append", partitionBy=_PERIOD_COLUMN
        )
        return [
            files.join(files.get_basename(folder), period)
            for period in files.children(self.spark, folder)
        ]


def _repartition_by_period(df: DataFrame) -> DataFrame:
    """Repartition by period, splitting any period that is too large for one task.

    Small writes skip the rebalance hint, which would coalesce them into one task that writes each period serially.
    """
    if not is_auto_broadcastable(df):
        return df.hint("rebalance", _PERIOD_COLUMN)
    spark = df.sparkSession
    return df.repartition(
        min(choose_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        _PERIOD_COLUMN,
    )


def _group_folders_by_period(folders: Sequence[str]) -> list[list[str]]:
    """Group folders by period, oldest first within each group. An unpartitioned table forms a single group."""
    groups = defaultdict(list)
    for folder in folders:
        groups[folder.partition("/")[2]].append(folder)
    return list(groups.values())
