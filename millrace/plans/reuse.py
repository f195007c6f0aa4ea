"""Scoped caching for DataFrames that are used more than once."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from millrace.session import temporary_settings

StorageMode = Literal["memory", "disk", "both"]

_STORAGE_LEVELS = {
    "memory": StorageLevel(
        useDisk=False, useMemory=True, useOffHeap=False, deserialized=True
    ),
    "disk": StorageLevel.DISK_ONLY,
    "both": StorageLevel.MEMORY_AND_DISK_DESER,
}
# Without this, AQE cannot coalesce a cached result's small shuffle partitions, and each is written as a separate file.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def shared(
    rows: DataFrame, keep_in: StorageMode | StorageLevel = "both", eager: bool = False
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist it on exit, even after an error.

    Lineage is preserved, so partitions on a lost executor are recomputed. Run all actions inside the block: a lazy
    result evaluated afterwards is recomputed from the source. An already cached DataFrame is left unchanged.

    The first action populates the cache. For concurrent actions, set ``eager`` to populate it on entry; otherwise each
    action would compute the data on its own executors.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    with temporary_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist(
            keep_in if isinstance(keep_in, StorageLevel) else _STORAGE_LEVELS[keep_in]
        )
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
