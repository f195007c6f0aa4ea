import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import col

from millrace.plans.reuse import shared
from millrace.storage.parquet import write_parquet
from tests.support.frames import get_query_plan


@pytest.mark.parametrize("keep_in", ["memory", "disk", "both"])
def test_persists_at_requested_storage_level_and_unpersists_on_error(spark, keep_in):
    df = spark.range(17)
    with pytest.raises(KeyError), shared(df, keep_in):
        assert (df.storageLevel.useMemory, df.storageLevel.useDisk) == (
            keep_in != "disk",
            keep_in != "memory",
        )
        assert "InMemoryTableScan" in get_query_plan(df.filter("id > 3"))
        raise KeyError
    assert df.storageLevel == StorageLevel.NONE


def test_preserves_existing_cache(spark):
    with shared(spark.range(18), "disk") as df:
        with shared(df, "memory"):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY


def test_small_cached_result_is_written_as_single_file(strained, at):
    strained.conf.set("spark.sql.shuffle.partitions", 50)
    with shared(
        strained.range(500).groupBy(col("id") % 100).count().toDF("key", "rows")
    ) as counts_df:
        assert len(write_parquet(counts_df, at("counts")).inputFiles()) == 1
