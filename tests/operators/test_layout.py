from pyspark.sql.functions import col, spark_partition_id, when

from millrace.operators.layout import (
    repartition_balanced,
    profile_partitions,
    with_stored_position,
)
from millrace.storage.parquet import write_parquet
from tests.support.frames import to_multiset, list_parquet_files, read_parquet_rows


def sizes(df):
    return sorted(row.row_count for row in profile_partitions(df).collect())


def test_repartition_balanced_fills_partitions_left_empty_by_hashing(spark):
    df = spark.range(1000).withColumn("key", col("id") % 10)
    assert sizes(df.repartition(4, "key")) == [0, 200, 400, 400]
    assert sizes(repartition_balanced(df, "key", 4)) == [200, 200, 300, 300]


def test_repartition_balanced_colocates_rows_by_key_and_isolates_hot_key(spark):
    df = spark.range(900).withColumn("key", when(col("id") >= 300, col("id") % 60))
    balanced = repartition_balanced(df, "key", 4)
    assert sizes(balanced) == [200, 200, 200, 300]
    assert balanced.select("key", spark_partition_id()).distinct().count() == 61


def test_stored_positions_follow_file_name_and_row_order(spark, at):
    stored_df = write_parquet(
        spark.range(500).repartition(3), at("table"), options={"maxRecordsPerFile": 70}
    )
    parquet_rows = read_parquet_rows(list_parquet_files(at("table")))
    assert to_multiset(with_stored_position(stored_df, "place")) == to_multiset(
        (*row, position) for position, row in enumerate(parquet_rows, 1)
    )
