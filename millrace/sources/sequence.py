"""Synthetic tables of any size generated from an integer range, for load testing and capacity planning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession


def sequence_table(
    spark: SparkSession, end: int, columns: Mapping[str, Column], start: int = 0
) -> DataFrame:
    """Generate one row per integer ``id`` in ``[start, end)``, with ``columns`` computed from ``id``."""
    return spark.range(start, end).select(
        *[expr.alias(name) for name, expr in columns.items()]
    )
