"""Reading an operational table from a database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest key, asked of the database itself (one row)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return (int(row.lo or 0), int(row.hi or 0))


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    *,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """The whole table, read as ``partitions`` ranges of ``key``.

    Bounds only shape the ranges: Spark's first and last ranges are open,
    so keys below the lower or above the upper bound are still read once.
    """
    properties = dict(properties or {})
    lo, hi = bounds or key_bounds(spark, url, table, key, properties)
    if hi <= lo:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=lo, upperBound=hi + 1, numPartitions=partitions, properties=properties
    )


def rename_upper(df: DataFrame) -> DataFrame:
    """Lower-case column names (some databases return upper-case identifiers)."""
    return df.select([F.col(c).alias(c.lower()) for c in df.columns])
