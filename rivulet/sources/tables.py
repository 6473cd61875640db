"""Reading operational tables and landed tables by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.model import TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_operational(spark: SparkSession, data_dir: str, table: str, spec: TableSpec) -> DataFrame:
    """An operational table conformed to its spec's column order and types."""
    df = read_table(spark, data_dir, table)
    return df.select([df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a landed table by path (``parquet`` here, ``delta`` where installed)."""
    return spark.read.format(fmt).load(path)
