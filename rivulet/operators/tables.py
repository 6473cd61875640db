"""Whole-table operators: top rows by key, repeatable samples, dense id assignment, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.runtime import materialize


def top_by_key(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``key``, in descending key order (a top-k, not a sort)."""
    return df.orderBy(F.desc(key)).limit(k)


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Up to ``n`` rows without replacement, the same ones for the same seed.

    Rows are ranked by the MD5 hex digest of ``"<seed>:<key>"``, ties by key;
    any engine with MD5 picks the same sample.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(digest, F.col(key)).limit(n)


def global_rank(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``rank`` 1..n by ``order`` (which must be unique) without a single-task sort.

    Rows are range-partitioned on the order, each range is numbered in its own
    task, and ranges are offset by the counts of the ranges before them.
    The range ids are written out once so that a recomputed task cannot move
    rows between ranges.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    staged = materialize(staged, spark, "ranked")
    numbered = staged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    )
    # One row per range: a bounded table, numbered in one task and broadcast.
    offsets = staged.groupBy("_range").count().withColumn(
        "_offset",
        F.coalesce(F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return numbered.join(F.broadcast(offsets.select("_range", "_offset")), "_range").select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_rn")).alias("rank")
    )


def assign_ids(existing: DataFrame, new_rows: DataFrame, id_column: str, order: list[str]) -> DataFrame:
    """Dense ids for new rows after the highest existing id (or from 1 when there is none)."""
    top = existing.agg(F.coalesce(F.max(id_column), F.lit(0)).cast("long").alias("_base"))
    ranked = global_rank(new_rows, order)
    return ranked.crossJoin(F.broadcast(top)).withColumn("new_id", F.col("_base") + F.col("rank")).drop("_base")
