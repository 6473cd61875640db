"""Snapshots of tables: a timestamped copy with a manifest, and a verified restore.

A snapshot folder holds one Parquet folder per table and ``_manifest``, a
small table of (table_name, row_count, checksum). The checksum is computed
from the written copy, so it vouches for what a restore will read. It is a
sum of per-row 64-bit hashes (exact, as a DECIMAL), which does not depend
on row order or partitioning and changes when any value changes. Each
column contributes its NULL flag as well as its value, so moving a NULL
from one column to another changes the hash too.

Snapshots are never overwritten, and a restore writes to fresh locations:
a streaming file sink's metadata log in the original folder would hide
files it did not write itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"


class SnapshotMissingError(FileNotFoundError):
    """The snapshot folder to restore from does not exist."""


def row_hash(df: DataFrame):
    parts = []
    for c in df.columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row_count and an order-independent checksum of all values."""
    hashed = df.select(row_hash(df).cast("decimal(20,0)").alias("_h"))
    return hashed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum("_h"), F.lit(0).cast("decimal(38,0)")).cast("string").alias("checksum"),
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_snapshot_folder(root: str, now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{root.rstrip('/')}/snapshot-{now.strftime('%Y%m%dT%H%M%S%fZ')}-{uuid.uuid4().hex[:8]}"


def backup(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> tuple[str, DataFrame]:
    """Copy every table to a new snapshot folder under ``root``; return (folder, manifest)."""
    folder = new_snapshot_folder(root)
    if _exists(spark, folder):
        raise FileExistsError(folder)
    manifests = []
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
        copy = spark.read.parquet(f"{folder}/{name}")
        manifests.append(fingerprint(copy).select(F.lit(name).alias("table_name"), "row_count", "checksum"))
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return folder, spark.read.parquet(f"{folder}/{MANIFEST}")


def restore(spark: SparkSession, folder: str, target_root: str) -> DataFrame:
    """Verify each table of a snapshot against its manifest and write the verified ones to
    ``<target_root>/<table>``. Returns one row per table: rows restored (0 where
    nothing was written), verified or not."""
    if not _exists(spark, folder) or not _exists(spark, f"{folder}/{MANIFEST}"):
        raise SnapshotMissingError(f"no snapshot at {folder}")
    manifest = {r.table_name: (r.row_count, r.checksum) for r in spark.read.parquet(f"{folder}/{MANIFEST}").collect()}
    results = []
    for name, (count, checksum) in manifest.items():
        try:
            copy = spark.read.parquet(f"{folder}/{name}")
            found = fingerprint(copy).first()
            rows, ok = found.row_count, (found.row_count == count and found.checksum == checksum)
        except Exception:
            rows, ok = 0, False
        if ok:
            copy.write.mode("errorifexists").parquet(f"{target_root.rstrip('/')}/{name}")
        results.append((name, rows if ok else 0, ok))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("verified", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(results, schema)
