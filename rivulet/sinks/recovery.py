"""Backups of a lake together with the progress of the streams that write to it.

A backup holds the streams' checkpoints and the tables' rows as of one moment.
The checkpoints are copied first. A stream that went on in the meantime may thus
have written more than its copied checkpoint knows; as every table knows which
records it has taken, a restored stream reads those again and lands nothing
twice. So backups need no pause, and are whole wherever they are restored to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sinks.lake import CHANGES, Change, Lake
from rivulet.sinks.snapshots import MANIFEST, SnapshotMissingError, fingerprint, new_snapshot_folder

CHECKPOINTS = "checkpoints"
# What a query notes last is copied first, so that no copied note lacks what came before it.
NOTED_LAST = ("commits", "offsets")


class BackupDamagedError(RuntimeError):
    """A table of a backup does not hold what was written to it."""


class _Storage:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.system = self.fs.Path(path).getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        return self.system.exists(self.fs.Path(path))

    def names(self, path: str) -> list[str]:
        return sorted(s.getPath().getName() for s in self.system.listStatus(self.fs.Path(path))) if self.exists(path) else []

    def copy(self, source: str, target: str) -> None:
        self.system.mkdirs(self.fs.Path(target).getParent())
        self.fs.FileUtil.copy(self.system, self.fs.Path(source), self.system, self.fs.Path(target), False, self.conf)


def _copy_checkpoints(storage: _Storage, source: str, target: str) -> None:
    """Copy each query's checkpoint: small notes, whatever the size of the tables."""
    for query in storage.names(f"{source}/{CHECKPOINTS}"):
        parts = storage.names(f"{source}/{CHECKPOINTS}/{query}")
        for part in sorted(parts, key=lambda p: NOTED_LAST.index(p) if p in NOTED_LAST else len(NOTED_LAST)):
            storage.copy(f"{source}/{CHECKPOINTS}/{query}/{part}", f"{target}/{CHECKPOINTS}/{query}/{part}")


def _copy_tables(spark: SparkSession, source: str, target: str) -> None:
    """Copy the tables of one folder as of their last change, file by file, without moving rows between tasks."""
    held, copy = Change(Lake(spark, source)), Lake(spark, target)
    copy.create(held.schemas)

    def fill(change: Change) -> None:
        for table, buckets in held.files.items():
            paths = [p for b in buckets.values() for p in b]
            if paths:
                change.append(table, held.lake.read_filed(paths, held.schemas[table]), F.col("_bucket"), even=False)

    copy.update(fill)


def _contents(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Row count and checksum of every table below some folders."""
    tables = [(f, t) for f in folders for t in Lake(spark, f"{root}/{f}").newest()[1]]
    found = [fingerprint(Lake(spark, f"{root}/{f}").read(t)).select(F.lit(f"{f}/{t}").alias("table_name"), "row_count", "checksum") for f, t in tables]
    return reduce(DataFrame.unionByName, found)


def back_up(spark: SparkSession, lake: str, backups: str) -> str:
    """Copy the tables below ``lake`` and their streams' checkpoints to a new folder below ``backups``; returns it."""
    storage, folder = _Storage(spark, lake), new_snapshot_folder(backups)
    _copy_checkpoints(storage, lake, folder)
    folders = [n for n in storage.names(lake) if storage.exists(f"{lake}/{n}/{CHANGES}")]
    for name in folders:
        _copy_tables(spark, f"{lake}/{name}", f"{folder}/{name}")
    # Written last: a backup without it was not finished.
    _contents(spark, folder, folders).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
    return folder


def restore(spark: SparkSession, folder: str, target: str) -> None:
    """Copy a backup to ``target``, which must not exist yet; the streams go on from there with their checkpoints.

    The backup stays as it is. It is checked first: one that is missing or was
    not finished, or a table that is not what was written, raises an error.
    """
    storage = _Storage(spark, folder)
    if not storage.exists(f"{folder}/{MANIFEST}"):
        raise SnapshotMissingError(f"no finished backup at {folder}")
    if storage.exists(target):
        raise FileExistsError(target)
    written = {tuple(r) for r in spark.read.parquet(f"{folder}/{MANIFEST}").collect()}
    folders = sorted({name.split("/")[0] for name, _, _ in written})
    damaged = written ^ {tuple(r) for r in _contents(spark, folder, folders).collect()}
    if damaged:
        raise BackupDamagedError(", ".join(sorted({name for name, _, _ in damaged})))
    for name in folders:
        _copy_tables(spark, f"{folder}/{name}", f"{target}/{name}")
    _copy_checkpoints(storage, folder, target)
