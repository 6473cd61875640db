"""Where jobs keep their durable working files.

Streaming checkpoints, landed tables written by a run and tables written to
cut lineage live under the shared folder the cluster names in
``spark.checkpoint.dir``. A job never invents a machine-local folder on a
cluster: only a local-mode session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder (``spark.checkpoint.dir``, or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints "
                "and landed tables"
            )
        root = tempfile.mkdtemp(prefix="rivulet-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/rivulet/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write a DataFrame to a fresh folder under the shared root and read it back.

    Cuts lineage so that a lost executor recomputes from the written files,
    not from the whole upstream plan.
    """
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch input over the session's cores when its scan yields fewer splits.

    A log stored as a few large Parquet row groups scans in a few tasks;
    the per-record decoding after it should not. On inputs that already
    scan in many splits this returns the frame unchanged (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def utc_job(fn):
    """Run a job with the session time zone set to UTC.

    Business days, daily windows and landed timestamps are UTC throughout;
    with the session in UTC, the timestamps a caller collects or writes show
    those days as they are computed.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        if spark.conf.get("spark.sql.session.timeZone") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        return fn(spark, *args, **kwargs)

    return run
