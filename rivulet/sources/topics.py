"""Record frames: the rows of a message log topic.

A record frame has the columns Spark's Kafka source delivers (key, value,
topic, partition, offset, timestamp, timestampType). In production the
frames come from ``format("kafka")``; offline, a topic is a Parquet folder
of frames, read as a batch or as a file stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import RECORD_FRAME
from rivulet.runtime import spread


def _conform(frames: DataFrame) -> DataFrame:
    return frames.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_FRAME.fields])


def read_records(spark: SparkSession, path: str, *, rebalance: bool = True) -> DataFrame:
    """Record frames stored as Parquet (a file or a folder), as a batch.

    With ``rebalance`` (for jobs that decode every value) the frames are
    spread over the session's cores when the files scan in fewer splits.
    """
    frames = spark.read.parquet(path)
    return _conform(spread(frames) if rebalance else frames)


def only_topics(frames: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Frames of the listed topics: one read serving several topics (pushed to the scan)."""
    topics = list(topics)
    if len(topics) == 1:
        return frames.where(F.col("topic") == topics[0])
    return frames.where(F.col("topic").isin(topics))


def stream_records(
    spark: SparkSession,
    folder: str,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Record frames arriving as Parquet files in ``folder`` (and its subfolders with
    ``recursive``), as a stream from the first file."""
    reader = spark.readStream.schema(RECORD_FRAME)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _conform(reader.parquet(folder))


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str],
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Record frames of one or more Kafka topics, as a stream (needs the Kafka connector).

    ``min_partitions`` splits large topic partitions over more tasks, so that
    decoding is not limited to the topic's partition count.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return _conform(reader.load())
