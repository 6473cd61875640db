"""Corrections for changes that never reached the log.

Where capture missed changes, the state that the log gives differs from the
database. What differs is sent again as ordinary records, the newest of their
keys, so every stream that follows the log comes right by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json_records import key_id, render_key, render_value
from rivulet.model import RECORD_FRAME, SPECS, TableSpec
from rivulet.operators import cdc
from rivulet.operators.tables import global_rank
from rivulet.runtime import materialize
from rivulet.sources.topics import read_records


def corrections(log: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Key, value and topic of the records that turn one topic's current state into ``source``.

    ``op`` tells a row missing from the lake (c), one the database no longer has
    (d, a tombstone) and one that differs (u). Both sides are one row per
    key, and only those that differ are rendered.
    """
    events = cdc.capture_envelopes(cdc.latest_state(log, spec), source, spec)
    image = render_value(spec, {c: F.col("after").getField(c) for c in spec.column_names})
    found = events.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).alias("row_id"),
        "op",
        F.lit(spec.topic).alias("topic"),
        render_key(spec, F.col(spec.key)).alias("key"),
        F.when(F.col("op") != "d", image).alias("value"),
    )
    # A key stays in the partition that has its earlier records.
    known = log.where(F.col("topic") == spec.topic).groupBy(key_id(F.col("key")).alias("row_id")).agg(F.max("partition").alias("home"))
    return found.join(known, "row_id", "left")


def append_corrections(spark: SparkSession, log_path: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Append to a log stored as files what brings each named table in line with its source.

    Returns ``table_name``, ``row_id`` and ``op`` of each record appended. The
    offsets lie above all earlier ones of their topic. All records appear at once; a run that is
    repeated appends only what is still missing.
    """
    log = read_records(spark, log_path)
    found = reduce(DataFrame.unionByName, [corrections(log, source, SPECS[name]) for name, source in sources.items()])
    ends = log.groupBy("topic").agg(F.max("offset").alias("end"), (F.max("partition") + 1).alias("partitions"))  # one row per topic
    placed = global_rank(found, ["topic", "row_id"]).join(F.broadcast(ends), "topic", "left")
    spread = F.pmod(F.xxhash64("row_id"), F.coalesce("partitions", F.lit(1)))
    records = placed.withColumns(
        {
            "partition": F.coalesce("home", spread).cast("int"),
            "offset": F.coalesce("end", F.lit(-1)) + F.col("rank"),
            "timestamp": F.current_timestamp(),
            "timestampType": F.lit(0),
        }
    )
    # Written apart first, as the log they are worked out from is about to change.
    records = materialize(records.select("table_name", "row_id", "op", *RECORD_FRAME.names), spark, "corrections")
    if records.take(1):
        records.select(*RECORD_FRAME.names).write.mode("append").parquet(log_path)
    return records.select("table_name", "row_id", "op")
