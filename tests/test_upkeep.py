"""Compaction, erasure, backup and stops of running streams, between rounds of arriving records."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F
from rivulet.sinks import recovery
from rivulet.sinks.snapshots import SnapshotMissingError
from rivulet.sources.topics import stream_records
from rivulet.streaming import jobs, queries


def arrive(spark, log, source, part, parts):
    """Add one part of a log to the folder that streams read."""
    chosen = log.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(parts)) == part)
    chosen.write.parquet(f"{source}/round-{part}")


def tables_of(spark, lake):
    return {n: sorted(map(str, jobs.read_written(spark, f"{lake}/{n}").collect())) for n in (*[s.name for s in jobs.LANDED], "order_metrics")}


@pytest.fixture(scope="module")
def log(spark, odd):
    return spark.read.parquet(os.path.join(odd, "change_records.parquet"))


@pytest.fixture(scope="module")
def whole(spark, odd, tmp_path_factory):
    """The tables after one run over the whole log."""
    out = str(tmp_path_factory.mktemp("whole") / "lake")
    jobs.await_all(spark, jobs.start_change_streams(jobs.log_stream(spark, odd), out))
    return tables_of(spark, out)


def test_streams_go_on_from_a_restored_backup(spark, log, whole, tmp_path):
    source = str(tmp_path / "log")

    def run(lake):
        jobs.await_all(spark, jobs.start_change_streams(stream_records(spark, source, recursive=True), lake))

    arrive(spark, log, source, 0, 2)
    run(str(tmp_path / "lake"))
    backup = recovery.back_up(spark, str(tmp_path / "lake"), str(tmp_path / "backups"))
    kept = tables_of(spark, backup)
    arrive(spark, log, source, 1, 2)
    run(str(tmp_path / "lake"))
    for place in ("one", "two"):
        recovery.restore(spark, backup, str(tmp_path / place))
        assert tables_of(spark, str(tmp_path / place)) == kept
    run(str(tmp_path / "one"))
    assert tables_of(spark, str(tmp_path / "one")) == whole and kept != whole
    assert tables_of(spark, backup) == kept
    with pytest.raises(FileExistsError):
        recovery.restore(spark, backup, str(tmp_path / "one"))
    with pytest.raises(SnapshotMissingError):
        recovery.restore(spark, str(tmp_path / "backups" / "none"), str(tmp_path / "three"))
