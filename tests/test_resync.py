"""Corrections appended to the log bring its state, and the streams that follow it, in line with the database."""

import os

from rivulet.model import SPECS
from rivulet.operators import cdc
from rivulet.sinks import landed, resync
from rivulet.sources.tables import read_operational
from rivulet.sources.topics import read_records, stream_records
from rivulet.streaming import jobs, queries


def test_resync_between_two_runs_of_the_streams(spark, sf0001, tmp_path):
    log, run = str(tmp_path / "log"), str(tmp_path)
    read_records(spark, os.path.join(sf0001, "change_records.parquet")).write.parquet(log)
    shop = {n: read_operational(spark, sf0001, f"shop_{n}", s) for n, s in SPECS.items()}
    shop["products"] = shop["products"].where("product_id % 3 != 0")  # deletes that the log has missed

    def land():
        frames = stream_records(spark, log)
        jobs.await_all(spark, [queries.start_landing(frames, s, f"{run}/{n}", f"{run}/checkpoints/{n}") for n, s in SPECS.items()])
        return {n: landed.read_landed(spark, f"{run}/{n}").count() for n in SPECS}

    before = land()
    found = resync.append_corrections(spark, log, shop)
    added = {r.table_name: r["count"] for r in found.groupBy("table_name").count().collect()}
    assert {r.op for r in found.select("op").distinct().collect()} == {"c", "d", "u"}
    assert land() == {n: before[n] + added.get(n, 0) for n in SPECS}
    files = set(os.listdir(log))
    assert resync.append_corrections(spark, log, shop).count() == 0 and set(os.listdir(log)) == files
    for name, spec in SPECS.items():
        state = cdc.latest_state(read_records(spark, log), spec).select(*spec.column_names)
        assert state.exceptAll(shop[name]).count() == shop[name].exceptAll(state).count() == 0
