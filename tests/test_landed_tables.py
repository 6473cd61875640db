"""Landed tables take each record once, however late it comes again."""

import json

from rivulet.model import PRODUCTS
from rivulet.operators import records
from rivulet.sinks import landed
from rivulet.sources.tables import table_path
from rivulet.streaming import jobs

FRAME = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _frames(spark, places):
    """Made-up product records at the given (partition, offset) places."""
    rows = []
    for partition, offset in places:
        value = {"product_id": offset, "name": f"n{partition}", "category": "c", "price": 1.5, "stock": 2}
        rows.append((b"{}", json.dumps(value).encode(), PRODUCTS.topic, partition, offset, None, 0))
    return spark.createDataFrame(rows, FRAME)


def _land(spark, path, places):
    frames = _frames(spark, places)
    landed.append_new(records.landed_rows(frames, PRODUCTS), frames, path, span=10)


def _places(spark, path):
    return sorted((r.partition, r.offset) for r in landed.read_landed(spark, path).collect())


def test_replays_land_once_and_lagging_partitions_lose_nothing(spark, tmp_path):
    path = str(tmp_path / "products")
    landed.create_if_missing(spark, path, records.landed_rows(_frames(spark, [(0, 1)]), PRODUCTS).drop("topic").schema)
    assert _places(spark, path) == []
    _land(spark, path, [(0, 1), (0, 1), (0, 55)])
    _land(spark, path, [(0, 100), (0, 101)])
    # A replay from the first batch, and a partition that is far behind.
    last = [(0, 1), (0, 102), (1, 1), (1, 55)]
    _land(spark, path, last)
    want = [(0, 1), (0, 55), (0, 100), (0, 101), (0, 102), (1, 1), (1, 55)]
    assert _places(spark, path) == want
    # The same micro-batch run again, and one without any new record.
    _land(spark, path, last)
    _land(spark, path, [(0, 55)])
    assert _places(spark, path) == want


def test_all_streams_run_on_one_given_source_with_previews(spark, sf0001, tmp_path, capfd):
    frames = jobs.log_stream(spark, sf0001)
    started = jobs.start_change_streams(frames, str(tmp_path / "lake"), trigger={"availableNow": True}, previews=True)
    assert len(started) == 10
    jobs.await_all(spark, started)
    log = spark.read.parquet(table_path(sf0001, "change_records"))
    for spec in jobs.LANDED:
        want = records.landed_rows(log, spec).select("partition", "offset").distinct().count()
        assert landed.read_landed(spark, str(tmp_path / "lake" / spec.name)).count() == want > 0
