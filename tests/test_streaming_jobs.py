"""Streaming jobs: final tables equal their reference SQL in one micro-batch and in several."""

import os

import pyarrow.parquet as pq
import pytest
from rivulet.streaming import jobs

STREAM_JOBS = {
    "stream_low_stock_alerts": jobs.stream_low_stock_alerts,
    "stream_order_totals": jobs.stream_order_totals,
    "stream_order_mart": jobs.stream_order_mart,
    "ingest_customers": jobs.ingest_customers,
    "ingest_products": jobs.ingest_products,
    "ingest_orders": jobs.ingest_orders,
    "ingest_order_items": jobs.ingest_order_items,
    "stream_daily_metrics": jobs.stream_daily_metrics,
    "stream_latest_state": jobs.stream_latest_state,
    "stream_stock_ledger": jobs.stream_stock_ledger,
    "stream_price_order_items": jobs.stream_price_order_items,
    "run_change_streams": jobs.run_change_streams,
}


@pytest.fixture(scope="module")
def split_odd(odd, tmp_path_factory):
    """The odd tables with the change log and the stock moves each cut into four files in row order."""
    folder = tmp_path_factory.mktemp("split")
    for name in os.listdir(odd):
        table = pq.read_table(os.path.join(odd, name))
        if name in ("change_records.parquet", "stock_moves.parquet"):
            step = -(-table.num_rows // 4)
            for i in range(4):
                (folder / name).mkdir(exist_ok=True)
                part = folder / name / f"part-{i}.parquet"
                pq.write_table(table.slice(i * step, step), part)
                os.utime(part, (1_700_000_000 + i, 1_700_000_000 + i))
        else:
            pq.write_table(table, folder / name)
    return str(folder)


def test_a_failing_query_ends_the_run_with_an_error(spark, tmp_path, sf0001):
    # A made-up, unreadable log file: every query reading it fails.
    (tmp_path / "change_records.parquet").write_bytes(b"this is not a parquet file")
    with pytest.raises(Exception):
        jobs.run_change_streams(spark, str(tmp_path))
    assert not [q for q in spark.streams.active if q.isActive]
    # The earlier failure does not leak into the next run in the same session.
    assert jobs.ingest_orders(spark, sf0001).count() == 520
