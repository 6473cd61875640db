"""Jobs without an exact SQL statement: error bounds, round trips and copies."""

import math
import os

import pytest
from pyspark.sql import functions as F

from rivulet.model import ORDERS
from rivulet.operators import records
from rivulet.plans import changelog, maintenance, shop
from rivulet.sinks import snapshots
from tests.compare import duck


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    exact = dict(
        duck(d).execute("SELECT order_date, count(DISTINCT customer_id) FROM shop_orders GROUP BY 1").fetchall()
    )
    got = shop.approx_daily_distinct_customers(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[r.order_date]
        assert math.floor(0.95 * n) <= r.distinct_customers <= math.ceil(1.05 * n)


def test_quantiles_within_one_percent_of_rank(spark, odd):
    amounts = {}
    for month, amount in duck(odd).execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), total_amount FROM shop_orders"
    ).fetchall():
        amounts.setdefault(month, []).append(amount)
    for r in shop.approx_order_amount_quantiles(spark, odd).collect():
        values = sorted(amounts[r.month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values and lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_published_records_decode_back_to_the_orders(spark, sf0001):
    published = changelog.publish_json_records(spark, sf0001)
    frames = published.select(
        "key", "value", "topic", "partition", F.col("order_id").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    landed = records.land(frames, ORDERS).select("order_id", "customer_id", F.to_date("order_date").alias("order_date"), "total_amount")
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    assert sorted(landed.collect()) == sorted(orders.collect())
    keys = published.groupBy("order_id").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert keys.count() == 0
    assert published.where(F.col("key") != F.concat(F.lit('{"order_id":'), F.col("order_id").cast("string"), F.lit("}")).cast("binary")).count() == 0


def test_backup_copies_equal_sources_and_checksums_track_values(spark, sf0001):
    folder, manifest = maintenance.snapshot_operational(spark, sf0001)
    rows = {r.table_name: r for r in manifest.collect()}
    assert set(rows) == {"customers", "products", "orders", "order_items"}
    for name, (table, _) in maintenance.OPERATIONAL.items():
        source = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet"))
        copy = spark.read.parquet(f"{folder}/{name}")
        assert sorted(copy.collect()) == sorted(source.collect())
        assert rows[name].row_count == source.count()
    products = spark.read.parquet(os.path.join(sf0001, "shop_products.parquet"))
    shuffled = products.orderBy(F.rand(7)).repartition(3)
    changed = products.withColumn("stock", F.when(F.col("product_id") == 1, F.col("stock") + 1).otherwise(F.col("stock")))
    same = snapshots.fingerprint(shuffled).first().checksum
    assert same == rows["products"].checksum
    assert snapshots.fingerprint(changed).first().checksum != same


def test_restore_of_a_missing_snapshot_fails(spark, tmp_path):
    with pytest.raises(snapshots.SnapshotMissingError):
        maintenance.table_restore(spark, str(tmp_path / "nothing-here"))
