"""Batch jobs over the change log (``change_records``: JSON records of the four topics).

Each job takes a session and the folder holding ``change_records.parquet``
(and, where named, the operational tables) and returns a DataFrame. Jobs
that write tables do so under a fresh folder of the shared working root
and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import ORDER_ITEMS, ORDERS, PRODUCTS
from rivulet.operators import cdc, commerce, history, order_mart, quality, records
from rivulet.runtime import fresh_folder, materialize, utc_job
from rivulet.sinks import landed
from rivulet.sinks.lake import Lake
from rivulet.sources.tables import read_operational, table_path
from rivulet.sources.topics import only_topics, read_records


def change_log(spark: SparkSession, data_dir: str, *, decoding: bool = True) -> DataFrame:
    """The JSON change log; jobs that decode values get it spread over the cores."""
    return read_records(spark, table_path(data_dir, "change_records"), rebalance=decoding)


@utc_job
def cdc_tombstones(spark: SparkSession, data_dir: str, keep_tombstones: bool = True) -> DataFrame:
    """Every distinct record with its key id and whether it deletes the key."""
    return records.tombstones(change_log(spark, data_dir, decoding=False), keep=keep_tombstones)


@utc_job
def cdc_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current products table rebuilt from the products topic."""
    return cdc.latest_state(change_log(spark, data_dir), PRODUCTS)


STATE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


@utc_job
def upsert_latest_state(spark: SparkSession, data_dir: str, cutoff: dt.datetime = STATE_CUTOFF) -> DataFrame:
    """Merge the products records from ``cutoff`` on into the state built from the earlier ones.

    The state table lives in a fresh folder; the merge rewrites the buckets of
    the keys it touches.
    """
    log = only_topics(change_log(spark, data_dir), [PRODUCTS.topic])
    before = F.col("timestamp") < F.lit(cutoff)
    lake = Lake(spark, fresh_folder(spark, "products-state"))
    lake.create({"products": order_mart.state_schema(PRODUCTS)})
    for part in (before, ~before):
        lake.update(lambda change, part=part: order_mart.merge_records(change, log.where(part), PRODUCTS))
    return cdc.current_rows(lake.read("products"))


@utc_job
def decode_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land good order records and send undecodable ones to a dead-letter table; return the dead letters.

    One pass writes both: the marked records are written partitioned by
    outcome, ``rejected=false`` holding the landed rows and
    ``rejected=true`` the dead letters with their text.
    """
    log = only_topics(change_log(spark, data_dir), [ORDERS.topic])
    out = fresh_folder(spark, "orders-dead-letter")
    marked = records.split_dead_letter(log, ORDERS)
    marked.write.partitionBy("rejected").parquet(out)
    written = spark.read.schema(marked.schema).parquet(out)
    return written.where(F.col("rejected")).select("partition", "offset", "raw_value")


@utc_job
def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the operational products table with the state rebuilt from the landed log."""
    source = read_operational(spark, data_dir, "shop_products", PRODUCTS)
    lake = cdc.latest_state(change_log(spark, data_dir), PRODUCTS).drop("offset")
    return quality.reconcile(source, lake, PRODUCTS.key, PRODUCTS.column_names)


@utc_job
def cdc_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events turning the earlier products copy into the current products table."""
    old = read_operational(spark, data_dir, "prior_products", PRODUCTS)
    new = read_operational(spark, data_dir, "shop_products", PRODUCTS)
    return cdc.capture(old, new, PRODUCTS)


@utc_job
def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """New row images of the product change envelopes, deletes dropped."""
    old = read_operational(spark, data_dir, "prior_products", PRODUCTS)
    new = read_operational(spark, data_dir, "shop_products", PRODUCTS)
    return cdc.unwrap(cdc.capture_envelopes(old, new, PRODUCTS))


@utc_job
def topic_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, tombstones and time range."""
    return records.offset_summary(change_log(spark, data_dir, decoding=False))


@utc_job
def unknown_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of change records that their topic's schema does not declare."""
    return records.unknown_fields(change_log(spark, data_dir))


@utc_job
def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records delivered more than once."""
    return records.replayed(change_log(spark, data_dir, decoding=False))


@utc_job
def late_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that reached the log two or more days after their order day."""
    return records.late_records(only_topics(change_log(spark, data_dir), [ORDERS.topic]))


@utc_job
def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price and stock version of each product with the time range it was current."""
    log = only_topics(change_log(spark, data_dir), [PRODUCTS.topic])
    return cdc.version_history(log, PRODUCTS, ("price", "stock"))


@utc_job
def current_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order metrics over the current orders rebuilt from the log (each order counted once)."""
    log = only_topics(change_log(spark, data_dir), [ORDERS.topic])
    # Orders are counted by the id decoded from the value, not the record key.
    orders = cdc.latest_state(log, ORDERS, key_from_value=True)
    return commerce.daily_order_metrics(orders)


@utc_job
def daily_metrics_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily order metrics as reported on each earlier day, showing how late orders changed them."""
    return history.metrics_revisions(change_log(spark, data_dir))


@utc_job
def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the stock of each product category was worth at every month's end."""
    return history.month_end_stock_value(change_log(spark, data_dir))


@utc_job
def publish_json_records(spark: SparkSession, data_dir: str, partitions: int = 6) -> DataFrame:
    """Orders rendered as JSON change records (key, value) for the orders topic."""
    orders = read_operational(spark, data_dir, "shop_orders", ORDERS)
    return records.render_records(orders, ORDERS, partitions)


@utc_job
def daily_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and UTC day of the record time: distinct records, tombstones and distinct keys."""
    return records.daily_volume(change_log(spark, data_dir, decoding=False))


@utc_job
def price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order item was charged, beside its product's price in the log at that moment."""
    return cdc.price_at_sale(only_topics(change_log(spark, data_dir), [ORDER_ITEMS.topic, PRODUCTS.topic]))


@utc_job
def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order records that decode, then the rejected ones that can be repaired; return the latter.

    What stays rejected goes to a quarantine table with its reason. The
    landed table takes each record once, so repairing again adds nothing.
    """
    run = fresh_folder(spark, "orders-repaired")
    marked = materialize(records.split_dead_letter(only_topics(change_log(spark, data_dir), [ORDERS.topic]), ORDERS), spark, "orders-marked")
    tried = materialize(records.repair_rejected(marked.where("rejected"), ORDERS), spark, "orders-tried")
    row = [*ORDERS.column_names, "partition", "offset"]
    landed.create_if_missing(spark, f"{run}/orders", marked.select(row).schema)
    repaired = tried.where("reason is null")
    for part in (marked.where("not rejected"), repaired):
        rows = part.select(*row, F.lit(ORDERS.topic).alias("topic"))
        landed.append_new(rows, rows, f"{run}/orders")
    tried.where("reason is not null").select("partition", "offset", "raw_value", "reason").write.parquet(f"{run}/quarantine")
    orders = landed.read_landed(spark, f"{run}/orders").join(repaired, ["partition", "offset"], "left_semi")
    return orders.select("partition", "offset", *ORDERS.column_names)
