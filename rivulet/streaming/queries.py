"""Streaming queries over record frames.

Every query reads a stream of record frames (from Kafka in production, or
from Parquet files arriving in a folder) and keeps its own checkpoint, so a
stopped query restarts where it left off. Records the log delivered more
than once count once, however late they come again: with its results a query
keeps the ranges of offsets it has taken (``rivulet.operators.offsets``), and
both change together. A micro-batch that is run again therefore changes nothing.

Results are tables that are changed by swapping files (``rivulet.sinks.lake``),
or Delta tables with ``fmt="delta"`` where that is installed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.model import ORDER_ITEMS, ORDERS, PRODUCTS, RECORD_ID, TableSpec
from rivulet.operators import cdc, commerce, ledger, offsets, order_mart, records, stock_alerts
from rivulet.operators.joins import skew_join
from rivulet.runtime import spread
from rivulet.sinks import landed
from rivulet.streaming.decoding import JSON, REJECTED, Decoding

DAY_WATERMARK = "1 day"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_landing(
    frames: DataFrame,
    spec: TableSpec,
    path: str,
    checkpoint: str,
    *,
    decoding: Decoding = JSON,
    trigger: dict | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> StreamingQuery:
    """Land one topic as an append-only table: decoded rows with partition and offset.

    Where ``decoding`` rejects records, they are kept with their reason in the
    table ``rejected`` at the same path. With ``fmt="delta"`` (or another
    format) only rows land, and the stream's state remembers every record.
    """
    if fmt == "parquet":
        topic = frames.where(F.col("topic") == spec.topic)
        tables = {landed.ROWS: decoding.rows(frames, spec)}
        if decoding.split:
            tables = {name: part(decoding.decode(frames, spec)) for name, part in decoding.split(spec).items()}
        schemas = {name: T.StructType([f for f in rows.schema if f.name != "topic"]) for name, rows in tables.items()}
        landed.create_if_missing(frames.sparkSession, path, schemas.pop(landed.ROWS), **schemas)

        def land_batch(df: DataFrame, batch_id: int) -> None:
            split = decoding.split(spec) if decoding.split else None
            landed.append_new(decoding.decode(spread(df), spec), df, path, split=split)

        writer = topic.writeStream.foreachBatch(land_batch)
    else:
        distinct = decoding.rows(frames, spec).dropDuplicates(RECORD_ID).drop("topic", landed.RECORD_KEY)
        writer = distinct.writeStream.format(fmt).outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def start_preview(
    df: DataFrame, *, num_rows: int = 20, output_mode: str = "append", trigger: dict | None = None
) -> StreamingQuery:
    """Show each micro-batch of a stream on the console, untruncated, at most ``num_rows`` rows."""
    writer = (
        df.writeStream.format("console")
        .outputMode(output_mode)
        .option("truncate", "false")
        .option("numRows", str(num_rows))
    )
    return _trigger(writer, trigger).start()


def daily_metrics_stream(frames: DataFrame, decoding: Decoding = JSON, *, closing: bool = False) -> DataFrame:
    """Daily order metrics over the distinct orders records, kept in the stream's own state.

    With ``closing``, for update and append mode, a day closes one day after
    it ends; later records for it are dropped, and what was remembered to tell
    replays goes with it. Otherwise every record's identity is remembered, as a
    replay may come at any time.
    """
    rows = decoding.rows(frames, ORDERS)
    if closing:
        days = rows.withWatermark("order_date", DAY_WATERMARK).where(F.col("order_date").isNotNull())
        # The window's end decides both when a record is late and when its identity is forgotten.
        days = days.withColumn("w", F.window("order_date", "1 day"))
        return commerce.metrics_by_window(days.dropDuplicates([*RECORD_ID, "w"]))
    rows = rows.dropDuplicates(RECORD_ID).withWatermark("order_date", DAY_WATERMARK)
    return commerce.daily_order_metrics(rows, "order_date")


METRICS = "metrics"


STATE = "state"


LEDGER_TABLES = {
    "moves": "move_id long, product_id long, moved_at timestamp, delta int, block timestamp, sum_so_far long, low_so_far long",
    "blocks": "product_id long, block timestamp, total long, low long",
    "opening": "product_id long, stock int",
}


def stamp_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Landed order items with ``price`` replaced by the product's current price (NULL if unknown)."""
    prices = products.select("product_id", F.col("price").alias("_current"))
    joined = skew_join(items.drop("price"), prices, "product_id", "left", salt_on="offset")
    return joined.select(
        "id", "order_id", "product_id", "quantity", F.col("_current").alias("price"), *RECORD_ID
    )


def start_priced_items(
    frames: DataFrame,
    products: DataFrame,
    path: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land order items stamped with the current product price from a static products table.

    Each micro-batch is joined with the products table (salted on hot
    products); records that the table at ``path`` holds already keep the
    price they were landed with.
    """
    items = frames.where(F.col("topic") == ORDER_ITEMS.topic)

    def priced(df: DataFrame) -> DataFrame:
        return stamp_prices(records.landed_rows(df, ORDER_ITEMS), products)

    empty = frames.sparkSession.createDataFrame([], frames.schema)
    landed.create_if_missing(frames.sparkSession, path, priced(empty).drop("topic").schema)

    def price_batch(df: DataFrame, batch_id: int) -> None:
        landed.append_new(priced(df), df, path)

    writer = items.writeStream.foreachBatch(price_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_low_stock_alerts(spark, base: str) -> DataFrame:
    """All alerts as last stated for each product."""
    stated = spark.read.parquet(f"{base}/alerts")
    last = stated.groupBy("product_id").agg(F.max("batch").alias("batch"))
    return stated.join(last, ["product_id", "batch"]).where(F.col("offset").isNotNull()).drop("batch")
