"""Alerts for products whose stock falls below a level, from the products topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json_records import decoded_columns, parse_value
from rivulet.model import PRODUCTS, RECORD_ID
from rivulet.operators.cdc import OFFSET_BUCKET, log_entries
from rivulet.operators.sequences import next_within_key

LOW_STOCK = 10


def stock_levels(frames: DataFrame) -> DataFrame:
    """The records that tell a stock level (or, with ``stock`` NULL, a product's end) with their identity."""
    stock = dict(zip(PRODUCTS.column_names, decoded_columns(parse_value(F.col("value"), PRODUCTS), PRODUCTS)))["stock"]
    levels = log_entries(frames, PRODUCTS).select(
        "product_id", stock.alias("stock"), F.col("value").isNull().alias("ended"), F.col("timestamp").cast("timestamp").alias("at"), *RECORD_ID
    )
    return levels.where("product_id is not null and (ended or stock is not null)").drop("ended")


def low_stock_alerts(levels: DataFrame, limit: int = LOW_STOCK) -> DataFrame:
    """One row per fall below ``limit``: the level before was ``limit`` or more, or there was none.

    ``levels`` hold each record once; they are taken in offset order, whatever order they arrived in.
    """
    backwards = levels.withColumn("_back", -F.col("offset"))
    bucket = F.floor(F.col("_back") / F.lit(OFFSET_BUCKET))
    linked = next_within_key(backwards, "product_id", "_back", ["stock"], bucket, prefix="previous_")
    fell = (F.col("stock") < limit) & F.coalesce(F.col("previous_stock") >= limit, F.lit(True))
    return linked.where(fell).select("product_id", "offset", "stock", "previous_stock", F.col("at").alias("alerted_at"))
