"""What the change log said at earlier moments: restated daily figures and month-end stock values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.dates import utc_date
from rivulet.functions.json_records import decoded_columns, key_id, parse_value
from rivulet.functions.money import sum_lines
from rivulet.model import ORDERS, PRODUCTS, RECORD_ID
from rivulet.operators.commerce import daily_order_sums, metrics_of_sums
from rivulet.operators.records import landed_rows


def metrics_revisions(frames: DataFrame) -> DataFrame:
    """The daily order metrics as they stood on each day on which a record changed them.

    One row per order day and UTC day of arrival (``reported_on``), over all
    records of that order day that had arrived by then. Records are first added
    up per pair of days, so the running totals see one row for each.
    """
    rows = landed_rows(frames, ORDERS, keep=("timestamp",))
    arrived = utc_date(F.col("timestamp").cast("timestamp")).alias("reported_on")
    rows = rows.select(*RECORD_ID, "order_id", "order_date", "total_amount", arrived).dropDuplicates(RECORD_ID)
    so_far = Window.partitionBy("window_start").orderBy("reported_on")
    sums = daily_order_sums(rows, "reported_on")
    sums = sums.withColumns({c: F.sum(c).over(so_far) for c in ("order_count", "exact", "beyond")})
    return metrics_of_sums(sums, "reported_on").select(
        utc_date(F.col("window_start")).alias("order_day"), "reported_on", "order_count", "total_sales"
    )


def month_end_stock_value(frames: DataFrame) -> DataFrame:
    """Products, units and their value per category at the end of every UTC month the log covers.

    In force at a month's end is, among a product's records up to then, the one
    with the highest offset; after a tombstone the product does not count. Each
    product is reduced to one record a month before months without a record
    are filled in, so a product with many changes costs no more than others.
    """
    parsed = parse_value(F.col("value"), PRODUCTS)
    row = dict(zip(PRODUCTS.column_names, decoded_columns(parsed, PRODUCTS)))
    counts = F.col("value").isNull() | parsed.isNotNull()
    entry = F.struct("offset", F.col("value").isNull().alias("deleted"), *[row[c].alias(c) for c in ("category", "price", "stock")])
    month = F.trunc(utc_date(F.col("timestamp").cast("timestamp")), "month")
    monthly = (
        frames.where(F.col("topic") == PRODUCTS.topic)
        .select(key_id(F.col("key")).alias("product_id"), month.alias("month"), F.when(counts, F.col("offset")).alias("_rank"), entry.alias("_e"))
        .groupBy("product_id", "month")
        .agg(F.max_by("_e", "_rank").alias("_e"))
        .where(F.col("product_id").isNotNull() & F.col("_e").isNotNull())
    )
    by_month = Window.partitionBy("product_id").orderBy("month")
    in_force = monthly.select(F.max("_e").over(by_month).alias("_e"), "month", F.lead("month").over(by_month).alias("_next"))
    in_force = in_force.select("month", "_next", "_e.deleted", "_e.category", "_e.price", "_e.stock").where("not deleted")
    last = monthly.agg(F.max("month").alias("_last"))  # a single row
    until = F.coalesce(F.add_months("_next", -1), F.col("_last"))
    months = F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
    filled = in_force.join(F.broadcast(last)).withColumn("month", months)
    return filled.groupBy(F.last_day("month").alias("month_end"), "category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock").alias("units"),
        sum_lines(F.col("price"), F.col("stock")).alias("stock_value"),
    )
