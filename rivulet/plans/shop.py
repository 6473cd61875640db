"""Batch jobs over the shop's operational tables.

Each job takes a session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame; nothing is
collected. The operational tables are ``shop_customers``, ``shop_products``,
``prior_products`` (an earlier copy of the products table), ``shop_orders``,
``shop_order_items`` and ``stock_moves`` (requested stock changes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from rivulet.operators import commerce, ledger, tables
from rivulet.runtime import utc_job
from rivulet.sources.tables import read_operational, read_table


def _customers(spark, d):
    return read_operational(spark, d, "shop_customers", CUSTOMERS)


def _products(spark, d):
    return read_operational(spark, d, "shop_products", PRODUCTS)


def _prior_products(spark, d):
    return read_operational(spark, d, "prior_products", PRODUCTS)


def _orders(spark, d):
    return read_operational(spark, d, "shop_orders", ORDERS)


def _items(spark, d):
    return read_operational(spark, d, "shop_order_items", ORDER_ITEMS)


@utc_job
def daily_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and sales per UTC day of the orders table (batch form of the streaming metrics)."""
    return commerce.daily_order_metrics(_orders(spark, data_dir))


@utc_job
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total from its items (unit price times quantity) and its number of items."""
    return commerce.order_totals(_items(spark, data_dir))


@utc_job
def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their orders, customers without orders included."""
    return commerce.customer_orders(_customers(spark, data_dir), _orders(spark, data_dir))


@utc_job
def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items with their order's customer and date and their product's name, category and price."""
    return commerce.order_lines(_items(spark, data_dir), _orders(spark, data_dir), _products(spark, data_dir))


@utc_job
def price_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items stamped with the product's current unit price."""
    return commerce.price_order_items(_items(spark, data_dir), _products(spark, data_dir))


@utc_job
def orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that have no order items."""
    return commerce.orders_without_items(_orders(spark, data_dir), _items(spark, data_dir))


@utc_job
def price_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items sold at a unit price other than the product's current price."""
    return commerce.price_drift(_items(spark, data_dir), _products(spark, data_dir))


@utc_job
def order_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose recorded total disagrees with their items, or that have no items."""
    return commerce.order_total_mismatch(_orders(spark, data_dir), _items(spark, data_dir))


@utc_job
def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: number of orders, total spent, first and last order dates."""
    return commerce.customer_lifetime_value(_customers(spark, data_dir), _orders(spark, data_dir))


@utc_job
def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and orders per product category and order day."""
    lines = commerce.order_lines(_items(spark, data_dir), _orders(spark, data_dir), _products(spark, data_dir))
    return commerce.category_daily_sales(lines)


@utc_job
def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue over all order items."""
    return commerce.top_products_by_revenue(_items(spark, data_dir), _products(spark, data_dir), k=10)


@utc_job
def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per day (HyperLogLog++), with exact order counts."""
    return commerce.approx_daily_distinct_customers(_orders(spark, data_dir))


@utc_job
def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of order totals per month."""
    return commerce.approx_order_amount_quantiles(_orders(spark, data_dir))


@utc_job
def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly registration cohorts and how many of their customers ordered in each month."""
    return commerce.customer_cohorts(_customers(spark, data_dir), _orders(spark, data_dir))


@utc_job
def stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock level after each requested change, floored at zero, opening at the earlier product copy."""
    moves = ledger.distinct_moves(read_table(spark, data_dir, "stock_moves"))
    return ledger.stock_ledger(moves, _prior_products(spark, data_dir))


@utc_job
def stockout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: how often stock changes emptied it, when it first ran out, and its final level."""
    return ledger.stockout_report(stock_ledger(spark, data_dir))


@utc_job
def top_by_key(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k orders with the highest order id."""
    return tables.top_by_key(_orders(spark, data_dir), "order_id", k)


@utc_job
def sample_rows(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of up to n products."""
    return tables.sample_rows(_products(spark, data_dir), "product_id", n, seed)


NEW_ORDERS_FROM = dt.date(2024, 1, 1)


@utc_job
def assign_ids(spark: SparkSession, data_dir: str, new_from: dt.date = NEW_ORDERS_FROM) -> DataFrame:
    """Dense new order ids for orders dated on or after ``new_from``, following the earlier orders' ids.

    The earlier orders stand for the rows already in the table and the later
    ones for rows being inserted; new rows are numbered by
    (order_date, customer_id, total_amount, old id).
    """
    orders = _orders(spark, data_dir)
    cutoff = F.lit(new_from).cast("date")
    existing = orders.where(F.col("order_date") < cutoff)
    new_rows = orders.where(~(F.col("order_date") < cutoff) | F.col("order_date").isNull()).select(
        F.col("order_id").alias("old_order_id"), "order_date", "customer_id", "total_amount"
    )
    ranked = tables.assign_ids(
        existing, new_rows, "order_id", ["order_date", "customer_id", "total_amount", "old_order_id"]
    )
    return ranked.select("old_order_id", "new_id")


@utc_job
def product_stock_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the shop's current stock beside the level its requested moves lead to.

    ``ledger_stock`` is the level after the product's last move (floored at
    zero after each move, opening at the earlier products copy), or the
    opening stock when it has no moves; ``difference`` is shop minus ledger.
    One row per product known to the shop, the earlier copy or the moves.
    """
    final = ledger.stockout_report(stock_ledger(spark, data_dir)).select(
        "product_id", F.col("final_level").alias("_final")
    )
    shop = _products(spark, data_dir).select("product_id", F.col("stock").alias("shop_stock"))
    prior = _prior_products(spark, data_dir).select("product_id", F.col("stock").alias("_open"))
    joined = shop.join(prior, "product_id", "full_outer").join(final, "product_id", "full_outer")
    ledger_stock = F.coalesce(F.col("_final"), F.col("_open"))
    return joined.select(
        "product_id",
        "shop_stock",
        ledger_stock.alias("ledger_stock"),
        (F.col("shop_stock") - ledger_stock).alias("difference"),
    )


@utc_job
def daily_stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and UTC day of the requested moves: sales, write-offs, restocks and net change."""
    return ledger.daily_movement(ledger.distinct_moves(read_table(spark, data_dir, "stock_moves")))


FORECAST_AS_OF = dt.date(2024, 12, 4)


@utc_job
def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the five products most often bought in the same order."""
    return commerce.bought_together(_items(spark, data_dir))


@utc_job
def demand_forecast(spark: SparkSession, data_dir: str, as_of: dt.date = FORECAST_AS_OF) -> DataFrame:
    """Units of each product expected to be ordered in the four weeks from ``as_of`` on."""
    return commerce.demand_forecast(_products(spark, data_dir), _orders(spark, data_dir), _items(spark, data_dir), as_of)
