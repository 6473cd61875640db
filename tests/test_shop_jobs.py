"""Batch shop jobs against their reference SQL, on the small tables and on the odd copy."""

import pytest

from rivulet.plans import reference_sql, shop
from tests.compare import compare_with_sql, duck

JOBS = {
    "bought_together": shop.bought_together,
    "daily_stock_movement": shop.daily_stock_movement,
    "product_stock_reconcile": shop.product_stock_reconcile,
    "daily_order_metrics": shop.daily_order_metrics,
    "order_totals": shop.order_totals,
    "customer_orders": shop.customer_orders,
    "order_lines": shop.order_lines,
    "price_order_items": shop.price_order_items,
    "orders_without_items": shop.orders_without_items,
    "price_drift_report": shop.price_drift_report,
    "order_total_mismatch": shop.order_total_mismatch,
    "customer_lifetime_value": shop.customer_lifetime_value,
    "category_daily_sales": shop.category_daily_sales,
    "top_products_by_revenue": shop.top_products_by_revenue,
    "customer_cohorts": shop.customer_cohorts,
    "stock_ledger": shop.stock_ledger,
    "stockout_report": shop.stockout_report,
    "top_by_key": shop.top_by_key,
    "sample_rows": shop.sample_rows,
    "assign_ids": shop.assign_ids,
}


@pytest.mark.parametrize("bucket", ["minute", "day", "year"])
def test_stock_ledger_is_the_same_for_any_bucket(spark, odd, bucket):
    from rivulet.operators import ledger
    from rivulet.sources.tables import read_table

    moves = ledger.distinct_moves(read_table(spark, odd, "stock_moves"))
    opening = spark.read.parquet(f"{odd}/prior_products.parquet").select("product_id", "stock")
    sql = reference_sql.sql("stock_ledger")
    compare_with_sql(ledger.stock_ledger(moves, opening, bucket=bucket), duck(odd), sql)


def test_forecast_beats_repeating_the_last_period(spark, sf0001):
    sold = """
      SELECT product_id, coalesce(sum(quantity) FILTER (order_date BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'), 0),
             coalesce(sum(quantity) FILTER (order_date BETWEEN DATE '2024-11-06' AND DATE '2024-12-03'), 0)
      FROM shop_products LEFT JOIN shop_order_items USING (product_id) LEFT JOIN shop_orders USING (order_id)
      GROUP BY product_id"""
    expected = {r.product_id: r.expected_units for r in shop.demand_forecast(spark, sf0001).collect()}
    truth = duck(sf0001).execute(sold).fetchall()
    assert expected.keys() == {product for product, _, _ in truth}
    assert sum(abs(expected[p] - after) for p, after, _ in truth) <= sum(abs(before - after) for _, after, before in truth)
