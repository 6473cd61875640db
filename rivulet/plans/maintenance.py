"""Snapshots of the operational tables and restores from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from rivulet.runtime import fresh_folder, utc_job
from rivulet.sinks import snapshots
from rivulet.sources.tables import read_operational

OPERATIONAL = {
    "customers": ("shop_customers", CUSTOMERS),
    "products": ("shop_products", PRODUCTS),
    "orders": ("shop_orders", ORDERS),
    "order_items": ("shop_order_items", ORDER_ITEMS),
}


def operational_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_operational(spark, data_dir, table, spec) for name, (table, spec) in OPERATIONAL.items()}


def snapshot_operational(spark: SparkSession, data_dir: str, root: str | None = None) -> tuple[str, DataFrame]:
    """Snapshot the four operational tables under ``root``; return (snapshot folder, manifest)."""
    root = root or fresh_folder(spark, "backups")
    return snapshots.backup(spark, operational_tables(spark, data_dir), root)


@utc_job
def table_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the operational tables to a new timestamped snapshot; return its manifest."""
    return snapshot_operational(spark, data_dir)[1]


def table_restore(spark: SparkSession, snapshot_folder: str, target_root: str | None = None) -> DataFrame:
    """Verify a snapshot against its manifest and restore its verified tables to fresh locations."""
    return snapshots.restore(spark, snapshot_folder, target_root or fresh_folder(spark, "restored"))
