"""Tables kept current from several change topics, rewriting only what a batch of records concerns.

Each topic has a current-state table, and where a row refers to another one an
index leads back: from a customer to orders, from an order or a product to
order items. A change on any side finds the lines it concerns through them.
Everything is filed by ranges of keys (``rivulet.sinks.lake``), so a batch reads
and rewrites only the buckets of keys it touches. All changes of a batch count
at once or not at all, and the same records again change nothing.

Indexes only grow: an entry that no longer holds leads to a line that is worked
out again with the same result.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.dates import utc_midnight
from rivulet.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from rivulet.operators import cdc, commerce
from rivulet.operators.joins import skew_join
from rivulet.sinks.lake import Change, bucket_of

INDEX = T.StructType([T.StructField("ref", T.LongType()), T.StructField("id", T.LongType())])
LINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)
TOTALS = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("order_total", T.DoubleType()), T.StructField("item_count", T.LongType())])


def state_schema(spec: TableSpec) -> T.StructType:
    """Columns of a current-state table: the entity's own, the offset that set them and whether the row was deleted."""
    return T.StructType([*spec.schema, T.StructField("offset", T.LongType()), T.StructField("deleted", T.BooleanType())])


MART_TABLES = {
    **{spec.name: state_schema(spec) for spec in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)},
    "orders_of_customer": INDEX,
    "lines_of_order": INDEX,
    "lines_of_product": INDEX,
    "lines": LINES,
}
TOTALS_TABLES = {ORDER_ITEMS.name: state_schema(ORDER_ITEMS), "lines_of_order": INDEX, "totals": TOTALS}


def _buckets(rows: DataFrame, key: str) -> list[str]:
    """The buckets of the keys in a column: a bounded number of names."""
    return [r[0] for r in rows.select(bucket_of(F.col(key))).distinct().collect()]


def _hold(rows: DataFrame, until: ExitStack) -> DataFrame:
    """Keep rows that are read several times, until ``until`` is closed; a lost part is worked out again."""
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    until.callback(held.unpersist)
    return held


def merge_records(change: Change, frames: DataFrame, spec: TableSpec, table: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring a current-state table up to date; its touched buckets before and after.

    The records are read and decoded once, and only the last one of each key is held.
    """
    table = table or spec.name
    with ExitStack() as merged:
        fresh = _hold(cdc.state_with_deletes(frames, spec), merged)
        touched = _buckets(fresh, spec.key)
        before = change.read(table, touched)
        if touched:
            change.replace(table, touched, cdc.merge_winners(before, fresh, spec), bucket_of(F.col(spec.key)))
    return before, change.read(table, touched)


def _changed(before: DataFrame, after: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Rows whose ``fields`` or existence changed."""
    seen = F.struct("deleted", *fields)
    joined = after.join(before.select(key, seen.alias("_was")), key, "left")
    return joined.where(~seen.eqNullSafe(F.col("_was"))).drop("_was")


def _refer(change: Change, index: str, rows: DataFrame, ref: str, key: str) -> None:
    """Note in an index which rows refer to which."""
    pairs = rows.where(F.col(ref).isNotNull()).select(F.col(ref).alias("ref"), F.col(key).alias("id"))
    change.append(index, pairs, bucket_of(F.col("ref")))


def _referring(change: Change, index: str, refs: DataFrame) -> DataFrame:
    """``id`` of the rows that refer, or once referred, to any of the keys in the only column of ``refs``."""
    refs = refs.toDF("ref").distinct()
    return change.read(index, _buckets(refs, "ref")).join(refs, "ref", "left_semi").select("id").distinct()


def _current(change: Change, spec: TableSpec, keys: DataFrame, column: str) -> DataFrame:
    """The existing rows of a state table in the buckets of the keys in a column."""
    held = change.read(spec.name, _buckets(keys.where(F.col(column).isNotNull()), column))
    return cdc.current_rows(held).drop("offset")


def _lines(change: Change, ids: DataFrame, until: ExitStack) -> DataFrame:
    """The lines of some order items, from the current state of all four tables."""
    items = _current(change, ORDER_ITEMS, ids, "id").join(ids, "id", "left_semi")
    orders = _current(change, ORDERS, items, "order_id").select("order_id", "customer_id", utc_midnight(F.col("order_date")).alias("order_date"))
    lines = _hold(items.join(orders, "order_id", "left"), until)
    customers = _current(change, CUSTOMERS, lines, "customer_id").select("customer_id", F.col("name").alias("customer_name"))
    products = _current(change, PRODUCTS, lines, "product_id").select("product_id", F.col("name").alias("product_name"), "category")
    named = skew_join(lines, customers, "customer_id", "left", salt_on="id")
    return skew_join(named, products, "product_id", "left", salt_on="id", hot_from=lines).select(*LINES.names)


def update_lines(change: Change, frames: DataFrame) -> None:
    """Bring the table of order lines up to date with a batch of records of the four topics.

    A customer's or product's record counts only if it changes what the lines
    show; most product records just tell a new stock level.
    """
    with ExitStack() as done:

        def changed(spec: TableSpec, shown: list[str], keep: list[str]) -> DataFrame:
            return _hold(_changed(*merge_records(change, frames, spec), spec.key, shown).select(*keep), done)

        customers = changed(CUSTOMERS, ["name"], ["customer_id"])
        products = changed(PRODUCTS, ["name", "category"], ["product_id"])
        orders = changed(ORDERS, ["customer_id", "order_date"], ["order_id", "customer_id"])
        items = changed(ORDER_ITEMS, ["order_id", "product_id", "quantity", "price"], ["id", "order_id", "product_id"])
        _refer(change, "orders_of_customer", orders, "customer_id", "order_id")
        _refer(change, "lines_of_order", items, "order_id", "id")
        _refer(change, "lines_of_product", items, "product_id", "id")

        concerned = orders.select("order_id").unionByName(_referring(change, "orders_of_customer", customers).withColumnRenamed("id", "order_id"))
        ids = items.select("id").union(_referring(change, "lines_of_order", concerned)).union(_referring(change, "lines_of_product", products))
        ids = _hold(ids.distinct(), done)
        touched = _buckets(ids, "id")
        kept = change.read("lines", touched).join(ids, "id", "left_anti")
        change.replace("lines", touched, kept.unionByName(_lines(change, ids, done)), bucket_of(F.col("id")))


def update_totals(change: Change, frames: DataFrame) -> None:
    """Bring order totals up to date with a batch of order item records.

    Only orders that a changed item belongs to, or belonged to before, are totalled again.
    """
    before, after = merge_records(change, frames, ORDER_ITEMS)
    changed = _changed(before, after, "id", ["order_id", "quantity", "price"])
    _refer(change, "lines_of_order", changed, "order_id", "id")
    left = before.join(changed.select("id"), "id", "left_semi")
    orders = changed.select("order_id").union(left.select("order_id")).where("order_id is not null").distinct().persist()
    try:
        items = _referring(change, "lines_of_order", orders)
        items = _current(change, ORDER_ITEMS, items, "id").join(orders, "order_id", "left_semi")
        touched = _buckets(orders, "order_id")
        kept = change.read("totals", touched).join(orders, "order_id", "left_anti")
        fresh = commerce.order_totals(items).select(*TOTALS.names)
        change.replace("totals", touched, kept.unionByName(fresh), bucket_of(F.col("order_id")))
    finally:
        orders.unpersist()
