"""Order analytics over the operational tables.

Every operator takes and returns DataFrames and works the same on a batch
table or, where Spark allows it, a stream. Money is summed exactly in
cents (see ``rivulet.functions.money``). Hot customers and products are
handled by map-side partial aggregation before any shuffle, or by
``skew_join`` where rows must be joined one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.dates import utc_midnight
from rivulet.functions.money import cents, line_amount, sum_cents, sum_lines
from rivulet.operators.joins import HOT_ROWS, skew_join


def daily_order_metrics(orders: DataFrame, time_column: str = "order_date") -> DataFrame:
    """Order count and sales per one-day tumbling window, [start, end) aligned to UTC midnight.

    ``order_count`` counts non-NULL order ids; ``total_sales`` sums amounts to
    the cent and is NULL when all are NULL. Rows with a NULL time fall in no
    window. A DATE column counts from 00:00 UTC of its day. Works on batch and
    streaming frames; on a stream the window is the state key and a
    watermark declared on ``time_column`` bounds it.
    """
    if dict(orders.dtypes)[time_column] == "date":
        orders = orders.withColumn(time_column, utc_midnight(F.col(time_column)))
    return metrics_by_window(orders.withColumn("w", F.window(time_column, "1 day")))


def metrics_by_window(orders: DataFrame) -> DataFrame:
    """Order count and sales per window ``w`` that orders were given already."""
    return (
        orders.groupBy("w")
        .agg(F.count("order_id").alias("order_count"), sum_cents(F.col("total_amount")).alias("total_sales"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "order_count",
            "total_sales",
        )
    )


DAY_SUMS = "window_start timestamp, order_count long, exact decimal(38,2), beyond double"


def daily_order_sums(orders: DataFrame, *by: str) -> DataFrame:
    """Order count and sales per UTC day in a form that can be added up later (``add_daily_sums``).

    ``orders`` have their ``order_date`` as 00:00 UTC of the day; those without one fall in no day.
    Further columns to group ``by`` may be named.
    """
    amount = F.col("total_amount")
    return orders.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("window_start"), *by).agg(
        F.count("order_id").alias("order_count"),
        F.sum(cents(amount)).alias("exact"),
        F.sum(F.when(cents(amount).isNull(), amount)).alias("beyond"),
    )


def add_daily_sums(sums: DataFrame, more: DataFrame) -> DataFrame:
    """Two sets of daily sums as one."""
    total = sums.unionByName(more).groupBy("window_start")
    return total.agg(F.sum("order_count").alias("order_count"), F.sum("exact").cast("decimal(38,2)").alias("exact"), F.sum("beyond").alias("beyond"))


def metrics_of_sums(sums: DataFrame, *keep: str) -> DataFrame:
    """Daily sums as ``daily_order_metrics`` gives them, with any columns to ``keep``."""
    exact = F.col("exact").cast("double")
    sales = F.when(F.col("beyond").isNull(), exact).otherwise(F.col("beyond") + F.coalesce(exact, F.lit(0.0)))
    return sums.select(*keep, "window_start", (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"), "order_count", sales.alias("total_sales"))


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: exact sum of unit price (to the cent) times quantity, and the number of item rows."""
    return items.groupBy("order_id").agg(
        sum_lines(F.col("price"), F.col("quantity")).alias("order_total"),
        F.count(F.lit(1)).alias("item_count"),
    )


def customer_orders(customers: DataFrame, orders: DataFrame, *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Each customer with each of their orders; customers without orders get one row of NULL order columns.

    Built as an inner join (salted on hot customers) plus the customers that
    have no order, found against the distinct ordering customers, so a
    reseller's many orders never pile up in one task.
    """
    cust = customers.select("customer_id", "name")
    ords = orders.select("order_id", "customer_id", "order_date", "total_amount")
    matched = skew_join(ords, cust, "customer_id", "inner", salt_on="order_id", hot_rows=hot_rows)
    ordering = ords.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lonely = cust.join(ordering, "customer_id", "left_anti").select(
        "customer_id",
        "name",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("double").alias("total_amount"),
    )
    cols = ["customer_id", "name", "order_id", "order_date", "total_amount"]
    return matched.select(cols).unionByName(lonely.select(cols))


def order_lines(items: DataFrame, orders: DataFrame, products: DataFrame, *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Items joined to their orders and products into one wide line table (inner joins)."""
    with_orders = items.select("id", "order_id", "product_id", "quantity", "price").join(
        orders.select("order_id", "customer_id", "order_date"), "order_id"
    )
    prods = products.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category",
        F.col("price").alias("product_price"),
    )
    lines = skew_join(
        with_orders, prods, "product_id", "inner", salt_on="id", hot_rows=hot_rows, hot_from=items.select("product_id")
    )
    return lines.select(
        "id",
        "order_id",
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "price",
        "product_price",
    )


def price_order_items(items: DataFrame, products: DataFrame, *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Items stamped with their product's current unit price (NULL for unknown products)."""
    prices = products.select("product_id", F.col("price").alias("_current"))
    stamped = skew_join(
        items.select("id", "order_id", "product_id", "quantity"), prices, "product_id", "left", salt_on="id",
        hot_rows=hot_rows,
    )
    return stamped.select("id", "order_id", "product_id", "quantity", F.col("_current").alias("price"))


def orders_without_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose id appears on no item row."""
    return orders.join(items.select("order_id"), "order_id", "left_anti")


def price_drift(items: DataFrame, products: DataFrame, *, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Items whose unit price differs from their product's current price, with the relative change."""
    prices = products.select("product_id", F.col("price").alias("current_price"))
    joined = skew_join(
        items.select("id", "product_id", F.col("price").alias("item_price")),
        prices,
        "product_id",
        "inner",
        salt_on="id",
        hot_rows=hot_rows,
    )
    return joined.where(F.col("item_price") != F.col("current_price")).select(
        "id",
        "product_id",
        "item_price",
        "current_price",
        F.when(F.col("item_price") != 0, F.col("current_price") / F.col("item_price") - 1).alias("change"),
    )


def order_total_mismatch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders without items, or whose recorded total is 0.005 or more away from the sum of their items."""
    line = line_amount(F.col("price"), F.col("quantity"))
    item_sums = items.groupBy("order_id").agg(
        sum_lines(F.col("price"), F.col("quantity")).alias("items_total"),
        # Without a line beyond the exact amounts, totals are compared to the cent.
        F.when(F.count_if(line.isNull() & F.col("price").isNotNull()) == 0, F.sum(line)).alias("_exact"),
    )
    joined = orders.select("order_id", "total_amount").join(item_sums, "order_id", "left")
    exact = (cents(F.col("total_amount")) - F.col("_exact")).cast("double")
    equal = F.col("total_amount") == F.col("items_total")  # also where both are infinite
    diff = F.coalesce(exact, F.when(equal, 0.0).otherwise(F.col("total_amount") - F.col("items_total")))
    return joined.withColumn("difference", diff).where(
        F.col("items_total").isNull() | (F.abs("difference") >= F.lit(0.005))
    ).select("order_id", "total_amount", "items_total", "difference")


def customer_lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer: orders, total spent (0.0 when none), first and last order dates."""
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        sum_cents(F.col("total_amount")).alias("_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0).cast("long")).alias("order_count"),
        F.coalesce(F.col("_spent"), F.lit(0.0)).alias("total_spent"),
        "first_order_date",
        "last_order_date",
    )


def category_daily_sales(lines: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per (order_date, category) of order lines."""
    return lines.groupBy("order_date", "category").agg(
        F.sum("quantity").cast("long").alias("units"),
        sum_lines(F.col("price"), F.col("quantity")).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
    )


def top_products_by_revenue(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest item revenue; ties by product id."""
    per_product = items.groupBy("product_id").agg(
        sum_lines(F.col("price"), F.col("quantity")).alias("_revenue"),
        F.sum("quantity").cast("long").alias("units"),
    )
    top = per_product.orderBy(F.desc("_revenue"), F.asc("product_id")).limit(k)
    names = products.select("product_id", F.col("name").alias("product_name"))
    # ``top`` holds at most k rows, so broadcasting it is bounded. The inner join comes first because
    # an outer join cannot broadcast the side whose rows it keeps.
    found = names.join(F.broadcast(top.select("product_id")), "product_id")
    named = top.join(F.broadcast(found), "product_id", "left")
    rank = F.row_number().over(Window.orderBy(F.desc("_revenue"), F.asc("product_id")))
    return named.select(
        rank.cast("int").alias("rank"),
        "product_id",
        "product_name",
        F.col("_revenue").alias("revenue"),
        "units",
    )


def bought_together(items: DataFrame, k: int = 5) -> DataFrame:
    """For each product the ``k`` products found most often in the same orders; ties by partner id.

    A product repeated in an order counts once. Pairs are counted in one
    direction, which halves what is shuffled, and mirrored afterwards. Items
    without an order or a product are ignored.
    """
    held = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    pairs = held.join(held.withColumnRenamed("product_id", "partner_id"), "order_id").where("product_id < partner_id")
    counted = pairs.groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both_ways = counted.unionByName(
        counted.select(F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "orders_together")
    )
    ranked = both_ways.withColumn(
        "rank", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id"))
    ).where(F.col("rank") <= k)
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return ranked.join(orders, "product_id").select(
        "product_id", "rank", "partner_id", "orders_together", (F.col("orders_together") / F.col("_orders")).alias("share")
    )


FORECAST_PERIODS = 13  # periods of history, about a year of four-week periods
FORECAST_DECAY = 0.85  # weight of a period relative to the one after it


def demand_forecast(products: DataFrame, orders: DataFrame, items: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """Units of each product expected to be ordered in the ``days`` from ``as_of`` on.

    One product sells too few units in a period to show a trend of its own.
    So its share of all units is taken from a longer history, in which recent
    periods weigh more, and applied to the shop's total of the last period.
    Only orders before ``as_of`` are read. Products without sales expect 0.
    """
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    past = orders.where((age > 0) & (age <= days * FORECAST_PERIODS))
    past = past.groupBy("order_id").agg(F.floor((F.min(age) - 1) / days).alias("_period"))
    weight = F.pow(F.lit(FORECAST_DECAY), F.col("_period"))
    sold = (
        items.join(past, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity") * weight).alias("_weighed"),
            F.sum(F.when(F.col("_period") == 0, F.col("quantity")).otherwise(0)).alias("_last"),
        )
    )
    total = sold.agg(F.sum("_weighed").alias("_all"), F.sum("_last").alias("_total"))
    expected = F.try_divide(F.col("_weighed") * F.col("_total"), F.col("_all"))
    # ``total`` is a single row.
    return products.select("product_id").join(sold, "product_id", "left").crossJoin(F.broadcast(total)).select(
        "product_id", F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("expected_units")
    )


def approx_daily_distinct_customers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order day: HyperLogLog++ estimate of distinct customers, and the exact order count."""
    return orders.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per calendar month: order count and approximate median and 95th percentile of totals."""
    q = F.percentile_approx("total_amount", [0.5, 0.95], accuracy)
    return (
        orders.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (registration month, order month): distinct ordering customers and cohort size.

    Orders are first reduced to distinct (customer, month) pairs, which
    collapses a reseller's many orders map-side before the join.
    """
    cohorts = customers.select("customer_id", F.trunc("registration_date", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("order_month")).distinct()
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "order_month", "active_customers", "cohort_size")
    )


def fill_customer_defaults(customers: DataFrame, as_of) -> DataFrame:
    """Fill NULL name, email and registration date with the shop's defaults derived from the id.

    ``as_of`` is the registration date given to customers without one (a date
    or a Column; ``F.current_date()`` for today).
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    cid = F.col("customer_id")
    return customers.withColumns(
        {
            "name": F.coalesce(F.col("name"), F.concat(F.lit("Customer"), cid.cast("string"))),
            "email": F.coalesce(
                F.col("email"), F.concat(F.lit("customer"), cid.cast("string"), F.lit("@example.com"))
            ),
            "registration_date": F.coalesce(F.col("registration_date"), as_of_col),
        }
    )
