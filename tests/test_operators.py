"""Small hand-computed cases for the operators, with odd rows made up for the tests."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from rivulet.model import CUSTOMERS, ORDERS, PRODUCTS
from rivulet.operators import cdc, commerce, ledger, quality, tables
from rivulet.operators.joins import hot_keys, skew_join
from rivulet.operators.sequences import next_within_key


def ts(day, hour=0, minute=0):
    return dt.datetime(2023, 2, day, hour, minute)


def test_ledger_floors_after_each_move(spark):
    moves = spark.createDataFrame(
        [(1, 7, ts(1, 1), -10), (2, 7, ts(1, 1, 30), 3), (3, 7, ts(1, 5), -1), (4, 7, ts(2), -7), (5, 7, ts(2), 20)],
        "move_id long, product_id long, moved_at timestamp, delta int",
    )
    opening = spark.createDataFrame([(7, 5)], "product_id long, stock int")
    got = [r.level_after for r in ledger.stock_ledger(moves, opening).orderBy("move_id").collect()]
    assert got == [0, 3, 2, 0, 20]


def test_ledger_without_opening_starts_at_zero(spark):
    moves = spark.createDataFrame([(1, 9, ts(1), 4), (2, 9, ts(1), -6)], "move_id long, product_id long, moved_at timestamp, delta int")
    opening = spark.createDataFrame([], "product_id long, stock int")
    assert [r.level_after for r in ledger.stock_ledger(moves, opening).orderBy("move_id").collect()] == [4, 0]


def test_assign_ids_follows_the_highest_id(spark):
    existing = spark.createDataFrame([(1,), (2,), (7,)], "order_id long")
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = tables.assign_ids(existing, new, "order_id", ["k"]).orderBy("k").collect()
    assert [(r.k, r.new_id) for r in got] == [("a", 8), ("b", 9), ("c", 10)]
    empty = spark.createDataFrame([], "order_id long")
    assert sorted(r.new_id for r in tables.assign_ids(empty, new, "order_id", ["k"]).collect()) == [1, 2, 3]


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_global_rank_is_dense_across_ranges(spark, partitions):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = tables.global_rank(df, ["k"], partitions=partitions)
    assert [r.rank for r in ranked.orderBy("k").collect()] == list(range(1, 5001))


def test_capture_events(spark):
    schema = "product_id long, name string, category string, price double, stock int"
    old = spark.createDataFrame([(1, "a", "x", 1.0, 1), (2, "b", "x", 1.0, 1), (3, None, "x", 1.0, 1)], schema)
    new = spark.createDataFrame([(1, "a", "x", 1.0, 1), (3, "c", "x", 1.0, 1), (4, "d", "x", 1.0, 1)], schema)
    got = {r.product_id: (r.op, r.name) for r in cdc.capture(old, new, PRODUCTS).collect()}
    assert got == {2: ("d", None), 3: ("u", "c"), 4: ("c", "d")}
    assert {r.op for r in cdc.capture(None, new, PRODUCTS).collect()} == {"r"}


def _frames(spark, rows):
    return spark.createDataFrame(
        [
            (f'{{"product_id":{k}}}'.encode(), None if v is None else v.encode(), PRODUCTS.topic, 0, off, ts(1), 0)
            for k, off, v in rows
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )


def _product(k, name):
    return f'{{"product_id":{k},"name":"{name}","category":"c","price":1.5,"stock":3}}'


def test_latest_state_drops_deleted_keys(spark):
    frames = _frames(
        spark,
        [(1, 0, _product(1, "a")), (1, 3, _product(1, "a2")), (2, 1, _product(2, "b")), (2, 4, None),
         (3, 2, _product(3, "c")), (3, 5, None), (3, 6, _product(3, "c2")), (1, 7, "not json")],
    )
    got = {r.product_id: r.name for r in cdc.latest_state(frames, PRODUCTS).collect()}
    assert got == {1: "a2", 3: "c2"}


def test_merge_is_idempotent_and_remembers_deletes(spark):
    early = _frames(spark, [(1, 0, _product(1, "a")), (2, 5, None)])
    late = _frames(spark, [(1, 3, _product(1, "a2")), (2, 2, _product(2, "old"))])
    state = cdc.state_with_deletes(early, PRODUCTS)
    once = cdc.merge_state(state, late, PRODUCTS)
    twice = cdc.merge_state(once, late, PRODUCTS)
    assert sorted(cdc.current_rows(once).collect()) == sorted(cdc.current_rows(twice).collect())
    assert {r.product_id: r.name for r in cdc.current_rows(twice).collect()} == {1: "a2"}


def test_order_totals_in_cents(spark):
    items = spark.createDataFrame([(1, 1, 19.99, 2), (2, 1, 5.0, 1)], "id long, order_id long, price double, quantity int")
    r = commerce.order_totals(items).first()
    assert (r.order_total, r.item_count) == (44.98, 2)


def test_rule_checks_find_one_violation_each(spark):
    long_name, ok_name = "x" * 101, "y" * 100
    customers = spark.createDataFrame(
        [(1, "A", "a@x", dt.date(2023, 1, 1)), (2, "B", "a@x", dt.date(2023, 1, 1)), (3, None, "c@x", dt.date(2023, 1, 1)),
         (4, long_name, "d@x", dt.date(2023, 1, 1)), (5, ok_name, "e@x", dt.date(2023, 1, 1))],
        "customer_id long, name string, email string, registration_date date",
    )
    uv = quality.unique_violations(customers, CUSTOMERS).collect()
    assert [(r.column_name, r.value, r.row_count) for r in uv] == [("email", "a@x", 2)]
    cv = {(r.column_name, r.rule): r.violations for r in quality.column_violations(customers, CUSTOMERS).collect()}
    assert cv[("name", "not_null")] == 1 and cv[("name", "max_length")] == 1 and cv[("email", "max_length")] == 0
    orders = spark.createDataFrame([(10, 1), (11, 99)], "order_id long, customer_id long")
    fk = quality.foreign_key_violations(orders, "customer_id", customers, "customer_id").collect()
    assert [r.order_id for r in fk] == [11]


def test_conversion_rules(spark):
    df = spark.createDataFrame(
        [(" 12 ", "1,5", "2023-2-1", "12.5"), ("-3", "+2.50", " 2023-02-28 ", "many"), ("99999999999999999999", "1.2.3", "2023-02-30", "7")],
        "i string, d string, t string, s string",
    )
    from pyspark.sql import types as T

    got = df.select(
        F.expr(quality.convert_sql("i", T.LongType())).alias("i"),
        F.expr(quality.convert_sql("d", T.DoubleType())).alias("d"),
        F.expr(quality.convert_sql("t", T.DateType())).alias("t"),
        F.expr(quality.convert_sql("s", T.IntegerType())).alias("s"),
    ).collect()
    assert [tuple(r) for r in got] == [(12, None, None, None), (-3, 2.5, dt.date(2023, 2, 28), None), (None, None, None, 7)]


def test_skew_join_salting_matches_plain_join(spark):
    facts = spark.range(0, 3000).select("id", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50).alias("k"))
    dims = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    salted = skew_join(facts, dims, "k", "left", salt_on="id", hot_rows=100)
    plain = facts.join(dims, "k", "left")
    assert sorted(salted.select("id", "k", "v").collect()) == sorted(plain.select("id", "k", "v").collect())


def test_hot_keys_get_salts_by_their_size(spark):
    # Key 1 has 2,000 rows, key 2 has 300, and the others one each.
    keys = [1] * 2000 + [2] * 300 + list(range(3, 100)) + [None] * 500
    counted = hot_keys(spark.createDataFrame([(k,) for k in keys], "k long"), "k", hot_rows=100)
    assert {r.k: r._salts for r in counted.collect()} == {1: 20, 2: 3}
    assert hot_keys(spark.createDataFrame([], "k long"), "k").count() == 0


def test_next_within_key_across_buckets(spark):
    df = spark.createDataFrame([(1, o, o * 10) for o in (1, 2, 5, 9, 12)] + [(2, 3, 30)], "k long, o long, v long")
    got = next_within_key(df, "k", "o", ["v"], F.floor(F.col("o") / 4)).orderBy("k", "o").collect()
    assert [(r.k, r.o, r.next_v) for r in got] == [(1, 1, 20), (1, 2, 50), (1, 5, 90), (1, 9, 120), (1, 12, None), (2, 3, None)]


def test_daily_metrics_count_only_ids_and_skip_null_days(spark):
    orders = spark.createDataFrame(
        [(1, dt.date(2023, 2, 1), 10.0), (None, dt.date(2023, 2, 1), 5.0), (3, None, 7.0), (4, dt.date(2023, 2, 2), None)],
        "order_id long, order_date date, total_amount double",
    )
    got = {(r.window_start.day, r.order_count, r.total_sales) for r in commerce.daily_order_metrics(orders).collect()}
    assert got == {(1, 1, 15.0), (2, 1, None)}
    assert ORDERS.topic == "business.public.orders"


def test_json_fields_of_the_wrong_type_are_null_alone(spark):
    from rivulet.model import CUSTOMERS
    from rivulet.operators import records

    # Made-up customer records: a number for a text field, a quoted id, an epoch-day date, junk.
    values = [
        '{"customer_id":5,"name":123,"email":"a@x","registration_date":19389}',
        '{"customer_id":"6","name":"Ann","email":"b@x","registration_date":"2023-02-30"}',
        '{"customer_id":7,"name":"Łucja","email":{"x":1},"registration_date":"2023-02-01","extra":1}',
        "not json",
    ]
    frames = spark.createDataFrame(
        [(b'{"customer_id":1}', v.encode(), CUSTOMERS.topic, 0, i, ts(1), 0) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = {r.offset: (r.customer_id, r.name, r.email, r.registration_date) for r in records.land(frames, CUSTOMERS).collect()}
    assert got == {
        0: (5, None, "a@x", dt.datetime(2023, 2, 1)),
        1: (None, "Ann", "b@x", None),
        2: (7, "Łucja", None, dt.datetime(2023, 2, 1)),
        3: (None, None, None, None),
    }


def test_hot_keys_are_salted_in_a_shuffle_join(spark, sf0001, capsys):
    from rivulet.model import ORDER_ITEMS
    from rivulet.sources.tables import read_operational

    items = read_operational(spark, sf0001, "shop_order_items", ORDER_ITEMS)
    products = read_operational(spark, sf0001, "shop_products", PRODUCTS)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        priced = commerce.price_order_items(items, products, hot_rows=50)
        priced.explain()
        plan = capsys.readouterr().out
        plain = items.join(products.select("product_id", F.col("price").alias("p")), "product_id", "left")
        assert priced.count() == plain.count() == items.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "_salt" in plan
    hot = [r.product_id for r in items.groupBy("product_id").count().where("count > 50").collect()]
    assert hot, "the test tables should have a product with more than 50 items"


def test_jobs_report_utc_days_from_any_session_zone(spark, sf0001):
    from rivulet.plans import shop

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = shop.daily_order_metrics(spark, sf0001).collect()
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert all(r.window_start.hour == 0 and r.window_start.minute == 0 for r in rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
