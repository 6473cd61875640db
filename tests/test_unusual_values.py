"""Values that well-behaved data lacks: made up here, with results worked out by hand."""

import json
import math
import shutil
import struct

import pytest
from pyspark.sql import functions as F

from rivulet.functions.csv_fields import split_fields_sql, unquote_sql
from rivulet.functions.json_records import decode_value, is_json_object
from rivulet.functions.money import sum_cents
from rivulet.model import ORDERS, RECORD_FRAME
from rivulet.operators.commerce import order_total_mismatch, order_totals, top_products_by_revenue
from rivulet.operators.records import split_dead_letter
from rivulet.sinks import snapshots
from rivulet.streaming import jobs

GOOD = '{"order_id":1,"customer_id":2,"order_date":"2023-05-01","total_amount":3.5}'
NOT_ONE_OBJECT = [
    GOOD + " trailing", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD[:-1], "[" + GOOD + "]", "1", "null", "", " ",
    GOOD + ']}', GOOD + '],"r":[' + GOOD, GOOD + " // note",
]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [([1e16, 5.0], 1e16 + 5), ([0.1] * 10, 1.0), ([1e30, 5.0], 1e30), ([math.inf, 5.0], math.inf), ([None, None], None), ([None, 2.5], 2.5)],
)
def test_no_amount_leaves_a_total(spark, amounts, total):
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    assert df.agg(sum_cents(F.col("amount"))).first()[0] == total


def test_no_item_leaves_an_order_total(spark):
    items = spark.createDataFrame(
        [(1, 1, 1e27, 1), (1, 2, 5.0, 1), (2, 3, math.inf, 2), (3, 4, 2.5, 2), (4, 5, 1e27, 1), (5, 6, math.nan, 1)],
        "order_id long, product_id long, price double, quantity int",
    )
    totals = {r.order_id: r.order_total for r in order_totals(items).collect()}
    assert {k: totals[k] for k in (1, 2, 3, 4)} == {1: 1e27 + 5, 2: math.inf, 3: 5.0, 4: 1e27} and math.isnan(totals[5])
    orders = spark.createDataFrame([(1, 5.0), (2, math.inf), (3, 1e27), (4, 1e27), (5, 1.0)], "order_id long, total_amount double")
    wrong = {r.order_id: r.difference for r in order_total_mismatch(orders, items).collect()}
    assert sorted(wrong) == [1, 3, 5] and wrong[1] == 5 - (1e27 + 5) and wrong[3] == 1e27 - 5
    products = items.select("product_id", F.lit("p").alias("name"))
    top = [r.product_id for r in top_products_by_revenue(items, products, 3).collect()]
    assert top == [6, 3, 1]


def test_not_a_number_stays_visible_in_a_total(spark):
    df = spark.createDataFrame([(math.nan,), (5.0,)], "amount double")
    assert math.isnan(df.agg(sum_cents(F.col("amount"))).first()[0])


def records(spark, values):
    rows = [(None, v.encode(), ORDERS.topic, 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_FRAME)


def test_only_one_json_object_is_a_row(spark):
    frames = records(spark, [GOOD, " " + GOOD + "\n", *NOT_ONE_OBJECT])
    rows = frames.select("offset", *decode_value(F.col("value"), ORDERS), is_json_object(F.col("value")).alias("ok")).orderBy("offset").collect()
    assert [r.ok for r in rows] == [True, True] + [False] * len(NOT_ONE_OBJECT)
    assert [r.order_id for r in rows] == [1, 1] + [None] * len(NOT_ONE_OBJECT)
    rejected = {r.offset: r.rejected for r in split_dead_letter(frames, ORDERS).collect()}
    assert [rejected[i] for i in range(len(rejected))] == [r.ok is False for r in rows]


def test_numbers_sent_as_words_are_not_numbers(spark):
    values = [GOOD.replace("3.5", word) for word in ("NaN", '"NaN"', '"Infinity"', '"3.5"')]
    frames = records(spark, values)
    rows = frames.select(*decode_value(F.col("value"), ORDERS)).collect()
    assert [r.total_amount for r in rows] == [None] * 4 and [r.order_id for r in rows[1:]] == [1, 1, 1]
    assert all(r.rejected for r in split_dead_letter(frames, ORDERS).collect())


def test_a_long_quoted_field_is_split(spark):
    name = 'x""y,' * 40_000
    df = spark.createDataFrame([(f'1,"{name}",,end',)], "line string")
    fields = df.select(F.expr(split_fields_sql("line")).alias("f")).select(*[F.expr(unquote_sql(f"f[{i}]")) for i in range(4)]).first()
    assert tuple(fields) == ("1", 'x"y,' * 40_000, None, "end")


def zigzag(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


@pytest.mark.parametrize("files", [1, 3])
def test_a_damaged_table_restores_no_rows(spark, tmp_path, files):
    folder, _ = snapshots.backup(spark, {"t": spark.range(0, 90, 1, files).toDF("id")}, str(tmp_path / "saved"))
    parts = sorted((tmp_path / "saved").glob("*/t/part-*.parquet"))
    assert len(parts) == files
    parts[0].unlink()
    row = snapshots.restore(spark, folder, str(tmp_path / "back")).first()
    assert (row.row_count, row.verified) == (0, False)


def test_a_stream_reads_its_own_table_only(spark, sf0001, tmp_path):
    for name in ("change_records.parquet", "change_records_2022.parquet"):
        shutil.copy(f"{sf0001}/change_records.parquet", tmp_path / name)
    assert jobs.log_stream(spark, str(tmp_path)).isStreaming
    out = str(tmp_path / "out")
    query = jobs.log_stream(spark, str(tmp_path)).writeStream.option("checkpointLocation", out + "-c").trigger(availableNow=True).start(out, format="parquet")
    query.awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf0001}/change_records.parquet").count()
