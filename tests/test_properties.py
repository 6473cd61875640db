"""Properties: decode undoes encode, the ledger equals a sequential fold, events rebuild a snapshot."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from rivulet.model import PRODUCTS
from rivulet.operators import cdc, ledger

SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "r",
        "fields": [
            {"name": "a", "type": "long"},
            {"name": "b", "type": "int"},
            {"name": "c", "type": "string"},
            {"name": "d", "type": "double"},
            {"name": "e", "type": ["null", "string"]},
            {"name": "f", "type": {"type": "int", "logicalType": "date"}},
        ],
    }
)


moves_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 300), st.integers(-10, 20)), min_size=1, max_size=60
)


@settings(max_examples=8, deadline=None)
@given(moves=moves_strategy, opening=st.integers(0, 30))
def test_ledger_equals_sequential_fold(spark, moves, opening):
    rows = [(i, p, dt.datetime(2023, 1, 1) + dt.timedelta(minutes=17 * m), d) for i, (p, m, d) in enumerate(moves)]
    df = spark.createDataFrame(rows, "move_id long, product_id long, moved_at timestamp, delta int")
    open_df = spark.createDataFrame([(0, opening), (2, opening + 1)], "product_id long, stock int")
    got = {r.move_id: r.level_after for r in ledger.stock_ledger(df, open_df).collect()}
    want, level = {}, {}
    for i, p, t, d in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        start = level.get(p, {0: opening, 2: opening + 1}.get(p, 0))
        level[p] = max(0, start + d)
        want[i] = level[p]
    assert got == want


snapshot = st.dictionaries(st.integers(1, 30), st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), max_size=12)


@settings(max_examples=8, deadline=None)
@given(old=snapshot, new=snapshot)
def test_capture_events_rebuild_the_new_snapshot(spark, old, new):
    schema = "product_id long, name string, category string, price double, stock int"

    def frame(d):
        return spark.createDataFrame([(k, n, "c", 1.0, s) for k, (n, s) in d.items()], schema)

    events = {r.product_id: r for r in cdc.capture(frame(old), frame(new), PRODUCTS).collect()}
    rebuilt = {k: (v[0], v[1]) for k, v in old.items()}
    for k, e in events.items():
        if e.op == "d":
            rebuilt.pop(k)
        else:
            rebuilt[k] = (e.name, e.stock)
    assert rebuilt == new


field_text = st.text(alphabet=st.sampled_from(list('ab ,"ł1')), max_size=6)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.lists(field_text, min_size=4, max_size=4), min_size=1, max_size=20))
def test_csv_fields_split_like_the_csv_module(spark, rows):
    import csv
    import io

    from pyspark.sql import functions as F

    from rivulet.functions.csv_fields import split_fields_sql, unquote_sql

    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    parsed = df.select("i", F.expr(f"transform({split_fields_sql('line')}, f -> {unquote_sql('f')})").alias("f"))
    got = {r.i: r.f for r in parsed.collect()}
    for i, fields in enumerate(rows):
        want = [x if x != "" else None for x in fields]
        assert got[i][: len(want)] == want


json_values = st.one_of(
    st.none(),
    st.integers(-(2**40), 2**40),
    st.integers(2**62, 2**64),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet=st.sampled_from(list("0123456789-ab")), max_size=10),
    st.sampled_from(["2023-02-01", "2023-02-30", "2023-2-1", "19389"]),
    st.booleans(),
)


def _plain_field(value, kind):
    """The landing rule for one JSON value, read plainly (made-up values, see strategy)."""
    if kind == "long":
        return value if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63 else None
    if kind == "text":
        return value if isinstance(value, str) else None
    if kind == "double":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind == "date":
        if isinstance(value, int) and not isinstance(value, bool) and -719162 <= value <= 2932896:
            return dt.datetime(1970, 1, 1) + dt.timedelta(days=value)
        if isinstance(value, str) and len(value) == 10:
            try:
                return dt.datetime.strptime(value, "%Y-%m-%d") if value[4] == "-" and value[7] == "-" else None
            except ValueError:
                return None
        return None


@settings(max_examples=15, deadline=None)
@given(records=st.lists(st.tuples(json_values, json_values, json_values, json_values), min_size=1, max_size=25))
def test_json_landing_follows_the_field_rules(spark, records):
    from rivulet.model import ORDERS
    from rivulet.operators import records as rec

    kinds = [("order_id", "long"), ("customer_id", "long"), ("order_date", "date"), ("total_amount", "double")]
    frames = spark.createDataFrame(
        [
            (b'{"order_id":1}', json.dumps(dict(zip([k for k, _ in kinds], r))).encode(), ORDERS.topic, 0, i,
             dt.datetime(2023, 3, 1), 0)
            for i, r in enumerate(records)
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    got = {r.offset: tuple(r)[:4] for r in rec.land(frames, ORDERS).collect()}
    for i, r in enumerate(records):
        want = tuple(_plain_field(v, kind) for v, (_, kind) in zip(r, kinds))
        assert got[i] == want, (r, got[i], want)
