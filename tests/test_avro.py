"""Framed Avro: codec vectors, encode/decode round trip, and jobs against a plain-Python decoder."""

import datetime as dt
import io
import json
import os
import struct

import pyarrow.parquet as pq
import pytest
from rivulet.streaming import jobs


# A plain, independent reading of the same format, used only to check the jobs.
def _varint(f):
    shift = acc = 0
    while True:
        b = f.read(1)
        if not b:
            raise ValueError
        acc |= (b[0] & 0x7F) << shift
        shift += 7
        if b[0] < 0x80:
            return (acc >> 1) ^ -(acc & 1)


def _plain_decode(schema, message):
    if message is None or len(message) < 5 or message[0] != 0:
        raise ValueError
    f = io.BytesIO(message[5:])
    out = {}
    for fld in schema["fields"]:
        t = fld["type"]
        if isinstance(t, list):
            branch = _varint(f)
            t = t[branch]
        kind = t["type"] if isinstance(t, dict) else t
        if kind == "null":
            v = None
        elif kind in ("int", "long"):
            v = _varint(f)
            if kind == "int" and not -(2**31) <= v < 2**31:
                raise ValueError
            if isinstance(t, dict) and t.get("logicalType") == "date":
                v = dt.date(1970, 1, 1) + dt.timedelta(days=v)
        elif kind == "double":
            raw = f.read(8)
            if len(raw) < 8:
                raise ValueError
            v = struct.unpack("<d", raw)[0]
        elif kind == "string":
            n = _varint(f)
            raw = f.read(n)
            if n < 0 or len(raw) < n:
                raise ValueError
            v = raw.decode("utf-8")
        else:
            raise ValueError
        out[fld["name"]] = v
    if f.read(1):
        raise ValueError
    return out


def _plain(data_dir, topic):
    reg = pq.read_table(os.path.join(data_dir, "registry_schemas.parquet")).to_pylist()
    by_id = {r["schema_id"]: (r["subject"], json.loads(r["schema"])) for r in reg}
    recs = [r for r in pq.read_table(os.path.join(data_dir, "avro_records.parquet")).to_pylist() if r["topic"] == topic]
    seen, out = set(), []
    for r in recs:
        ident = (r["partition"], r["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        value = None
        ok = r["value"] is None
        if r["value"] is not None:
            sid = int.from_bytes(r["value"][1:5], "big") if len(r["value"]) >= 5 else None
            subj, schema = by_id.get(sid, (None, None))
            if subj == f"{topic}-value":
                try:
                    value, ok = (sid, _plain_decode(schema, r["value"])), True
                except (ValueError, UnicodeDecodeError):
                    ok = False
        key = None
        ksid = int.from_bytes(r["key"][1:5], "big") if len(r["key"]) >= 5 else None
        if by_id.get(ksid, (None,))[0] == f"{topic}-key":
            try:
                key = next(iter(_plain_decode(by_id[ksid][1], r["key"]).values()))
            except (ValueError, UnicodeDecodeError):
                key = None
        out.append({"partition": r["partition"], "offset": r["offset"], "key": key, "ok": ok, "value": value})
    return out


def test_avro_orders_landing_matches_plain_decoder(spark, odd):
    want = sorted(
        (v["order_id"], v["customer_id"], dt.datetime.combine(v["order_date"], dt.time()), v["total_amount"], r["partition"], r["offset"])
        for r in _plain(odd, "business.public.orders")
        if r["value"] is not None
        for v in [r["value"][1]]
    )
    got = sorted(tuple(r) for r in jobs.ingest_avro_orders(spark, odd).collect())
    assert got == want
