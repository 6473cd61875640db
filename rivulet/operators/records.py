"""Operators over record frames of the change log (JSON-encoded topics).

A record is identified by (topic, partition, offset); the log delivers some
records more than once, always as identical copies, so every operator that
counts or lands records counts each identity once. Deduplication happens
after projecting to the narrow columns an operator needs, so the shuffle
never carries the raw value bytes when it does not have to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.dates import utc_date, utc_midnight
from rivulet.functions.json_records import (
    CORRUPT,
    decoded_columns,
    is_json_object,
    json_date,
    json_text,
    key_id,
    mistyped,
    parse_loosely,
    parse_value,
    render_key,
    render_value,
    value_text,
    wrong_variant_types,
)
from rivulet.model import ORDERS, RECORD_ID, SPECS, TableSpec
from rivulet.operators.quality import convert_sql


def landed_columns(parsed, spec: TableSpec) -> list:
    """The entity's columns as landed: decoded, with dates as 00:00 UTC timestamps."""
    out = []
    for name, c in zip(spec.column_names, decoded_columns(parsed, spec)):
        out.append(utc_midnight(c).alias(name) if name in spec.date_columns else c)
    return out


def landed_rows(frames: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """One topic's records decoded for landing, with their identity (topic, partition, offset)
    and any ``keep`` columns of the frames.

    Tombstones and undecodable values give rows whose data columns are all
    NULL; nothing is merged, so every update of a key adds a row. Replayed
    copies are still present.
    """
    parsed = parse_value(F.col("value"), spec)
    return frames.where(F.col("topic") == spec.topic).select(*landed_columns(parsed, spec), *RECORD_ID, *keep)


def land(frames: DataFrame, spec: TableSpec) -> DataFrame:
    """Landed rows of one topic, each record identity once, with partition and offset."""
    return landed_rows(frames, spec).dropDuplicates(RECORD_ID).drop("topic")


def split_dead_letter(frames: DataFrame, spec: TableSpec, required: tuple[str, ...] | None = None) -> DataFrame:
    """One topic's non-tombstone records, each once, marked good or rejected.

    A record is rejected when its value is not one JSON object, when a known
    field has the wrong JSON type, or when a required field (the key by
    default) is missing or null, which also catches wrapped values. Good
    records carry their landed columns, rejected ones their text
    (``raw_value``); ``rejected`` tells them apart. Each value is parsed
    once, and only these narrow columns are shuffled by the dedupe.
    """
    required = required or (spec.key,)
    parsed = parse_value(F.col("value"), spec, corrupt_column=True)
    topic = frames.where((F.col("topic") == spec.topic) & F.col("value").isNotNull())
    bad = parsed.isNull() | parsed.getField(CORRUPT).isNotNull() | wrong_variant_types(parsed, spec)
    for name in required:
        bad = bad | parsed.getField(name).isNull()
    marked = topic.select("topic", "partition", "offset", bad.alias("_bad"), parsed.alias("_p"), "value")
    out = marked.select(
        "topic",
        "partition",
        "offset",
        F.col("_bad").alias("rejected"),
        *[F.when(~F.col("_bad"), c).alias(n) for n, c in zip(spec.column_names, landed_columns(F.col("_p"), spec))],
        F.when(F.col("_bad"), F.make_valid_utf8(value_text(F.col("value")))).alias("raw_value"),
    )
    return out.dropDuplicates(RECORD_ID).drop("topic")


PAYLOAD = "payload"


def repair_rejected(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Undo the faults of rejected records (``partition``, ``offset``, ``raw_value``) that leave no doubt.

    A row image wrapped into a ``payload`` field is taken out where the value
    has no key of its own, and numbers sent as text are converted by the
    rules for load files. Returns the landed columns, ``raw_value`` and
    ``reason``: why a record stays rejected, NULL where it is repaired.
    """
    outer = parse_loosely(F.col("raw_value"), [*spec.column_names, PAYLOAD])
    rows = rejected.select("partition", "offset", "raw_value", outer.alias("_o"))
    own_key, payload = F.col("_o").getField(spec.key), F.col("_o").getField(PAYLOAD)
    no_key = own_key.isNull() | (F.schema_of_variant(own_key) == "VOID")
    wrapped = F.coalesce(no_key & F.startswith(F.schema_of_variant(payload), F.lit("OBJECT")), F.lit(False))
    rows = rows.withColumn("_wrapped", wrapped)
    fields = {n: F.when(F.col("_wrapped"), F.try_variant_get(payload, f"$.{n}", "variant")).otherwise(F.col("_o").getField(n)) for n in spec.column_names}
    rows = rows.withColumns({f"_v_{n}": v for n, v in fields.items()})
    rows = rows.withColumns({f"_t_{n}": json_text(F.col(f"_v_{n}")) for n in spec.column_names})

    columns, reason = [], F.when(F.col("_o").isNull(), "not one JSON object")
    for c in spec.columns:
        field = F.col(f"_v_{c.name}")
        if c.name in spec.date_columns:
            value, wrong = utc_midnight(json_date(field)), mistyped(field, ("STRING", "BIGINT"))
        elif isinstance(c.dtype, T.StringType):
            value, wrong = F.col(f"_t_{c.name}"), mistyped(field, ("STRING",))
        else:
            kind = F.schema_of_variant(field)
            number = kind == "BIGINT"
            if isinstance(c.dtype, T.DoubleType):
                number = number | (kind == "DOUBLE") | F.startswith(kind, F.lit("DECIMAL"))
            sent = F.when(number, F.try_variant_get(field, "$", c.dtype.simpleString()))
            value = F.coalesce(sent, F.expr(convert_sql(f"_t_{c.name}", c.dtype)))
            wrong = field.isNotNull() & (kind != "VOID") & value.isNull()
        columns.append(value.alias(c.name))
        reason = F.coalesce(reason, F.when(wrong, f"{c.name} has a wrong type"))
        if c.name == spec.key:
            reason = F.coalesce(reason, F.when(value.isNull(), f"{c.name} is missing"))
    return rows.select(*columns, "partition", "offset", "raw_value", reason.alias("reason"))


def tombstones(frames: DataFrame, *, keep: bool = True) -> DataFrame:
    """Each distinct record with its decoded key id and whether it is a delete (NULL value)."""
    out = frames.select(
        "topic", "partition", "offset", key_id(F.col("key")).alias("key_id"), F.col("value").isNull().alias("is_deleted")
    ).dropDuplicates(RECORD_ID)
    return out if keep else out.where(~F.col("is_deleted"))


def offset_summary(frames: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, offset range, tombstones and time range."""
    distinct = frames.select(
        "topic", "partition", "offset", F.col("value").isNull().alias("_tomb"), F.col("timestamp").cast("timestamp").alias("ts")
    ).dropDuplicates(RECORD_ID)
    return distinct.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("_tomb").alias("tombstones"),
        F.min("ts").alias("first_timestamp"),
        F.max("ts").alias("last_timestamp"),
    )


def replayed(frames: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return (
        frames.groupBy(*RECORD_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unknown_fields(frames: DataFrame, specs: dict[str, TableSpec] = SPECS) -> DataFrame:
    """Per (topic, field): records whose JSON object value carries a top-level field the topic does not declare."""
    declared = F.create_map(
        *[x for s in specs.values() for x in (F.lit(s.topic), F.array(*[F.lit(n) for n in s.column_names]))]
    )
    objects = frames.where(F.col("value").isNotNull() & F.col("topic").isin([s.topic for s in specs.values()]))
    keyed = objects.where(is_json_object(F.col("value"))).select(
        "topic", "partition", "offset", F.array_distinct(F.json_object_keys(value_text(F.col("value")))).alias("_keys")
    ).dropDuplicates(RECORD_ID)
    fields = keyed.select("topic", F.explode("_keys").alias("field_name"))
    unknown = fields.where(~F.array_contains(F.element_at(declared, F.col("topic")), F.col("field_name")))
    return unknown.groupBy("topic", "field_name").agg(F.count(F.lit(1)).alias("records"))


def late_records(orders_frames: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Order records that reached the log ``min_delay_days`` or more UTC days after their order day."""
    parsed = parse_value(F.col("value"), ORDERS)
    rows = orders_frames.where(F.col("topic") == ORDERS.topic).select(
        "topic",
        "partition",
        "offset",
        parsed.getField("order_id").alias("order_id"),
        json_date(parsed.getField("order_date")).alias("_day"),
        F.col("timestamp").cast("timestamp").alias("arrived_at"),
    )
    delay = F.datediff(utc_date(F.col("arrived_at")), F.col("_day"))
    # Filtering after the dedupe keeps the predicate on decoded fields from
    # being pushed into the scan, where each reference would parse the value again.
    return (
        rows.dropDuplicates(RECORD_ID)
        .where(F.col("_day").isNotNull() & (delay >= min_delay_days))
        .select(
            "partition",
            "offset",
            "order_id",
            utc_midnight(F.col("_day")).alias("order_date"),
            "arrived_at",
            delay.cast("int").alias("delay_days"),
        )
    )


def daily_volume(frames: DataFrame) -> DataFrame:
    """Per (topic, UTC day of the record timestamp): distinct records, tombstones, distinct keys."""
    distinct = frames.select(
        "topic", "partition", "offset", "key", F.col("value").isNull().alias("_tomb"),
        utc_date(F.col("timestamp").cast("timestamp")).alias("day"),
    ).dropDuplicates(RECORD_ID)
    return distinct.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_tomb").alias("tombstones"),
        F.countDistinct("key").alias("keys"),
    )


def render_records(rows: DataFrame, spec: TableSpec, partitions: int) -> DataFrame:
    """Rows as JSON records: UTF-8 key and value, with a partition fixed by the key."""
    key = render_key(spec, F.col(spec.key))
    return rows.select(
        F.col(spec.key),
        F.lit(spec.topic).alias("topic"),
        key.alias("key"),
        render_value(spec).alias("value"),
        F.pmod(F.xxhash64(F.col(spec.key)), F.lit(partitions)).cast("int").alias("partition"),
    )
