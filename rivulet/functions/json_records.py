"""Decoding and rendering JSON change records.

A record value is UTF-8 JSON of a row image. Decoding is permissive, field
by field: unknown fields are ignored, and a missing field, JSON null or a
value of the wrong JSON type (a quoted number, a fraction for an integer,
an integer out of range) makes that column NULL while the others survive.
A value that is not one JSON object, an empty value and a tombstone give
NULL in every data column.

Date columns accept text ``yyyy-MM-dd`` naming a real day or a JSON integer
counting days since 1970-01-01. Date and text fields are parsed as VARIANT
so that their JSON type can be checked: a JSON integer is told apart from
the same digits sent as text, and a number or object sent for a text
column is NULL rather than its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.dates import parse_iso_date
from rivulet.model import TableSpec

# Range of days since 1970-01-01 that a DATE can hold (0001-01-01 .. 9999-12-31).
MIN_EPOCH_DAY = -719_162
MAX_EPOCH_DAY = 2_932_896

CORRUPT = "_corrupt_record"
_MARK = "_marker"


def _as_variant(spec: TableSpec, column) -> bool:
    return column.name in spec.date_columns or isinstance(column.dtype, T.StringType)


def wire_schema(spec: TableSpec) -> T.StructType:
    return T.StructType([T.StructField(c.name, T.VariantType() if _as_variant(spec, c) else c.dtype) for c in spec.columns])


def json_date(v: Column) -> Column:
    """A VARIANT holding ``yyyy-MM-dd`` text or an epoch-day integer, to a date."""
    kind = F.schema_of_variant(v)
    # Asking a text for a number is slow, so only numbers are asked.
    days = F.try_variant_get(F.when(kind == F.lit("BIGINT"), v), "$", "int")
    from_days = F.when(days.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY), F.date_from_unix_date(days))
    from_text = F.when(kind == F.lit("STRING"), parse_iso_date(F.try_variant_get(v, "$", "string")))
    return F.coalesce(from_days, from_text)


def json_text(v: Column) -> Column:
    """A VARIANT holding a JSON string, as text; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def mistyped(v: Column, allowed: tuple[str, ...]) -> Column:
    """True when a VARIANT field is present with a JSON type outside ``allowed`` (JSON null is allowed)."""
    return v.isNotNull() & ~F.schema_of_variant(v).isin(*allowed, "VOID")


def wrong_variant_types(parsed: Column, spec: TableSpec) -> Column:
    """True when a date field is neither text nor an integer, or a text field is not a JSON string."""
    out = F.lit(False)
    for c in spec.columns:
        if c.name in spec.date_columns:
            out = out | mistyped(parsed.getField(c.name), ("STRING", "BIGINT"))
        elif isinstance(c.dtype, T.StringType):
            out = out | mistyped(parsed.getField(c.name), ("STRING",))
    return out


def value_text(value: Column) -> Column:
    return value.cast("string")


def _parse_strictly(value: Column, schema: T.StructType, options: dict[str, str]) -> tuple[Column, Column]:
    """Parse a value as the middle element of an array, between two markers.

    Returns the whole parse and whether the value is exactly one JSON object:
    text after the object, a second one or an unclosed one would move or hide
    a marker, which is a digest of the value itself.
    """
    text = value_text(value)
    marker = F.sha2(text, 256)
    element = T.StructType([*schema.fields, T.StructField(_MARK, T.StringType())])
    whole = T.StructType([T.StructField("r", T.ArrayType(element))])
    if "columnNameOfCorruptRecord" in options:
        whole.add(CORRUPT, T.StringType())
    mark = F.concat(F.lit(f'{{"{_MARK}":"'), marker, F.lit('"}'))
    wrapped = F.concat(F.lit('{"r":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    parsed = F.from_json(wrapped, whole, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"} | options)
    parts = parsed.getField("r")
    marked = [F.get(parts, i).getField(_MARK).eqNullSafe(marker) for i in (0, 2)]
    single = (F.size(parts) == 3) & marked[0] & F.get(parts, 1).isNotNull() & marked[1]
    return parsed, F.coalesce(single, F.lit(False))


def parse_value(value: Column, spec: TableSpec, *, corrupt_column: bool = False) -> Column:
    """A record value parsed with the entity's wire schema; NULL unless it is one JSON object.

    An explicit option is always passed: without options Catalyst rewrites
    each field access into its own single-field ``from_json``, parsing the
    value once per column; with one, the value is parsed once per row.
    """
    options = {"columnNameOfCorruptRecord": CORRUPT} if corrupt_column else {}
    parsed, single = _parse_strictly(value, wire_schema(spec), options)
    row = F.get(parsed.getField("r"), 1)
    if corrupt_column:
        row = F.struct(*[row.getField(c.name).alias(c.name) for c in spec.columns], parsed.getField(CORRUPT).alias(CORRUPT))
    return F.when(single, row)


def parse_loosely(value: Column, names: list[str]) -> Column:
    """The named top-level fields of a record value as VARIANTs of any JSON type; NULL unless it is one JSON object."""
    parsed, single = _parse_strictly(value, T.StructType([T.StructField(n, T.VariantType()) for n in names]), {})
    return F.when(single, F.get(parsed.getField("r"), 1))


def decoded_columns(parsed: Column, spec: TableSpec) -> list[Column]:
    """The entity's columns, typed, from a parsed value (dates as DATE)."""
    out = []
    for c in spec.columns:
        field = parsed.getField(c.name)
        if c.name in spec.date_columns:
            field = json_date(field)
        elif isinstance(c.dtype, T.StringType):
            field = json_text(field)
        out.append(field.alias(c.name))
    return out


def decode_value(value: Column, spec: TableSpec) -> list[Column]:
    """Decode a record value into the entity's typed columns."""
    return decoded_columns(parse_value(value, spec), spec)


def key_id(key: Column) -> Column:
    """Integer value of the single field of a JSON record key, e.g. 42 from {"order_id":42}."""
    m = F.from_json(key.cast("string"), T.MapType(T.StringType(), T.LongType()))
    return F.when(F.size(m) == 1, F.element_at(F.map_values(m), 1))


def is_json_object(value: Column) -> Column:
    """True when the value text is one JSON object and nothing else."""
    return _parse_strictly(value, T.StructType([]), {})[1]


def render_key(spec: TableSpec, key: Column) -> Column:
    """UTF-8 JSON of the primary key, e.g. {"order_id":42}."""
    return F.to_json(F.struct(key.cast("long").alias(spec.key))).cast("binary")


def render_value(spec: TableSpec, row: dict[str, Column] | None = None) -> Column:
    """UTF-8 JSON of a row image with the entity's columns; dates as yyyy-MM-dd text."""
    cols = []
    for c in spec.columns:
        expr = F.col(c.name) if row is None else row[c.name]
        if c.name in spec.date_columns:
            expr = F.date_format(expr, "yyyy-MM-dd")
        cols.append(expr.alias(c.name))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
