"""Change data capture: events from snapshots, routing, unwrapping and current state.

Two snapshots of a table become change events (``c``reate, ``u``pdate,
``d``elete, or ``r``ead when there is no earlier snapshot) in the usual
envelope layout: ``before`` and ``after`` row images, ``source`` schema and
table, and ``op``. A change log becomes the current table by keeping, per
key, the record with the highest offset, and then dropping keys whose
winning record is a tombstone; the order of those two steps matters, or a
deleted row would come back.

Per-key winners are found with ``max_by`` aggregates, which combine
map-side, so a key with a large share of the log never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.json_records import decoded_columns, is_json_object, key_id, parse_value
from rivulet.model import ORDER_ITEMS, PRODUCTS, RECORD_ID, SCHEMA, SERVER, TableSpec
from rivulet.operators.records import landed_rows
from rivulet.operators.sequences import highest_so_far, next_within_key


def capture_envelopes(old: DataFrame | None, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Change envelopes turning ``old`` into ``new`` (both keyed by ``spec.key``).

    Rows identical in both give no event; NULL equals NULL and doubles
    compare by value.
    """
    cols = spec.column_names
    source = F.struct(F.lit(SCHEMA).alias("schema"), F.lit(spec.name).alias("table"))
    if old is None:
        return new.select(
            F.col(spec.key),
            F.lit("r").alias("op"),
            F.lit(None).cast(new.select(F.struct(*cols)).schema[0].dataType).alias("before"),
            F.struct(*cols).alias("after"),
            source.alias("source"),
        )
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    joined = o.join(n, F.col(f"o_{spec.key}") == F.col(f"n_{spec.key}"), "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols])
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(differs, F.lit("u"))
    )
    before = F.when(F.col("_in_old"), F.struct(*[F.col(f"o_{c}").alias(c) for c in cols]))
    after = F.when(F.col("_in_new"), F.struct(*[F.col(f"n_{c}").alias(c) for c in cols]))
    return joined.select(
        F.coalesce(F.col(f"n_{spec.key}"), F.col(f"o_{spec.key}")).alias(spec.key),
        op.alias("op"),
        before.alias("before"),
        after.alias("after"),
        source.alias("source"),
    ).where(F.col("op").isNotNull())


def capture(old: DataFrame | None, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Flat change events: key, op and the new row's columns (NULL for deletes)."""
    env = capture_envelopes(old, new, spec)
    return env.select(
        spec.key, "op", *[F.col("after").getField(c).alias(c) for c in spec.column_names if c != spec.key]
    )


def route(envelopes: DataFrame, include: list[str], server: str = SERVER) -> DataFrame:
    """Keep events of the listed ``schema.table`` names (exact) and name their topic ``server.schema.table``."""
    qualified = F.concat_ws(".", F.col("source.schema"), F.col("source.table"))
    return envelopes.where(qualified.isin(include)).withColumn(
        "routed_topic", F.concat_ws(".", F.lit(server), F.col("source.schema"), F.col("source.table"))
    )


def unwrap(envelopes: DataFrame) -> DataFrame:
    """Replace each envelope by its new row image; delete events are dropped."""
    return envelopes.where(F.col("op") != "d").select("after.*")


def log_entries(frames: DataFrame, spec: TableSpec) -> DataFrame:
    """Records of one topic that count for state: tombstones and JSON objects, with the key id.

    Non-NULL values that are not one JSON object carry no row image and are
    ignored. Replayed copies are still present: they are identical, so
    picking a winner per key is not affected, and callers that count
    entries dedupe after decoding to keep raw values out of the shuffle.
    """
    topic = frames.where(F.col("topic") == spec.topic)
    usable = topic.where(F.col("value").isNull() | is_json_object(F.col("value")))
    return usable.select(key_id(F.col("key")).alias(spec.key), "topic", "partition", "offset", "timestamp", "value")


def _winners(frames: DataFrame, spec: TableSpec) -> DataFrame:
    """Per key, the decoded record with the highest offset among tombstones and single JSON objects.

    Each value is parsed once, in the projection below the aggregate. Whether
    it counts is decided there too: a filter would parse it again, several times.
    """
    parsed = parse_value(F.col("value"), spec)
    entry = F.struct(
        F.col("offset").alias("offset"),
        F.col("value").isNull().alias("deleted"),
        F.struct(*decoded_columns(parsed, spec)).alias("row"),
    )
    counts = F.col("value").isNull() | parsed.isNotNull()
    return (
        frames.where(F.col("topic") == spec.topic)
        .select(key_id(F.col("key")).alias(spec.key), F.when(counts, F.col("offset")).alias("_rank"), entry.alias("_e"))
        .groupBy(spec.key)
        .agg(F.max_by("_e", "_rank").alias("_w"))
        .where(F.col(spec.key).isNotNull() & F.col("_w").isNotNull())
    )


def _decode_state(winners: DataFrame, spec: TableSpec, *, key_from_value: bool = False) -> DataFrame:
    """State rows from per-key winners. A key whose winner is a tombstone keeps a marker
    row (``deleted`` true, data NULL) so that a later merge can still compare offsets.

    The key column comes from the record key, or with ``key_from_value`` from
    the decoded value (NULL when the value's own key field is missing or mistyped).
    """
    names = [c for c in spec.column_names if key_from_value or c != spec.key]
    key = [] if key_from_value else [F.col(spec.key)]
    return winners.select(
        *key,
        *[F.col("_w.row").getField(c).alias(c) for c in names],
        F.col("_w.offset").alias("offset"),
        F.col("_w.deleted").alias("deleted"),
    )


def state_with_deletes(frames: DataFrame, spec: TableSpec, *, key_from_value: bool = False) -> DataFrame:
    """Per key the winning record (highest offset), decoded, tombstone winners marked ``deleted``."""
    winners = _winners(frames, spec)
    return _decode_state(winners, spec, key_from_value=key_from_value)


def current_rows(state: DataFrame) -> DataFrame:
    """The rows of a state table that exist (tombstone markers removed)."""
    return state.where(~F.col("deleted")).drop("deleted")


def latest_state(frames: DataFrame, spec: TableSpec, *, key_from_value: bool = False) -> DataFrame:
    """Current table rebuilt from a change log: highest offset per key wins, winning tombstones delete."""
    return current_rows(state_with_deletes(frames, spec, key_from_value=key_from_value))


def merge_state(state: DataFrame, batch_frames: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge a batch of change records into a state table (as from ``state_with_deletes``).

    A batch record replaces a key's row only when its offset is higher than
    the stored one; a winning tombstone leaves a deleted marker. Merging the
    same batch twice gives the same table, and keys the batch does not touch
    keep their rows. One full outer join on the key does the merge; each
    side carries at most one row per key.
    """
    return merge_winners(state, state_with_deletes(batch_frames, spec), spec)


def merge_winners(state: DataFrame, fresh: DataFrame, spec: TableSpec) -> DataFrame:
    """``merge_state`` for a batch of which the winners (``state_with_deletes``) are known already."""
    cols = state.columns
    old = state.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    new = fresh.select(*[F.col(c).alias(f"_f_{c}") for c in cols])
    joined = old.join(new, F.col(f"_s_{spec.key}") == F.col(f"_f_{spec.key}"), "full_outer")
    take_new = F.col(f"_f_{spec.key}").isNotNull() & (
        F.col(f"_s_{spec.key}").isNull() | (F.col("_f_offset") > F.col("_s_offset"))
    )
    return joined.select(*[F.when(take_new, F.col(f"_f_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in cols])


OFFSET_BUCKET = 1 << 20


def version_history(frames: DataFrame, spec: TableSpec, carry: tuple[str, ...]) -> DataFrame:
    """Every version of each key with the time range in which it was current.

    Entries of a key are taken in offset order. Each non-tombstone entry is a
    version valid from its timestamp to the timestamp of the key's next entry
    (a version or a tombstone); the last entry, if not a tombstone, is current.
    Values are decoded before the dedupe, so only the ``carry`` columns travel
    through the shuffles.
    """
    parsed = parse_value(F.col("value"), spec)
    decoded = dict(zip(spec.column_names, decoded_columns(parsed, spec)))
    entries = log_entries(frames, spec).where(F.col(spec.key).isNotNull())
    entries = entries.select(
        spec.key,
        *RECORD_ID,
        F.col("timestamp").cast("timestamp").alias("valid_from"),
        F.col("value").isNull().alias("_is_tomb"),
        *[decoded[c] for c in carry],
    ).dropDuplicates(RECORD_ID).drop("topic", "partition")
    linked = next_within_key(
        entries,
        spec.key,
        "offset",
        ["valid_from", "_is_tomb"],
        F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)),
    )
    return linked.where(~F.col("_is_tomb")).select(
        spec.key,
        "offset",
        *carry,
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next__is_tomb").isNull().alias("is_current"),
    )


PRICE_BUCKET_SECONDS = 86_400


def price_at_sale(frames: DataFrame) -> DataFrame:
    """Each distinct order item record beside the price its product had in the log at that moment.

    In force is, among the product's records up to the item's timestamp, the
    one with the highest offset; a tombstone or no record at all gives NULL.
    Items and product records are lined up by time, so best-sellers need no
    join of every sale with every price.
    """
    items = landed_rows(frames, ORDER_ITEMS, keep=("timestamp",)).where(F.col("product_id").isNotNull()).dropDuplicates(RECORD_ID)
    items = items.select(
        "product_id",
        F.col("timestamp").cast("timestamp").alias("sold_at"),
        F.struct("partition", "offset", "id", F.col("price").alias("item_price")).alias("_item"),
    )
    price = dict(zip(PRODUCTS.column_names, decoded_columns(parse_value(F.col("value"), PRODUCTS), PRODUCTS)))["price"]
    prices = log_entries(frames, PRODUCTS).select(
        "product_id",
        F.col("timestamp").cast("timestamp").alias("sold_at"),
        F.struct("offset", price.alias("price")).alias("_listed"),
    )
    prices = prices.where(F.col("product_id").isNotNull() & F.col("sold_at").isNotNull())
    events = items.unionByName(prices, allowMissingColumns=True)
    bucket = F.floor(F.unix_seconds("sold_at") / F.lit(PRICE_BUCKET_SECONDS))
    known = highest_so_far(events, "product_id", "sold_at", "_listed", bucket)
    return known.where(F.col("_item").isNotNull()).select(
        "_item.partition", "_item.offset", "_item.id", "product_id", "sold_at", "_item.item_price", F.col("_listed.price").alias("listed_price")
    )
