"""Ordered operations within a key that stay balanced when one key is huge.

``lead`` over ``Window.partitionBy(key)`` puts every row of a key in one
task. ``next_within_key`` instead numbers rows inside (key, bucket) groups,
where the bucket is a coarse range of the ordering column, and links each
bucket's last row to the first row of the key's next bucket through a
per-bucket summary whose size is bounded by the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def next_within_key(df: DataFrame, key: str, order: str, carry: list[str], bucket: Column, prefix: str = "next_"):
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: the value on the key's next row by ``order``.

    ``order`` must be unique within a key, and ``bucket`` must not decrease as
    ``order`` grows (for example ``floor(order / width)``). The last row of a
    key gets NULLs.
    """
    rows = df.withColumn("_bucket", bucket)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    local = Window.partitionBy(key, "_bucket").orderBy(order)
    rows = rows.withColumn("_next_local", F.lead(packed).over(local))
    heads = rows.groupBy(key, "_bucket").agg(F.min_by(packed, F.col(order)).alias("_head"))
    heads = heads.withColumn("_next_head", F.lead("_head").over(Window.partitionBy(key).orderBy("_bucket")))
    joined = rows.join(heads.select(key, "_bucket", "_next_head"), [key, "_bucket"])
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_head"))
    return joined.select(
        *[F.col(c) for c in df.columns], *[nxt.getField(c).alias(prefix + c) for c in carry]
    )


def highest_so_far(df: DataFrame, key: str, time: str, state: str, bucket: Column) -> DataFrame:
    """Replace ``state`` by its highest value on the key's rows whose ``time`` is the same or earlier.

    NULL states count for nothing, and a row without a time sees none but its
    peers'. ``bucket`` must not decrease as ``time`` grows; as above, a hot
    key's buckets are worked on apart and only their summaries meet.
    """
    rows = df.withColumn("_bucket", bucket)
    # The default frame ends with the rows that share the current row's time.
    so_far = F.max(state).over(Window.partitionBy(key, "_bucket").orderBy(time))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.where(F.col("_bucket").isNotNull()).groupBy(key, "_bucket").agg(F.max(state).alias("_top"))
    tops = tops.withColumn("_before", F.max("_top").over(earlier)).drop("_top")
    joined = rows.withColumn(state, so_far).join(tops, [key, "_bucket"], "left")
    return joined.withColumn(state, F.greatest(state, "_before")).select(*df.columns)
