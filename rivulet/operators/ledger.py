"""Stock levels from requested stock changes.

Moves are applied per product in (moved_at, move_id) order and the level is
floored at zero after each move: ``level_k = max(0, level_{k-1} + delta_k)``.
With ``p_k`` the opening level plus the running sum of deltas, this fold has
the closed form ``level_k = p_k - min(0, min_{j<=k} p_j)``, which needs only
a running sum and a running minimum. Both are associative, so the scan is
split in two levels: within (product, hour) buckets, then across the bucket
summaries of each product. A best-selling product's moves are thus spread
over many tasks instead of one; only its per-hour summaries, bounded by the
length of the time span, meet in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ORDER = ["moved_at", "move_id"]


def distinct_moves(moves: DataFrame) -> DataFrame:
    """Moves delivered more than once are identical copies; keep one per move_id."""
    return moves.select("move_id", "product_id", F.col("moved_at").cast("timestamp").alias("moved_at"), "delta") \
        .dropDuplicates(["move_id"])


def in_blocks(moves: DataFrame, bucket: str = "hour") -> DataFrame:
    """Distinct moves with their ``block`` of time and, within it, the running sum and the lowest it has been.

    These depend on no other block, so a late move changes them in its own alone.
    Rows without a product or time take no part.
    """
    # Filtering here, where the block is made, gives both uses of the rows the
    # same plan, so Spark shuffles and sorts the moves once and reuses the exchange.
    rows = moves.withColumn("block", F.date_trunc(bucket, "moved_at")).where(
        F.col("product_id").isNotNull() & F.col("block").isNotNull()
    )
    local = Window.partitionBy("product_id", "block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("sum_so_far", F.sum(F.col("delta").cast("long")).over(local))
    return rows.withColumn("low_so_far", F.min("sum_so_far").over(local))


def summarise(rows: DataFrame) -> DataFrame:
    """What other blocks need to know of a product's block: its total change and the lowest point on the way."""
    return rows.groupBy("product_id", "block").agg(
        F.sum(F.col("delta").cast("long")).alias("total"), F.min("sum_so_far").alias("low")
    )


def levels(rows: DataFrame, summaries: DataFrame, opening: DataFrame) -> DataFrame:
    """Level after each move, from the moves in blocks and the summaries of all blocks."""
    summary = summaries.join(
        opening.select("product_id", F.col("stock").cast("long").alias("_open")), "product_id", "left"
    )
    before = Window.partitionBy("product_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn(
        "_carry", F.coalesce(F.col("_open"), F.lit(0)) + F.coalesce(F.sum("total").over(before), F.lit(0))
    )
    summary = summary.withColumn("_prev_min", F.min(F.col("_carry") + F.col("low")).over(before))

    joined = rows.join(summary.select("product_id", "block", "_carry", "_prev_min"), ["product_id", "block"])
    lowest = F.col("_carry") + F.col("low_so_far")
    running_min = F.least(F.coalesce(F.col("_prev_min"), lowest), lowest)
    level = F.col("_carry") + F.col("sum_so_far") - F.least(F.lit(0), running_min)
    return joined.select("move_id", "product_id", "moved_at", "delta", level.cast("int").alias("level_after"))


def stock_ledger(moves: DataFrame, opening: DataFrame, bucket: str = "hour") -> DataFrame:
    """Level after each move.

    ``moves``: move_id, product_id, moved_at, delta (already distinct).
    ``opening``: product_id, stock, the level before the first move (0 when absent).
    """
    rows = in_blocks(moves, bucket)
    return levels(rows, summarise(rows), opening)


def stockout_report(ledger: DataFrame) -> DataFrame:
    """Per product: moves, moves that left it empty, when it first ran out, and its final level."""
    pos = F.struct("moved_at", "move_id")
    return ledger.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_if(F.col("level_after") == 0).alias("zero_hits"),
        F.min(F.when(F.col("level_after") == 0, pos)).getField("moved_at").alias("first_zero_at"),
        F.max_by("level_after", pos).alias("final_level"),
    )


def daily_movement(moves: DataFrame) -> DataFrame:
    """Per product and UTC day: units sold (moves of -1 to -3), written off (-4 and below),
    restocked (positive moves), and the net change."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("moved_at") / F.lit(86_400_000_000)).cast("int"))
    d = F.col("delta")
    return moves.groupBy("product_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.coalesce(F.sum(F.when((d < 0) & (d >= -3), -d)), F.lit(0)).cast("long").alias("sold"),
        F.coalesce(F.sum(F.when(d < -3, -d)), F.lit(0)).cast("long").alias("written_off"),
        F.coalesce(F.sum(F.when(d > 0, d)), F.lit(0)).cast("long").alias("restocked"),
        F.sum(d).cast("long").alias("net_change"),
    )
