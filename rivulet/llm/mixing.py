"""Mix sources to target weights by systematic sampling.

A source's documents stand in one line; each adds its expected number of
copies to a running sum that starts at one random offset. A document is
emitted once for every whole number the sum passes on its way, so each gets
its expected copies rounded up or down.

A few documents may hold much of a source, and rounding those would move its
total. They are drawn first, and the expected copies of the others make up
for what they took too much or too little; over many seeds every document
still gets the source's average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.runtime import materialize

_BEFORE = (Window.unboundedPreceding, -1)
# A document above this share of its source is drawn first; there are at most 25 of them in a source.
LARGE_SHARE = 0.04
BROADCAST_ROWS = 100_000  # most that a table of sources may have to be sent to every task


def _passed(place: Column, expected: Column) -> Column:
    """Whole numbers that the running sum passes at this place in the line."""
    return (F.floor((place + 1) * expected + F.col("_offset")) - F.floor(place * expected + F.col("_offset"))).cast("long")


def target_sizes(sources: DataFrame, weights: Sequence[float], budget: float, max_repeat: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size), one row per source.

    Sources in code-point order (null last) take the weights in turn and share
    ``budget`` times the total size. A target stops at ``max_repeat`` times
    the source's size, and what it leaves is shared again by weight.

    Sorted by the level at which each fills up, the sources that fill up come
    first, so running sums give the final level in one pass.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    weighed = sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighed = weighed.withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(
        F.sum("_cap").over(by_level.rowsBetween(*_BEFORE)), F.lit(0.0)
    )
    open_weight = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("_level", left / open_weight)
    is_open = F.col("_cap") > F.col("_level") * F.col("_weight")
    # The first source that does not fill up sets the level for all after it.
    levels = levels.withColumn("_final", F.min(F.when(is_open, F.struct(F.col("_cap") / F.col("_weight"), "_level"))).over(everything))
    shared = F.col("_final._level") * F.col("_weight")
    return levels.select("source", "source_size", F.coalesce(F.least("_cap", shared), F.col("_cap")).alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    *,
    weights: Sequence[float] = (5, 2, 1),
    budget: float = 1.5,
    max_repeat: float = 2.0,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 7,
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``size`` is a non-negative long expression on ``docs``. Returns one row
    per input row: ``row`` (the input row as a struct), ``size``,
    ``source_size``, ``target`` and ``copies`` (long, at most ``max_repeat``
    rounded up).

    Within a source documents are lined up from large to small, ties by id,
    which keeps the taken size close to the target. The place in that line is
    found without gathering a source: rows are range-partitioned and numbered
    per range, and the counts of earlier ranges are added. Null sources form
    one source. Rows that are equal in source, size and id share their copies
    in any order. Reruns with one seed take the same copies.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{source_column}`").alias("source"),
        size.cast("long").alias("size"),
        F.col(f"`{id_column}`").alias("id"),
    )
    line = [F.asc_nulls_last("source"), F.desc("size"), F.asc_nulls_last("id")]
    placed = rows.repartitionByRange(ranges, *line).sortWithinPartitions(*line)
    # The id's upper bits are the range, the lower 33 the row's place in it.
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).drop("id")
    placed = materialize(placed, spark, "mixing").withColumn("_range", F.shiftright("_at", 33))

    # One row per source and range that holds it.
    spans = placed.groupBy("source", "_range").agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"), F.sum("size").alias("_size")
    )
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(*_BEFORE)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    totals = spans.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = target_sizes(totals, weights, budget, max_repeat).withColumnRenamed("source", "_source")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("_source", F.lit(""))), F.lit(1 << 32)) / F.lit(float(1 << 32))
    targets = targets.withColumn("_offset", offset)
    spans = spans.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("source").alias("_source"), F.col("_range").alias("_in"), "_first", "_before", "source_size", "target", "_offset"
    )
    # With few sources both tables below are small, and the documents need not move again to meet them.
    spans = materialize(spans, spark, "mixing")
    small = F.broadcast if spans.count() <= BROADCAST_ROWS else lambda df: df
    place = F.col("_before") + F.col("_at") - F.col("_first")
    numbered = placed.join(small(spans), (F.col("_range") == F.col("_in")) & F.col("source").eqNullSafe(F.col("_source"))).withColumns(
        {"_place": place, "_large": F.col("size") > F.col("source_size") * F.lit(LARGE_SHARE)}
    )
    average = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    numbered = numbered.withColumn("_copies", _passed(F.col("_place"), average)).drop("_source")
    large = numbered.where("_large").groupBy(F.col("source").alias("_source")).agg(
        F.count("*").alias("_n"), F.sum("size").alias("_held"), F.sum(F.col("size") * F.col("_copies")).alias("_took")
    )
    joined = numbered.join(small(large), F.col("source").eqNullSafe(F.col("_source")), "left")
    held, took, n = (F.coalesce(c, F.lit(0)) for c in ("_held", "_took", "_n"))
    rest = F.coalesce(F.try_divide(F.col("target") - took, F.col("source_size") - held), F.lit(0.0))
    rest = F.least(F.greatest(rest, F.lit(0.0)), F.lit(float(max_repeat)))
    copies = F.when(F.col("_large"), F.col("_copies")).otherwise(_passed(F.col("_place") - n, rest))
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def take_mix(docs: DataFrame, size: Column, **rules) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix_sources(docs, size, **rules).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("row.*")
