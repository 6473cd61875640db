"""Which log records have been taken already, as ranges of offsets.

A log delivers some records again, however much later. To take each once, a
job keeps the offsets it has taken as ranges per topic partition. Offsets
follow each other closely, so what is kept grows with the gaps between them and
not with the records.

Ranges are filed by stretches of ``SPAN`` offsets, so that records are compared
only with the stretches of the log they lie in. Within a stretch, ranges are cut
at multiples of ``CELL``: records are sorted and compared cell by cell, so the work
spreads over all tasks however few partitions and stretches a topic has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SPAN = 1_000_000
CELL = 2_000  # divides SPAN; few enough rows for a window to hold them in plain memory
TAKEN = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("low", T.LongType()),
        T.StructField("high", T.LongType()),
    ]
)


def stretch(offset: Column, span: int = SPAN) -> Column:
    """The stretch of the log an offset lies in, as the name of a bucket."""
    return F.floor(offset / F.lit(span)).cast("string")


def _lined_up(taken: DataFrame, points: DataFrame, span: int):
    """Ranges and single offsets of one cell in order, ranges first, and the window over them."""
    size = F.lit(min(span, CELL)).cast("long")
    # Ranges of earlier runs may be as long as a stretch.
    cells = F.explode(F.sequence(F.floor(F.col("low") / size), F.floor(F.col("high") / size)))
    cut = taken.withColumn("_cell", cells).withColumns(
        {"low": F.greatest("low", F.col("_cell") * size), "high": F.least("high", (F.col("_cell") + 1) * size - 1)}
    )
    both = cut.unionByName(points.withColumn("_cell", F.floor(F.col("low") / size)), allowMissingColumns=True)
    # The cell comes first, as rows are sorted fastest by a number that tells most of them apart.
    return both, Window.partitionBy("_cell", "partition", "topic").orderBy("low", F.col("high").isNull())


def not_taken(records: DataFrame, taken: DataFrame, span: int = SPAN) -> DataFrame:
    """The records (with ``topic``, ``partition`` and ``offset``) outside the ranges ``taken``, each once."""
    points = records.select("topic", "partition", F.col("offset").alias("low"), F.struct("*").alias("_row"))
    both, order = _lined_up(taken, points, span)
    covered = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    again = (F.lag("low").over(order) == F.col("low")) & F.lag("high").over(order).isNull()
    marked = both.withColumns({"_covered": covered, "_again": F.coalesce(again, F.lit(False))})
    fresh = marked.where("_row is not null and not _again and (_covered is null or _covered < low)")
    return fresh.select("_row.*")


def with_records(taken: DataFrame, records: DataFrame, span: int = SPAN) -> DataFrame:
    """The ranges ``taken`` joined by the offsets of ``records``, in as few ranges as their cells allow."""
    both, order = _lined_up(taken, records.select("topic", "partition", F.col("offset").alias("low")), span)
    both = both.withColumn("_end", F.coalesce("high", "low"))
    reached = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    both = both.withColumn("_starts", F.when(F.col("low") <= reached + 1, 0).otherwise(1))
    both = both.withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return both.groupBy("_cell", "partition", "topic", "_range").agg(F.min("low").alias("low"), F.max("_end").alias("high")).select(*TAKEN.names)
