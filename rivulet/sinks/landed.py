"""Append-only landed tables that take every log record once.

Beside its rows a table keeps the ranges of offsets it has taken
(``rivulet.operators.offsets``), changed together with them. A micro-batch is
compared with the ranges of the stretches it touches, never with landed rows;
one that is run again, or replayed records however late, land nothing twice. As
the rows play no part in that, they can be compacted or partly erased
(``rivulet.sinks.upkeep``) while landing goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators import offsets
from rivulet.sinks.lake import Change, Lake

ROWS, TAKEN = "rows", "taken"
RECORD_KEY = "_record_key"  # kept for tables with personal data, to find a person's rows


def create_if_missing(spark: SparkSession, path: str, schema: T.StructType, **others: T.StructType) -> None:
    """Make the table readable before its first row lands, with ``others`` that records may go to instead."""
    Lake(spark, path).create({ROWS: schema, TAKEN: offsets.TAKEN, **others})


def take_new(change: Change, frames: DataFrame, use: Callable[[DataFrame], None], span: int = offsets.SPAN) -> None:
    """Within a change, give ``use`` the ranges taken where ``frames`` lie, then mark the frames as taken.

    Only their identities are read here, so nothing is decoded.
    """
    identities = frames.select("topic", "partition", "offset")
    # One name per stretch of offsets, whatever the number of records.
    touched = [r[0] for r in identities.select(offsets.stretch(F.col("offset"), span)).distinct().collect()]
    taken = change.read(TAKEN, touched)
    use(taken)
    change.replace(TAKEN, touched, offsets.with_records(taken, identities, span), offsets.stretch(F.col("low"), span))


def append_new(
    rows: DataFrame,
    frames: DataFrame,
    path: str,
    *,
    split: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    bucket: Column | None = None,
    span: int = offsets.SPAN,
) -> None:
    """Land the ``rows`` of a micro-batch whose records the table has not taken yet.

    ``rows`` were decoded from ``frames`` and have their topic, partition and
    offset; records without a row count as taken too. The columns of the table
    decide which are kept. ``split`` names what goes to which of the tables at
    ``path``; without it all rows land.
    """
    lake = Lake(rows.sparkSession, path)

    def land(change: Change) -> None:
        def append(taken: DataFrame) -> None:
            fresh = offsets.not_taken(rows, taken, span)
            if split is None:
                change.append(ROWS, fresh.select(*change.schemas[ROWS].names), bucket)
                return
            # All tables come from one decoding; a lost cached block is decoded again.
            fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for table, part in split.items():
                    change.append(table, part(fresh).select(*change.schemas[table].names), bucket)
            finally:
                fresh.unpersist()

        take_new(change, frames, append, span)

    lake.update(land)


def read_landed(spark: SparkSession, path: str, buckets: Iterable[str] | None = None) -> DataFrame:
    """The landed rows."""
    return Lake(spark, path).read(ROWS, buckets).drop(RECORD_KEY)
