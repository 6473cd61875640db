"""Exact duplicates by sorting contents.

Spark samples splitters and range-partitions the rows by their normalised
text, sorts each range (spilling to disk where needed), and one pass over
each sorted range compares every text with its neighbour in full. Equal texts
are adjacent, so nothing is gathered by key: a text that a third of all rows
share simply fills several ranges. Only the runs at the two ends of a range
can go on in another one; those few are matched by their digest.

Splitters hold the first characters of a text, a hash of the whole and the
id, so they stay small however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import fold_ascii
from rivulet.runtime import materialize

SPLITTER_CHARS = 64
_ADDED = T.StructType(
    [
        T.StructField("keep_id", T.LongType()),
        T.StructField("group_size", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("first", T.BooleanType()),
        T.StructField("edge", T.BooleanType()),
        T.StructField("range", T.IntegerType()),
    ]
)


def _neighbours(heads_only: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function over one sorted range: find runs of equal texts by comparing neighbours.

    Emits ``row`` and what was found about its run; with ``heads_only`` only
    the first row of each run. A run that is still open holds its rows (or
    its first row) until it ends.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        held: list[pa.Array] = []
        size, keep, digest, text = 0, None, b"", None
        first_run = True

        def emit(rows: pa.Array, sizes, keeps, digests, first, edge) -> pa.RecordBatch:
            n = len(rows)
            added = [
                pa.array(keeps, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests, pa.binary()),
                pa.array(first, pa.bool_()),
                pa.array(edge, pa.bool_()),
                pa.array(np.full(n, task, np.int32)),
            ]
            return pa.RecordBatch.from_arrays([rows, *added], ["row", *_ADDED.names])

        def close(edge: bool) -> Iterator[pa.RecordBatch]:
            for i, rows in enumerate(held):
                n = len(rows)
                yield emit(rows, [size] * n, [keep] * n, [digest] * n, [i == 0 and j == 0 for j in range(n)], [edge] * n)

        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
            rows, ids = batch.column("row"), batch.column("id")
            starts = np.ones(n, bool)
            starts[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            starts[0] = text is None or texts[0].as_py() != text
            at = np.flatnonzero(starts)
            lead = int(at[0]) if len(at) else n
            if lead:
                size += lead
                if not heads_only:
                    held.append(rows.slice(0, lead))
            if not len(at):
                continue
            if held:
                yield from close(first_run)
                first_run = False
            digests = [hashlib.sha256(texts[int(i)].as_py().encode()).digest() for i in at]
            keeps = ids.take(pa.array(at)).to_pylist()
            lengths = np.diff(at)
            if len(lengths):
                edge = np.zeros(len(lengths), bool)
                edge[0], first_run = first_run, False
                repeat = np.ones(len(lengths), int) if heads_only else lengths
                run = np.repeat(np.arange(len(lengths)), repeat)
                if heads_only:
                    inside, first = rows.take(pa.array(at[:-1])), np.ones(len(run), bool)
                else:
                    inside, first = rows.slice(at[0], at[-1] - at[0]), starts[at[0] : at[-1]]
                yield emit(inside, lengths[run], [keeps[r] for r in run], [digests[r] for r in run], first, edge[run])
            last = int(at[-1])
            size, keep, digest, text = n - last, keeps[-1], digests[-1], texts[last].as_py()
            held = [rows.slice(last, 1 if heads_only else n - last)]
        if held:
            yield from close(True)

    return scan


def _sorted_runs(
    docs: DataFrame, row: list[str], id_column: str, text_column: str, keep_largest: bool, heads_only: bool
) -> DataFrame:
    """Rows with ``kept``, ``keep_id``, ``group_size`` and ``digest`` of their group of equal texts."""
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text, ident = F.col(f"`{text_column}`"), F.col(f"`{id_column}`").cast("long")
    order = F.desc_nulls_last if keep_largest else F.asc_nulls_last
    # The text travels once: inside the row if that has it, else beside it.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in row]).alias("row"), ident.alias("id"), text.alias("text"))
    splitter = [fold_ascii(F.substring("text", 1, SPLITTER_CHARS)), F.xxhash64(fold_ascii(F.col("text")))]
    ranged = rows.repartitionByRange(ranges, *splitter, order("id"))
    ranged = ranged.withColumns({"_start": splitter[0], "_hash": splitter[1], "_folded": fold_ascii(F.col("text"))})
    ranged = ranged.sortWithinPartitions("_start", "_hash", "_folded", order("id")).select("row", "id", "text")
    schema = T.StructType([rows.schema["row"], *_ADDED.fields])
    runs = materialize(ranged.mapInArrow(_neighbours(heads_only), schema), spark, "runs")

    # At most two runs per range may continue elsewhere: this table is bounded by the number of ranges.
    ends = runs.where("edge and first").groupBy("digest").agg(
        F.min_by(F.struct("range", "keep_id"), "range").alias("head"), F.sum("group_size").alias("total")
    )
    joined = runs.join(F.broadcast(ends.withColumn("edge", F.lit(True))), ["digest", "edge"], "left")
    return joined.select(
        "row",
        (F.col("first") & F.coalesce(F.col("head.range") == F.col("range"), F.lit(True))).alias("kept"),
        F.when(F.col("head").isNull(), F.col("keep_id")).otherwise(F.col("head.keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        "digest",
    )


def exact_groups(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = False
) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. Returns one row per input row: ``id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (hex digest of the normalised text). The
    smallest id stays, or the largest with ``keep_largest``; a null id only
    where a group has no other. Of repeated rows with the same id exactly one
    is kept. An empty table gives an empty result; further columns of
    ``docs`` are ignored.
    """
    runs = _sorted_runs(docs, [id_column], id_column, text_column, keep_largest, heads_only=False)
    return runs.select(
        F.col("row").getField(id_column).alias("id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", keep_largest: bool = False
) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    runs = _sorted_runs(docs, docs.columns, id_column, text_column, keep_largest, heads_only=True)
    return runs.where("kept").select("row.*")
