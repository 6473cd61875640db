"""Compact codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

Parts are compared in whole numbers, so codes do not depend on how rows are
spread over tasks. Most comparisons are avoided by fixed pivots. The distance
of each part to a few pivots is computed once and stored with it. In every
round only the entries' distances to the pivots are new, and by the triangle
inequality the difference of the two is the least the part can be away from
the entry. The entry with the smallest such bound is measured first; after
that only entries whose bound does not exceed what was found.

A codebook is small (parts x entries x width numbers), so it is kept on the
driver and sent along with the tasks; sums for its update are combined by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.joins import skew_join
from rivulet.runtime import materialize

SCALE = 256
LIMIT = 2**24  # scaled components are clipped to it, so that squared distances fit 64 bits
PIVOTS = 3
SLACK = 1e-3  # more than rounding can add to a bound


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as an array (row, part, position) of scaled whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return scaled.reshape(len(vectors), parts, -1)


def choose_pivots(codebooks: np.ndarray) -> np.ndarray:
    """For each part a few entries far from each other, as an array (part, pivot, position)."""
    chosen = [np.zeros(len(codebooks), np.int64)]
    rows = np.arange(len(codebooks))
    nearest = np.full(codebooks.shape[:2], np.inf)
    for _ in range(min(PIVOTS, codebooks.shape[1]) - 1):
        nearest = np.minimum(nearest, distances(codebooks, codebooks[rows, chosen[-1]][:, None])[..., 0])
        chosen.append(nearest.argmax(1))
    return np.stack([codebooks[rows, c] for c in chosen], 1)


def distances(some: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances (part, row, pivot) of rows (part, row, position) to their part's pivots."""
    return np.sqrt(((some[:, :, None] - pivots[:, None]) ** 2).sum(-1).astype(np.float64))


def assign(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of one part, ties to the lower index, and the squared distance to it.

    ``to_pivots`` and ``entry_pivots`` hold distances (row or entry, pivot).
    """
    bound = np.zeros((len(rows), len(entries)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - entry_pivots[None, :, pivot]), out=bound)
    first = bound.argmin(1)
    found = ((rows - entries[first]) ** 2).sum(1)
    bound[np.arange(len(rows)), first] = 0
    at, entry = np.nonzero(bound <= np.sqrt(found)[:, None] * (1 + 1e-9) + SLACK)
    measured = ((rows[at] - entries[entry]) ** 2).sum(1)
    # Candidates come row by row in the order of entries: the first minimum of a row is its answer.
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    least = np.minimum.reduceat(measured, starts)
    hits = np.flatnonzero(measured == least[at])
    nearest = entry[hits[np.flatnonzero(np.diff(at[hits], prepend=-1))]]
    return nearest, least


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, entry_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (row, part, position) of a batch, and per part and row the nearest entry and its squared distance."""
    parts, _, width = codebooks.shape
    rows = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, parts, width)
    to_pivots = batch.column("to_pivots").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), parts, -1)
    found = [assign(rows[:, p], to_pivots[:, p], codebooks[p], entry_pivots[p]) for p in range(parts)]
    return rows, np.stack([f[0] for f in found]), np.stack([f[1] for f in found])


def _prepare(pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: vectors to whole numbers and their distances to the pivots."""

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = whole_numbers(batch.column("vector"), len(pivots))
            apart = distances(rows.transpose(1, 0, 2), pivots).transpose(1, 0, 2)
            lists = [pa.array(list(rows.reshape(len(rows), -1)), pa.list_(pa.int32())), pa.array(list(apart.reshape(len(rows), -1)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], ["id", "label", "numbers", "to_pivots"])

    return prepare


def _summed(codebooks: np.ndarray, entry_pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: per part and entry, how many of the task's rows it is nearest to, and their sum."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        counts, sums = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, nearest, _ = _assigned(batch, codebooks, entry_pivots)
            slots = nearest + np.arange(parts)[:, None] * entries
            counts += np.bincount(slots.ravel(), minlength=len(counts))
            np.add.at(sums, slots.ravel(), rows.transpose(1, 0, 2).reshape(-1, width))
        used = np.flatnonzero(counts)
        columns = [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "members", "sums"])

    return add_up


def _encoded(codebooks: np.ndarray, entry_pivots: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: codes and summed squared distances."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            _, nearest, squared = _assigned(batch, codebooks, entry_pivots)
            codes = pa.array([row.tobytes() for row in np.ascontiguousarray(nearest.T).astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), codes, pa.array(squared.sum(0))], ["id", "label", "code", "error"])

    return encode


def compress_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, position) they refer to.

    Codebooks start as the parts of the ``entries`` (at most 256) smallest ids
    and are refined ``rounds`` times: each entry moves to the rounded-down mean
    of the parts nearest to it; one without such parts stays.

    The codes have one row per vector: ``id``, ``label``, ``code`` (one byte
    per part), ``error`` (squared distance between the scaled vector and what
    its code stands for) and ``label_error`` (summed over rows with the same
    label, those without one together).

    Vectors that are null or empty, hold a null or a number that is not finite,
    or have another length than the vector of the smallest id, are left out.
    Rows with the same id are coded one by one. Components beyond ``LIMIT`` /
    ``SCALE`` count as that. Without usable vectors the result is empty.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, for at most 256 entries")
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        F.col(f"`{label_column}`").alias("label"),
        F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
    ).where(usable(F.col("vector")))
    order = F.asc_nulls_last("id"), "vector"
    first = rows.orderBy(*order).select(F.size("vector")).first()
    length = first[0] if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    start = [r.vector for r in rows.orderBy(*order).select("vector").limit(entries).collect()]
    start = start or [[0.0] * length]
    codebooks = whole_numbers(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    pivots = choose_pivots(codebooks)

    label_type = rows.schema["label"].dataType.simpleString()
    prepared = rows.mapInArrow(
        _prepare(pivots), f"id long, label {label_type}, numbers array<int>, to_pivots array<double>"
    )
    prepared = materialize(prepared, spark, "vector-parts")
    count, width = codebooks.shape[1:]
    for _ in range(rounds):
        sums = prepared.mapInArrow(_summed(codebooks, distances(codebooks, pivots)), "slot long, members long, sums array<long>")
        added = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]
        codebooks = codebooks.copy()
        for r in sums.groupBy("slot").agg(F.sum("members").alias("members"), *added).collect():
            codebooks[r.slot // count, r.slot % count] = [r[f"s{i}"] // r.members for i in range(width)]

    codes = prepared.mapInArrow(_encoded(codebooks, distances(codebooks, pivots)), f"id long, label {label_type}, code binary, error long")
    codes = materialize(codes.withColumn("_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))), spark, "vector-codes")
    totals = codes.groupBy("_label").agg(F.sum("error").alias("label_error"))
    joined = skew_join(codes, totals, "_label", "inner", salt_on="id")
    return joined.select("id", "label", "code", "error", "label_error"), codebooks
