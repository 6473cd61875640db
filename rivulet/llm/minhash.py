"""Near-duplicate documents by b-bit MinHash.

Every text becomes its set of word shingles. Minima of that set under many
hash functions form band keys: texts that agree on a whole band are
candidates. A packed signature with a few low bits of one minimum per bin
estimates the similarity of a candidate pair from bit counts, corrected for
chance agreement of so few bits. Pairs that may reach the threshold are
confirmed on the full sets, and connected components of the confirmed links
are the groups.

Large groups never expand into all their pairs: equal sets collapse into one
representative first, each band bucket is linked to its smallest member, and
only members that are still in different components are compared further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.batches import sorted_groups
from rivulet.llm.shingles import MinHasher, overlap, shingle_set
from rivulet.operators.components import connected_components
from rivulet.runtime import materialize

ROWS_PER_BAND = 4
MISS_CHANCE = 1e-6  # that a pair just at the threshold shares no band
BINS = 1024  # one minimum of the signature per bin
LOW_BITS = 4  # kept of each minimum
SAFETY = 5.0  # standard deviations an estimate may lie below the threshold
BLOCK = 2000  # members of a bucket that one task compares with each other


def bands_for(similarity: float) -> int:
    """Bands needed so that a pair at the threshold is missed with at most MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity**ROWS_PER_BAND))


def signature(values: np.ndarray) -> bytes:
    """Bit planes of a non-empty sorted set: which bins are used, then LOW_BITS of each bin's minimum.

    The top bits of the (uniform) hashes choose the bin, so a bin's minimum is
    its first value in sorted order.
    """
    bins = (values >> np.uint64(64 - int(math.log2(BINS)))).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    planes = np.zeros((LOW_BITS + 1, BINS), np.uint8)
    planes[0, bins[first]] = 1
    for bit in range(LOW_BITS):
        planes[bit + 1, bins[first]] = (values[first] >> np.uint64(bit)) & np.uint64(1)
    return np.packbits(planes, axis=1).tobytes()


def unpack(signatures: list[bytes]) -> np.ndarray:
    """Signatures as an array (row, plane, 64-bit word)."""
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), LOW_BITS + 1, BINS // 64)


def may_reach(one: np.ndarray, many: np.ndarray, size: int | np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the estimated similarity of one signature to each of many may be the threshold's.

    In place of one there may be as many as on the other side, by plane and then by row.

    Bins agree by chance with probability c = 2**-LOW_BITS; the count of
    agreeing bins is corrected for it. The estimate's deviation shrinks as the
    bins hold the sets nearly whole, which short texts' do.
    """
    used = one[0] & many[:, 0]
    same = used.copy()
    for plane in range(1, LOW_BITS + 1):
        same &= ~(one[plane] ^ many[:, plane])
    both = np.bitwise_count(used).sum(1, dtype=np.int64)
    either = np.bitwise_count(one[0] | many[:, 0]).sum(1, dtype=np.int64)
    equal = np.bitwise_count(same).sum(1, dtype=np.int64)
    chance = 2.0**-LOW_BITS
    estimate = (equal - chance * both) / (1 - chance) / either
    union = np.maximum(either, (size + sizes) / (1 + similarity))
    spread = similarity * (1 - similarity) * (1 - either / union) + (1 - similarity) * chance / (1 - chance)
    # Bins shared by several values of short sets add up to a few units of noise.
    margin = SAFETY * np.sqrt(spread / either) + 2.0 / either
    fits = np.minimum(size, sizes) >= similarity * np.maximum(size, sizes) - 1e-9
    return fits & (estimate >= similarity - margin)


def _sketcher(width: int, similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: (id, text) batches to sizes, set fingerprints, band keys and signatures."""
    count = bands_for(similarity)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(count * ROWS_PER_BAND)
        for batch in batches:
            sizes, prints, bands, signatures = [], [], [], []
            for text in batch.column("text"):
                values = shingle_set(text.as_py(), width)
                sizes.append(len(values))
                if not len(values):
                    prints.append(None), bands.append(None), signatures.append(None)
                    continue
                prints.append(xxhash.xxh3_128_digest(values.tobytes()))
                minima = hasher.minima(values).reshape(count, ROWS_PER_BAND)
                bands.append([xxhash.xxh3_64_intdigest(m.tobytes(), i) - 2**63 for i, m in enumerate(minima)])
                signatures.append(signature(values))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                ["id", "n_shingles", "fingerprint", "bands", "signature"],
            )

    return sketch


def _confirmer(width: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: keep the pairs whose full sets reach the threshold."""

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = lru_cache(64)(lambda text: shingle_set(text, width))
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
                a, b = cached(left.as_py()), cached(right.as_py())
                shared = overlap(a, b)
                keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _estimator(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: keep the pairs whose signatures may reach the threshold."""

    def estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (unpack(batch.column(c).to_pylist()) for c in ("signature_a", "signature_b"))
                sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
                keep = may_reach(a.transpose(1, 0, 2), b, *sizes, similarity)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return estimate


def _comparer(similarity: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: within each cell of a bucket, pairs of different components that may reach the threshold."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, ["bucket", "cell"]):
            ids, components, sizes, part = (
                cell.column(c).to_numpy() for c in ("id", "component", "n_shingles", "part")
            )
            if components.min() == components.max():
                continue
            planes = unpack(cell.column("signature").to_pylist())
            bands = np.array(cell.column("bands").to_pylist(), np.int64)
            band = int(cell.column("band")[0].as_py())
            # A cell of two parts compares across them only; each part has a cell of its own.
            across = part.min() != part.max()
            pairs: list[tuple[np.ndarray, np.ndarray]] = []
            for i in range(len(ids) - 1):
                rest = np.flatnonzero(components[i + 1 :] != components[i]) + i + 1
                if across:
                    rest = rest[part[rest] != part[i]]
                if not len(rest):
                    continue
                rest = rest[may_reach(planes[i], planes[rest], sizes[i], sizes[rest], similarity)]
                # Only in the first band that the two share, so that each pair comes once.
                rest = rest[np.argmax(bands[rest] == bands[i], axis=1) == band]
                pairs.append((np.full(len(rest), ids[i]), ids[rest]))
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(side)) for side in zip(*pairs, strict=True)], ["a", "b"]
                )

    return compare


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or through others.

    Returns one row per input row: ``id``, ``n_shingles`` (long),
    ``component`` (smallest id reachable, the row's own included) and
    ``kept`` (id equals component). ``docs`` may have any further columns;
    they are ignored.

    A null or blank text has the empty set and is linked with nothing. Rows
    that share an id count as one document. A row without an id is its own
    group: component null, kept true.
    """
    spark, similarity = docs.sparkSession, percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = texts.mapInArrow(
        _sketcher(width, similarity),
        "id long, n_shingles long, fingerprint binary, bands array<long>, signature binary",
    )
    rows = materialize(rows, spark, "sketches")

    # One representative per distinct set; the rest of the copies only carry its fingerprint.
    sets = rows.where("id is not null and fingerprint is not null")
    firsts = sets.groupBy("fingerprint").agg(F.min("id").alias("id"))
    nodes = sets.join(firsts, ["fingerprint", "id"], "left_semi").dropDuplicates(["fingerprint", "id"])

    buckets = nodes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.count("*").alias("members")).where("members > 1")
    placed = materialize(buckets.join(shared, "bucket"), spark, "buckets")

    # Texts of candidates only, fetched once for both confirmations.
    candidates = placed.select("id").distinct()
    texts = materialize(texts.join(candidates, "id", "left_semi").dropDuplicates(), spark, "candidates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        with_texts = (
            pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
        )
        return materialize(with_texts.mapInArrow(_confirmer(width, percent), "a long, b long"), spark, "links")

    stars = placed.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct()
    signed = [nodes.select(F.col("id").alias(s), F.col("n_shingles").alias(f"size_{s}"), F.col("signature").alias(f"signature_{s}")) for s in "ab"]
    likely = stars.join(signed[1], "b").join(signed[0], "a").select("a", "b", "size_a", "size_b", "signature_a", "signature_b")
    links = confirmed(likely.mapInArrow(_estimator(similarity), "a long, b long"))
    components = connected_components(links)

    # What is still apart within a bucket gets compared member by member, in cells of bounded size.
    labelled = placed.where("members > 2").join(components.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = labelled.join(mixed.where("low != high").select("bucket"), "bucket")
    parts = F.ceil(F.col("members") / F.lit(BLOCK)).cast("long")
    apart = apart.withColumn("part", F.pmod(F.xxhash64("id"), parts)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    )
    cells = apart.withColumn("cell", F.greatest("part", "other") * parts + F.least("part", "other")).select(
        "bucket", "cell", "band", "part", "id", "component"
    )
    details = nodes.select("id", "n_shingles", "bands", "signature")
    cells = cells.join(details, "id").repartition("bucket", "cell").sortWithinPartitions("bucket", "cell")
    more = confirmed(cells.mapInArrow(_comparer(similarity), "a long, b long").distinct())
    if more.take(1):
        components = connected_components(links.union(more))

    found = (
        rows.join(firsts.withColumnRenamed("id", "first"), "fingerprint", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
    )
    found = found.withColumn("component", F.coalesce("component", "first", "id"))
    return found.select("id", "n_shingles", "component", F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **rules) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were."""
    groups = near_duplicates(docs, id_column=id_column, text_column=text_column, **rules)
    dropped = groups.where("not kept").select(F.col("id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
