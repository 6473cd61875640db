"""Benchmark passages in training texts.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window, and
an item with fewer words is one window as a whole. The windows' hashes are
sent to all tasks, which scan each text's own windows against them, compare
the words of every hit with the benchmark's, and mark the words it covers.
Texts are neither shuffled nor joined.

What is sent is bounded: windows beyond ``SENT_BYTES`` go into further scans
over the same rows, each with its share of the windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 10
SENT_BYTES = 256 << 20
SLOTS = 22  # bits of a hash that the first check of a window looks at

# Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def folded(text: str | None) -> bytes:
    """The text in UTF-8, lower-cased, every byte that is not part of a word a space."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashed: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words."""
    count = len(hashed) - width + 1
    out = np.full(max(count, 0), np.uint64(width))
    for i in range(width if count > 0 else 0):
        out = out * _FACTOR + hashed[i : i + count]
    return out ^ (out >> np.uint64(31))


@dataclass(frozen=True)
class Windows:
    """Benchmark windows sorted by hash, and for each the items it occurs in.

    ``items[starts[i]:starts[i + 1]]`` are the places in ``names`` (sorted) of
    the items with window ``i``, -1 for one without a name.
    """

    hashes: np.ndarray
    words: list[bytes]
    starts: np.ndarray
    items: np.ndarray
    names: list[str]
    widths: list[int]
    slots: np.ndarray

    def find(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Which of a text's words lie in a window, and the windows that occur."""
        hit = np.zeros(len(words) + 1, np.int64)
        found: set[int] = set()
        hashed = word_hashes(words)
        for width in self.widths:
            hashes = window_hashes(hashed, width)
            for at in np.flatnonzero(self.slots[hashes >> np.uint64(64 - SLOTS)]):
                i = int(np.searchsorted(self.hashes, hashes[at]))
                text = None
                while i < len(self.hashes) and self.hashes[i] == hashes[at]:
                    text = text or b" ".join(words[at : at + width])
                    if self.words[i] == text:
                        hit[at] += 1
                        hit[at + width] -= 1
                        found.add(i)
                    i += 1
        return hit.cumsum()[:-1] > 0, sorted(found)

    def items_of(self, found: list[int]) -> list[str]:
        """Names of the items that any of these windows occurs in, sorted."""
        if not found:
            return []
        places = np.unique(np.concatenate([self.items[self.starts[i] : self.starts[i + 1]] for i in found]))
        return [self.names[p] for p in places if p >= 0]


def _windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: items to their windows (hash, width, words)."""
    for batch in batches:
        out: list[tuple] = []
        for item, text in zip(batch.column("item").to_pylist(), batch.column("text"), strict=True):
            words = folded(text.as_py()).split()
            width = min(WINDOW, len(words))
            if width:
                hashes = window_hashes(word_hashes(words), width).view(np.int64).tolist()
                out += [(h, width, b" ".join(words[i : i + width]), item) for i, h in enumerate(hashes)]
        columns = list(zip(*out, strict=True)) or [()] * 4
        types = pa.int64(), pa.int32(), pa.binary(), pa.string()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["hash", "width", "words", "item"])


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, sent_bytes: int) -> Iterator[Windows]:
    """The distinct windows of all items, in shares of at most about ``sent_bytes``; at least one."""
    items = benchmark.select(F.col(f"`{item_column}`").cast("string").alias("item"), F.col(f"`{text_column}`").alias("text"))
    windows = items.mapInArrow(_windows_of, "hash long, width int, words binary, item string").distinct()
    size = windows.agg(F.sum(F.octet_length("words") + F.coalesce(F.octet_length("item"), F.lit(0)) + 32)).first()[0] or 0
    shares = max(1, math.ceil(size / sent_bytes))
    for share in range(shares):
        table = windows.where(F.pmod("hash", F.lit(shares)) == share).toArrow()
        items = table.column("item").to_pylist()
        names = sorted({i for i in items if i is not None})
        place = {name: i for i, name in enumerate(names)} | {None: -1}
        hashes = table.column("hash").to_numpy().view(np.uint64).tolist()
        rows = sorted(zip(hashes, table.column("words").to_pylist(), [place[i] for i in items], strict=True))
        firsts = [i for i, r in enumerate(rows) if not i or r[:2] != rows[i - 1][:2]]
        hashes = np.array([rows[i][0] for i in firsts], np.uint64)
        slots = np.zeros(1 << SLOTS, bool)
        slots[hashes >> np.uint64(64 - SLOTS)] = True
        yield Windows(
            hashes,
            [rows[i][1] for i in firsts],
            np.array([*firsts, len(rows)]),
            np.array([r[2] for r in rows], np.int64),
            names,
            sorted(set(table.column("width").to_pylist())),
            slots,
        )


def _joined(hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of words that are hit, as first word and the word after the last."""
    edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "after": int(b)} for a, b in edges.reshape(-1, 2)]


_RUN = T.StructType([T.StructField("first", T.LongType()), T.StructField("after", T.LongType())])
_FOUND = [
    T.StructField("text", T.StringType()),
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(_RUN)),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def _scanner(sent: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: add the runs and items that one share of the windows finds to what others found."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = sent.value
        for batch in batches:
            counts, runs, items = [], [], []
            for text, had_runs, had_items in zip(batch.column("text"), batch.column("runs"), batch.column("items"), strict=True):
                words = folded(text.as_py()).split()
                hit, found = windows.find(words)
                for run in had_runs.as_py():
                    hit[run["first"] : run["after"]] = True
                counts.append(len(words))
                runs.append(_joined(hit))
                items.append(sorted({*had_items.as_py(), *windows.items_of(found)}))
            added = [pa.array(counts, pa.int64()), pa.array(runs, batch.schema.field("runs").type), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *added], ["row", "text", "n_words", "runs", "items"])

    return scan


def _scanned(
    docs: DataFrame, row: list[str], text_column: str, benchmark: DataFrame, item_column: str, benchmark_text: str, sent_bytes: int
) -> DataFrame:
    """``row`` (the columns of that name), ``text`` and what was found in it."""
    context = docs.sparkSession.sparkContext
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in row]).alias("row"),
        F.col(f"`{text_column}`").alias("text"),
        F.array().cast("array<struct<first:long,after:long>>").alias("runs"),
        F.array().cast("array<string>").alias("items"),
    )
    schema = T.StructType([rows.schema["row"], *_FOUND])
    for windows in benchmark_windows(benchmark, item_column, benchmark_text, sent_bytes):
        rows = rows.mapInArrow(_scanner(context.broadcast(windows)), schema)
    return rows


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """Which benchmark items each document repeats, and where.

    Returns one row per input row: ``id``, ``n_words``, ``n_hit`` (words inside
    a benchmark window), ``runs`` (their ranges of words, the end exclusive) and
    ``items`` (ids as strings, sorted). Null and blank texts have no words and
    no hits, as have all texts when the benchmark is empty. Benchmark items
    without an id mark words but are not listed. Repeated rows are reported
    each; further columns are ignored.
    """
    found = _scanned(docs, [id_column], text_column, benchmark, item_column, benchmark_text, sent_bytes)
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["after"] - run["first"])
    return found.select(F.col("row").getField(id_column).alias("id"), "n_words", n_hit.alias("n_hit"), "runs", "items")


def cut_words(text: str, runs: list[dict[str, int]]) -> str:
    """The text without these ranges of words and what stands between their words."""
    inside = np.frombuffer(folded(text), np.uint8) != 32
    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0))
    raw, out, done = text.encode("utf-8", "surrogatepass"), [], 0
    for run in runs:
        out.append(raw[done : edges[2 * run["first"]]])
        done = edges[2 * run["after"] - 1]
    return b"".join([*out, raw[done:]]).decode("utf-8", "surrogatepass")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: texts without the runs found in them."""
    for batch in batches:
        texts = [cut_words(t.as_py(), r.as_py()) if len(r) else t.as_py() for t, r in zip(batch.column("text"), batch.column("runs"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    whole_documents: bool = False,
    text_column: str = "text",
    item_column: str = "item_id",
    benchmark_text: str = "text",
    sent_bytes: int = SENT_BYTES,
) -> DataFrame:
    """``docs`` without benchmark passages: cut out of the texts, or with ``whole_documents`` the documents that hold any."""
    others = [c for c in docs.columns if c != text_column]
    found = _scanned(docs, others, text_column, benchmark, item_column, benchmark_text, sent_bytes)
    if whole_documents:
        kept = found.where(F.size("runs") == 0)
    else:
        kept = found.mapInArrow(_cut, T.StructType([found.schema["row"], T.StructField("text", T.StringType())]))
    return kept.select(*[F.col("text").alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns])
