"""Quality rules for documents: basic text measures, and lines that a host repeats.

Menus, licence notes and other boilerplate stand on many pages of one host.
Normalised lines are hashed, the documents that hold each are counted per
host, and lines above the limit do not count as content. A document that has
little else is rejected; from the others these lines are removed.

Exact copies of one document repeat its lines too, without these being
boilerplate, so they count once. Edited copies count one by one: pages that are
mostly menu resemble each other just as much, and must not pass for copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.runtime import materialize

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words inside ``width``-word windows that occur at least twice, their first occurrence included."""
    places = len(words) - width + 1
    if places < 2:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    window = codes[:places]
    for i in range(1, width):
        # Renumbered after each step, so that codes stay exact however many words there are.
        window = window * len(numbers) + codes[i : places + i]
        if i < width - 1:
            window = np.unique(window, return_inverse=True)[1]
    order = np.argsort(window, kind="stable")
    same = np.diff(window[order]) == 0
    repeated = np.zeros(places, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : places + i] |= repeated
    return int(covered.sum())


def line_key(line: bytes) -> tuple[int, int]:
    """Hash of a line whatever its case and blanks, and its number of words."""
    own = line.lower().split()
    return xxhash.xxh3_64_intdigest(b" ".join(own)) - 2**63, len(own)


def without_lines(text: str, removed: set[int]) -> str:
    """The text without the lines of these keys; blank lines stay."""
    return "\n".join(line for line in text.split("\n") if not line.strip(" \t\v\f\r") or line_key(line.encode())[0] not in removed)


def measure(text: str) -> tuple[tuple[int, ...], dict[int, int]]:
    """The MEASURES of a text, and the words under each of its normalised lines by their hash."""
    data = text.encode()
    words = data.split()
    solid = data.translate(None, BLANKS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    chars = len(solid) if text.isascii() else len(solid.decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    contents: dict[int, int] = {}
    for line in lines:
        key, count = line_key(line)
        contents[key] = contents.get(key, 0) + count
    return (len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)), contents


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.struct([("line", pa.int64()), ("words", pa.int64())])
    for batch in batches:
        rows, documents, lines, words, ends = [], [], [], [], [0]
        for text in batch.column("text"):
            numbers, contents = measure(text.as_py() or "")
            rows.append(numbers)
            documents.append(xxhash.xxh3_64_intdigest(np.sort(np.fromiter(contents, np.int64)).tobytes()) - 2**63)
            lines += contents
            words += contents.values()
            ends.append(len(lines))
        flat = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (lines, words)], fields=list(line_type))
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("content"), batch.column("host"), pa.array(documents, pa.int64()), *columns, listed],
            ["id", "content", "host", "document", *MEASURES, "lines"],
        )


def fails_basics() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _judged(
    docs: DataFrame, max_documents: int, min_content_percent: int, host_column: str, id_column: str, text_column: str
) -> DataFrame:
    """What ``judge_documents`` returns, with ``host`` and ``boilerplate``, the keys of the lines to remove (or null)."""
    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"),
        F.xxhash64(F.col(f"`{text_column}`")).alias("content"),
        F.xxhash64(F.col(f"`{host_column}`")).alias("host"),
        F.col(f"`{text_column}`").alias("text"),
    )
    id_type = rows.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{m} long" for m in MEASURES)
    schema = f"id {id_type}, content long, host long, document long, {numbers}, lines array<struct<line long, words long>>"
    measured = rows.mapInArrow(_measured, schema).withColumn("row", F.monotonically_increasing_id())
    measured = materialize(measured, docs.sparkSession, "lines")

    lines = measured.select("row", "host", "document", F.inline("lines"))
    holders = lines.select("host", "line", "document").distinct()
    boilerplate = holders.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)
    removed = lines.join(boilerplate.select("host", "line"), ["host", "line"]).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"), F.collect_list("line").alias("boilerplate")
    )
    judged = measured.join(removed, "row", "left").withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
    content = F.col("n_words") - F.col("boilerplate_words")
    kept = ~fails_basics() & (100 * content >= min_content_percent * F.col("n_words"))
    return judged.select(
        "id", "content", *MEASURES, "boilerplate_words", fails_basics().alias("base_failed"), kept.alias("kept"), "host", "boilerplate"
    )


def judge_documents(
    docs: DataFrame,
    *,
    max_documents: int = 20,
    min_content_percent: int = 30,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measures and verdict of every document.

    A line is boilerplate in a host if more than ``max_documents`` different
    documents there hold it; documents with the same normalised lines are one.
    A document is kept if it passes the basic rules and at least
    ``min_content_percent`` of its words stand outside boilerplate.

    Returns one row per input row: ``id``, ``content`` (a hash of the text),
    the MEASURES, ``boilerplate_words``, ``base_failed`` and ``kept``. A null
    text has no words and fails. Null hosts are one host. Repeated rows are
    judged alike; other columns are ignored.
    """
    judged = _judged(docs, max_documents, min_content_percent, host_column, id_column, text_column)
    return judged.drop("host", "boilerplate")


@F.pandas_udf(T.StringType())
def _clean(text: pd.Series, boilerplate: pd.Series) -> pd.Series:
    return pd.Series([t if t is None or b is None else without_lines(t, set(b.tolist())) for t, b in zip(text, boilerplate)], dtype=object)


def drop_poor_documents(
    docs: DataFrame,
    *,
    max_documents: int = 20,
    min_content_percent: int = 30,
    host_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the documents that ``judge_documents`` rejects, and the others without boilerplate lines.

    Other columns, and texts without such lines, stay as they were. An empty table gives an empty one.
    """
    judged = _judged(docs, max_documents, min_content_percent, host_column, id_column, text_column)
    # Only documents that change or go are looked up, each text once for its host.
    changed = judged.where("not kept or boilerplate is not null").dropDuplicates(["id", "content", "host"])
    changed = changed.select(*[F.col(c).alias(f"_changed_{c}") for c in ("id", "content", "host", "kept", "boilerplate")])
    same = (
        docs[id_column].eqNullSafe(F.col("_changed_id"))
        & (F.xxhash64(docs[text_column]) == F.col("_changed_content"))
        & (F.xxhash64(docs[host_column]) == F.col("_changed_host"))
    )
    kept = docs.join(changed, same, "left").where(F.coalesce("_changed_kept", F.lit(True)))
    return kept.withColumn(text_column, _clean(F.col(text_column), F.col("_changed_boilerplate"))).select(*docs.columns)
