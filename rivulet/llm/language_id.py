"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over windows of fixed length; each filter's
largest response in a window goes into a softmax layer. Filters act on single
bytes, so a response is a sum of table entries, and two neighbouring bytes
can be looked up at once. The network is trained with numpy on a bounded
sample of labelled texts and applied to all windows of every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 256  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
ROWS_AT_ONCE = 512  # windows


def to_windows(data: bytes) -> np.ndarray:
    """All of ``data`` cut into rows of WINDOW bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class LanguageModel:
    """``filters[i]`` has the weights (offset, byte, filter) of width ``WIDTHS[i]``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pairs(self) -> list[list[np.ndarray]]:
        """For each width, tables of the summed weights of two neighbouring bytes, and of a last single one."""
        out = []
        for weights in self.filters:
            tables = []
            for j in range(0, len(weights) - 1, 2):
                tables.append((weights[j][:, None] + weights[j + 1][None]).reshape(-1, weights.shape[2]))
            if len(weights) % 2:
                tables.append(weights[-1])
            out.append(tables)
        return out

    def log_chances(self, windows: np.ndarray, pairs: list[list[np.ndarray]]) -> np.ndarray:
        """Log-probability of each language for each window."""
        single = windows.astype(np.intp)
        double = single[:, :-1] * 256 + single[:, 1:]
        pooled = []
        for weights, tables in zip(self.filters, pairs, strict=True):
            width = len(weights)
            places = WINDOW - width + 1
            total = tables[0].take(double[:, :places], axis=0)
            for i, table in enumerate(tables[1:], 1):
                total += table.take((double if len(table) > 256 else single)[:, 2 * i : 2 * i + places], axis=0)
            pooled.append(total.max(axis=1))
        scores = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.dense + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], *, epochs: int = 30, seed: int = 5) -> LanguageModel:
    """Fit the network by stochastic gradient steps (Adagrad) on labelled windows."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    squares = [np.full_like(p, 1e-3) for p in (*filters, dense, bias)]

    def step(parameter: np.ndarray, gradient: np.ndarray, square: np.ndarray) -> None:
        square += gradient**2
        parameter -= 0.1 * gradient / np.sqrt(square)

    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), 128):
            x, y = windows[order[start : start + 128]].astype(np.intp), labels[order[start : start + 128]]
            best, pooled = [], []
            for weights in filters:
                places = WINDOW - len(weights) + 1
                total = sum(w.take(x[:, j : j + places], axis=0) for j, w in enumerate(weights))
                best.append(total.argmax(axis=1))
                pooled.append(np.take_along_axis(total, best[-1][:, None], axis=1)[:, 0])
            features = np.concatenate(pooled, axis=1)
            active = np.maximum(features, 0)
            scores = active @ dense + bias
            chances = np.exp(scores - scores.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            chances[np.arange(len(y)), y] -= 1
            error = chances / len(y)
            back = (error @ dense.T) * (features > 0)
            for i, (weights, at) in enumerate(zip(filters, best, strict=True)):
                gradient = np.zeros_like(weights)
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(len(weights)):
                    np.add.at(gradient[j], (np.take_along_axis(x, at + j, axis=1), np.arange(FILTERS)), own)
                step(weights, gradient, squares[i])
            step(dense, active.T @ error, squares[-2])
            step(bias, error.sum(axis=0), squares[-1])
    return LanguageModel(languages, filters, dense, bias)


def train_on(
    labelled: DataFrame,
    *,
    per_language: int = 800,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
    seed: int = 5,
) -> LanguageModel | None:
    """Train on about ``per_language`` texts of each language, or all where there are fewer.

    Rows with a null text or label are left out; None comes back if no row is
    left. The sample follows from the ids, so reruns train the same network.
    From each text a few pieces of various lengths are used.
    """
    usable = labelled.select(
        F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"), F.col(f"`{label_column}`").alias("label")
    ).where("text is not null and label is not null")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(v) for label, n in counts.items() for v in (label, per_language / n)])
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rng = np.random.default_rng(seed)
    # A random stretch of each text travels, so that the driver gets a bounded number of bytes.
    begin = F.floor(draw * 997 % 1 * F.greatest(F.length("text") - 4 * WINDOW, F.lit(0))).cast("int") + 1
    sample = usable.where(draw < shares[F.col("label")]).select("id", "label", F.substr("text", begin, F.lit(4 * WINDOW)).alias("text"))
    rows = sorted(sample.collect(), key=lambda r: (r["label"], str(r["id"]), r["text"]))
    languages = sorted(counts)
    windows, labels = [], []
    for row in rows:
        data = row["text"].encode()
        for length in (WINDOW, WINDOW, int(rng.integers(20, WINDOW))):
            start = int(rng.integers(0, max(1, len(data) - length)))
            windows.append(to_windows(data[start : start + length])[0])
            labels.append(languages.index(row["label"]))
    return train(np.stack(windows), np.array(labels), languages, seed=seed) if windows else None


def _predictor(model: LanguageModel | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = model.pairs() if model else []
        for batch in batches:
            found: list[str] = [UNKNOWN] * batch.num_rows
            scores = np.zeros(batch.num_rows)
            totals = np.zeros((batch.num_rows, len(model.languages) if model else 1))
            counts = np.zeros(batch.num_rows)
            held: list[np.ndarray] = []
            owners: list[np.ndarray] = []

            def flush() -> None:
                windows, owner = np.concatenate(held), np.concatenate(owners)
                for at in range(0, len(windows), ROWS_AT_ONCE):
                    part = slice(at, at + ROWS_AT_ONCE)
                    np.add.at(totals, owner[part], model.log_chances(windows[part], pairs))
                    np.add.at(counts, owner[part], 1)
                held.clear(), owners.clear()

            waiting = 0
            for i, text in enumerate(batch.column("text")):
                text = text.as_py()
                if model and text and LETTER.search(text):
                    held.append(to_windows(text.encode()))
                    owners.append(np.full(len(held[-1]), i))
                    waiting += len(held[-1])
                    if waiting >= ROWS_AT_ONCE:
                        flush()
                        waiting = 0
            if held:
                flush()
            known = np.flatnonzero(counts)
            if len(known):
                means = np.exp(totals[known] / counts[known, None])
                best = means.argmax(axis=1)
                scores[known] = means.max(axis=1) / means.sum(axis=1)
                for i, k in zip(known, best, strict=True):
                    found[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found), pa.array(scores)], ["id", "language", "score"])

    return predict


def predict_languages(
    docs: DataFrame, model: LanguageModel | None, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id``, ``language`` and ``score`` (0 to 1) of every row of ``docs``.

    All windows of a text count alike. A null text, one without any letter
    and, without a model, every text is ``und`` with score 0. Only the text is
    looked at; other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(_predictor(model), f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")
