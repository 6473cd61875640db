"""Harmonic packing of tokenised documents into fixed-length sequences.

A document of at most ``capacity`` tokens belongs to class k when k, but not
k + 1, documents of its length fit into one sequence. Each class collects k
documents and closes a sequence with them, uncut. The small gap that stays is
filled from longer documents, which have to be cut anyway. Every task packs
its own rows, so nothing is shuffled.

What a task has left at its end is strung together and cut to fill what is
open. The last tokens go into sequences whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokens import encoder

ID_BYTES = 4
OPEN_SEQUENCES = 256  # closed by their class but not yet filled; and sequences' worth of tokens kept to fill them
SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Rest(NamedTuple):
    """The tokens of a document from ``start`` on that are not packed yet."""

    key: object
    ids: bytes
    start: int

    @property
    def tokens(self) -> int:
        return len(self.ids) // ID_BYTES - self.start


class Packer:
    """Packs one task's documents; ``pieces`` collects finished pieces until they are taken."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity = capacity
        self.next_sequence = first_sequence
        self.pieces: list[tuple] = []
        self.classes: dict[int, list[Rest]] = defaultdict(list)
        self.to_cut: deque[Rest] = deque()
        self.tokens_to_cut = 0
        self.gaps: deque[list[Rest]] = deque()

    def add(self, key: object, ids: bytes) -> None:
        """Take one document with at least one token."""
        document = Rest(key, ids, 0)
        if document.tokens > self.capacity:
            self._cuttable(document)
        else:
            fits = self.capacity // document.tokens
            waiting = self.classes[fits]
            waiting.append(document)
            if len(waiting) == fits:
                self.gaps.append(self.classes.pop(fits))
        self._fill_gaps()
        while len(self.gaps) > OPEN_SEQUENCES:
            # Too few long documents: cut short ones as well.
            for rest in self.gaps.popleft():
                self._cuttable(rest)
            self._fill_gaps()
        while self.tokens_to_cut > OPEN_SEQUENCES * self.capacity:
            self._close([], self.capacity)

    def finish(self) -> None:
        """Pack all that is left."""
        for waiting in self.classes.values():
            for rest in waiting:
                self._cuttable(rest)
        self.classes.clear()
        self._fill_gaps()
        while self.gaps:
            for rest in self.gaps.pop():
                self._cuttable(rest)
            self._fill_gaps()
        while self.tokens_to_cut:
            self._close([], min(self.capacity, 1 << (self.tokens_to_cut.bit_length() - 1)))

    def _cuttable(self, rest: Rest) -> None:
        self.to_cut.append(rest)
        self.tokens_to_cut += rest.tokens

    def _fill_gaps(self) -> None:
        while self.gaps and self.capacity - sum(r.tokens for r in self.gaps[0]) <= self.tokens_to_cut:
            self._close(self.gaps.popleft(), self.capacity)

    def _close(self, whole: list[Rest], length: int) -> None:
        """Write a sequence of ``length`` tokens: whole documents, then cut ones."""
        offset = 0
        for rest in whole:
            offset = self._piece(rest, rest.tokens, offset)
        while offset < length:
            rest = self.to_cut.popleft()
            taken = min(rest.tokens, length - offset)
            offset = self._piece(rest, taken, offset)
            self.tokens_to_cut -= taken
            if taken < rest.tokens:
                self.to_cut.appendleft(rest._replace(start=rest.start + taken))
        self.next_sequence += 1

    def _piece(self, rest: Rest, taken: int, offset: int) -> int:
        own = memoryview(rest.ids)[ID_BYTES * rest.start : ID_BYTES * (rest.start + taken)]
        total = len(rest.ids) // ID_BYTES
        self.pieces.append((rest.key, rest.start, taken, zlib.crc32(own), total, self.next_sequence, offset))
        return offset + taken


def _pack(vocabulary: str, capacity: int, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        # Room for 2**33 sequences per task.
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def done() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces, strict=True)) or [()] * 7
            packer.pieces = []
            arrays = [pa.array(c, pa.int64()) for c in columns]
            return pa.RecordBatch.from_arrays(arrays, ["id", *(f.split()[0] for f in SCHEMA.split(", "))])

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = tokens.encode(text.as_py() or "")
                ids.append(end_id)
                packer.add(key, ids.tobytes())
            yield done()
        packer.finish()
        yield done()

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Where each token of each document goes.

    Texts are encoded with the byte-level BPE vocabulary in
    ``vocabulary_path`` (a ``tokenizers`` JSON file on the driver, a few MB,
    sent along with the tasks) and end with ``end_id``. Returns one row per
    piece: ``id``, ``start`` and ``length`` within its document's ids,
    ``ids_crc32`` of the piece's ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` there.

    A null or empty text is the end id alone. Repeated rows are packed as
    often as they occur, rows without an id under a null id. An empty table
    gives no piece. Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    return rows.mapInArrow(_pack(vocabulary, capacity, end_id), f"id long, {SCHEMA}")
