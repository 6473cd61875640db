"""Helpers for functions that run over Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table per run of equal integer ``keys`` in a stream sorted by them.

    Holds one group and one batch at a time, so callers bound the group size.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        first = tuple(c[0] for c in columns)
        change[0] = last is not None and first != last
        last = tuple(c[-1] for c in columns)
        start = 0
        for at in np.flatnonzero(change):
            if at > start:
                held.append(batch.slice(start, at - start))
            yield pa.Table.from_batches(held)
            held, start = [], at
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
