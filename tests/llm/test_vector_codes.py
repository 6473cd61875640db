import hashlib
import math
import os

import numpy as np
import pytest

from rivulet.llm.queries import compressed_vectors
from rivulet.llm.vector_codes import compress_vectors


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry, in Python's whole numbers."""
    kept = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in kept}
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in scaled.items()}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for part in (c[p] for c in cut.values()):
                members.setdefault(nearest(part, book)[1], []).append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {i: [nearest(part, book) for part, book in zip(c, books)] for i, c in cut.items()}
    return {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(3)
    # Few distinct values, so that many distances tie.
    vectors = [(int(i), (rng.integers(-3, 4, 8) / 300).tolist(), int(i) % 3 or None) for i in range(400)]
    vectors += [(1000 + i, rng.normal(0, 0.2, 8).tolist(), None) for i in range(300)]
    vectors += [(2000, None, 1), (2001, [], 1), (2002, [0.5] * 7 + [None], 1), (2003, [math.nan] * 8, 1), (2004, [math.inf] * 8, 1)]
    df = spark.createDataFrame([(*v, 0, "x") for v in vectors], "vec_id long, embedding array<float>, label int, id int, code string")
    as_stored = [(r.vec_id, r.embedding) for r in df.collect()]
    want, books = plain_codes(as_stored, 4, 16, 2)
    codes, codebooks = compress_vectors(df, parts=4, entries=16)
    got = codes.collect()
    assert codebooks.tolist() == books
    assert {r.id: (bytes(r.code), r.error) for r in got} == want and len(got) == 700
    labels = {i: label for i, _, label in vectors}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.id])


def test_odd_tables(spark):
    rows = [(1, [1e30, 0.0], "a"), (1, [1e30, 0.0], "a"), (None, [0.25, 0.5], None), (3, [1.0], "b")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    codes, _ = compress_vectors(df, parts=2, entries=3, rounds=1)
    assert sorted((r.id is None, r.error) for r in codes.collect()) == [(False, 0), (False, 0), (True, 0)]
    assert compress_vectors(df.where("false"))[0].count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_whole_table(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, books = plain_codes([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = compressed_vectors(spark, folder).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == {i: (code.hex(), error) for i, (code, error) in want.items()}
    assert {r.codebooks_sha256 for r in got} == {digest}
