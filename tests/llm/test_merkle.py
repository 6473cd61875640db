import hashlib
import os
import re
import zlib

import pytest
from pyspark.sql import functions as F

from rivulet.llm.merkle import BLOCK, build_log, leaf_hash, position, prove_documents
from rivulet.llm.queries import document_proofs


def joint(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_of(leaves):
    """All levels of a tree, by hashing every sixteen nodes until one remains."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joint(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path_in(levels, index):
    path = []
    for nodes in levels[:-1]:
        start = index // 16 * 16
        path += ["".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16])]
        index //= 16
    return path


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 32, 33, 255, 256])
def test_places_in_a_log(leaves):
    log = build_log([str(i) for i in range(leaves)], 2)
    nodes = [str(i) for i in range(leaves)]
    for level in range(3):
        assert [log[position(level, i, leaves)] for i in range(len(nodes))] == nodes
        nodes = [joint(nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    assert len(set(log)) == len(log)


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 1, "": 17, "b": 16, "ä": BLOCK + 1, "zz": 16 * BLOCK + 5} | {f"s{i}": 2 for i in range(18)}
    rows = [(i * 7 % n, f"Text {i} of {s}", s, "x", 1) for s, n in sizes.items() for i in range(n)]
    rows += [(None, None, None, "x", 2), (3, "same", "b", "y", 1), (3, "same", "b", "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tree string, node int")
    text = F.col("text")
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower(text)).otherwise(text)
    got = prove_documents(docs, leaf_hash(F.col("doc_id"), text), copy=leaf_hash(F.col("doc_id"), changed)).collect()

    def leaf(ident, body):
        values = [None if v is None else str(v).encode() for v in (ident, body)]
        return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values)).hexdigest()

    trees = {}
    for ident, body, source, *_ in rows:
        trees.setdefault(source, []).append((ident is not None, ident or 0, leaf(ident, body)))
    trees = {s: levels_of([x[2] for x in sorted(v)]) for s, v in trees.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    top = levels_of([trees[s][-1][0] for s in order])
    places = {}
    for k, s in enumerate(order):
        for i, node in enumerate(trees[s][0]):
            places.setdefault(node, []).append((trees[s][-1][0], path_in(trees[s], i) + path_in(top, k)))
    assert len(got) == len(rows)
    for r in got:
        assert r.root == top[-1][0] and (r.subroot, r.path) in places[r.leaf]
        assert r.verified == (r.id is None or r.id % 5 != 0) and r.verified == (r.folded_root == r.root)


def test_small_tables(spark, odd_docs, no_docs):
    digest = leaf_hash(F.col("doc_id"), F.col("text"))
    assert prove_documents(odd_docs, digest).where("verified").count() == odd_docs.count()
    assert prove_documents(no_docs, digest).count() == 0
    one = prove_documents(odd_docs.limit(1), digest).first()
    assert one.leaf == one.subroot and one.root == one.leaf and one.path == []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_whole_table(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)

    def leaf(r, body):
        values = [None if v is None else str(v).encode() for v in (r.doc_id, r.source, r.lang, r.n_chars, body)]
        return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values)).hexdigest()

    sources, want = {}, {}
    for r in sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id):
        sources.setdefault(r.source, []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels_of([leaf(r, r.text) for r in sources[s]]) for s in order]
    top = levels_of([t[-1][0] for t in trees])
    for k, s in enumerate(order):
        for i, r in enumerate(sources[s]):
            path = path_in(trees[k], i) + path_in(top, k)
            body = r.text
            if body is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
                body = re.sub("[A-Z]", lambda m: m[0].lower(), body)
            folded = leaf(r, body)
            for before, after in zip(path[::2], path[1::2]):
                folded = joint([before, folded, after])
            root = top[-1][0]
            want[r.doc_id] = (leaf(r, r.text), trees[k][-1][0], root, joint(path), folded, folded == root)
    assert {r[0]: tuple(r)[1:] for r in document_proofs(spark, folder).collect()} == want
