import hashlib
import os
import random
import re

import pytest

from rivulet.llm.decontamination import find_contamination, remove_contamination
from rivulet.llm.queries import contaminated_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items):
    """Hit words and items by comparing every window with every place."""
    own, hit, found = words(text), set(), set()
    for name, passage in items:
        theirs = words(passage)
        width = min(10, len(theirs))
        for start in range(len(theirs) - width + 1 if theirs else 0):
            for at in range(len(own) - width + 1):
                if own[at : at + width] == theirs[start : start + width]:
                    hit |= set(range(at, at + width))
                    found.add(name)
    return len(own), len(hit), sorted(f for f in found if f is not None)


def test_hits_equal_a_full_search(spark):
    rng = random.Random(5)
    vocabulary = ["Red", "é", "7", "river", "Σ", "x9"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))

    items = [(f"i{k}", text(rng.choice([0, 2, 3, 12, 14]))) for k in range(12)] + [("i3", text(11)), (None, "only this"), ("n", None), ("e", "--")]
    docs = [(k, text(rng.randint(0, 60)), "row", 1) for k in range(60)]
    docs += [(60 + k, f"{text(20)} {items[k][1].upper()} {text(5)}", None, 2) for k in range(12)]
    docs += [(90, None, None, 3), (91, "", None, 3), (91, "", None, 3), (None, "Only, THIS!", None, 3)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, row string, items int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    want = sorted(((r.doc_id is None, r.doc_id), plain_search(r.text, items)) for r in docs.collect())
    for sent_bytes in (1 << 20, 300):
        found = find_contamination(docs, benchmark, sent_bytes=sent_bytes).collect()
        assert sorted(((r.id is None, r.id), (r.n_words, r.n_hit, r["items"])) for r in found) == want
    assert any(w[1][1] for w in want) and any(not w[1][1] for w in want)
    clean = remove_contamination(docs, benchmark, whole_documents=True)
    assert clean.columns == docs.columns and clean.count() == sum(not w[1][1] for w in want)
    assert find_contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0
    assert find_contamination(docs.where("false"), benchmark).count() == 0


def test_passages_are_cut_out(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Ünder, {passage.upper()}! Done.", "a"), (2, passage, "b"), (3, "One two three.", "c"), (4, None, "d")], "doc_id long, text string, source string")
    benchmark = spark.createDataFrame([("q", passage)], "item_id string, text string")
    rest = {r.doc_id: r.text for r in remove_contamination(docs, benchmark).collect()}
    assert rest == {1: "Ünder, ! Done.", 2: "", 3: "One two three.", 4: None}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_whole_table(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    windows = {}
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(r.text)
        for i in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(r.item_id)
    widths = {len(w) for w in windows}
    got = {r.doc_id: r for r in contaminated_documents(spark, folder).collect()}
    assert any(r.contaminated for r in got.values())
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        own, hit, found = words(doc.text), set(), set()
        for width in widths:
            for i in range(len(own) - width + 1):
                if tuple(own[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found |= windows[tuple(own[i : i + width])]
        listed = ",".join(sorted(str(f) for f in found if f is not None))
        want = (len(own), len(hit), hashlib.sha256(listed.encode()).hexdigest(), bool(hit))
        r = got[doc.doc_id]
        assert (r.n_words, r.n_hit, r.items_sha256, r.contaminated) == want
