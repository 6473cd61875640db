import hashlib
import random

import pytest

from rivulet.llm.exact_dedup import drop_exact_duplicates, exact_groups
from rivulet.llm.text import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())


@pytest.mark.parametrize("keep_largest", [False, True])
def test_matches_grouping_by_whole_text(spark, keep_largest):
    rng = random.Random(1)
    # A third of the rows are one text, so its run goes on over several ranges.
    texts = ["the SAME text" if i % 3 == 0 else " ".join(rng.choices(["a", "B", "É", "é"], k=rng.randint(0, 4))) for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(text.translate(LOWER), []).append(i)
    found = {r.id: r for r in exact_groups(docs, keep_largest=keep_largest).collect()}
    assert len(found) == len(texts)
    for text, ids in groups.items():
        keep = max(ids) if keep_largest else min(ids)
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(ids), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_odd_rows(odd_docs, no_docs):
    rows = exact_groups(odd_docs).collect()
    rivers = [r for r in rows if r.group_size == 4]
    assert len(rows) == 9 and len(rivers) == 4
    assert {r.keep_id for r in rivers} == {1} and sum(r.kept for r in rivers) == 1
    empty = [r for r in rows if r.group_size == 3]
    assert {r.keep_id for r in empty} == {3} and sum(r.kept for r in empty) == 1
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6]
    assert exact_groups(no_docs).count() == 0 and drop_exact_duplicates(no_docs).count() == 0
