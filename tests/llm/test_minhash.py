import random

import numpy as np
import pytest

from rivulet.operators.components import connected_components
from rivulet.llm.minhash import drop_near_duplicates, may_reach, near_duplicates, signature, unpack
from rivulet.llm.shingles import overlap, shingle_set


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    parent = {n: n for pair in links for n in pair}

    def root(n: int) -> int:
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def test_components_of_chains_stars_and_noise(spark):
    rng = random.Random(2)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    links = chain + [(500, i) for i in range(501, 560)] + [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links = [(a, b) for a, b in links if a != b]
    found = connected_components(spark.createDataFrame([*links, (7, 7)], "a long, b long"))
    rows = [(r.node, r.component) for r in found.collect()]
    assert len(rows) == len(dict(rows)) and dict(rows) == smallest_reachable(links)


def brute_force(texts: dict[int, str], width: int, percent: int) -> dict[int, int]:
    def shingles(text: str) -> set[tuple[str, ...]]:
        words = text.lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    ids = sorted(sets)
    links = [(i, i) for i in ids]
    links += [
        (a, b)
        for n, a in enumerate(ids)
        for b in ids[n + 1 :]
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return smallest_reachable(links)


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_matches_comparing_all_pairs(spark, width, percent):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(800)]
    texts: dict[int, str] = {}
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(30, 400))
        for _ in range(25):  # copies with ever more changes, some just around the threshold
            words = [rng.choice(vocabulary) if rng.random() < rng.choice((0, 0.01, 0.02, 0.04)) else w for w in base]
            texts[len(texts)] = " ".join(words)
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=width, percent=percent)
    assert {r.id: r.component for r in found.collect()} == brute_force(texts, width, percent)


def test_estimate_never_rejects_a_similar_pair():
    rng = random.Random(6)
    for size in (5, 40, 300, 3000):
        for _ in range(20):
            words = [str(rng.random()) for _ in range(size)]
            changed = [str(rng.random()) if rng.random() < 0.02 else w for w in words]
            a, b = shingle_set(" ".join(words), 3), shingle_set(" ".join(changed), 3)
            shared = overlap(a, b)
            if shared >= 0.85 * (len(a) + len(b) - shared):
                both = unpack([signature(a), signature(b)])
                assert may_reach(both[0], both[1:], len(a), np.array([len(b)]), 0.85)[0]


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs, width=3, percent=85).collect()
    assert len(rows) == 9
    found = {(r.id, r.n_shingles): (r.component, r.kept) for r in rows}
    assert found[(2, 4)] == (1, False) and found[(1, 4)] == (1, True)
    assert found[(3, 0)] == (3, True) and found[(4, 0)] == (4, True) and found[(None, 0)] == (None, True)
    assert found[(6, 2)] == (6, True)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and 2 not in {r.doc_id for r in kept.collect()}
    assert near_duplicates(no_docs).count() == 0
