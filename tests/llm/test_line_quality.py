import random
import re

from rivulet.llm.line_quality import drop_poor_documents, judge_documents, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_measures_match_a_plain_count():
    rng = random.Random(3)
    for length in (0, 1, 2, 3, 4, 50, 400):
        for _ in range(40):
            text = "".join(rng.choice(["a ", "b ", "é ", "\n", "\u00a0", "#", " \t", "🙂 ", "\r\n"]) for _ in range(length))
            assert measure(text)[0] == counted(text)


def document(rng: random.Random, lines: int) -> list[str]:
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(10)) for _ in range(lines)]


def test_boilerplate_is_counted_per_host_and_copies_count_once(spark):
    rng = random.Random(5)
    menu = document(rng, 8)
    rows = []
    for i in range(40):  # a menu with a little text of its own, and one with much
        rows += [(i, "\n".join(menu + document(rng, 1)), "shop"), (100 + i, "\n".join(menu + document(rng, 20)), "shop")]
    rows += [(200 + i, "\n".join(menu + document(rng, 1)), f"other{i}") for i in range(40)]
    article = document(rng, 12)
    rows += [(300 + i, "\n".join(article), "shop") for i in range(60)]
    rows += [(400 + i, "\n".join(article[:i] + document(rng, 1) + article[i + 1 :]), "shop") for i in range(12)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert found.kept.groupby(found.id // 100).mean().to_dict() == {0: 0.0, 1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0}
    assert found[found.id < 200].boilerplate_words.eq(80).all()


def test_pages_that_are_mostly_menu_do_not_pass_for_copies(spark):
    rng = random.Random(6)
    rows = []
    for host, (shared, own) in enumerate([(8, 1), (20, 4), (40, 1)]):
        menu = document(rng, shared)
        rows += [(1000 * host + i, "\n".join(menu + document(rng, own)), f"menu{host}") for i in range(60)]
    # A footer that stands on 30 different pages and on many copies of one more.
    footer, copied = document(rng, 6), document(rng, 1)
    rows += [(3000 + i, "\n".join(document(rng, 1) + footer), "copies") for i in range(30)]
    rows += [(4000 + i, "\n".join(copied + footer), "copies") for i in range(90)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert not found.kept.any() and not found.base_failed.any()
    assert found.boilerplate_words.groupby(found.id // 1000).unique().map(list).to_dict() == {0: [80], 1: [200], 2: [400], 3: [60], 4: [60]}


def test_boilerplate_leaves_the_texts(spark):
    rng = random.Random(8)
    menu = document(rng, 3)
    own = {i: document(rng, 12) for i in range(60)}
    texts = {i: [menu[0].upper(), *lines[:5], "", f"  {menu[1]}\t", *lines[5:], menu[2]] for i, lines in own.items()}
    rows = [(i, "\n".join(lines), "a" if i < 30 else f"b{i}", i) for i, lines in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host int")
    left = {r.doc_id: r.text for r in drop_poor_documents(docs).collect()}
    assert left == {i: "\n".join([*own[i][:5], "", *own[i][5:]] if i < 30 else texts[i]) for i in own}


def test_odd_rows(odd_docs, no_docs):
    rows = judge_documents(odd_docs).collect()
    assert len(rows) == 9 and not any(r.kept for r in rows) and all(r.base_failed for r in rows)
    assert drop_poor_documents(odd_docs).columns == odd_docs.columns
    assert drop_poor_documents(odd_docs).count() == 0 and judge_documents(no_docs).count() == 0


def test_repeated_and_nameless_rows_stay(spark):
    text = " ".join(document(random.Random(7), 9))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "short")], "doc_id long, text string").selectExpr("*", "'s' AS source", "0 AS id")
    assert [r.doc_id for r in drop_poor_documents(docs).orderBy("doc_id").collect()] == [None, 1, 1]
