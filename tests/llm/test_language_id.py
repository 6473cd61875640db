import random

from rivulet.llm.language_id import predict_languages, train_on

SOUNDS = {"xa": "the and of ing er tion ou sh".split(), "xb": "der die und ung sch ein ü ß".split(), "xc": "le la et é eau oi que ç".split()}


def text(rng: random.Random, language: str, words: int) -> str:
    return " ".join("".join(rng.choices(SOUNDS[language], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark, odd_docs, no_docs):
    rng = random.Random(8)
    rows = [(i, text(rng, language := rng.choice("xa xb xc".split()), rng.choice((8, 60, 900))), language) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_on(docs.where("doc_id < 300").unionByName(docs.limit(2).selectExpr("doc_id", "text", "NULL AS lang")))
    assert model.languages == ["xa", "xb", "xc"]
    found = {r.id: r for r in predict_languages(docs.drop("lang"), model).collect()}
    right = [found[i].language == language for i, _, language in rows[300:]]
    assert sum(right) / len(right) > 0.95 and all(0 <= r.score <= 1 for r in found.values())

    odd = predict_languages(odd_docs, model).collect()
    assert len(odd) == 9 and sum(r.language == "und" for r in odd) == 4
    digits = spark.createDataFrame([(1, "12 34 ... 🙂")], "doc_id long, text string")
    assert predict_languages(digits, model).first().language == "und"
    assert train_on(docs.where("false")) is None
    assert predict_languages(docs.limit(3), None).first().language == "und" and predict_languages(no_docs, model).count() == 0
