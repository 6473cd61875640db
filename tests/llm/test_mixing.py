import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import mix_sources, take_mix, target_sizes
from rivulet.llm.text import word_count


def shared_out(sizes: list[int], weights: list[float], budget: float, most: float) -> list[float]:
    """Targets by sharing out again and again until none is above its limit."""
    targets, full = [0.0] * len(sizes), set()
    while True:
        left = budget * sum(sizes) - sum(most * sizes[i] for i in full)
        still = [i for i in range(len(sizes)) if i not in full]
        for i in full:
            targets[i] = most * sizes[i]
        for i in still:
            targets[i] = left * weights[i] / sum(weights[j] for j in still)
        over = {i for i in still if targets[i] > most * sizes[i]}
        if not over:
            return targets
        full |= over


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [1000, 1, 5, 70, 0, 300], [5], [10, 10_000, 10, 10]])
def test_targets_match_repeated_sharing(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes) - 1)] + [None]
    sources = spark.createDataFrame(list(zip(names, sizes, strict=True)), "source string, source_size long")
    found = {r.source: r.target for r in target_sizes(sources, (5, 2, 1), 1.5, 2.0).collect()}
    want = shared_out(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2.0)
    assert [found[n] for n in names] == pytest.approx(want)


def test_takes_near_the_target_and_repeats(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        (F.pmod(F.xxhash64("id"), F.lit(500)) + F.when(F.col("id") < 9, 20_000).otherwise(0)).alias("size"),
    )
    first = mix_sources(rows, F.col("size")).select("row.*", "target", "copies").toPandas()
    again = mix_sources(rows.repartition(7), F.col("size")).select("row.*", "copies").toPandas()
    assert first.copies.between(0, 2).all() and len(first) == 3000
    taken = (first["size"] * first.copies).groupby(first.source).sum()
    targets = first.groupby("source").target.first()
    assert ((taken - targets).abs() <= 0.05 * targets).all()
    assert dict(zip(first.doc_id, first.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))


def test_odd_rows(odd_docs, no_docs):
    size = word_count(F.col("text"))
    mixed = mix_sources(odd_docs, size).collect()
    assert len(mixed) == 9 and all(r.copies <= 2 for r in mixed)
    assert {r["row"].text: r["size"] for r in mixed}[None] == 0
    taken = take_mix(odd_docs, size)
    assert taken.columns == odd_docs.columns and taken.count() == sum(r.copies for r in mixed)
    assert mix_sources(no_docs, size).count() == 0
