"""Pseudonyms match where the originals do, and nowhere else."""

import pytest
from pyspark.sql import functions as F

from rivulet.operators.pseudonyms import pseudonymise
from rivulet.streaming import jobs

IDS = [0, 1, 2, -1, 7, 7, 2**32, 2**32 - 1, 2**63 - 1, -(2**63), None]


def test_pseudonyms_are_one_to_one(spark):
    # Made-up people; the second email differs in case only.
    rows = [(i, n, f"{'A' if n == 1 else 'a'}{n // 3}@example.com" if n else None, n) for n, i in enumerate(IDS)]
    people = spark.createDataFrame(rows, "customer_id long, email string, name string, other int")
    people = people.select("customer_id", F.col("name").alias("email"), F.col("email").alias("name"), "other")

    def copy(secret):
        return pseudonymise(people, secret, ids=["customer_id"], texts=["email", "name"]).orderBy("other").collect()

    before, after = people.orderBy("other").collect(), copy("s")
    assert after == copy("s")
    for c in ("customer_id", "email", "name"):
        pairs = {(a[c], b[c]) for a, b in zip(before, after)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
        assert all((a is None) == (b is None) and (a is None or a != b) for a, b in pairs)
        assert all(a[c] is None or a[c] != b[c] for a, b in zip(after, copy("t")))
    assert [r.other for r in after] == list(range(len(IDS)))
    many = pseudonymise(spark.range(50_000).withColumnRenamed("id", "customer_id"), "s", ids=["customer_id"])
    assert many.distinct().count() == 50_000
    with pytest.raises(ValueError):
        pseudonymise(people, "")


def test_landed_copies_match_like_the_originals(spark, odd):
    customers, copy = jobs.ingest_customers(spark, odd), jobs.pseudonymise_customers(spark, odd, secret="of this test")
    assert copy.columns == customers.columns
    same = ["partition", "offset", "registration_date"]
    assert sorted(map(str, copy.select(same).collect())) == sorted(map(str, customers.select(same).collect()))
    both = customers.join(copy.select("partition", "offset", F.col("email").alias("pseudonym")), ["partition", "offset"])
    assert both.select("email").distinct().count() == both.select("pseudonym").distinct().count() == both.select("email", "pseudonym").distinct().count()
