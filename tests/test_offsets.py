import random

from pyspark.sql import functions as F

from rivulet.operators import offsets

TAKEN = "topic string, partition int, low long, high long"


def test_ranges_equal_a_set_of_offsets(spark):
    rng = random.Random(4)
    taken = spark.createDataFrame([], TAKEN)
    seen = set()
    for _ in range(4):
        records = [(rng.choice("ab"), rng.randint(0, 1), rng.choice([rng.randint(0, 45), rng.randint(0, 9)]), "x") for _ in range(60)]
        frame = spark.createDataFrame(records, "topic string, partition int, offset long, low string")
        fresh = [tuple(r)[:3] for r in offsets.not_taken(frame, taken, span=20).collect()]
        assert sorted(fresh) == sorted({r[:3] for r in records} - seen)
        seen |= set(fresh)
        rows = [tuple(r) for r in offsets.with_records(taken, frame, span=20).collect()]
        assert sorted((t, p, o) for t, p, low, high in rows for o in range(low, high + 1)) == sorted(seen)
        # No range could be joined with the next one of its stretch.
        starts = {(t, p, low) for t, p, low, _ in rows}
        assert all((t, p, high + 1) not in starts or (high + 1) % 20 == 0 for t, p, _, high in rows)
        taken = spark.createDataFrame(rows, TAKEN)


def test_one_stretch_is_compared_in_many_tasks(spark):
    """A topic with one partition keeps all tasks busy, long ranges of earlier runs included."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        frame = spark.range(0, 40_000, 2).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
        taken = spark.createDataFrame([("a", 0, 5_000, 14_999)], TAKEN)
        fresh = offsets.not_taken(frame, taken).withColumn("task", F.spark_partition_id()).collect()
        assert sorted(r.offset for r in fresh) == [o for o in range(0, 40_000, 2) if not 5_000 <= o < 15_000]
        assert len({r.task for r in fresh}) > 3
        ranges = offsets.with_records(taken, frame).withColumn("task", F.spark_partition_id()).collect()
        assert sum(r.high - r.low + 1 for r in ranges) == 15_000 + 10_000
        assert len({r.task for r in ranges}) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
