"""Joins that stay balanced when one key holds a large share of the rows.

The shop has best-sellers and reseller accounts: a handful of product and
customer ids appear on a large fraction of all order lines. In a shuffle
join every row of one key lands in one task, so such a key turns one task
into the whole job. ``skew_join`` counts the keys of the large side with an
ordinary (map-side combined) aggregation and splits each hot key over as many
salt values as its row count calls for, replicating only the matching rows of
the other side. Keys that are not hot join as usual. Which side Spark
broadcasts or shuffles is still left to Catalyst and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task takes before the key is split.
HOT_ROWS = 1_000_000
# No task needs less than this fraction of all rows, so there are fewer hot
# keys than its inverse, and their list is small enough to broadcast.
SMALLEST_SHARE = 1 / 100_000

_SALTS = "_salts"
_SALT = "_salt"


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every key of ``df`` with more rows than one task should take, and in ``_salts`` the tasks it needs.

    A task takes ``hot_rows`` rows, or SMALLEST_SHARE of all rows if that is more.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    share = counts.agg(F.ceil(F.sum("count") * F.lit(SMALLEST_SHARE))).scalar()
    sized = counts.withColumn("_limit", F.greatest(F.lit(hot_rows).cast("long"), share))
    return sized.where(F.col("count") > F.col("_limit")).select(key, F.ceil(F.col("count") / F.col("_limit")).alias(_SALTS))


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    salt_on: str,
    hot_rows: int = HOT_ROWS,
    hot_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact`` (large, possibly skewed on ``key``) with ``dim`` on ``key``.

    ``how`` is ``inner`` or ``left`` (fact rows preserved). ``salt_on`` names
    a fact column whose hash spreads a hot key's rows deterministically, so a
    recomputed task after an executor loss reproduces the same split.
    ``hot_from`` is a cheaper frame whose ``key`` counts bound the fact's
    (for example the table the fact was filtered or joined from), so the
    hot-key count does not recompute the fact's own plan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"skew_join supports inner and left joins, not {how!r}")
    hot = F.broadcast(hot_keys(fact if hot_from is None else hot_from, key, hot_rows))
    salts = F.coalesce(F.col(_SALTS), F.lit(1).cast("long"))
    salted_fact = fact.join(hot, key, "left").withColumn(_SALT, F.pmod(F.xxhash64(F.col(salt_on)), salts)).drop(_SALTS)
    every_salt = F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))
    salted_dim = dim.join(hot, key, "left").withColumn(_SALT, every_salt).drop(_SALTS)
    return salted_fact.join(salted_dim, [key, _SALT], how).drop(_SALT)
