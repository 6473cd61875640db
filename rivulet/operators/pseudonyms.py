"""Pseudonyms for ids and texts that hold across tables and runs with the same secret.

Equal values get equal pseudonyms and different values different ones, so copies
can be joined and counted like the originals. Nobody can work out a pseudonym
without the secret. Query plans and event logs of a run hold keys derived from it, so
those must stay where the originals are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
HALF = 0xFFFFFFFF  # the lower 32 bits


def _key(secret: str, purpose: str) -> str:
    return hashlib.sha256(f"{purpose}:{secret}".encode()).hexdigest()


def pseudonym_id(value: Column, secret: str, purpose: str) -> Column:
    """Another 64-bit integer for each one, NULL for NULL.

    A Feistel network turns the id into a number that looks random; that is
    changed by one and turned back. All three steps are one-to-one, so no two
    ids meet, and as the middle step changes every number, none keeps its own.
    """
    key = _key(secret, purpose)

    def mix(halves: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), number, halves["right"]), 256)
        mask = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("long")
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(mask).alias("right"))

    def network(left: Column, right: Column, numbers: Iterable[int]) -> Column:
        return F.aggregate(F.array(*map(F.lit, numbers)), F.struct(left.alias("left"), right.alias("right")), mix)

    value = value.cast("long")
    there = network(F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(HALF)), range(ROUNDS))
    # The way back starts with the halves swapped and ends with them swapped.
    back = F.transform(F.array(there), lambda h: network((h["right"] + 1).bitwiseAND(F.lit(HALF)), h["left"], reversed(range(ROUNDS))))[0]
    return F.when(value.isNotNull(), F.shiftleft(back["right"], 32).bitwiseOR(back["left"]))


def pseudonym_text(value: Column, secret: str, purpose: str) -> Column:
    """A keyed digest of the text (64 hex digits), NULL for NULL."""
    key = F.lit(_key(secret, purpose))
    return F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)


def pseudonymise(rows: DataFrame, secret: str, *, ids: Iterable[str] = (), texts: Iterable[str] = ()) -> DataFrame:
    """``rows`` with pseudonyms in the named columns, all others as they are.

    A column's name is its purpose: columns of the same name match across
    tables, and equal values in columns of different names do not.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    changed = {c: pseudonym_id(F.col(c), secret, c) for c in ids} | {c: pseudonym_text(F.col(c), secret, c) for c in texts}
    return rows.withColumns({c: v for c, v in changed.items() if c in rows.columns})
