"""Current-state tables kept in Delta Lake, merged in place.

Where Delta Lake is installed, a micro-batch of per-key winners is merged
with ``MERGE INTO``: only files holding touched keys are rewritten. Rows keep a
``deleted`` marker instead of being removed, so a later, older replay can
still be compared by offset; readers take ``deleted = false``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _delta_table():
    try:
        from delta.tables import DeltaTable
    except ImportError as e:
        raise RuntimeError("the Delta Lake package is not installed in this session") from e
    return DeltaTable


def create_if_missing(spark: SparkSession, path: str, empty_state: DataFrame) -> None:
    """Create an empty state table at ``path`` unless one exists."""
    if not _delta_table().isDeltaTable(spark, path):
        empty_state.write.format("delta").mode("errorifexists").save(path)


def merge_winners(spark: SparkSession, path: str, winners: DataFrame, key: str) -> None:
    """Merge per-key winners (state rows with ``offset`` and ``deleted``) into the table at ``path``.

    A key's row is replaced only by a higher offset, so replaying a batch
    changes nothing.
    """
    table = _delta_table().forPath(spark, path)
    (
        table.alias("t")
        .merge(winners.alias("s"), f"t.`{key}` = s.`{key}`")
        .whenMatchedUpdateAll(condition="s.`offset` > t.`offset`")
        .whenNotMatchedInsertAll()
        .execute()
    )
