"""Appending rows to an operational database table with declared column types.

The database enforces keys and constraints, but a distributed write
commits per partition: a violation found by the database would leave the
table half loaded. Callers therefore run the checks of
``rivulet.operators.quality`` first and write only accepted rows, parents
before children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.model import TableSpec

_SQL_TYPES = {
    T.LongType(): "BIGINT",
    T.IntegerType(): "INTEGER",
    T.DoubleType(): "DOUBLE PRECISION",
    T.DateType(): "DATE",
}


def column_types(spec: TableSpec) -> str:
    """``createTableColumnTypes`` for a spec: VARCHAR(n) for bounded text."""
    parts = []
    for c in spec.columns:
        sql = f"VARCHAR({c.max_length})" if c.max_length else _SQL_TYPES.get(c.dtype, "VARCHAR(1000)")
        parts.append(f"{c.name} {sql}")
    return ", ".join(parts)


def jdbc_load(df: DataFrame, url: str, table: str, spec: TableSpec, properties: dict | None = None) -> None:
    """Append ``df`` to ``table``, creating it with the spec's column types when missing."""
    (
        df.select(*spec.column_names)
        .write.mode("append")
        .option("createTableColumnTypes", column_types(spec))
        .jdbc(url, table, properties=dict(properties or {}))
    )
