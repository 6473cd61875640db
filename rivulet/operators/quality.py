"""Converting load-file rows to declared types and checking the database's rules.

The operational database enforces NOT NULL on every column, maximum text
lengths, primary keys, a unique email and foreign keys. These operators
find what would break those rules before anything is written, so that a
load can reject bad rows instead of failing half way (a distributed write
commits per partition, not per table).

Conversion never fails a job: a value that does not convert becomes NULL.
Conversion rules are SQL text, so a whole rule is built with one call.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.model import TableSpec
from rivulet.operators.components import connected_components

_STRIPPED = "nullif(trim({c}), '')"
_CONVERT_SQL = {
    "bigint": "CASE WHEN {s} RLIKE '^-?[0-9]+$' THEN try_cast({s} AS BIGINT) END",
    "int": "CASE WHEN {s} RLIKE '^-?[0-9]+$' THEN try_cast({s} AS INT) END",
    "double": "CASE WHEN {s} RLIKE '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$' THEN try_cast({s} AS DOUBLE) END",
    "date": "CASE WHEN {s} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({s}, 'yyyy-MM-dd') END",
    "string": "{s}",
}


def convert_sql(column: str, dtype: T.DataType) -> str:
    """SQL text converting a text column to ``dtype``: stripped of spaces, empty is NULL,
    ids and stock must be plain integers in range, amounts plain decimals with a dot,
    dates exactly yyyy-MM-dd naming a real day; anything else is NULL."""
    stripped = _STRIPPED.format(c=f"`{column}`")
    return _CONVERT_SQL[dtype.simpleString()].format(s=stripped)


def conform(rows: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """The spec's columns converted from text, plus the ``keep`` columns; other columns dropped."""
    return rows.select(*keep, *[F.expr(convert_sql(c.name, c.dtype)).alias(c.name) for c in spec.columns])


def distinct_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Converted rows with identical rows counted once."""
    return rows.select(*spec.column_names).distinct()


def unique_checks(spec: TableSpec) -> list[str]:
    return [spec.key, *spec.unique]


def unique_violations(distinct: DataFrame, spec: TableSpec) -> DataFrame:
    """Values of the key and unique columns held by two or more distinct rows."""
    parts = []
    for column in unique_checks(spec):
        parts.append(
            distinct.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(spec.name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def column_violations(distinct: DataFrame, spec: TableSpec) -> DataFrame:
    """NOT NULL and maximum-length violations per column, zero counts included, in one pass."""
    rules = [(c.name, "not_null", F.col(c.name).isNull()) for c in spec.columns]
    rules += [
        (c.name, "max_length", F.length(F.col(c.name)) > F.lit(c.max_length))
        for c in spec.columns
        if c.max_length is not None
    ]
    counts = distinct.agg(*[F.count_if(cond).alias(f"{name}|{rule}") for name, rule, cond in rules])
    stacked = F.stack(
        F.lit(len(rules)),
        *[x for name, rule, _ in rules for x in (F.lit(name), F.lit(rule), F.col(f"`{name}|{rule}`"))],
    ).alias("column_name", "rule", "violations")
    return counts.select(F.lit(spec.name).alias("table_name"), stacked)


def violation_reason(spec: TableSpec) -> Column:
    """First rule a converted row breaks among NOT NULL and length (NULL when it breaks none)."""
    reason = F.lit(None).cast("string")
    for c in reversed(spec.columns):
        if c.max_length is not None:
            reason = F.when(F.length(F.col(c.name)) > c.max_length, F.lit(f"{c.name} longer than {c.max_length}")).otherwise(
                reason
            )
    for c in reversed(spec.columns):
        reason = F.when(F.col(c.name).isNull(), F.lit(f"{c.name} is null")).otherwise(reason)
    return reason


def duplicated_values(distinct: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` on more than one distinct row."""
    return (
        distinct.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(column)
    )


def mark_rejections(distinct: DataFrame, spec: TableSpec) -> DataFrame:
    """Distinct rows with ``reason``: why the row is rejected, NULL when it may be loaded.

    Column rules come first, then key and unique-value clashes: every row
    sharing a key or unique value with another distinct row is rejected.
    """
    marked = distinct
    reason = violation_reason(spec)
    for column in unique_checks(spec):
        flag = f"_dup_{column}"
        marked = marked.join(duplicated_values(distinct, column).withColumn(flag, F.lit(True)), column, "left")
        reason = F.coalesce(reason, F.when(F.col(flag), F.lit(f"duplicate {column}")))
    return marked.select(*distinct.columns, reason.alias("reason"))


def reject_orphans(marked: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Mark still-accepted rows whose ``column`` is not among ``parents`` (the loaded parent keys)."""
    keys = parents.select(F.col(parent_column).alias(column)).distinct().withColumn("_parent", F.lit(True))
    return (
        marked.join(keys, column, "left")
        .withColumn(
            "reason",
            F.coalesce(F.col("reason"), F.when(F.col("_parent").isNull(), F.lit(f"unknown {column}"))),
        )
        .drop("_parent")
    )


def foreign_key_violations(children: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key."""
    keys = parents.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return children.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def conflict_groups(customers: DataFrame) -> DataFrame:
    """Group customer lines (``file``, ``line_no``) that share an id or an email, directly or through others.

    Ids and lower-cased emails are the nodes of a graph in which each line
    links its own two, so many lines with one id add one node, not all their
    pairs. Every line gets the first line of its group and the group's size.
    A line with neither is a group of its own.
    """
    by_id, by_email = F.concat(F.lit("id "), F.col("customer_id").cast("string")), F.concat(F.lit("email "), F.lower("email"))
    lines = customers.select("file", "line_no", by_id.alias("a"), by_email.alias("b"))
    groups = connected_components(lines.select("a", "b"))
    lines = lines.select("file", "line_no", F.coalesce("a", "b").alias("node")).join(groups, "node", "left")
    alone = F.concat_ws(" ", F.lit("line"), "line_no", "file")
    lines = lines.withColumn("component", F.coalesce("component", "node", alone))
    heads = lines.groupBy("component").agg(F.min(F.struct("file", "line_no")).alias("first"), F.count(F.lit(1)).alias("group_rows"))
    return lines.join(heads, "component").select(
        "file", "line_no", F.col("first.file").alias("group_file"), F.col("first.line_no").alias("group_line_no"), "group_rows"
    )


def reconcile(source: DataFrame, lake: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row: keys matched exactly, keys differing, source keys missing from the lake, extra lake keys."""
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    k = lake.select(*[F.col(c).alias(f"l_{c}") for c in columns], F.lit(True).alias("_l"))
    joined = s.join(k, F.col(f"s_{key}") == F.col(f"l_{key}"), "full_outer")
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))
    both = F.col("_s") & F.col("_l")
    return joined.agg(
        F.count_if(both & same).alias("matched"),
        F.count_if(both & ~same).alias("different"),
        F.count_if(F.col("_l").isNull()).alias("missing"),
        F.count_if(F.col("_s").isNull()).alias("extra"),
    )
