"""Comma-separated files with a header row, read into rows of text fields.

Input is the text of the files as (file, line_no, line) rows: one row per
line without its line break, as ``read_csv_lines`` produces from files on
disk. Line 1 of each file is its header and names the columns; every other
non-empty line is one row. Fields are mapped to columns by the position of
the column's name in that file's header, so files may order their columns
differently. Missing trailing fields are NULL and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.functions.csv_fields import split_fields_sql, unquote_sql


class EmptyInputError(ValueError):
    """A load found no lines to read."""


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(file, line_no, line) rows of the text files at ``paths``, numbered from 1 in each file.

    Large files are read in several splits at once: lines are counted within
    each split, and the counts of a file's earlier splits are added.
    """
    split = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("_block")]
    text = spark.read.option("lineSep", "\n").text(paths).select(*split, "value").withColumn("_at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = text.groupBy("file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return text.join(splits, ["file", "_block"]).select("file", number.alias("line_no"), F.regexp_replace("value", r"\r$", "").alias("line"))


def files_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file").startswith(prefix))


def require_rows(df: DataFrame, what: str) -> None:
    """Stop the load with an error when ``df`` has no rows (one cheap probe job)."""
    if df.isEmpty():
        raise EmptyInputError(f"no input lines for {what}")


def scan(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of text fields named by each file's header: file, line_no, then ``columns``.

    Empty lines give no row; repeated lines give repeated rows.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file", F.expr(f"transform({split_fields_sql('line')}, h -> {unquote_sql('h')})").alias("_header")
    )
    data = lines.where((F.col("line_no") > 1) & (F.length("line") > 0)).select(
        "file", "line_no", F.expr(split_fields_sql("line")).alias("_fields")
    )
    joined = data.join(headers, "file", "left")
    out = [F.col("file"), F.col("line_no")]
    for name in columns:
        field = f"get(_fields, array_position(_header, '{name}') - 1)"
        out.append(F.expr(f"CASE WHEN array_position(_header, '{name}') > 0 THEN {unquote_sql(field)} END").alias(name))
    return joined.select(*out)
