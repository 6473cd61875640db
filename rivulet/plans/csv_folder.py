"""Landing load files from a folder that keeps receiving new ones.

A table of landed files, written last, commits each run:

    <out>/<table>/load=<run>/*.parquet    rows of the files of one run
    <out>/files/load=<run>/*.parquet     names of those files

A run that broke off has no entry there: readers pass over what it left, and
the next run takes the same files again. Nothing is ever replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import TableSpec
from rivulet.plans.initial_load import LOAD_ORDER, converted
from rivulet.sources import csv_text


def _table_of(file: Column) -> Column:
    return F.substring_index(file, "-", 1)


def _listed(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and length of each file of a folder; Spark's own readers pass over empty ones."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [(s.getPath().toString(), s.getLen()) for s in fs.listStatus(root) if s.isFile()]


def _landed_files(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("file string, load string").parquet(f"{out}/files")


def land_new_files(spark: SparkSession, folder: str, out: str) -> int:
    """Land every file of ``folder`` that ``out`` does not hold yet; return how many there were.

    Files are named ``<table>-*.csv``; others are left alone. A new file
    without content, or one that cannot be read, stops the run with an error
    before anything counts as landed.
    """
    spark.createDataFrame([], "file string").write.mode("ignore").parquet(f"{out}/files/load=none")
    present = spark.createDataFrame(_listed(spark, folder), "path string, length long")
    present = present.withColumn("file", F.element_at(F.split("path", "/"), -1))
    present = present.where(F.endswith("file", F.lit(".csv")) & _table_of(F.col("file")).isin([s.name for s in LOAD_ORDER]))
    landed = _landed_files(spark, out)
    new = present.join(landed, "file", "left_anti").collect()
    if not new:
        return 0
    if empty := sorted(r.file for r in new if not r.length):
        raise csv_text.EmptyInputError(f"files without content: {', '.join(empty)}")
    load = f"run-{uuid.uuid4().hex}"
    lines = csv_text.read_csv_lines(spark, [r.path for r in new])
    for spec in LOAD_ORDER:
        converted(lines, spec).write.parquet(f"{out}/{spec.name}/load={load}")
    names = spark.createDataFrame([(r.file,) for r in new], "file string")
    names.write.parquet(f"{out}/files/load={load}")
    return len(new)


def landed_rows(spark: SparkSession, out: str, spec: TableSpec) -> DataFrame:
    """The landed rows of one table, those of unfinished runs left out."""
    done = _landed_files(spark, out).select("load").distinct()
    return spark.read.parquet(f"{out}/{spec.name}").join(done, "load", "left_semi").drop("load")


def file_report(spark: SparkSession, out: str) -> DataFrame:
    """Per landed file its table, its rows, and those with a NULL in any column; zeros for a header alone."""
    counts = []
    for spec in LOAD_ORDER:
        gap = reduce(Column.__or__, [F.col(c).isNull() for c in spec.column_names])
        rows = landed_rows(spark, out, spec).groupBy("file")
        counts.append(rows.agg(F.count(F.lit(1)).alias("landed_rows"), F.count_if(gap).alias("incomplete_rows")))
    files = _landed_files(spark, out).select("file", _table_of(F.col("file")).alias("table_name"))
    return files.join(reduce(DataFrame.unionByName, counts), "file", "left").na.fill(0, ["landed_rows", "incomplete_rows"])
