"""Jobs over the CSV export of the initial load (``csv_lines``: file, line_no, line).

Files are named ``customers-NNNNN.csv``, ``products-NNNNN.csv`` and
``orders-NNNNN.csv``; each starts with a header line. The exports are
dirty, so every job converts fields with ``quality.convert`` (bad values
become NULL) and checks the database's rules before anything is loaded.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import CUSTOMERS, ORDERS, PRODUCTS, TableSpec
from rivulet.operators import commerce, quality
from rivulet.operators.tables import global_rank
from rivulet.runtime import fresh_folder, utc_job
from rivulet.sources import csv_text
from rivulet.sources.tables import read_operational, read_table

DEFAULTS_AS_OF = dt.date(2025, 1, 1)
LOAD_ORDER = (CUSTOMERS, PRODUCTS, ORDERS)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def scanned(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Text rows of one table's files (``<table>-*.csv``)."""
    return csv_text.scan(csv_text.files_with_prefix(lines, f"{spec.name}-"), spec.column_names)


def converted(lines: DataFrame, spec: TableSpec) -> DataFrame:
    return quality.conform(scanned(lines, spec), spec)


@utc_job
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers files as rows of text fields named by their header."""
    lines = csv_text.files_with_prefix(load_lines(spark, data_dir), "customers-")
    csv_text.require_rows(lines, "customers files")
    return csv_text.scan(lines, CUSTOMERS.column_names)


@utc_job
def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders files' rows converted to the declared column types."""
    return converted(load_lines(spark, data_dir), ORDERS)


@utc_job
def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and email values held by more than one distinct row of the load files."""
    lines = load_lines(spark, data_dir)
    parts = [quality.unique_violations(quality.distinct_rows(converted(lines, s), s), s) for s in LOAD_ORDER]
    return reduce(DataFrame.unionByName, parts)


@utc_job
def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and length violations per column of the load files, zero counts included."""
    lines = load_lines(spark, data_dir)
    parts = [quality.column_violations(quality.distinct_rows(converted(lines, s), s), s) for s in LOAD_ORDER]
    return reduce(DataFrame.unionByName, parts)


@utc_job
def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose customer appears on no customers line."""
    lines = load_lines(spark, data_dir)
    orders = converted(lines, ORDERS)
    customers = converted(lines, CUSTOMERS)
    bad = quality.foreign_key_violations(orders, "customer_id", customers, "customer_id")
    return bad.select("file", "line_no", "order_id", "customer_id")


@utc_job
def fill_customer_defaults(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULTS_AS_OF) -> DataFrame:
    """Customers lines with missing name, email and registration date filled with defaults."""
    customers = converted(load_lines(spark, data_dir), CUSTOMERS)
    return commerce.fill_customer_defaults(customers, as_of).select(
        "file", "line_no", "customer_id", "name", "email", "registration_date"
    )


@utc_job
def register_new_customers(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULTS_AS_OF) -> DataFrame:
    """Customers of the load files whose email the shop does not know yet, with new ids.

    One row per new email, taken from its first line by (file, line_no);
    new ids follow the shop's highest id in the byte order of the emails.
    """
    shop = read_operational(spark, data_dir, "shop_customers", CUSTOMERS)
    lines = converted(load_lines(spark, data_dir), CUSTOMERS).where(F.col("email").isNotNull())
    fresh = lines.join(shop.select("email"), "email", "left_anti")
    first = fresh.groupBy("email").agg(
        F.min_by(F.struct("name", "registration_date"), F.struct("file", "line_no")).alias("_first")
    )
    ranked = global_rank(first, ["email"])
    base = shop.agg(F.coalesce(F.max("customer_id"), F.lit(0)).cast("long").alias("_base"))
    with_ids = ranked.crossJoin(F.broadcast(base)).select(
        "email",
        (F.col("_base") + F.col("rank")).alias("customer_id"),
        F.col("_first.name").alias("name"),
        F.col("_first.registration_date").alias("registration_date"),
    )
    return commerce.fill_customer_defaults(with_ids, as_of).select("email", "customer_id", "name", "registration_date")


@utc_job
def csv_initial_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the CSV files into the operational tables; return loaded and rejected row counts per table.

    Distinct converted rows are checked for NULLs, lengths, key and email
    clashes and, for orders, customers that were not loaded. Accepted rows
    are written parents first (customers and products, then orders) to
    ``<target>/<table>``; rejected rows go with their reason to
    ``<target>/quarantine/<table>``. ``target`` defaults to a fresh folder
    under the shared working root.
    """
    lines = load_lines(spark, data_dir)
    target = target or fresh_folder(spark, "initial-load")
    for spec in LOAD_ORDER:
        csv_text.require_rows(csv_text.files_with_prefix(lines, f"{spec.name}-"), f"{spec.name} files")
    loaded: dict[str, DataFrame] = {}
    counts = []
    for spec in LOAD_ORDER:
        marked = quality.mark_rejections(quality.distinct_rows(converted(lines, spec), spec), spec)
        for column, parent, parent_column in spec.foreign_keys:
            if parent in loaded:
                marked = quality.reject_orphans(marked, column, loaded[parent], parent_column)
        # Both outputs and the counts come from one evaluation of the checks;
        # a lost cached block is recomputed from the plan.
        marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            marked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{target}/{spec.name}")
            marked.where(F.col("reason").isNotNull()).write.parquet(f"{target}/quarantine/{spec.name}")
            c = marked.agg(
                F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
            ).first()
        finally:
            marked.unpersist()
        counts.append((spec.name, c.loaded, c.rejected))
        loaded[spec.name] = spark.read.parquet(f"{target}/{spec.name}")
    return spark.createDataFrame(counts, "table_name string, loaded_rows bigint, rejected_rows bigint")


@utc_job
def email_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails of the customers files and of the shop that are equal once lower-cased but spelled differently.

    The database's unique email is case-sensitive, so such an email loads
    (or registers) as a second customer. One row per lower-cased email with
    its distinct spellings (sorted), the number of distinct file rows and
    of shop customers using it.
    """
    files = quality.distinct_rows(converted(load_lines(spark, data_dir), CUSTOMERS), CUSTOMERS)
    shop = read_operational(spark, data_dir, "shop_customers", CUSTOMERS)
    emails = files.select("email", F.lit(1).alias("_file"), F.lit(0).alias("_shop")).unionByName(
        shop.select("email", F.lit(0).alias("_file"), F.lit(1).alias("_shop"))
    )
    groups = (
        emails.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email_key"))
        .agg(
            F.array_sort(F.collect_set("email")).alias("spellings"),
            F.sum("_file").cast("long").alias("file_rows"),
            F.sum("_shop").cast("long").alias("shop_rows"),
        )
    )
    return groups.where(F.size("spellings") > 1)


@utc_job
def customer_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer lines of the load files grouped by shared ids and emails, so that each conflict is settled as a whole."""
    return quality.conflict_groups(converted(load_lines(spark, data_dir), CUSTOMERS))
