"""Care for landed tables while streams go on writing to them and readers reading.

Rows are changed by swapping files (``rivulet.sinks.lake``). What the streams
have taken is kept apart from the rows, so nothing lands again afterwards.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.model import TableSpec
from rivulet.sinks.lake import Change, Lake
from rivulet.sinks.landed import RECORD_KEY, ROWS

SMALL_BYTES = 32 << 20


def data_files(spark: SparkSession, path: str, table: str = ROWS) -> int:
    """How many files make up a table."""
    return sum(len(paths) for paths in Lake(spark, path).newest()[2][table].values())


def compact(spark: SparkSession, path: str, tables: tuple[str, ...] = (ROWS,), *, small_bytes: int = SMALL_BYTES) -> None:
    """Rewrite files of less than ``small_bytes`` into few larger ones; rows stay as they are.

    New files have the size Spark aims at for shuffled partitions
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``). Replaced files stay
    for readers until a few more changes have been made.
    """
    lake = Lake(spark, path)

    def rewrite(change: Change) -> None:
        for table in tables:
            small = {b: [p for p in paths if lake.size_of(p) < small_bytes] for b, paths in change.files[table].items()}
            small = [p for paths in small.values() if len(paths) > 1 for p in paths]
            if not small:
                continue
            written = lake.write_files(table, lake.read_filed(small, change.schemas[table]), F.col("_bucket"))
            if sum(map(len, written.values())) < len(small):
                change.swap(table, small, written)

    lake.update(rewrite)


def erase_persons(spark: SparkSession, path: str, spec: TableSpec, requests: DataFrame) -> list[str]:
    """Set the personal columns to NULL in all landed rows of the requested people, and in no other row.

    ``requests`` has a column named like the table's key; a row belongs to the
    key its record was sent under. Only files that still hold personal data of
    these people are rewritten, found by reading that key alone, so the same
    requests again change nothing.

    Replaced files are deleted at once, readers or not, if this process wrote
    them. Files of earlier runs are not deleted here: the result lists all that
    no table uses any more, and the erasure is complete when they are gone.
    """
    lake = Lake(spark, path)
    asked = requests.select(F.col(spec.key).alias(RECORD_KEY)).where(F.col(RECORD_KEY).isNotNull()).distinct()

    def erase(change: Change) -> None:
        paths = [p for held in change.files[ROWS].values() for p in held]
        if not paths:
            return
        present = F.greatest(*[F.col(c).isNotNull() for c in spec.personal])
        rows = change.read(ROWS).where(present).select(RECORD_KEY, F.col("_metadata.file_path").alias("file"))
        # One name per file, whatever the number of rows.
        found = {unquote(r[0]).rsplit("/", 1)[1] for r in rows.join(asked, RECORD_KEY, "left_semi").select("file").distinct().collect()}
        touched = [p for p in paths if p.rsplit("/", 1)[1] in found]
        if not touched:
            return
        schema = change.schemas[ROWS]
        marked = lake.read_filed(touched, schema).join(asked.withColumn("_asked", F.lit(True)), RECORD_KEY, "left")
        erased = {c: F.when(F.col("_asked").isNull(), F.col(c)) for c in spec.personal}
        change.swap(ROWS, touched, lake.write_files(ROWS, marked.withColumns(erased).select(*schema.names, "_bucket"), F.col("_bucket")))

    lake.update(erase)
    lake.remove_replaced()
    return lake.unused_files()
