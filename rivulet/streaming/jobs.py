"""Streaming jobs run to completion over a data folder.

Each job streams its input table (``change_records``, ``avro_records`` or
``stock_moves``) as Parquet files arriving in ``data_dir``, from the first
record, with the ``availableNow`` trigger: it processes everything present,
commits, and stops. Outputs and checkpoints go to a fresh folder under the
shared working root; the job returns what it wrote. Started again on the
same folders, a job resumes from its checkpoint.
"""

from __future__ import annotations

import secrets
import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rivulet.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RECORD_ID, TableSpec
from rivulet.operators.pseudonyms import pseudonymise
from rivulet.plans import avro_topics
from rivulet.runtime import fresh_folder, utc_job
from rivulet.sinks import landed
from rivulet.sinks.lake import Lake
from rivulet.sources.tables import read_operational
from rivulet.sources.topics import stream_records
from rivulet.streaming import queries
from rivulet.streaming.decoding import JSON, Decoding, avro_records

LANDED = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, table: str, schema, max_files: int | None = None) -> DataFrame:
    """A table of ``data_dir`` as a stream of its files: the files of ``<table>.parquet``
    when that is a folder, else that one file."""
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_folder(spark, folder):
        return reader.option("recursiveFileLookup", "true").parquet(folder)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def log_stream(
    spark: SparkSession, data_dir: str, table: str = "change_records", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Record frames of a log table of ``data_dir`` as a stream, files in arrival order."""
    folder = f"{data_dir.rstrip('/')}/{table}.parquet"
    if _is_folder(spark, folder):
        return stream_records(spark, folder, recursive=True, max_files_per_trigger=max_files_per_trigger)
    return stream_records(spark, data_dir, glob=f"{table}.parquet", max_files_per_trigger=max_files_per_trigger)


def await_all(spark: SparkSession, running: list[StreamingQuery], poll_seconds: int = 60) -> None:
    """Wait until every query in ``running`` has stopped; if one fails, stop the others and raise.

    Only these queries are judged: terminations of other queries in the
    session, earlier failures included, neither end nor fail the wait.
    """
    pending = {q.id: q for q in running}
    try:
        while pending:
            for qid, q in list(pending.items()):
                if not q.isActive:
                    if q.exception() is not None:
                        raise RuntimeError(f"streaming query {q.name or qid} failed: {q.exception()}")
                    del pending[qid]
            if not pending:
                break
            spark.streams.resetTerminated()
            if all(q.isActive for q in pending.values()):
                try:
                    spark.streams.awaitAnyTermination(poll_seconds)
                except Exception:
                    # A failure is read from our own queries on the next pass.
                    continue
    finally:
        for q in pending.values():
            if q.isActive:
                q.stop()


def _land(spark: SparkSession, data_dir: str, spec: TableSpec, max_files: int | None) -> DataFrame:
    run = fresh_folder(spark, f"ingest-{spec.name}")
    q = queries.start_landing(log_stream(spark, data_dir, max_files_per_trigger=max_files), spec, f"{run}/{spec.name}", f"{run}/checkpoints/{spec.name}")
    await_all(spark, [q])
    return landed.read_landed(spark, f"{run}/{spec.name}")


@utc_job
def ingest_customers(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Land the customers topic as an append-only table, registration date parsed."""
    return _land(spark, data_dir, CUSTOMERS, max_files)


@utc_job
def ingest_products(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Land the products topic as an append-only table; every update adds a row."""
    return _land(spark, data_dir, PRODUCTS, max_files)


@utc_job
def ingest_orders(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Land the orders topic as an append-only table, order date parsed to a timestamp."""
    return _land(spark, data_dir, ORDERS, max_files)


@utc_job
def ingest_order_items(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Land the order items topic unchanged as an append-only table."""
    return _land(spark, data_dir, ORDER_ITEMS, max_files)


@utc_job
def pseudonymise_customers(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Copies of the landed customers and orders for people who may not see who the customers are.

    The same ``secret`` gives the same pseudonyms in every run; without one, this
    run's are never repeated. Returns the copy of the customers.
    """
    secret = secret or secrets.token_hex(32)
    copies = fresh_folder(spark, "pseudonymised")
    for spec, rows in ((CUSTOMERS, ingest_customers(spark, data_dir)), (ORDERS, ingest_orders(spark, data_dir))):
        pseudonymise(rows, secret, ids=[CUSTOMERS.key], texts=CUSTOMERS.personal).write.parquet(f"{copies}/{spec.name}")
    return spark.read.parquet(f"{copies}/{CUSTOMERS.name}")


@utc_job
def stream_daily_metrics(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily order metrics kept up to date from the orders topic, whole table replaced per micro-batch."""
    run = fresh_folder(spark, "order-metrics")
    q = queries.start_daily_metrics(log_stream(spark, data_dir, max_files_per_trigger=max_files), f"{run}/order_metrics", f"{run}/checkpoints/metrics")
    await_all(spark, [q])
    return queries.read_metrics(spark, f"{run}/order_metrics")


@utc_job
def stream_watermark(
    spark: SparkSession, data_dir: str, output_mode: str = "update", max_files: int | None = None
) -> DataFrame:
    """Daily order metrics in update (or append) mode: records for a day closed by the one-day
    watermark are dropped. Returns the last written row of each day."""
    run = fresh_folder(spark, f"order-metrics-{output_mode}")
    q = queries.start_daily_metrics(
        log_stream(spark, data_dir, max_files_per_trigger=max_files), f"{run}/order_metrics", f"{run}/checkpoints/metrics", output_mode=output_mode
    )
    await_all(spark, [q])
    return queries.read_metrics(spark, f"{run}/order_metrics", output_mode)


def start_change_streams(
    frames: DataFrame,
    out: str,
    *,
    decoding: Decoding = JSON,
    trigger: dict | None = None,
    fmt: str = "parquet",
    previews: bool = False,
) -> list[StreamingQuery]:
    """Start the four landing jobs and the daily metrics job on one log, and return the running queries.

    ``frames`` is any stream of record frames: ``sources.topics.kafka_records``
    for a live log, or files; ``decoding`` says how their values are encoded.
    Tables go to ``out/<table>`` and ``out/order_metrics``, checkpoints to
    ``out/checkpoints``. ``trigger`` is what ``writeStream.trigger`` takes;
    without it the queries stop once the log is drained. With ``previews`` each
    micro-batch of every query is also shown on the console. If one query
    cannot start, the others are stopped.
    """
    run = out.rstrip("/").rsplit("-", 1)[-1].rsplit("/", 1)[-1]
    started: list[StreamingQuery] = []
    how = {"decoding": decoding, "trigger": trigger, "fmt": fmt}
    try:
        for spec in LANDED:
            checkpoint = f"{out}/checkpoints/{spec.name}"
            started.append(queries.start_landing(frames, spec, f"{out}/{spec.name}", checkpoint, query_name=f"land_{spec.name}_{run}", **how))
        started.append(queries.start_daily_metrics(frames, f"{out}/order_metrics", f"{out}/checkpoints/order_metrics", **how))
        if previews:
            for spec in LANDED:
                rows = decoding.rows(frames, spec).dropDuplicates(RECORD_ID).drop("topic", landed.RECORD_KEY)
                started.append(queries.start_preview(rows, trigger=trigger))
            started.append(queries.start_preview(queries.daily_metrics_stream(frames, decoding), output_mode="complete", trigger=trigger))
    except Exception:
        for q in started:
            q.stop()
        raise
    return started


def stop_between_batches(running: list[StreamingQuery], patience_seconds: float = 60.0) -> None:
    """Stop queries once they are between two micro-batches, or when patience is over.

    A micro-batch cut off is done again after a restart, so waiting only saves work.
    """
    deadline = time.monotonic() + patience_seconds
    for q in running:
        while q.isActive and q.status["isTriggerActive"] and time.monotonic() < deadline:
            time.sleep(0.05)
        q.stop()


def run_until_stopped(
    spark: SparkSession,
    start: Callable[[dict], list[StreamingQuery]],
    stop_requested: Callable[[], bool],
    *,
    trigger: dict,
    poll_seconds: float = 1.0,
) -> None:
    """Keep streaming queries running until a stop is requested, then take what has arrived by then and end.

    ``start`` starts the queries on their own checkpoints with the trigger it
    is given, for example ``lambda t: start_change_streams(frames, out, trigger=t)``.
    ``stop_requested`` is asked every ``poll_seconds``. A query that fails ends
    the run with an error; started again, it goes on from the checkpoints.
    """
    running = start(trigger)
    try:
        while not stop_requested():
            if not all(q.isActive for q in running):
                await_all(spark, running, poll_seconds=1)
                return
            time.sleep(poll_seconds)
    finally:
        stop_between_batches(running)
    await_all(spark, start({"availableNow": True}))


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table that one of the streaming jobs wrote, by its path."""
    if fmt != "parquet":
        return spark.read.format(fmt).load(path)
    lake = Lake(spark, path)
    if not lake.exists():
        return spark.read.parquet(path)
    return queries.read_metrics(spark, path) if queries.METRICS in lake.newest()[1] else landed.read_landed(spark, path)


def count_tables(spark: SparkSession, out: str) -> DataFrame:
    """Row counts of the five tables of ``start_change_streams``."""
    names = [*[spec.name for spec in LANDED], "order_metrics"]
    counts = [read_written(spark, f"{out}/{n}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


@utc_job
def run_change_streams(
    spark: SparkSession, data_dir: str, previews: bool = False, max_files: int | None = None, out: str | None = None
) -> DataFrame:
    """Land all topics and keep the daily metrics until the log of a folder is drained; return
    each written table's row count."""
    run = out or fresh_folder(spark, "change-streams")
    await_all(spark, start_change_streams(log_stream(spark, data_dir, max_files_per_trigger=max_files), run, previews=previews))
    return count_tables(spark, run)


@utc_job
def stream_order_mart(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Current order lines with their order, customer and product, kept up to date from all four topics."""
    run = fresh_folder(spark, "order-mart")
    frames = log_stream(spark, data_dir, max_files_per_trigger=max_files)
    await_all(spark, [queries.start_order_mart(frames, f"{run}/mart", f"{run}/checkpoints/mart")])
    return Lake(spark, f"{run}/mart").read("lines")


@utc_job
def stream_latest_state(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The current products table kept up to date from the products topic, merged per micro-batch."""
    run = fresh_folder(spark, "products-state")
    q = queries.start_latest_state(log_stream(spark, data_dir, max_files_per_trigger=max_files), PRODUCTS, f"{run}/state", f"{run}/checkpoints/state")
    await_all(spark, [q])
    return queries.read_latest_state(spark, f"{run}/state")


@utc_job
def stream_stock_ledger(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Stock levels maintained from requested moves arriving as a stream, late moves included.

    ``max_files`` limits the files per micro-batch, as in the other streaming jobs."""
    run = fresh_folder(spark, "stock-ledger")
    folder = f"{data_dir.rstrip('/')}/stock_moves.parquet"
    schema = spark.read.parquet(folder).schema
    moves = table_stream(spark, data_dir, "stock_moves", schema, max_files)
    opening = read_operational(spark, data_dir, "prior_products", PRODUCTS)
    q = queries.start_stock_ledger(moves, opening, f"{run}/ledger", f"{run}/checkpoints/ledger")
    await_all(spark, [q])
    return queries.read_stock_ledger(spark, f"{run}/ledger")


@utc_job
def stream_price_order_items(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Order items from the items topic stamped with the current product price."""
    run = fresh_folder(spark, "priced-items")
    products = read_operational(spark, data_dir, "shop_products", PRODUCTS)
    q = queries.start_priced_items(log_stream(spark, data_dir, max_files_per_trigger=max_files), products, f"{run}/items", f"{run}/checkpoints/items")
    await_all(spark, [q])
    return landed.read_landed(spark, f"{run}/items")


@utc_job
def ingest_avro_orders(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Land the Avro orders topic: decoded rows to an append-only table, undecodable records to a
    dead-letter table with their bytes and reason. Returns the landed table."""
    run = fresh_folder(spark, "avro-orders")
    frames = log_stream(spark, data_dir, "avro_records", max_files)
    decoding = avro_records(avro_topics.registry(spark, data_dir))
    q = queries.start_landing(frames, ORDERS, f"{run}/orders", f"{run}/checkpoints/orders", decoding=decoding)
    await_all(spark, [q])
    return landed.read_landed(spark, f"{run}/orders")


def report_tables(
    spark: SparkSession,
    tables: dict[str, str],
    fmt: str = "parquet",
    show_rows: int = 20,
    order: dict[str, list[str]] | None = None,
) -> DataFrame:
    """Read each landed table by path, show its first rows untruncated and its schema, and count it.

    ``order`` names, per table, the key columns whose order makes the preview
    repeatable (a top-k, not a sort of the table). A table that cannot be
    read is reported with its error and the others are still read. Reading
    changes nothing. The result has one row per table name (a handful of
    rows, built on the driver).
    """
    rows = []
    for name, path in tables.items():
        try:
            df = read_written(spark, path, fmt)
            keys = (order or {}).get(name)
            preview = df.orderBy(*keys).limit(show_rows) if keys else df.limit(show_rows)
            preview.show(show_rows, truncate=False)
            df.printSchema()
            rows.append((name, df.count(), None))
        except Exception as e:
            rows.append((name, None, f"{type(e).__name__}: {str(e).splitlines()[0] if str(e) else ''}"))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("error", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


@utc_job
def stream_order_totals(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Order totals kept up to date from the order items topic: current items per order,
    summed as unit price times quantity, re-totalled when an item arrives late or changes."""
    run = fresh_folder(spark, "order-totals")
    frames = log_stream(spark, data_dir, max_files_per_trigger=max_files)
    q = queries.start_order_totals(frames, f"{run}/totals", f"{run}/checkpoints/totals")
    await_all(spark, [q])
    return Lake(spark, f"{run}/totals").read("totals")


@utc_job
def stream_low_stock_alerts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """An alert for each time a product's stock falls below ten units, raised from the products topic."""
    run = fresh_folder(spark, "stock-alerts")
    frames = log_stream(spark, data_dir, max_files_per_trigger=max_files)
    await_all(spark, [queries.start_low_stock_alerts(frames, run, f"{run}/checkpoints/alerts")])
    return queries.read_low_stock_alerts(spark, run)
