"""Streaming jobs over landed order records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas
from orderlake.functions import SALES_TYPE, delivery_flag, parse_mdy, utc_date
from orderlake.operators.cleaning import order_fields
from orderlake.operators.lines import product_catalogue
from orderlake.streaming.incremental import (
    AdditiveReport,
    IncrementalReport,
    category_sales_report,
    orders_by_country_report,
)
from orderlake.plans.orders import CURRENT_COLUMNS, merge_orders
from orderlake.sources.files import write_parquet
from orderlake.sources.raw import RawTables
from orderlake.workspace import new_run_dir


def order_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order records as a stream.  ``path`` is a landing folder, or a
    Parquet table: one file, or a folder of part files with such a name."""
    reader = spark.readStream.schema(schemas.RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # File streams take a single file only by a pattern; this one matches just the table.
        path = path.removesuffix(".parquet") + "{.parquet}"
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamPaths:
    """Output table and checkpoint folder of one streaming job."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _start(writer, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _file_sink(df: DataFrame, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    return _start(df.writeStream.format("parquet").option("path", paths.output).outputMode("append"), paths, available_now)


# -- stateless and deduplicating appends -------------------------------------------


def stage_orders_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Clean every landed record (repeats kept) and append it to the staged
    table; ``load_date`` is the time its micro-batch ran."""
    staged = records.select(*order_fields(), "received_at", F.current_timestamp().alias("load_date"))
    return _file_sink(staged, paths, available_now)


def dedup_orders_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Deliver each distinct (id, received_at) record once, however far
    apart its copies land.  The seen keys live in the state store (use the
    RocksDB provider for large state)."""
    return _file_sink(records.dropDuplicates(["id", "received_at"]), paths, available_now)


def late_order_alerts_stream(
    records: DataFrame, paths: StreamPaths, max_lag_days: int = 2, available_now: bool = True
) -> StreamingQuery:
    """One alert per distinct record that landed more than ``max_lag_days``
    after its (readable) order date; no card data."""
    od = parse_mdy("order_date")
    lag = F.datediff(utc_date("received_at"), od)
    alerts = (
        records.select("id", "received_at", od.alias("order_date"), lag.alias("lag_days"), "customer_id")
        .where(F.col("lag_days") > max_lag_days)
        .dropDuplicates(["id", "received_at"])
    )
    return _file_sink(alerts, paths, available_now)


def _misdated() -> Column:
    """Whether an order is dated after the day it arrived."""
    return F.coalesce(parse_mdy("order_date") > utc_date("received_at"), F.lit(False))


def misdated_orders_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keeps the orders that daily sales leave out for their date."""
    found = records.where(_misdated()).select("id", "received_at", "order_date", "customer_id", "product")
    return _file_sink(found, paths, available_now)


def daily_sales_watermarked_stream(
    records: DataFrame, catalogue: DataFrame, paths: StreamPaths, lateness: str = "3 days", available_now: bool = True
) -> StreamingQuery:
    """Daily sales by order day.  A day is closed and emitted once the
    watermark (latest order day seen minus ``lateness``) passes it; records
    for a closed day are dropped.  Each order id counts once.  Orders dated after
    their own arrival would close days too early: they take no part here and
    are kept by ``misdated_orders_stream``.  Days are UTC days."""
    cat = catalogue.select(F.col("id").cast("bigint").alias("product_id"), "price")
    lines = (
        records.select(
            "id", F.timestamp_seconds(F.unix_date(parse_mdy("order_date")) * 86400).alias("order_ts"), _misdated().alias("misdated"),
            F.col("product.product_id").alias("product_id"), F.col("product.quantity").alias("quantity_product"),
        )
        .where(F.col("order_ts").isNotNull() & ~F.col("misdated"))
        .withWatermark("order_ts", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .join(cat, "product_id")
    )
    daily = lines.groupBy(F.window("order_ts", "1 day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("price") * F.col("quantity_product")).cast(SALES_TYPE).alias("sales"),
    )
    out = daily.select(F.date_from_unix_date(F.expr("cast(unix_seconds(window.start) div 86400 as int)")).alias("day"), "orders", "sales")
    return _file_sink(out, paths, available_now)


# -- state merged per micro-batch -------------------------------------------------------


def latest_state_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch into the current-state table by id; an
    older record arriving late never replaces a newer one, and replaying a
    batch after a restart changes nothing."""
    spark = records.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_orders(spark, batch, paths.output)

    return _start(records.writeStream.foreachBatch(merge), paths, available_now)


def running_report_stream(
    records: DataFrame, report, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Keep ``report(current_orders)`` up to date: each micro-batch is merged
    into the current-state table, then the report is recomputed from that
    table (reading only the columns it needs) and replaces the output.  Both
    steps are idempotent, so a replayed batch changes nothing."""
    spark = records.sparkSession
    state = paths.table("state")

    def update(batch: DataFrame, batch_id: int) -> None:
        current = merge_orders(spark, batch, state)
        write_parquet(report(current), paths.output)

    return _start(records.writeStream.foreachBatch(update), paths, available_now)


def arrivals_per_hour_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Records, distinct orders and distinct files per UTC hour of arrival,
    counting every record however late it is read.

    Each micro-batch stores its partial counts per (hour, id, file) in the
    partition (arrival month, batch id), so a replayed batch overwrites its
    own partials.  Every month the batch touched is then recomputed from the
    partials of that month alone (partition pruning) and replaces that
    month's partition of the output.
    """
    spark = records.sparkSession
    partials = paths.table("partials")

    def update(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("received_at", "1 hour")
        part = (
            batch.groupBy(hour.start.alias("window_start"), "id", "source_file")
            .agg(F.count(F.lit(1)).alias("records"))
            .withColumn("month", F.date_format("window_start", "yyyy-MM"))
            .withColumn("batch_id", F.lit(batch_id))
        )
        (
            part.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch_id")
            .parquet(partials)
        )
        stored = spark.read.parquet(partials)
        months = [r["month"] for r in stored.where(F.col("batch_id") == batch_id).select("month").distinct().collect()]
        hourly = (
            stored.where(F.col("month").isin(months))
            .groupBy("month", "window_start")
            .agg(
                F.sum("records").alias("records"),
                F.count_distinct("id").alias("orders"),
                F.count_distinct("source_file").alias("files"),
            )
        )
        out = hourly.select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "records", "orders", "files", "month",
        ).checkpoint()
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(paths.output)
        )

    return _start(records.writeStream.foreachBatch(update), paths, available_now)


def delivery_facts_stream(records: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep what :func:`overdue_deliveries` needs to know of every order: its first
    arrival, its latest record and the first record that confirms delivery.

    These are smallest and largest values, so those of single micro-batches can be
    stored side by side and combined in any order.  A batch thus costs only its own
    records, and one that is replayed after a restart replaces its own part."""

    def store(batch: DataFrame, batch_id: int) -> None:
        facts = batch.groupBy("id").agg(
            F.min("received_at").alias("first_at"),
            F.max(F.struct("received_at", "customer_id")).alias("latest"),
            F.min(F.when(delivery_flag("delivery_date") == 1, F.col("received_at"))).alias("delivered_at"),
        )
        write_parquet(facts, f"{paths.output}/batch_id={batch_id}")

    return _start(records.writeStream.foreachBatch(store), paths, available_now)


def overdue_deliveries(spark: SparkSession, paths: StreamPaths, days: int = 14) -> DataFrame:
    """One alert per order that no record confirmed as delivered within ``days``
    times 24 hours of its first arrival, as far as records have been read.

    Time is that of the latest record of any order.  An alert that a record read
    later disproves is gone at the next call; one whose delivery was confirmed after
    all shows when."""
    facts = spark.read.parquet(paths.output)
    orders = facts.groupBy("id").agg(
        F.max("latest").alias("latest"), F.min("first_at").alias("first_at"), F.min("delivered_at").alias("delivered_at")
    )
    due = (F.col("first_at") + F.expr(f"INTERVAL {24 * days} HOUR")).alias("due_at")
    now = facts.agg(F.max("latest.received_at").alias("now"))  # one row
    alerts = orders.select("id", F.col("latest.customer_id").alias("customer_id"), due, "delivered_at").join(F.broadcast(now), F.col("due_at") < F.col("now"))
    return alerts.where("delivered_at is null or delivered_at > due_at").drop("now")


# -- jobs: consume the landed table to the end, return the result -------------------------


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _fresh(spark: SparkSession, name: str) -> StreamPaths:
    return StreamPaths(new_run_dir(spark, name))


def stream_stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_stage_orders")
    _run(stage_orders_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return spark.read.parquet(paths.output).select(*schemas.STAGED_ORDER_COLUMNS[:9], "received_at", "load_date")


def stream_orders_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_orders_dedup")
    _run(dedup_orders_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return spark.read.parquet(paths.output)


def stream_late_orders_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_late_orders_alert")
    _run(late_order_alerts_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return spark.read.parquet(paths.output)


def stream_daily_sales_watermarked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales; the orders they leave out for their date are written to the
    table ``misdated`` beside them, with a checkpoint of its own."""
    paths = _fresh(spark, "stream_daily_sales")
    raw = RawTables(spark, source_dir)
    daily = daily_sales_watermarked_stream(order_stream(spark, raw.orders_path()), product_catalogue(raw.products()), paths)
    misdated = misdated_orders_stream(order_stream(spark, raw.orders_path()), StreamPaths(paths.table("misdated")))
    _run(daily)
    _run(misdated)
    return spark.read.parquet(paths.output)


def stream_latest_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_latest_state")
    _run(latest_state_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return spark.read.parquet(paths.output).select(*CURRENT_COLUMNS)


def incremental_report_stream(
    records: DataFrame, report: AdditiveReport, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Keep an additive running report up to date at the cost of each batch
    (see :mod:`orderlake.streaming.incremental`); the result is
    ``paths.output``."""
    update = IncrementalReport(records.sparkSession, report, paths.root)
    return _start(records.writeStream.foreachBatch(update), paths, available_now)


def stream_orders_by_country_running(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    paths = _fresh(spark, "stream_orders_by_country")
    report = orders_by_country_report(raw.customers())
    _run(incremental_report_stream(order_stream(spark, raw.orders_path()), report, paths))
    return spark.read.parquet(paths.output)


def stream_category_sales_running(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    paths = _fresh(spark, "stream_category_sales")
    report = category_sales_report(product_catalogue(raw.products()))
    _run(incremental_report_stream(order_stream(spark, raw.orders_path()), report, paths))
    return spark.read.parquet(paths.output)


def stream_arrivals_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_arrivals_per_hour")
    _run(arrivals_per_hour_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return spark.read.parquet(paths.output).select("window_start", "window_end", "records", "orders", "files")


def stream_overdue_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    paths = _fresh(spark, "stream_overdue_deliveries")
    _run(delivery_facts_stream(order_stream(spark, RawTables(spark, source_dir).orders_path()), paths))
    return overdue_deliveries(spark, paths)


# -- reference SQL (DuckDB) for the final state of the deterministic jobs -------------------

ARRIVALS_PER_HOUR_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)) AS window_start,
  time_bucket(INTERVAL 1 HOUR, timezone('UTC', received_at)) + INTERVAL 1 HOUR AS window_end,
  count(*) AS records, count(DISTINCT id) AS orders, count(DISTINCT source_file) AS files
FROM raw_orders GROUP BY 1, 2"""

LATE_ORDERS_ALERT_SQL = """WITH r AS (SELECT DISTINCT ON (id, received_at) id, received_at, customer_id,
    CASE WHEN regexp_matches(order_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_date
  FROM raw_orders)
SELECT id, received_at, order_date, ((timezone('UTC', received_at))::DATE - order_date)::INTEGER AS lag_days, customer_id
FROM r WHERE (timezone('UTC', received_at))::DATE - order_date > 2"""

OVERDUE_DELIVERIES_SQL = """WITH o AS (SELECT id, arg_max(struct_pack(c := customer_id), received_at).c AS customer_id,
    min(received_at) + INTERVAL 336 HOUR AS due_at, min(received_at) FILTER (delivery_date IS NOT NULL) AS delivered_at
  FROM raw_orders GROUP BY id)
SELECT id, customer_id, due_at, delivered_at FROM o
WHERE due_at < (SELECT max(received_at) FROM raw_orders)
  AND NOT EXISTS (SELECT 1 FROM raw_orders r WHERE r.id = o.id AND r.delivery_date IS NOT NULL AND r.received_at <= o.due_at)"""
