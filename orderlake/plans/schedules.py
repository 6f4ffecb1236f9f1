"""Loads over time: a schedule of windows, loads that run at once, and taking a
delivery back."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.operators.cleaning import stage_orders_frame
from orderlake.plans import pipeline
from orderlake.plans.inputs import CURRENT_ORDERS_SQL, MDY_SQL
from orderlake.plans.orders import stage_arrival_window
from orderlake.sources.batches import ALWAYS, read_batches, stage_batch, withdraw_interval
from orderlake.sources.files import EmptyInputError
from orderlake.sources.raw import RawTables
from orderlake.workspace import Lake, NewerLoadPublished, ReleaseConflict, current_release, run_timestamp

UTC = dt.timezone.utc


def quarter_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month - (day.month - 1) % 3, 1, tzinfo=UTC)


def next_quarter(start: dt.datetime) -> dt.datetime:
    return quarter_start(start.date() + dt.timedelta(days=93))


def scheduled_order_loads(
    raw_orders: DataFrame, lake: Lake, start: dt.datetime, run_ts: dt.datetime, repeated: Collection[int] = ()
) -> DataFrame:
    """Load all orders received before ``start``, the first day of a quarter, then
    those of each quarter after it, and publish the orders after every run.

    Returns one row per run: the records it staged, how many orders were new or
    updated, and the rows then published and quarantined.  Runs before the first
    record don't take place.  The runs numbered in ``repeated`` are made twice, as
    after a failure, which changes nothing."""
    spark = raw_orders.sparkSession
    span = raw_orders.agg(F.min(utc_date("received_at")).alias("first"), F.max(utc_date("received_at")).alias("last")).first()
    schema = "run int, received_from date, records bigint, new_orders bigint, updated_orders bigint, published bigint, quarantined bigint"
    if span.first is None:
        return spark.createDataFrame([], schema)
    begins = [None] if span.first < start.date() else []
    quarter = max(start, quarter_start(span.first))
    while quarter.date() <= span.last:
        begins.append(quarter)
        quarter = next_quarter(quarter)

    written = []
    for run, begin in enumerate(begins, 1):
        for _ in range(2 if run in repeated else 1):
            if begin:
                stage_arrival_window(raw_orders, lake, begin, next_quarter(begin), run_ts)
            else:
                pipeline.stage_orders(raw_orders.where(F.col("received_at") < F.lit(start)), lake, run_ts)
            done = pipeline.publish_orders(spark, lake)
        written.append((run, begin and begin.date(), done.published, done.quarantined))

    # The run of each record, from the first days of the runs: one of a short list.
    run = sum((F.col("received_at") >= F.lit(b)).cast("int") for b in begins if b) + F.lit(int(begins[0] is None))
    per_id = raw_orders.groupBy("id", run.alias("run")).agg(F.count("*").alias("n"))
    first = F.col("run") == F.min("run").over(Window.partitionBy("id"))  # at most one row for each run
    counted = per_id.withColumn("new", first).groupBy("run").agg(
        F.sum("n").alias("records"), F.count_if("new").alias("new_orders"), F.count_if(~F.col("new")).alias("updated_orders")
    )
    runs = spark.createDataFrame(written, "run int, received_from date, published bigint, quarantined bigint")
    return runs.join(counted, "run", "left").fillna(0).select(*(c.split()[0] for c in schema.split(", ")))


def load_until_published(sources: pipeline.LoadSources, lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Run the whole load, again whenever another run published in the meantime.
    Once a load with a later run time has published, this one fails."""
    while True:
        try:
            return pipeline.run_load(sources, lake, run_ts)
        except NewerLoadPublished:
            raise
        except ReleaseConflict:
            continue


def loads_at_once(older: pipeline.LoadSources, older_ts: dt.datetime, newer: pipeline.LoadSources, newer_ts: dt.datetime, lake: Lake) -> bool:
    """Run two whole loads at the same time on the same serving tables.  The newer
    one publishes in the end; returns whether the older one did before it."""
    with ThreadPoolExecutor(2) as runs:
        first = runs.submit(pipeline.run_load, older, lake, older_ts)
        runs.submit(load_until_published, newer, lake, newer_ts).result()
    try:
        first.result()
    except (ReleaseConflict, EmptyInputError):  # overtaken, or nothing had landed yet
        return False
    return True


def busiest_day(raw_orders: DataFrame) -> dt.date | None:
    """The day (UTC) on which most records landed, the earliest of equals."""
    days = raw_orders.groupBy(utc_date("received_at").alias("day")).count()
    first = days.orderBy(F.desc("count"), "day").first()
    return first.day if first else None


def withdraw_landed_day(raw_orders: DataFrame, lake: Lake, day: dt.date) -> DataFrame:
    """Take all records that landed on ``day`` (UTC) out of the staged and the
    published orders, and put back what each order was before.

    Returns one row per order with a record on that day: ``removed`` when it has no
    other, ``unchanged`` when a later one counts anyway, else ``restored``; with the
    arrival of its latest remaining record, and whether the serving table now holds
    it.  Withdrawing a day twice equals once.  Staging the day again and publishing
    brings the former tables back."""
    spark = raw_orders.sparkSession
    start = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    end, log = start + dt.timedelta(days=1), lake.state("staged_orders")
    withdraw_interval(spark, log, (start, end))
    pipeline.publish_orders(spark, lake, read_batches(spark, log, ALWAYS))

    on_day = F.coalesce((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)), F.lit(False))
    per_id = raw_orders.groupBy("id").agg(F.bool_or(on_day).alias("_touched"), F.max(F.when(~on_day, F.col("received_at"))).alias("received_at"))
    outcome = F.when(F.col("received_at").isNull(), "removed").when(F.col("received_at") >= F.lit(end), "unchanged").otherwise("restored")
    serving = spark.read.parquet(current_release(spark, lake).serving("orders")).select("id", F.lit(True).alias("_published"))
    touched = per_id.where("_touched").join(serving, "id", "left")
    return touched.select("id", outcome.alias("outcome"), "received_at", F.coalesce("_published", F.lit(False)).alias("published"))


# -- jobs -------------------------------------------------------------------------------

DEFAULT_START = dt.datetime(2024, 7, 1, tzinfo=UTC)


def scheduled_order_loads_job(
    spark: SparkSession, source_dir: str, start: dt.datetime = DEFAULT_START, run_ts: dt.datetime | None = None
) -> DataFrame:
    lake = Lake.fresh(spark, "scheduled_loads")
    return scheduled_order_loads(RawTables(spark, source_dir).orders(), lake, start, run_timestamp(run_ts), repeated={2})


def concurrent_loads_publish_job(
    spark: SparkSession, source_dir: str, before: dt.datetime = DEFAULT_START, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Load the orders received before a time and, at once, all orders; returns the
    serving orders."""
    lake, run_ts = Lake.fresh(spark, "concurrent_loads"), run_timestamp(run_ts)
    full = pipeline.sources_from(spark, source_dir)
    early = replace(full, orders=full.orders.where(F.col("received_at") < F.lit(before)))
    loads_at_once(early, run_ts - dt.timedelta(hours=1), full, run_ts, lake)
    return spark.read.parquet(current_release(spark, lake).serving("orders"))


def withdraw_landed_day_job(
    spark: SparkSession, source_dir: str, day: dt.date | None = None, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Load all orders, then withdraw a day, by default the busiest."""
    raw, lake = RawTables(spark, source_dir).orders(), Lake.fresh(spark, "withdraw")
    stage_batch(stage_orders_frame(raw, run_timestamp(run_ts)), lake.staged("orders"), lake.state("staged_orders"))
    pipeline.publish_orders(spark, lake)
    return withdraw_landed_day(raw, lake, day or busiest_day(raw))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

_BROKEN = """customer_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity_product IS NULL
    OR id < -2147483648 OR id > 2147483647 OR coalesce(length(credit_card) > 20, false)"""

SCHEDULED_ORDER_LOADS_SQL = f"""WITH r AS (SELECT id, customer_id, credit_card, received_at, {MDY_SQL.format(c="order_date")} AS order_date,
    product.product_id AS product_id, product.quantity AS quantity_product,
    greatest(date_trunc('quarter', received_at), TIMESTAMP '2024-04-01')::DATE AS q FROM raw_orders),
runs AS (SELECT (row_number() OVER (ORDER BY d))::INTEGER AS run, d::DATE AS q
  FROM generate_series((SELECT min(q)::TIMESTAMP FROM r), (SELECT max(q)::TIMESTAMP FROM r), INTERVAL 3 MONTH) t(d)),
ids AS (SELECT id, q, count(*) AS n, min(q) OVER (PARTITION BY id) AS first FROM r GROUP BY id, q),
added AS (SELECT q, sum(n) AS records, count(*) FILTER (q = first) AS new_orders, count(*) FILTER (q > first) AS updated_orders FROM ids GROUP BY q),
known AS (SELECT run, r.*, row_number() OVER (PARTITION BY run, id ORDER BY received_at DESC) AS n FROM runs JOIN r ON r.q <= runs.q),
tables AS (SELECT run, count(*) FILTER (NOT ({_BROKEN})) AS published, count(*) FILTER ({_BROKEN}) AS quarantined
  FROM known WHERE n = 1 GROUP BY run)
SELECT run, CASE WHEN u.q >= DATE '2024-07-01' THEN u.q END AS received_from, coalesce(records, 0) AS records,
  coalesce(new_orders, 0) AS new_orders, coalesce(updated_orders, 0) AS updated_orders, published, quarantined
FROM runs u LEFT JOIN added USING (q) JOIN tables USING (run)"""

WITHDRAW_LANDED_DAY_SQL = f"""WITH days AS (SELECT received_at::DATE AS day, count(*) AS n FROM raw_orders GROUP BY 1),
d AS (SELECT day FROM days ORDER BY n DESC, day LIMIT 1),
touched AS (SELECT DISTINCT id FROM raw_orders WHERE received_at::DATE = (SELECT day FROM d)),
left_over AS (SELECT * FROM raw_orders WHERE received_at::DATE <> (SELECT day FROM d)),
{CURRENT_ORDERS_SQL.replace("FROM raw_orders", "FROM left_over")}
SELECT t.id, CASE WHEN o.id IS NULL THEN 'removed' WHEN o.received_at::DATE > (SELECT day FROM d) THEN 'unchanged' ELSE 'restored' END AS outcome,
  o.received_at, o.id IS NOT NULL AND NOT ({_BROKEN.replace(" id ", " o.id ")}) AS published
FROM touched t LEFT JOIN current_orders o USING (id)"""
