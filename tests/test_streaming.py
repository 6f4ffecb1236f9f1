"""Streaming jobs read a landing folder in several micro-batches (copies and
versions of one order spread over different files) and must end equal to
their batch counterparts; a stop and restart neither loses nor doubles."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.lines import product_catalogue
from orderlake.operators.versions import current_orders
from orderlake.plans import kpis, orders
from orderlake.plans.pipeline import stage_orders_frame
from orderlake.sources.raw import RawTables
from orderlake.streaming import jobs
from orderlake.workspace import new_run_dir
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir

FILES = 5


def same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def landing(spark, raw):
    """The raw records split at random into files, as a landing folder."""
    root = new_run_dir(spark, "test_landing")
    split = raw.orders().withColumn("_f", (F.rand(3) * FILES).cast("int"))
    for i in range(FILES):
        split.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{root}/part={i}")
    return root


def _landing_files(spark, landing, parts):
    """Paths as one folder holding only the given parts (copied by Spark)."""
    root = new_run_dir(spark, "test_landing_subset")
    for i in parts:
        spark.read.parquet(f"{landing}/part={i}").coalesce(1).write.parquet(f"{root}/part={i}")
    return root


def _consume(spark, starter, landing):
    paths = jobs.StreamPaths(new_run_dir(spark, "test_stream"))
    q = starter(jobs.order_stream(spark, f"{landing}/*", max_files_per_trigger=1), paths)
    q.awaitTermination()
    assert q.exception() is None
    return paths


def test_stage_stream_equals_batch_stage(spark, raw, landing):
    paths = _consume(spark, jobs.stage_orders_stream, landing)
    got = spark.read.parquet(paths.output).drop("load_date")
    want = stage_orders_frame(raw.orders(), None).drop("load_date")
    same(got.select(*want.columns), want)


def test_dedup_stream_equals_exact_dedup(spark, raw, landing):
    paths = _consume(spark, jobs.dedup_orders_stream, landing)
    same(spark.read.parquet(paths.output), orders.orders_exact_dedup(raw.orders()))


def test_latest_state_stream_equals_latest_version(spark, raw, landing):
    paths = _consume(spark, jobs.latest_state_stream, landing)
    same(spark.read.parquet(paths.output).select(*orders.CURRENT_COLUMNS),
         current_orders(raw.orders()).select(*orders.CURRENT_COLUMNS))


def test_running_reports_equal_batch_reports(spark, raw, landing):
    customers = raw.customers()
    cat = product_catalogue(raw.products())

    def by_country(q, p):
        return jobs.running_report_stream(q, lambda cur: kpis.orders_by_country(cur, customers), p)

    def by_category(q, p):
        return jobs.running_report_stream(q, lambda cur: kpis.category_sales_by_year(cur, cat), p)

    cur = current_orders(raw.orders())
    same(spark.read.parquet(_consume(spark, by_country, landing).output), kpis.orders_by_country(cur, customers))
    same(spark.read.parquet(_consume(spark, by_category, landing).output), kpis.category_sales_by_year(cur, cat))


def test_arrivals_per_hour_equal_batch_counts(spark, raw, landing):
    paths = _consume(spark, jobs.arrivals_per_hour_stream, landing)
    got = spark.read.parquet(paths.output).select("window_start", "window_end", "records", "orders", "files")
    w = F.window("received_at", "1 hour")
    want = raw.orders().groupBy(w).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("orders"),
        F.count_distinct("source_file").alias("files"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "records", "orders", "files")
    same(got, want)


def test_late_alerts_once_per_record(spark, raw, landing):
    paths = _consume(spark, jobs.late_order_alerts_stream, landing)
    got = spark.read.parquet(paths.output)
    assert got.count() == got.select("id", "received_at").distinct().count()
    assert got.where("lag_days <= 2").count() == 0
    from orderlake.functions import parse_mdy, utc_date

    want = raw.orders().select("id", "received_at", F.datediff(utc_date("received_at"), parse_mdy("order_date")).alias("lag"))
    assert got.count() == want.where("lag > 2").select("id", "received_at").distinct().count()


def test_restart_neither_loses_nor_doubles(spark, raw, landing):
    first = _landing_files(spark, landing, range(0, 2))
    paths = jobs.StreamPaths(new_run_dir(spark, "test_restart"))
    q = jobs.stage_orders_stream(jobs.order_stream(spark, f"{first}/*", 1), paths)
    q.awaitTermination()
    partial = spark.read.parquet(paths.output).count()
    # more files land; the job restarts from its checkpoint
    for i in range(2, FILES):
        spark.read.parquet(f"{landing}/part={i}").coalesce(1).write.parquet(f"{first}/part={i}")
    q = jobs.stage_orders_stream(jobs.order_stream(spark, f"{first}/*", 1), paths)
    q.awaitTermination()
    got = spark.read.parquet(paths.output).drop("load_date")
    assert 0 < partial < got.count()
    want = stage_orders_frame(raw.orders(), None).drop("load_date")
    same(got.select(*want.columns), want)


def test_incremental_reports_equal_batch_reports(spark, raw, landing):
    from orderlake.streaming import incremental

    customers = raw.customers()
    cat = product_catalogue(raw.products())
    cur = current_orders(raw.orders())
    for report, want in [
        (incremental.orders_by_country_report(customers), kpis.orders_by_country(cur, customers)),
        (incremental.category_sales_report(cat), kpis.category_sales_by_year(cur, cat)),
    ]:
        def start(q, p, report=report):
            return jobs.incremental_report_stream(q, report, p)

        same(spark.read.parquet(_consume(spark, start, landing).output), want)


def test_incremental_update_replayed_batch_changes_nothing(spark, raw, landing):
    from orderlake.streaming import incremental

    cat = product_catalogue(raw.products())
    root = new_run_dir(spark, "test_replay")
    update = incremental.IncrementalReport(spark, incremental.category_sales_report(cat), root)
    parts = [spark.read.parquet(f"{landing}/part={i}") for i in range(FILES)]
    for i, part in enumerate(parts):
        update(part, i)
        if i == 2:
            update(part, i)  # the same batch again, as after a restart
    want = kpis.category_sales_by_year(current_orders(raw.orders()), cat)
    same(spark.read.parquet(f"{root}/output"), want)


def test_watermarked_daily_sales_close_days_and_drop_late_records(spark):
    import datetime as dt
    from decimal import Decimal

    from orderlake import schemas

    # made-up order records and catalogue rows for the test
    def rec(i, day, qty):
        landed = dt.datetime(2024, 1, 20, tzinfo=dt.timezone.utc)
        return (i, 1, None, f"1/{day}/2024", None, (5, qty), landed, "f.json")

    root = new_run_dir(spark, "test_watermark")
    batches = [
        [rec(1, 1, 1), rec(2, 2, 2), rec(2, 2, 2)],   # days 1 and 2; an exact repeat
        [rec(3, 5, 1)],                                # day 5 moves the watermark past days 1 and 2
        [rec(4, 1, 7)],                                # a day-1 record after day 1 closed: dropped
        [rec(5, 9, 1)],                                # day 9 closes day 5
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.RAW_ORDERS).coalesce(1).write.parquet(f"{root}/land/b={i}")
    cat = spark.createDataFrame([(5, "Toys", "Cars", "Car", Decimal("2.50"))], "id int, category string, sub_category string, product string, price decimal(10,2)")
    paths = jobs.StreamPaths(f"{root}/out")
    q = jobs.daily_sales_watermarked_stream(
        jobs.order_stream(spark, f"{root}/land/*", max_files_per_trigger=1), cat, paths, lateness="1 day"
    )
    q.awaitTermination()
    got = {str(r.day): (r.orders, r.sales) for r in spark.read.parquet(paths.output).collect()}
    assert got["2024-01-01"] == (1, Decimal("2.50"))
    assert got["2024-01-02"] == (1, Decimal("5.00"))
    assert got.get("2024-01-05") == (1, Decimal("2.50"))
    assert "2024-01-09" not in got


def test_overdue_deliveries_equal_sql_after_a_restart(spark, landing):
    want = duck(data_dir("odd")), jobs.OVERDUE_DELIVERIES_SQL
    paths = _consume(spark, jobs.delivery_facts_stream, landing)
    assert_same(jobs.overdue_deliveries(spark, paths), *want)
    records = jobs.order_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    jobs.delivery_facts_stream(records, paths).awaitTermination()
    assert_same(jobs.overdue_deliveries(spark, paths), *want)


def test_alerts_come_change_and_go_as_records_land(spark):
    # made-up records for the test
    root, paths = new_run_dir(spark, "test_overdue_landing"), jobs.StreamPaths(new_run_dir(spark, "test_overdue"))

    def land(name, *records):
        rows = [(i, c, None, None, delivered, None, dt.datetime(2024, 1, day), "f") for i, c, delivered, day in records]
        spark.createDataFrame(rows, schemas.RAW_ORDERS).coalesce(1).write.parquet(f"{root}/part={name}")
        jobs.delivery_facts_stream(jobs.order_stream(spark, f"{root}/*"), paths).awaitTermination()
        return {(r.id, r.customer_id, r.due_at.day, r.delivered_at and r.delivered_at.day) for r in jobs.overdue_deliveries(spark, paths).collect()}

    assert land("a", (1, 7, None, 1), (2, 8, None, 1), (3, 9, None, 10)) == set()
    assert land("b", (3, 9, None, 15)) == set()  # due that moment, not before it
    assert land("c", (3, 9, None, 16)) == {(1, 7, 15, None), (2, 8, 15, None)}
    assert land("d", (1, None, "1/20/2024", 20), (2, 8, "1/5/2024", 5)) == {(1, None, 15, 20)}


# Results over the small table below, by job.
FROM_PART_FILES = {
    "stream_arrivals_per_hour": ("records, orders, files", [(1, 1, 1), (1, 1, 1), (2, 2, 1)]),
    "stream_category_sales_running": ("year, category, quantity, cast(sales as string)", [(2024, "Tea", 3, "15.00")]),
    "stream_late_orders_alert": ("id, lag_days", [(1, 8), (2, 49), (3, 31)]),
    "stream_daily_sales_watermarked": ("cast(day as string), orders, cast(sales as string)", [("2024-01-01", 1, "5.00"), ("2024-01-02", 1, "5.00")]),
    "stream_latest_order_state": ("id, is_delivered", [(1, 1), (2, 0), (3, 0)]),
    "stream_orders_by_country_running": ("country, orders", [("Peru", 2), (None, 1)]),
    "stream_orders_dedup": ("id, source_file", [(1, "a"), (1, "b"), (2, "c"), (3, "c")]),
    "stream_overdue_deliveries": ("id", []),
    "stream_stage_orders": ("id, is_delivered", [(1, 0), (1, 1), (2, 0), (3, 0)]),
}


@pytest.fixture(scope="module")
def part_files(spark):
    """Raw tables that are folders of several part files."""
    folder = new_run_dir(spark, "test_part_files")

    def at(*when):
        return dt.datetime(*when, tzinfo=dt.timezone.utc)

    records = [
        (1, 1, None, "1/1/2024", None, (1, 2), at(2024, 1, 1, 10, 5), "a"),
        (1, 1, None, "1/1/2024", "1/9/2024", (1, 2), at(2024, 1, 9, 8), "b"),
        (2, 2, None, "1/2/2024", None, (1, 2), at(2024, 2, 20, 9), "c"),
        (3, 1, None, "1/20/2024", None, (1, 2), at(2024, 2, 20, 9, 30), "c"),
    ]
    spark.createDataFrame(records, schemas.RAW_ORDERS).repartition(3).write.parquet(f"{folder}/raw_orders.parquet")
    person = [{"id": 1, "first_name": "A", "last_name": "B", "country": "Peru"}]
    spark.createDataFrame(person, schemas.RAW_CUSTOMERS).write.parquet(f"{folder}/raw_customers.parquet")
    tea = [{"id": "1", "category": "Tea", "sub_category": "Green", "product": "Sencha", "price": "2.50"}]
    spark.createDataFrame(tea, schemas.RAW_PRODUCTS).write.parquet(f"{folder}/raw_products.parquet")
    return folder


@pytest.mark.parametrize("job", FROM_PART_FILES)
def test_tables_of_several_part_files_are_streamed(spark, part_files, job):
    columns, want = FROM_PART_FILES[job]
    got = getattr(jobs, job)(spark, part_files).selectExpr(*columns.split(", "))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
