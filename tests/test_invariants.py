"""Laws of the reports: results do not depend on repeated raw rows, on row
order or on how the input is split into files; counts add up."""

from pyspark.sql import functions as F

from orderlake.operators.lines import product_catalogue
from orderlake.operators.versions import current_orders
from orderlake.plans import kpis
from orderlake.sources.raw import RawTables
from orderlake.workspace import new_run_dir
from tests.compare import spark_rows
from tests.conftest import data_dir


def same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_repeats_order_and_file_split_do_not_change_results(spark):
    raw = RawTables(spark, data_dir("odd"))
    orders = raw.orders()
    root = new_run_dir(spark, "test_split")
    orders.union(orders).orderBy(F.rand(5)).repartition(11).write.parquet(f"{root}/orders")
    resplit = spark.read.parquet(f"{root}/orders")
    cat = product_catalogue(raw.products())
    same(current_orders(resplit), current_orders(orders))
    same(kpis.category_sales_by_year(current_orders(resplit), cat), kpis.category_sales_by_year(current_orders(orders), cat))


def test_counts_add_up_across_reports(spark):
    path = data_dir("odd")
    raw = RawTables(spark, path)
    cur = current_orders(raw.orders())
    by_country = kpis.orders_by_country(cur, raw.customers())
    assert by_country.agg(F.sum("orders")).first()[0] == raw.orders().select("id").distinct().count()
    cat = product_catalogue(raw.products())
    k2 = kpis.category_sales_by_year(cur, cat).groupBy("year").agg(F.sum("sales").alias("s"))
    k3 = kpis.payment_sales_by_year(cur, cat).groupBy("year").agg(F.sum("sales").alias("s"))
    same(k2, k3)


def test_results_do_not_depend_on_session_time_zone(spark):
    from orderlake.plans import quality
    from orderlake.streaming import jobs

    path = data_dir("odd")
    base = {}
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            late = spark_rows(quality.late_arrival_report_job(spark, path))
            hours = spark_rows(jobs.stream_arrivals_per_hour(spark, path).select(
                F.unix_seconds("window_start").alias("s"), "records", "orders", "files"))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = (sorted(late, key=repr), sorted(hours, key=repr))
        base.setdefault("first", got)
        assert got == base["first"], zone
