"""Table sinks, retried windows and misdated records, on made-up rows."""

import datetime as dt
import uuid

import pytest

from orderlake.plans.orders import stage_arrival_window
from orderlake.plans.pipeline import staged_orders
from orderlake.sources.raw import RawTables
from orderlake.sources.tables import append_table, replace_table
from orderlake.streaming import jobs
from orderlake.streaming.jobs import StreamPaths, daily_sales_watermarked_stream, misdated_orders_stream
from orderlake.workspace import Lake
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_append_goes_by_name_and_replace_takes_the_new_schema(spark, scratch):
    name = f"people_{uuid.uuid4().hex[:8]}"
    people = spark.createDataFrame([("Ann", "Lee")], "first_name string, last_name string")
    replace_table(people, name, f"{scratch}/{name}")
    append_table(people.select("last_name", "first_name"), name)
    assert {tuple(r) for r in spark.table(name).collect()} == {("Ann", "Lee")}
    replace_table(spark.createDataFrame([(1,)], "id int"), name, f"{scratch}/{name}")
    assert [tuple(r) for r in spark.table(name).collect()] == [(1,)]
    spark.sql(f"drop table {name}")


def test_a_retried_window_replaces_its_rows(spark, scratch):
    lake, orders = Lake(scratch), RawTables(spark, data_dir("sf0.001")).orders()
    start, end = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC)
    for _ in range(2):
        staged = stage_arrival_window(orders, lake, start, end, end).count()
    assert staged > 0 and staged_orders(spark, lake).count() == staged


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_a_misdated_order_does_not_close_days(spark, scratch, zone):
    schema = "id long, customer_id long, order_date string, product struct<product_id: long, quantity: long>, received_at timestamp"
    catalogue = spark.createDataFrame([("1", 2.0)], "id string, price double").selectExpr("id", "cast(price as decimal(10,2)) as price")
    landed = f"{scratch}/landed"
    days = [(1, "5/1/2024", 1), (2, "12/1/2024", 1), (3, "5/2/2024", 2), (3, "5/2/2024", 2), (4, "5/20/2024", 20), (5, "5/28/2024", 28)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for i, (order, date, day) in enumerate(days):
            row = (order, 9, date, (1, 3), dt.datetime(2024, 5, day, 12, i, tzinfo=UTC))
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landed)
            for kind, start in (("daily", daily_sales_watermarked_stream), ("misdated", misdated_orders_stream)):
                records = spark.readStream.schema(schema).parquet(landed)
                paths = StreamPaths(f"{scratch}/{kind}")
                (start(records, catalogue, paths) if kind == "daily" else start(records, paths)).awaitTermination()
        closed = {(str(r.day), r.orders, float(r.sales)) for r in spark.read.parquet(f"{scratch}/daily/output").collect()}
        assert {("2024-05-01", 1, 6.0), ("2024-05-02", 1, 6.0), ("2024-05-20", 1, 6.0)} == closed
        assert [r.id for r in spark.read.parquet(f"{scratch}/misdated/output").collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_the_daily_sales_job_keeps_misdated_orders(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, name: f"{scratch}/{name}")
    jobs.stream_daily_sales_watermarked(spark, data_dir("odd"))
    kept = spark.read.parquet(f"{scratch}/stream_daily_sales/misdated/output")
    assert kept.count() == RawTables(spark, data_dir("odd")).orders().where(jobs._misdated()).count() > 0
