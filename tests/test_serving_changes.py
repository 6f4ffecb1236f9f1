"""Changes to serving tables, schedules and restatements: equal to SQL, safe to
repeat, and whole or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.versions import current_orders
from orderlake.plans import kpis, pipeline, restatement, schedules, serving_changes
from orderlake.sources.files import write_parquet
from orderlake.sources.raw import RawTables
from orderlake.workspace import Lake, current_release, new_release, publish_release
from tests.compare import assert_same, duck, spark_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc
T = dt.datetime(2025, 1, 15, tzinfo=UTC)
JOBS = [
    (restatement.sales_restatement_by_month_job, restatement.SALES_RESTATEMENT_BY_MONTH_SQL),
    (serving_changes.anonymise_inactive_customers_job, serving_changes.ANONYMISE_INACTIVE_CUSTOMERS_SQL),
    (serving_changes.landed_record_outcomes_job, serving_changes.LANDED_RECORD_OUTCOMES_SQL),
    (serving_changes.merge_duplicate_customers_job, serving_changes.MERGE_DUPLICATE_CUSTOMERS_SQL),
    (schedules.withdraw_landed_day_job, schedules.WITHDRAW_LANDED_DAY_SQL),
    (schedules.scheduled_order_loads_job, schedules.SCHEDULED_ORDER_LOADS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda j: getattr(j, "__name__", ""))
def test_job_matches_sql(spark, job, sql):
    path = data_dir("odd")
    assert_same(job(spark, path), duck(path), sql)


def table(spark, lake, name, kind="serving"):
    return spark.read.parquet(getattr(current_release(spark, lake), kind)(name))


def rows(df):
    return sorted(spark_rows(df), key=repr)


def test_restatement_ignores_order_repeats_and_the_time_zone(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    catalogue = restatement.product_catalogue(raw.products())
    once = rows(restatement.sales_restatement_by_month(raw.orders(), catalogue))
    mixed = raw.orders().unionByName(raw.orders()).orderBy(F.xxhash64("id", "received_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows(restatement.sales_restatement_by_month(mixed, catalogue)) == once
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_anonymising_changes_no_report_and_can_be_repeated(spark):
    path, lake = data_dir("sf0.001"), Lake.fresh(spark, "test_anonymise")
    sources = pipeline.sources_from(spark, path)
    pipeline.run_load(sources, lake, T)
    current = current_orders(sources.orders)
    first = current_release(spark, lake)

    def reports():
        orders, customers, products = (table(spark, lake, t) for t in ("orders", "customers", "products"))
        found = kpis.orders_by_country(orders, customers), kpis.category_sales_by_year(orders, products), kpis.payment_sales_by_year(orders, products)
        return [rows(f) for f in found]

    before = reports()
    customers = rows(serving_changes.anonymise_inactive_customers(spark, current, lake, dt.date(2024, 12, 31)))
    orders = rows(table(spark, lake, "orders"))
    assert reports() == before
    inactive = table(spark, lake, "customers").where("anonymised")
    assert inactive.count() and inactive.where("coalesce(first_name, last_name, email, phone, cast(birthday as string), company, job) is not null").isEmpty()
    assert table(spark, lake, "orders").join(inactive, inactive.id == F.col("customer_id"), "left_semi").where("credit_card is not null").isEmpty()
    assert serving_changes.replaced_folders(spark, lake) == [first.serving("customers"), first.serving("orders")]
    assert rows(serving_changes.anonymise_inactive_customers(spark, current, lake, dt.date(2024, 12, 31))) == customers
    assert rows(table(spark, lake, "orders")) == orders
    # A later load keeps the marks, and adds customers without one.
    pipeline.run_load(sources, lake, T + dt.timedelta(days=1))
    assert table(spark, lake, "customers").where("anonymised").count() == inactive.count()


def test_a_record_lost_from_the_serving_table_is_missing(spark):
    # made-up records for the test
    at = lambda day: dt.datetime(2024, 1, day)
    landed = [(1, at(1), "a"), (1, at(1), "a"), (1, at(2), "b"), (2, at(1), "a"), (3, at(1), None), (4, at(3), "b")]
    raw = spark.createDataFrame(landed, "id long, received_at timestamp, source_file string")
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "id long")
    out = serving_changes.record_outcomes(raw, ids(1, 3), ids(4)).collect()
    assert {tuple(r) for r in out} == {("a", 3, 1, 1, 0, 0, 1), ("b", 2, 0, 0, 1, 1, 0), (None, 1, 0, 0, 1, 0, 0)}


OLD = "customer_id long, id long, credit_card string, order_date string, delivery_date string, cash_or_card string, is_delivered int, product_id long, quantity_product long, current_timestamp timestamp"


def old_orders(spark, days):
    """A lake whose orders have text dates, made up for the test."""
    lake = Lake.fresh(spark, "test_migrate")
    release = new_release(lake)
    old = [(9, i, None, day, None, "cash", 0, 5, 1, dt.datetime(2024, 1, 1)) for i, day in enumerate(days)]
    write_parquet(spark.createDataFrame(old, OLD), release.serving("orders"))
    publish_release(spark, release, ["orders"])
    typed = table(spark, lake, "orders").withColumnRenamed("current_timestamp", "load_date").where("id = 1")
    typed = typed.withColumns({c: F.lit(dt.date(2024, 5, 5)) for c in ("order_date", "delivery_date")}).select(*schemas.SERVING_ORDER_COLUMNS)
    return lake, typed


def test_migrated_orders_keep_typed_rows_and_report_shared_ids(spark):
    lake, typed = old_orders(spark, ["2024-02-29", "2023-01-01", None])
    typed = typed.checkpoint()
    for _ in range(2):
        merged = serving_changes.migrate_orders(spark, typed, lake)
        assert merged.orders.columns == schemas.SERVING_ORDER_COLUMNS
        assert {r.id: r.order_date for r in merged.orders.collect()} == {0: dt.date(2024, 2, 29), 1: dt.date(2024, 5, 5), 2: None}
        assert [r.id for r in merged.stored_already.collect()] == [1]
        assert rows(table(spark, lake, "orders")) == rows(merged.orders)


@pytest.mark.parametrize("day", ["2023-02-29", "1/2/2023", "2023-1-2", "2023-01-02 ", ""])
def test_one_bad_date_changes_nothing(spark, day):
    lake, typed = old_orders(spark, ["2024-01-01", "2024-01-02", day])
    before = current_release(spark, lake)
    with pytest.raises(Exception, match="no day as yyyy-MM-dd"):
        serving_changes.migrate_orders(spark, typed, lake)
    assert current_release(spark, lake) == before


def test_a_withdrawn_day_comes_back_when_staged_again(spark):
    raw, lake = RawTables(spark, data_dir("sf0.001")).orders(), Lake.fresh(spark, "test_withdraw_day")
    pipeline.stage_orders(raw, lake, T)
    pipeline.publish_orders(spark, lake)
    before, day = rows(table(spark, lake, "orders")), schedules.busiest_day(raw)
    outcomes = rows(schedules.withdraw_landed_day(raw, lake, day))
    assert outcomes == rows(schedules.withdraw_landed_day(raw, lake, day)) and rows(table(spark, lake, "orders")) != before
    start = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    schedules.stage_arrival_window(raw, lake, start, start + dt.timedelta(days=1), T)
    pipeline.publish_orders(spark, lake)
    assert rows(table(spark, lake, "orders")) == before
    only = raw.where(schedules.utc_date("received_at") == F.lit(day))
    pipeline.stage_orders(only, lake, T)
    assert {r.outcome for r in schedules.withdraw_landed_day(only, lake, day).collect()} == {"removed"}
    assert table(spark, lake, "orders").isEmpty() and table(spark, lake, "orders", "quarantine").isEmpty()


def test_merged_customers_stay_merged(spark):
    path, lake = data_dir("odd"), Lake.fresh(spark, "test_merge")
    sources = pipeline.sources_from(spark, path)
    pipeline.run_load(sources, lake, T)
    sold = table(spark, lake, "orders").drop("customer_id")
    once = rows(serving_changes.merge_duplicate_customers(spark, lake))
    assert sum(r[-2] for r in once) == sources.customers.count() > len(once)
    assert rows(table(spark, lake, "orders").drop("customer_id")) == rows(sold)
    assert rows(serving_changes.merge_duplicate_customers(spark, lake)) == once
    # A later load brings back neither the merged ids nor, after the next merge, their orders.
    assert pipeline.load_customers(sources.customers, lake, T).isEmpty()
    pipeline.publish_orders(spark, lake)
    assert rows(serving_changes.merge_duplicate_customers(spark, lake)) == once


def test_a_merged_customer_takes_the_first_value_that_is_not_blank(spark):
    # made-up customers for the test
    people = [(5, " ", None, "a@x.test"), (6, "Ann", None, "A@x.test "), (7, "Eve", "Rome", "a@x.test"), (8, "Bob", "\u2003", None)]
    frame = spark.createDataFrame(people, "id long, first_name string, city string, email string")
    empty = [F.lit(None).cast("string").alias(c) for c in schemas.RAW_CUSTOMERS.fieldNames() if c not in frame.columns]
    lake = Lake.fresh(spark, "test_blank")
    pipeline.load_customers(frame.select("*", *empty), lake, T)
    pipeline.stage_orders(RawTables(spark, data_dir("sf0.001")).orders(), lake, T)
    pipeline.publish_orders(spark, lake)
    merged = serving_changes.merge_duplicate_customers(spark, lake)
    found = {tuple(r) for r in merged.select("id", "first_name", "city", "email", "merged_ids").collect()}
    assert found == {(5, "Ann", "Rome", "a@x.test", 3), (8, "Bob", "\u2003", None, 1)}
