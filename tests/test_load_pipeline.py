"""The load jobs against reference SQL with a fixed run timestamp, plus the
rerun, failure and shape rules of the load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.plans import pipeline
from orderlake.sources.files import EmptyInputError, read_staged
from orderlake.workspace import Lake, current_release
from tests.compare import assert_same, duck
from tests.conftest import data_dir

T = dt.datetime(2025, 1, 15, 6, 30, tzinfo=dt.timezone.utc)
T_SQL = "TIMESTAMP '2025-01-15 06:30:00'"


def sql(text):
    return text.replace(":run_ts", T_SQL)


JOBS = [
    (pipeline.stage_orders_job, pipeline.STAGE_ORDERS_SQL),
    (pipeline.stage_products_job, pipeline.STAGE_PRODUCTS_SQL),
    (pipeline.load_customers_job, pipeline.LOAD_CUSTOMERS_SQL),
    (pipeline.publish_products_job, pipeline.PUBLISH_PRODUCTS_SQL),
    (pipeline.publish_orders_job, pipeline.PUBLISH_ORDERS_SQL),
    (pipeline.etl_end_to_end_job, pipeline.ETL_END_TO_END_SQL),
    (pipeline.products_ddl_shape_job, pipeline.PRODUCTS_DDL_SHAPE_SQL),
    (pipeline.quarantine_summary_job, pipeline.QUARANTINE_SUMMARY_SQL),
    (pipeline.serving_category_sales_by_year_job, pipeline.SERVING_CATEGORY_SALES_BY_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("pair", JOBS, ids=lambda p: p[0].__name__)
def test_load_job_matches_sql(spark, folder, pair):
    job, text = pair
    path = data_dir(folder)
    assert_same(job(spark, path, run_ts=T), duck(path), sql(text))


def test_customer_rerun_appends_nothing(spark):
    path = data_dir("sf0.001")
    raw = pipeline.sources_from(spark, path).customers
    lake = Lake.fresh(spark, "test_rerun")
    first = pipeline.load_customers(raw, lake, T).count()
    second = pipeline.load_customers(raw, lake, T + dt.timedelta(hours=1)).count()
    stored = spark.read.parquet(current_release(spark, lake).serving("customers"))
    assert first == raw.count() and second == 0
    assert stored.count() == stored.select("id").distinct().count() == raw.count()


def test_bad_birthday_fails_and_appends_nothing(spark):
    # made-up customers for the test
    rows = [(1, "A", "B", None, None, None, None, None, "2/30/1990", None, "", None),
            (2, "C", "D", None, None, None, None, None, None, None, "", None)]
    raw = spark.createDataFrame(rows, schemas.RAW_CUSTOMERS)
    lake = Lake.fresh(spark, "test_bad_birthday")
    with pytest.raises(Exception):
        pipeline.load_customers(raw, lake, T)
    assert pipeline.stored_ids(spark, current_release(spark, lake).serving("customers")) is None


def test_strict_staging_fails_on_bad_price_and_stages_nothing(spark):
    rows = [("007", "Toys", "Cars", "Car", "12.99"), ("8", "Toys", "Cars", "Bus", "twelve")]
    raw = spark.createDataFrame(rows, schemas.RAW_PRODUCTS)
    lake = Lake.fresh(spark, "test_bad_price")
    with pytest.raises(Exception):
        pipeline.stage_products(raw, lake, T)
    with pytest.raises(EmptyInputError):
        read_staged(spark, lake.staged("products"))


def test_fractional_product_id_fails_staging(spark):
    raw = spark.createDataFrame([("1.5", "Toys", "Cars", "Car", "1.00")], schemas.RAW_PRODUCTS)
    with pytest.raises(Exception):
        pipeline.stage_products(raw, Lake.fresh(spark, "test_bad_id"), T)


def test_staged_folder_reads_every_part_and_empty_folder_fails(spark, scratch):
    df = spark.range(1000).withColumnRenamed("id", "n").repartition(4)
    df.write.parquet(f"{scratch}/parts")
    assert read_staged(spark, f"{scratch}/parts").count() == 1000
    spark.range(0).write.parquet(f"{scratch}/empty")
    with pytest.raises(EmptyInputError):
        read_staged(spark, f"{scratch}/empty")
    with pytest.raises(EmptyInputError):
        read_staged(spark, f"{scratch}/absent")


def test_one_run_stamps_one_time_in_every_table(spark):
    lake = Lake.fresh(spark, "test_stamp")
    pipeline.run_load(pipeline.sources_from(spark, data_dir("sf0.001")), lake, T)
    published = current_release(spark, lake)
    for table in ("customers", "products", "orders"):
        stamps = spark.read.parquet(published.serving(table)).select("load_date").distinct().collect()
        assert [r.load_date for r in stamps] == [T.replace(tzinfo=None)]


def test_published_orders_keep_dates_as_dates(spark):
    out = pipeline.publish_orders_job(spark, data_dir("sf0.001"), run_ts=T)
    types = dict(out.dtypes)
    assert types["order_date"] == "date" and types["delivery_date"] == "date"
    assert out.count() == out.select("id").distinct().count()


def test_quarantine_never_holds_card_numbers(spark):
    lake = Lake.fresh(spark, "test_quarantine")
    pipeline.stage_orders(pipeline.sources_from(spark, data_dir("odd")).orders, lake, T)
    quarantined = pipeline.publish_orders(spark, lake).quarantine
    assert "credit_card" not in quarantined.columns
    assert quarantined.where(F.array_contains("rules", "credit_card_too_long")).count() > 0


def test_every_order_is_published_or_quarantined_without_keeping_them_in_memory(spark, monkeypatch):
    lake, day = Lake.fresh(spark, "test_split"), dt.datetime(2024, 5, 1)
    # made-up order records for the test: (id, customer, day of arrival)
    rows = [(1, 7, 0), (1, None, 1), (2, None, 0), (2, 7, 1), (3, 7, 0), (3, None, 0), (4, None, 0), (4, None, 0), (5, 7, 2)]
    raw = [(i, c, None, "05/01/2024", None, (1, 2), day + dt.timedelta(days=n), "f") for i, c, n in rows]
    pipeline.stage_orders(spark.createDataFrame(raw, schemas.RAW_ORDERS), lake, T)
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda *_: pytest.fail("the checked orders were kept"))
    done = pipeline.publish_orders(spark, lake)
    assert sorted(r.id for r in done.serving.collect()) == [2, 3, 5] and done.published == 3
    assert sorted((r.id, r.rules) for r in done.quarantine.collect()) == [(1, ["customer_id_null"]), (4, ["customer_id_null"])]


def test_ddl_shape_fills_only_omitted_columns(spark):
    # made-up catalogue lines for the test
    raw = spark.createDataFrame([("1", "Toys", "Cars", None, "2.50"), ("2", "Toys", "Cars", "Bus", None)],
                                schemas.RAW_PRODUCTS)
    rows = {r.id: r for r in pipeline.products_ddl_shape(raw, T).collect()}
    assert rows[1].name is None and rows[2].name == "Bus"
    assert rows[2].price is None
    assert {r.stock_quantity for r in rows.values()} == {0}
    assert {r.description for r in rows.values()} == {None}


def test_serving_tables_are_created_empty(spark):
    out = pipeline.create_serving_tables_job(spark, data_dir("sf0.001"))
    rows = {(r.table_name, r.column_name): r for r in out.collect()}
    assert len(rows) == 13 + 7 + 10
    assert rows[("customers", "first_name")].data_type == "varchar(255)"
    assert rows[("products", "stock_quantity")].default_value == "0"
    assert rows[("orders", "id")].is_key and not rows[("orders", "id")].nullable
    assert rows[("orders", "load_date")].default_value == "current_timestamp"
    assert rows[("products", "description")].nullable and rows[("products", "description")].default_value is None


def test_append_conflict_modes(spark):
    raw = pipeline.sources_from(spark, data_dir("sf0.001")).customers
    lake = Lake.fresh(spark, "test_conflicts")
    n = pipeline.load_customers(raw, lake, T).count()
    with pytest.raises(pipeline.KeyConflict):
        pipeline.load_customers(raw, lake, T, on_conflict="error")
    assert spark.read.parquet(current_release(spark, lake).serving("customers")).count() == n
    pipeline.load_customers(raw, lake, T, on_conflict="append")
    assert spark.read.parquet(current_release(spark, lake).serving("customers")).count() == 2 * n


def _published(spark, lake):
    now = current_release(spark, lake)
    return {t: sorted(map(repr, spark.read.parquet(now.serving(t)).collect())) for t in ("customers", "products", "orders")}


@pytest.mark.parametrize("step", ["stage_orders_counted", "publish_products", "publish_orders", "new_customers", "publish_release"])
def test_a_stopped_load_changes_no_published_table(spark, monkeypatch, step):
    full = pipeline.sources_from(spark, data_dir("sf0.001"))
    half = pipeline.LoadSources(*(df.where("id % 2 = 0") for df in (full.orders, full.products, full.customers)))
    lake, later = Lake.fresh(spark, "test_stopped"), T + dt.timedelta(days=1)
    pipeline.run_load(half, lake, T)
    before = _published(spark, lake)

    def stop(*args, **kwargs):
        raise InterruptedError(step)

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, step, stop)
        with pytest.raises(InterruptedError):
            pipeline.run_load(full, lake, later)
    assert _published(spark, lake) == before
    pipeline.run_load(full, lake, later)

    clean = Lake.fresh(spark, "test_clean")
    pipeline.run_load(half, clean, T)
    pipeline.run_load(full, clean, later)
    assert _published(spark, lake) == _published(spark, clean)
