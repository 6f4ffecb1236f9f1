"""Staged batches and published releases, in mixed order and by several runs."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from orderlake.plans import orders, pipeline, schedules
from orderlake.plans.pipeline import stage_orders_frame, staged_orders
from orderlake.sources.batches import withdraw_interval
from orderlake.sources.change_log import change, last_change
from orderlake.sources.files import EmptyInputError
from orderlake.workspace import Lake, NewerLoadPublished, ReleaseConflict, current_release, new_release, publish_release
from tests.compare import spark_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc
T = dt.datetime(2025, 1, 15, tzinfo=UTC)
SPRING = (dt.datetime(2023, 3, 1, tzinfo=UTC), dt.datetime(2023, 6, 1, tzinfo=UTC))
MAY = (dt.datetime(2023, 5, 1, tzinfo=UTC), dt.datetime(2023, 6, 15, tzinfo=UTC))


@pytest.fixture(scope="module")
def sources(spark):
    return pipeline.sources_from(spark, data_dir("odd"))


def same(a, b):
    a = a.select(*b.columns)
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def serving(spark, lake, table):
    return spark.read.parquet(current_release(spark, lake).serving(table))


def test_full_loads_windows_and_retries_hold_every_record_once(spark, sources):
    lake, raw = Lake.fresh(spark, "test_mixed"), sources.orders
    window = lambda span: orders.stage_arrival_window(raw, lake, *span, T)
    landed = lambda span: stage_orders_frame(raw, T).where((F.col("received_at") >= F.lit(span[0])) & (F.col("received_at") < F.lit(span[1])))
    same(window(SPRING), landed(SPRING))
    same(staged_orders(spark, lake), landed(SPRING))
    window(MAY)
    same(staged_orders(spark, lake), landed((SPRING[0], MAY[1])))
    pipeline.stage_orders(raw, lake, T)
    for span in (SPRING, MAY, SPRING):
        window(span)
        same(staged_orders(spark, lake), stage_orders_frame(raw, T))
    published = pipeline.publish_orders(spark, lake).serving
    clean = Lake.fresh(spark, "test_clean_stage")
    pipeline.stage_orders(raw, clean, T)
    same(published, pipeline.publish_orders(spark, clean).serving)


def test_a_withdrawn_interval_can_be_staged_again(spark, sources):
    lake, raw = Lake.fresh(spark, "test_withdraw"), sources.orders
    pipeline.stage_orders(raw, lake, T)
    for _ in range(2):
        withdraw_interval(spark, lake.state("staged_orders"), SPRING)
        left = staged_orders(spark, lake)
        assert 0 < left.count() < raw.count()
        assert left.where((F.col("received_at") >= F.lit(SPRING[0])) & (F.col("received_at") < F.lit(SPRING[1]))).isEmpty()
    orders.stage_arrival_window(raw, lake, *SPRING, T)
    same(staged_orders(spark, lake), stage_orders_frame(raw, T))
    with pytest.raises(EmptyInputError):
        staged_orders(spark, Lake.fresh(spark, "test_nothing_staged"))


def test_one_table_published_after_a_load_is_what_readers_see(spark, sources):
    lake = Lake.fresh(spark, "test_single")
    early = pipeline.LoadSources(sources.orders.where(F.col("received_at") < F.lit(SPRING[0])), sources.products, sources.customers)
    pipeline.run_load(early, lake, T)
    before = {t: current_release(spark, lake).serving(t) for t in ("customers", "products")}
    n = serving(spark, lake, "orders").count()
    pipeline.stage_orders(sources.orders, lake, T)
    pipeline.publish_orders(spark, lake)
    assert serving(spark, lake, "orders").count() > n
    assert {t: current_release(spark, lake).serving(t) for t in before} == before
    assert pipeline.load_customers(sources.customers, lake, T).count() == 0
    assert serving(spark, lake, "customers").count() == sources.customers.count()


def test_a_run_that_others_overtook_changes_nothing(spark, sources, monkeypatch):
    lake = Lake.fresh(spark, "test_overtaken")
    write = pipeline.write_customers

    def overtaken(*args):
        monkeypatch.setattr(pipeline, "write_customers", write)
        pipeline.run_load(sources, lake, T)
        return write(*args)

    monkeypatch.setattr(pipeline, "write_customers", overtaken)
    with pytest.raises(ReleaseConflict):
        pipeline.run_load(sources, lake, T - dt.timedelta(days=1))
    stamps = [serving(spark, lake, t).select("load_date").distinct().collect() for t in ("customers", "products", "orders")]
    assert stamps == [[(T.replace(tzinfo=None),)]] * 3


def test_changes_made_at_the_same_time_are_all_kept(spark, scratch):
    lake = Lake(scratch)
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: change(spark, lake.state("numbers"), lambda seen: [*(seen or []), i]), range(8)))
    number, seen = last_change(spark, lake.state("numbers"))
    assert number == 7 and sorted(seen) == list(range(8))
    one, other = new_release(lake), new_release(lake)
    publish_release(spark, one, ["orders"])
    publish_release(spark, other, ["products"], based_on=lake)
    assert current_release(spark, lake).published == {"orders": one.release, "products": other.release}
    with pytest.raises(ReleaseConflict):
        publish_release(spark, other, ["orders"], based_on=lake)


@pytest.mark.parametrize("first_received", ["2024-07-01", "2023-03-01", "1990-01-01"])
def test_of_two_loads_at_once_the_newer_data_stays(spark, sources, first_received):
    lake, clean = Lake.fresh(spark, "test_at_once"), Lake.fresh(spark, "test_alone")
    early = pipeline.LoadSources(sources.orders.where(F.col("received_at") < first_received), sources.products, sources.customers)
    schedules.loads_at_once(early, T - dt.timedelta(hours=1), sources, T, lake)
    pipeline.run_load(sources, clean, T)
    for table in ("orders", "products"):
        same(serving(spark, lake, table), serving(spark, clean, table))
    same(serving(spark, lake, "customers").drop("load_date"), serving(spark, clean, "customers").drop("load_date"))
    same(staged_orders(spark, lake), stage_orders_frame(sources.orders, T))


def test_an_older_load_that_starts_late_changes_nothing(spark, sources):
    lake = Lake.fresh(spark, "test_late")
    pipeline.run_load(sources, lake, T)
    published, staged = current_release(spark, lake), last_change(spark, lake.state("staged_orders"))
    with pytest.raises(NewerLoadPublished):
        schedules.load_until_published(sources, lake, T - dt.timedelta(hours=1))
    assert (current_release(spark, lake), last_change(spark, lake.state("staged_orders"))) == (published, staged)


def test_a_load_keeps_windows_staged_while_it_ran(spark, sources, monkeypatch):
    lake, raw = Lake.fresh(spark, "test_meanwhile"), sources.orders
    before_june = pipeline.LoadSources(raw.where(F.col("received_at") < F.lit(MAY[0])), sources.products, sources.customers)
    publish = pipeline.publish_release

    def meanwhile(*args, **kwargs):
        orders.stage_arrival_window(raw, lake, *MAY, T)
        return publish(*args, **kwargs)

    monkeypatch.setattr(pipeline, "publish_release", meanwhile)
    pipeline.run_load(before_june, lake, T)
    same(staged_orders(spark, lake), stage_orders_frame(raw.where(F.col("received_at") < F.lit(MAY[1])), T))
