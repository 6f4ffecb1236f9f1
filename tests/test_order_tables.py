"""Laws of the order-table jobs: merges equal one-shot results, reruns are
no-ops, and consecutive arrival windows reassemble the full stage."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from orderlake.operators.versions import current_orders
from orderlake.plans import orders
from orderlake.plans.pipeline import stage_orders_frame, staged_orders
from orderlake.sources.raw import RawTables
from orderlake.workspace import Lake, new_run_dir
from tests.compare import spark_rows
from tests.conftest import data_dir

UTC = dt.timezone.utc
T = dt.datetime(2025, 1, 15, tzinfo=UTC)


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("odd")).orders()


@pytest.mark.parametrize("cut", [dt.datetime(2021, 6, 1, tzinfo=UTC), dt.datetime(2023, 3, 1, tzinfo=UTC),
                                 dt.datetime(2030, 1, 1, tzinfo=UTC)])
def test_merge_equals_latest_version_for_any_cut(spark, raw, cut):
    path = f"{new_run_dir(spark, 'test_merge')}/orders"
    orders.write_current_table(current_orders(raw.where(F.col("received_at") < F.lit(cut))), path, width=2000)
    batch = raw.where(F.col("received_at") >= F.lit(cut))
    merged = orders.merge_orders(spark, batch, path, width=2000)
    expected = current_orders(raw).select(*orders.CURRENT_COLUMNS)
    same(merged, expected)
    again = orders.merge_orders(spark, batch, path, width=2000)
    same(again, expected)


def test_partitions_are_not_cut_into_a_file_per_task(spark, raw):
    path = f"{new_run_dir(spark, 'test_files')}/orders"
    current = current_orders(raw).repartition(8)
    orders.write_current_table(current, f"{path}/current", width=2000)
    orders.merge_orders(spark, raw, f"{path}/current", width=2000)
    orders.write_orders_by_month(current, f"{path}/months")
    for table, keys in (("current", ["bucket"]), ("months", ["order_year", "order_month"])):
        files = spark.read.parquet(f"{path}/{table}").select(*keys, F.input_file_name().alias("file")).distinct()
        assert files.groupBy(*keys).count().where("count > 1").isEmpty()


def test_late_older_record_never_overwrites_newer(spark, raw):
    path = f"{new_run_dir(spark, 'test_merge_late')}/orders"
    orders.write_current_table(current_orders(raw), path)
    older = raw.where(F.col("received_at") < F.lit(dt.datetime(2022, 1, 1, tzinfo=UTC)))
    same(orders.merge_orders(spark, older, path), current_orders(raw).select(*orders.CURRENT_COLUMNS))


def test_history_merged_in_two_batches_equals_one_shot(spark, raw):
    cut = F.lit(dt.datetime(2023, 1, 1, tzinfo=UTC))
    one = orders.merge_history(spark, raw, f"{new_run_dir(spark, 'test_hist')}/h")
    path = f"{new_run_dir(spark, 'test_hist2')}/h"
    orders.merge_history(spark, raw.where(F.col("received_at") < cut), path)
    two = orders.merge_history(spark, raw.where(F.col("received_at") >= cut), path)
    same(one, two)
    current = two.where("is_current").select("id", "customer_id", "order_date", "product_id")
    same(current, current_orders(raw).select("id", "customer_id", "order_date", "product_id"))


def test_consecutive_windows_reassemble_the_stage(spark, raw):
    lake = Lake.fresh(spark, "test_windows")
    bounds = [dt.datetime(2000, 1, 1, tzinfo=UTC), dt.datetime(2022, 1, 1, tzinfo=UTC),
              dt.datetime(2023, 7, 1, tzinfo=UTC), dt.datetime(2100, 1, 1, tzinfo=UTC)]
    parts = []
    start = bounds[0]
    for end in bounds[1:]:
        parts.append(orders.stage_arrival_window(raw, lake, start, end, T))
        start = orders.next_window_start(spark, lake)
        assert start == end.replace(tzinfo=None)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    full = stage_orders_frame(raw, T)
    same(union.select(*full.columns), full)
    same(staged_orders(spark, lake).select(*full.columns), full)


def test_partitions_hold_only_their_month(spark):
    path = f"{new_run_dir(spark, 'test_months')}/orders"
    out = orders.write_orders_by_month(current_orders(RawTables(spark, data_dir("sf0.001")).orders()), path)
    bad = out.where(
        ~F.col("order_year").eqNullSafe(F.year("order_date")) | ~F.col("order_month").eqNullSafe(F.month("order_date"))
    )
    assert bad.count() == 0
    pruned = spark.read.parquet(path).where("order_year = 2022 AND order_month = 3")
    assert "PartitionFilters: [isnotnull(order_year" in plan_text(pruned)


def test_masked_export_holds_at_most_four_digits(spark):
    out = orders.orders_card_masked_job(spark, data_dir("odd"))
    for r in out.collect():
        for v in r:
            if isinstance(v, str):
                assert sum(ch.isdigit() for ch in v) <= 4
