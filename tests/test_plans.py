"""Physical-plan checks: no cartesian products or nested-loop joins, no
Python row functions in report plans, and pruned, pushed-down scans."""

import contextlib
import inspect
import io

import pytest

from orderlake.plans import customers, kpis, orders, quality, sales
from orderlake.sources.raw import RawTables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _jobs():
    out = []
    for module in (kpis, sales, customers, quality, orders):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and not name.startswith("_") and name not in {
                "rfm_scores_job", "customer_identity_clusters_job", "orders_partitioned_by_month_job",
                "orders_version_history_job", "orders_merge_upsert_job", "orders_incremental_by_arrival_job",
            }:
                out.append(fn)
    return out


@pytest.mark.parametrize("job", _jobs(), ids=lambda f: f.__name__)
def test_no_cartesian_or_python_nodes(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_headline_scans_read_only_needed_columns(spark):
    text = plan_text(kpis.kpi_category_sales_by_year(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,order_date:string,product:struct<product_id:bigint,quantity:bigint>,received_at:timestamp>" in text
    assert "customer_id" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "WindowGroupLimit" in text
    assert "BroadcastHashJoin" in text


def test_customer_reports_join_after_aggregating(spark):
    text = plan_text(kpis.kpi_orders_by_country(spark, data_dir("sf0.001")))
    join_at = text.index("HashJoin")
    assert text.index("HashAggregate") < join_at


def test_file_audit_gets_more_tasks_for_more_records(spark):
    orders = RawTables(spark, data_dir("sf0.001")).orders()
    tasks = -(-orders.count() // 100)
    assert f", {tasks}), REPARTITION_BY_NUM" in plan_text(quality.landing_file_audit(orders, rows_per_task=100))
