"""Reports whose output is an estimate or a random sample are checked
against exact brute-force results."""

import math

from pyspark.sql import functions as F

from orderlake.plans import customers, inputs
from tests.conftest import data_dir


def test_distinct_customer_estimates_within_five_percent(spark):
    path = data_dir("sf0.01")
    got = {(r.year, r.month): r for r in customers.approx_distinct_customers_by_month_job(spark, path).collect()}
    cur = inputs.current(spark, path)
    exact = cur.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.year, r.month)]
        assert g.orders == r.orders
        if r.customers == 0:
            assert g.customers_estimate == 0
        else:
            assert abs(g.customers_estimate - r.customers) <= 0.05 * r.customers


def test_sample_takes_exact_share_per_year_and_is_reproducible(spark):
    path = data_dir("odd")
    cur = inputs.current(spark, path)
    sizes = {r.year: r.n for r in cur.groupBy(F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = customers.sample_orders_by_year(cur, fraction=0.05, seed=7)
    rows = sample.collect()
    per_year = {}
    for r in rows:
        per_year[r.year] = per_year.get(r.year, 0) + 1
    assert per_year == {y: math.ceil(0.05 * n) for y, n in sizes.items()}
    assert len({r.id for r in rows}) == len(rows)
    again = customers.sample_orders_by_year(cur, fraction=0.05, seed=7).collect()
    assert sorted(r.id for r in again) == sorted(r.id for r in rows)
    other = customers.sample_orders_by_year(cur, fraction=0.05, seed=8).collect()
    assert sorted(r.id for r in other) != sorted(r.id for r in rows)
    # sampled rows carry the current order's values unchanged
    joined = sample.join(cur.select("id", F.col("customer_id").alias("c2"), F.col("product_id").alias("p2")), "id")
    assert joined.where(~F.col("customer_id").eqNullSafe(F.col("c2")) | ~F.col("product_id").eqNullSafe(F.col("p2"))).count() == 0


def test_sample_of_a_tiny_stratum_takes_whole_ceiling(spark):
    cur = inputs.current(spark, data_dir("sf0.001")).limit(30)
    out = customers.sample_orders_by_year(cur, fraction=0.5, seed=1).collect()
    sizes = {}
    for r in cur.select(F.year("order_date").alias("y")).collect():
        sizes[r.y] = sizes.get(r.y, 0) + 1
    assert len(out) == sum(math.ceil(0.5 * n) for n in sizes.values())
