"""Steps between categories: equal to SQL, for customers of any size."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import transitions
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_same(transitions.next_category_transitions_job(spark, path), duck(path), transitions.NEXT_CATEGORY_TRANSITIONS_SQL)


def test_customers_may_span_many_partitions(spark):
    start = dt.date(2024, 1, 1)
    rows = [(7, start + dt.timedelta(days=i % 50), i, "ABC"[i % 3]) for i in range(3000)]
    rows += [(c, start, 5000 + c, "A") for c in range(5)] + [(8, start, 6000, "A"), (8, start, 6001, "B")]
    orders = spark.createDataFrame(rows, "customer_id long, order_date date, id long, category string").repartition(3)
    expected = {}
    for a, b in zip(sorted(rows), sorted(rows)[1:]):
        if a[0] == b[0]:
            expected[a[3], b[3]] = expected.get((a[3], b[3]), 0) + 1
    for partitions in (1, 2, 16):
        steps = transitions.category_steps(orders, partitions)
        assert {(r.from_category, r.to_category): r.transitions for r in steps.collect()} == expected
    used = orders.repartitionByRange(16, "customer_id", "order_date", "id").where("customer_id = 7")
    assert used.select(F.spark_partition_id()).distinct().count() > 8


def test_products_with_several_categories_are_left_out(spark):
    # a made-up catalogue for the test
    rows = [(1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "A"), (3, None), (4, None), (None, "A"), (5, "a ")]
    named = transitions.product_categories(spark.createDataFrame(rows, "id int, category string"))
    assert sorted(map(tuple, named.collect())) == [(1, "A"), (5, "a ")]
    empty = spark.createDataFrame([], "id long, customer_id long, order_date date, product_id long")
    assert transitions.next_category_transitions(empty, spark.createDataFrame(rows, "id int, category string")).count() == 0
