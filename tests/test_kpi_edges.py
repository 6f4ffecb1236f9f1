"""Headline reports on small hand-made orders: exact money, NULL order and
the NULL-country group."""

import datetime as dt
from decimal import Decimal

from orderlake.plans import kpis


def _orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "id bigint, customer_id bigint, order_date date, cash_or_card string, product_id bigint, quantity_product bigint",
    )


def _catalogue(spark, rows):
    return spark.createDataFrame(
        rows, "id int, category string, sub_category string, product string, price decimal(10,2)"
    )


def test_sales_are_exact_decimals(spark):
    # made-up orders and catalogue rows for the test
    orders = _orders(spark, [(1, 1, dt.date(2024, 3, 7), "card", 7, 3)])
    cat = _catalogue(spark, [(7, "Toys", "Cars", "Car", Decimal("12.99"))])
    (row,) = kpis.category_sales_by_year(orders, cat).collect()
    assert row.sales == Decimal("38.97") and row.quantity == 1


def test_null_year_and_null_sales_order(spark):
    orders = _orders(spark, [
        (1, 1, None, "cash", 1, 2),
        (2, 1, dt.date(2023, 1, 1), "card", 1, 1),
        (3, 1, dt.date(2023, 1, 2), "card", 2, 1),
        (4, 1, dt.date(2024, 1, 1), "cash", 1, 1),
    ])
    cat = _catalogue(spark, [(1, "A", "a", "x", Decimal("1.00")), (2, "B", "b", "y", None)])
    k2 = [(r.year, r.category) for r in kpis.category_sales_by_year(orders, cat).collect()]
    assert k2 == [(2023, "B"), (2023, "A"), (2024, "A"), (None, "A")]
    k3 = [(r.year, r.cash_or_card) for r in kpis.payment_sales_by_year(orders, cat).collect()]
    assert k3 == [(None, "cash"), (2024, "cash"), (2023, "card")]


def test_unknown_and_countryless_customers_share_one_group(spark):
    orders = _orders(spark, [(1, 1, None, "cash", 1, 1), (2, 99, None, "cash", 1, 1), (3, None, None, "cash", 1, 1)])
    customers = spark.createDataFrame([(1, None)], "id bigint, country string")
    rows = kpis.orders_by_country(orders, customers).collect()
    assert [(r.country, r.orders) for r in rows] == [(None, 3)]
