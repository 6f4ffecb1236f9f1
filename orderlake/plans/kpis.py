"""The three headline reports of the serving database.

* orders per customer country
* orders and sales per order year and product category
* sales per order year and payment method

Sales use the catalogue price at report time and include undelivered orders;
``quantity`` in the category report counts orders, not units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.lines import sales_by
from orderlake.plans import inputs


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per customer country, most first.

    Orders with no customer id, an unknown customer or a customer without a
    country share one NULL-country group.  Orders are counted per customer
    id first (map-side, so a hot shared account costs nothing extra), and
    only those per-customer counts meet the customer table.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count("id").alias("n"))
    people = customers.select(F.col("id").alias("customer_id"), "country")
    return (
        per_customer.join(people, "customer_id", "left")
        .groupBy("country")
        .agg(F.sum("n").alias("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("country"))
    )


def category_sales_by_year(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Matched orders and exact sales per order year and category; year
    ascending (NULL last), then sales descending (NULL first)."""
    return (
        sales_by(orders, catalogue, [F.year("order_date").alias("year")], ["category"])
        .select("year", "category", F.col("orders").alias("quantity"), "sales")
        .orderBy(F.asc_nulls_last("year"), F.desc_nulls_first("sales"), F.asc_nulls_last("category"))
    )


def payment_sales_by_year(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Exact sales per order year and payment method; both year and sales
    descending with NULL first."""
    return (
        sales_by(orders, catalogue, [F.year("order_date").alias("year"), "cash_or_card"])
        .select("year", "cash_or_card", "sales")
        .orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("sales"), F.asc("cash_or_card"))
    )


def kpi_orders_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_by_country(inputs.current(spark, source_dir), inputs.customers(spark, source_dir))


def kpi_category_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_sales_by_year(inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir))


def kpi_payment_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_sales_by_year(inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir))


ORDERS_BY_COUNTRY_SQL = f"""WITH {inputs.CURRENT_ORDERS_SQL}
SELECT c.country, count(o.id) AS orders
FROM current_orders o LEFT JOIN raw_customers c ON o.customer_id = c.id
GROUP BY c.country
ORDER BY orders DESC, c.country ASC NULLS LAST"""

CATEGORY_SALES_BY_YEAR_SQL = f"""WITH {inputs.LINE_CTES}
SELECT year(order_date)::INTEGER AS year, category, count(*) AS quantity,
  sum(amount)::DECIMAL(38,2) AS sales
FROM lines GROUP BY 1, 2
ORDER BY year ASC NULLS LAST, sales DESC NULLS FIRST, category"""

PAYMENT_SALES_BY_YEAR_SQL = f"""WITH {inputs.LINE_CTES}
SELECT year(order_date)::INTEGER AS year, cash_or_card, sum(amount)::DECIMAL(38,2) AS sales
FROM lines GROUP BY 1, 2
ORDER BY year DESC NULLS FIRST, sales DESC NULLS FIRST, cash_or_card"""
