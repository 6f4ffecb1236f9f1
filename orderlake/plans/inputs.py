"""The cleaned inputs most reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.lines import product_catalogue
from orderlake.operators.versions import current_orders
from orderlake.sources.raw import RawTables


def current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders: one cleaned row per order id, latest arrival."""
    return current_orders(RawTables(spark, source_dir).orders())


def catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed product catalogue, identical rows once."""
    return product_catalogue(RawTables(spark, source_dir).products())


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).customers()


# Reference SQL (DuckDB dialect) for the same inputs, used to test the
# reports.  Each report's SQL starts with ``WITH`` and these definitions.

MDY_SQL = "CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"

CURRENT_ORDERS_SQL = f"""current_orders AS (
  SELECT id, customer_id, credit_card,
    {MDY_SQL.format(c="order_date")} AS order_date,
    {MDY_SQL.format(c="delivery_date")} AS delivery_date,
    CASE WHEN credit_card IS NULL THEN 'cash' ELSE 'card' END AS cash_or_card,
    CASE WHEN delivery_date IS NULL THEN 0 ELSE 1 END AS is_delivered,
    product.product_id AS product_id, product.quantity AS quantity_product,
    received_at, source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn FROM raw_orders)
  WHERE rn = 1)"""

PRODUCT_ID_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$') "
    "THEN try_cast(regexp_replace(id, '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)

CATALOGUE_SQL = f"""catalogue AS (
  SELECT DISTINCT {PRODUCT_ID_SQL} AS id, category, sub_category, product,
    try_cast(price AS DECIMAL(10,2)) AS price
  FROM raw_products)"""

LINES_SQL = """lines AS (
  SELECT o.*, p.category, p.sub_category, p.product, p.price,
    p.price * o.quantity_product AS amount
  FROM current_orders o JOIN catalogue p ON o.product_id = p.id)"""

LINE_CTES = ",\n".join([CURRENT_ORDERS_SQL, CATALOGUE_SQL, LINES_SQL])
