"""How far reported monthly sales moved after each month had ended, as late
orders and corrections landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE
from orderlake.operators.cleaning import clean_orders
from orderlake.operators.lines import product_catalogue
from orderlake.operators.versions import distinct_arrivals
from orderlake.plans.inputs import CATALOGUE_SQL, MDY_SQL
from orderlake.plans.orders import version_history
from orderlake.sources.raw import RawTables


def sales_restatement_by_month(raw_orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Lines and sales of each order month, as known when the month ended (UTC)
    and as known now.

    A version of an order counts at the close of its own month when it had landed
    by then and its successor had not.  So one pass over the versions' validity
    intervals gives all months' closing figures, instead of a snapshot for each.
    Versions are counted per month and product before they meet the catalogue."""
    versions = version_history(clean_orders(distinct_arrivals(raw_orders), keep=("received_at",)))
    month = F.trunc("order_date", "month")
    # Seconds since 1970, so that the session's time zone has no part in it.
    closed = F.unix_date(F.add_months(month, 1)).cast("bigint") * 86_400_000_000
    landed, replaced = F.unix_micros("valid_from") < closed, F.unix_micros("valid_to") < closed
    at_close, now = landed & ~F.coalesce(replaced, F.lit(False)), F.col("is_current")
    known = versions.select(month.alias("month"), "product_id", "quantity_product", at_close.alias("at_close"), now.alias("now"))
    totals = [
        total.alias(f"{name}_{side}")
        for side in ("at_close", "now")
        for name, total in (("lines", F.count_if(side)), ("units", F.sum(F.when(F.col(side), F.col("quantity_product")))))
    ]
    per_product = known.where("month is not null and product_id is not null and (at_close or now)").groupBy("month", "product_id").agg(*totals)
    lines = per_product.join(catalogue.select(F.col("id").cast("bigint").alias("product_id"), "price"), "product_id")
    sales = lambda side: F.coalesce(F.sum(F.col("price") * F.col(f"units_{side}")), F.lit(0)).cast(SALES_TYPE)
    months = lines.groupBy("month").agg(
        F.sum("lines_at_close").alias("orders_at_close"), F.sum("lines_now").alias("orders_now"),
        sales("at_close").alias("sales_at_close"), sales("now").alias("sales_now"),
    )
    return months.withColumn("sales_change", (F.col("sales_now") - F.col("sales_at_close")).cast(SALES_TYPE))


def sales_restatement_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return sales_restatement_by_month(raw.orders(), product_catalogue(raw.products()))


# -- reference SQL (DuckDB): one snapshot per month ---------------------------------------

SALES_RESTATEMENT_BY_MONTH_SQL = f"""WITH {CATALOGUE_SQL},
v AS (SELECT DISTINCT id, received_at, {MDY_SQL.format(c="order_date")} AS order_date, product.product_id AS product_id,
    product.quantity AS quantity FROM raw_orders),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM v WHERE order_date IS NOT NULL),
closing AS (SELECT m.month, v.*, row_number() OVER (PARTITION BY m.month, v.id ORDER BY v.received_at DESC) AS n
  FROM months m JOIN v ON v.received_at < (m.month + INTERVAL 1 MONTH)::TIMESTAMP),
latest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS n FROM v),
known AS (SELECT month, product_id, quantity, 0 AS now FROM closing WHERE n = 1 AND date_trunc('month', order_date) = month
  UNION ALL SELECT date_trunc('month', order_date)::DATE, product_id, quantity, 1 FROM latest WHERE n = 1 AND order_date IS NOT NULL),
totals AS (SELECT k.month, count(*) FILTER (now = 0) AS orders_at_close, count(*) FILTER (now = 1) AS orders_now,
    coalesce(sum(price * quantity) FILTER (now = 0), 0)::DECIMAL(38,2) AS sales_at_close,
    coalesce(sum(price * quantity) FILTER (now = 1), 0)::DECIMAL(38,2) AS sales_now
  FROM known k JOIN catalogue c ON k.product_id = c.id GROUP BY 1)
SELECT *, (sales_now - sales_at_close)::DECIMAL(38,2) AS sales_change FROM totals"""
