"""The single operators the load and the reports are built from, each as a
job over the whole raw tables, so every step can be run and checked on its
own: projections and flags, joins, grouping and sorting, the scalar
functions, the contract checks and the three transforms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import (
    delivery_flag,
    line_amount,
    parse_id,
    parse_id_or_fail,
    parse_iso_or_fail,
    parse_mdy,
    parse_mdy_or_fail,
    parse_price_or_fail,
    payment_method,
)
from orderlake.operators import contracts
from orderlake.operators.cleaning import clean_customers, stage_orders_frame, stage_products_frame
from orderlake.operators.keys import key_violations, store_keys
from orderlake.plans import inputs
from orderlake.plans.inputs import CATALOGUE_SQL, CURRENT_ORDERS_SQL, LINE_CTES, MDY_SQL, PRODUCT_ID_SQL
from orderlake.plans.orders import DEFAULT_MERGE_CUT
from orderlake.sources.files import read_staged, write_parquet
from orderlake.sources.raw import RawTables, table_path
from orderlake.sources.tables import append_table, replace_table
from orderlake.workspace import new_run_dir, run_timestamp


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


# -- scans and sinks --------------------------------------------------------------


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every part of a Parquet location, with an empty location an error."""
    return read_staged(spark, table_path(source_dir, "raw_orders"))


def scan_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catalog table read under an alias (the customer table registered
    as a view)."""
    name = "raw_customers_" + new_run_dir(spark, "view").rsplit("-", 1)[-1]
    _raw(spark, source_dir).customers().createOrReplaceTempView(name)
    return spark.table(name).alias("c").select("c.*")


def scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SELECT run against a registered source table: the customer
    extract's projection with the birthday normalised to ISO text."""
    name = "warehouse_customers_" + new_run_dir(spark, "view").rsplit("-", 1)[-1]
    _raw(spark, source_dir).customers().createOrReplaceTempView(name)
    return spark.sql(
        f"""SELECT id, first_name, last_name, email, gender, phone, country, city,
              date_format(try_to_date(birthday, 'M/d/yyyy'), 'yyyy-MM-dd') AS birthday,
              company, department_comp, job
            FROM {name}"""
    )


def sink_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snappy Parquet written with overwrite to a fresh folder, read back."""
    path = f"{new_run_dir(spark, 'sink_parquet')}/products"
    write_parquet(_raw(spark, source_dir).products(), path, compression="snappy")
    write_parquet(_raw(spark, source_dir).products(), path, compression="snappy")
    return spark.read.parquet(path)


def _table(spark: SparkSession, stem: str) -> tuple[str, str]:
    """A fresh catalog table name and its location under the run folder."""
    run_dir = new_run_dir(spark, stem)
    return f"{stem}_{run_dir.rsplit('-', 1)[-1]}", f"{run_dir}/{stem}"


def sink_table_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catalog table replaced twice with the products; holds them once."""
    name, location = _table(spark, "products_replaced")
    products = _raw(spark, source_dir).products()
    replace_table(products, name, location)
    replace_table(products, name, location)
    return spark.table(name)


def sink_table_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers appended by column name to a table that does not exist yet
    (it is created by the first append)."""
    name, location = _table(spark, "customers_appended")
    append_table(_raw(spark, source_dir).customers(), name, location)
    return spark.table(name)


# -- projections, flags and stamps ---------------------------------------------------


def project_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected, ordered and renamed order columns; all others dropped."""
    return _raw(spark, source_dir).orders().select(
        "id", "customer_id", F.col("order_date").alias("order_date_text"), F.col("delivery_date").alias("delivery_date_text")
    )


def flatten_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir).orders().select(
        "id", F.col("product.product_id").alias("product_id"), F.col("product.quantity").alias("quantity_product")
    )


def payment_method_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir).orders().select("id", payment_method("credit_card").alias("cash_or_card"))


def delivery_flag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir).orders().select("id", delivery_flag("delivery_date").alias("is_delivered"))


def load_timestamp(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """One run time on every row."""
    ts = run_timestamp(run_ts)
    return _raw(spark, source_dir).orders().select("id", F.lit(ts).cast("timestamp").alias("load_date"))


# -- joins, grouping and sorting --------------------------------------------------------


def join_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current order with its customer's country (NULL when none)."""
    people = inputs.customers(spark, source_dir).select(F.col("id").alias("customer_id"), "country")
    return inputs.current(spark, source_dir).select("id", "customer_id").join(people, "customer_id", "left").select(
        "id", "customer_id", "country"
    )


def join_inner_cast_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders matched to catalogue rows by the integer value of the
    catalogue's text key; unmatched orders drop out."""
    cat = (
        inputs.catalogue(spark, source_dir).select(F.col("id").cast("bigint").alias("product_id"), "category", "price")
    )
    return inputs.current(spark, source_dir).select("id", "product_id").join(cat, "product_id").select(
        "id", "product_id", "category", "price"
    )


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-NULL order ids counted per customer country; NULL keys form one
    group."""
    from orderlake.plans.kpis import orders_by_country

    return orders_by_country(inputs.current(spark, source_dir), inputs.customers(spark, source_dir))


def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sum of price x quantity per category; NULL when all terms are."""
    from orderlake.operators.lines import sales_by

    return sales_by(inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir), [], ["category"]).select(
        "category", "sales"
    )


def group_by_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped by a column and a computed key (order year), two aggregates."""
    from orderlake.operators.lines import sales_by

    return sales_by(
        inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir),
        [F.year("order_date").alias("year")], ["category"],
    ).select("year", "category", "orders", "sales")


# -- scalar functions ---------------------------------------------------------------------


def parse_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dates as month/day/year text parsed to dates; invalid is NULL."""
    return _raw(spark, source_dir).orders().select("id", "order_date", parse_mdy("order_date").alias("parsed"))


def parse_date_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birthdays parsed strictly: a non-NULL text that does not parse fails."""
    return _raw(spark, source_dir).customers().select("id", parse_mdy_or_fail("birthday", "birthday").alias("birthday"))


def format_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir).orders().select(
        "id", F.date_format(parse_mdy("order_date"), "yyyy-MM-dd").alias("order_date")
    )


def cast_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """ISO date text (as the serving tables stored it) back to dates; text that
    is not a date fails."""
    iso = F.date_format(parse_mdy("order_date"), "yyyy-MM-dd")
    return _raw(spark, source_dir).orders().select("id", parse_iso_or_fail(iso, "order_date").alias("order_date"))


def extract_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir).orders().select("id", F.year(parse_mdy("order_date")).alias("year"))


def cast_int(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue key text to integer; text that is not an integer fails."""
    return _raw(spark, source_dir).products().select(F.col("id").alias("id_text"), parse_id_or_fail("id").alias("id"))


def cast_decimal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price text to decimal(10,2); text that is not a number fails."""
    return _raw(spark, source_dir).products().select(
        F.col("id").alias("id_text"), parse_price_or_fail("price").alias("price")
    )


def line_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """price x quantity per order line, exact."""
    cat = inputs.catalogue(spark, source_dir).select(F.col("id").cast("bigint").alias("product_id"), "price")
    return inputs.current(spark, source_dir).select("id", "product_id", "quantity_product").join(cat, "product_id").select("id", "product_id", "price", "quantity_product", line_amount("price", "quantity_product").alias("amount"))


# -- contract checks ---------------------------------------------------------------------------


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit their declared type or length, per table."""
    raw = _raw(spark, source_dir)
    customers = raw.customers()
    cust = contracts.violations(customers, ["id"], contracts.customer_rules(customers.columns))
    prod_rules = {k: v for k, v in contracts.product_line_rules().items() if k in (
        "id_invalid", "price_invalid", "product_too_long", "category_too_long")}
    prod = contracts.violations(raw.products().withColumn("_lines_per_id", F.lit(1)), ["id"], prod_rules)
    ord_rules = {k: v for k, v in contracts.order_rules().items() if k in ("id_out_of_range", "credit_card_too_long")}
    orders = contracts.violations(inputs.current(spark, source_dir), ["id"], ord_rules)
    return (
        cust.select(F.lit("customers").alias("table_name"), F.col("id").cast("string").alias("key"), "rule")
        .unionByName(prod.select(F.lit("products").alias("table_name"), F.col("id").alias("key"), "rule"))
        .unionByName(orders.select(F.lit("orders").alias("table_name"), F.col("id").cast("string").alias("key"), "rule"))
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns that are NULL: current orders and catalogue lines."""
    c = F.col
    orders = contracts.violations(
        inputs.current(spark, source_dir), ["id"],
        {k: v for k, v in contracts.order_rules().items() if k.endswith("_null")},
    )
    products = contracts.violations(
        _raw(spark, source_dir).products(), ["id"],
        {"product_null": c("product").isNull(), "price_null": c("price").isNull()},
    )
    return orders.select(F.lit("orders").alias("table_name"), c("id").cast("string").alias("key"), "rule").unionByName(
        products.select(F.lit("products").alias("table_name"), c("id").alias("key"), "rule")
    )


def check_primary_key(spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_MERGE_CUT) -> DataFrame:
    """Keys that an insert into the serving tables would refuse, with their rows:
    NULL or repeated customer ids, integer product ids and landed order ids, and
    ids of orders landed from ``cut`` on that were stored before it."""
    raw = _raw(spark, source_dir)
    orders = raw.orders()
    earlier = orders.where(F.col("received_at") < F.lit(cut))
    stored = store_keys(earlier, F.col("id"), *_table(spark, "stored_order_keys"))
    later = key_violations(orders.where(F.col("received_at") >= F.lit(cut)), F.col("id"), stored)
    found = {
        "customers": key_violations(raw.customers(), F.col("id")),
        "products": key_violations(raw.products(), parse_id("id")),
        "orders": key_violations(orders, F.col("id")).union(later.where("rule = 'id_stored'")),
    }
    tables = [df.select(F.lit(name).alias("table_name"), F.col("key").cast("string").alias("key"), "rule", "rows") for name, df in found.items()]
    return tables[0].union(tables[1]).union(tables[2])


# -- the three transforms, without writing ---------------------------------------------------------


def transform_products(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return stage_products_frame(_raw(spark, source_dir).products(), run_timestamp(run_ts))


def transform_orders(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return stage_orders_frame(_raw(spark, source_dir).orders(), run_timestamp(run_ts))


def transform_customers(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return clean_customers(_raw(spark, source_dir).customers(), run_timestamp(run_ts), strict=True)


# -- reference SQL (DuckDB) -------------------------------------------------------------------------

SCAN_PARQUET_SQL = "SELECT * FROM raw_orders"
SCAN_TABLE_SQL = "SELECT * FROM raw_customers"
SCAN_QUERY_SQL = f"""SELECT id, first_name, last_name, email, gender, phone, country, city,
  strftime({MDY_SQL.format(c="birthday")}, '%Y-%m-%d') AS birthday, company, department_comp, job
FROM raw_customers"""
SINK_PARQUET_SQL = "SELECT * FROM raw_products"
SINK_TABLE_REPLACE_SQL = "SELECT * FROM raw_products"
SINK_TABLE_APPEND_SQL = "SELECT * FROM raw_customers"
PROJECT_RENAME_SQL = "SELECT id, customer_id, order_date AS order_date_text, delivery_date AS delivery_date_text FROM raw_orders"
FLATTEN_STRUCT_SQL = "SELECT id, product.product_id AS product_id, product.quantity AS quantity_product FROM raw_orders"
PAYMENT_METHOD_SQL = "SELECT id, CASE WHEN credit_card IS NULL THEN 'cash' ELSE 'card' END AS cash_or_card FROM raw_orders"
DELIVERY_FLAG_SQL = "SELECT id, CASE WHEN delivery_date IS NULL THEN 0 ELSE 1 END AS is_delivered FROM raw_orders"
JOIN_LEFT_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT o.id, o.customer_id, c.country FROM current_orders o LEFT JOIN raw_customers c ON o.customer_id = c.id"""
JOIN_INNER_CAST_KEY_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {CATALOGUE_SQL}
SELECT o.id, o.product_id, p.category, p.price FROM current_orders o JOIN catalogue p ON o.product_id = p.id"""
GROUP_SUM_SQL = f"WITH {LINE_CTES} SELECT category, sum(amount)::DECIMAL(38,2) AS sales FROM lines GROUP BY 1"
GROUP_BY_EXPRESSION_SQL = f"""WITH {LINE_CTES}
SELECT year(order_date)::INTEGER AS year, category, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS sales
FROM lines GROUP BY 1, 2"""
PARSE_DATE_SQL = f"SELECT id, order_date, {MDY_SQL.format(c='order_date')} AS parsed FROM raw_orders"
PARSE_DATE_STRICT_SQL = f"SELECT id, {MDY_SQL.format(c='birthday')} AS birthday FROM raw_customers"
FORMAT_DATE_SQL = f"SELECT id, strftime({MDY_SQL.format(c='order_date')}, '%Y-%m-%d') AS order_date FROM raw_orders"
CAST_DATE_SQL = f"SELECT id, {MDY_SQL.format(c='order_date')} AS order_date FROM raw_orders"
EXTRACT_YEAR_SQL = f"SELECT id, year({MDY_SQL.format(c='order_date')})::INTEGER AS year FROM raw_orders"
CAST_INT_SQL = f"SELECT id AS id_text, {PRODUCT_ID_SQL} AS id FROM raw_products"
CAST_DECIMAL_SQL = "SELECT id AS id_text, CAST(price AS DECIMAL(10,2)) AS price FROM raw_products"
LINE_AMOUNT_SQL = f"""WITH {LINE_CTES}
SELECT id, product_id, price, quantity_product, amount::DECIMAL(38,2) AS amount FROM lines"""
CHECK_PRIMARY_KEY_SQL = f"""WITH keys AS (
  SELECT 'customers' AS table_name, id::BIGINT AS key FROM raw_customers
  UNION ALL SELECT 'products', {PRODUCT_ID_SQL} FROM raw_products
  UNION ALL SELECT 'orders', id FROM raw_orders)
SELECT table_name, key::VARCHAR AS key, CASE WHEN key IS NULL THEN 'id_null' ELSE 'id_repeated' END AS rule, count(*) AS rows
FROM keys GROUP BY table_name, key HAVING key IS NULL OR count(*) > 1
UNION ALL SELECT 'orders', id::VARCHAR, 'id_stored', count(*) FROM raw_orders
  WHERE received_at >= TIMESTAMPTZ '{DEFAULT_MERGE_CUT}'
    AND id IN (SELECT id FROM raw_orders WHERE received_at < TIMESTAMPTZ '{DEFAULT_MERGE_CUT}') GROUP BY id"""
CHECK_NOT_NULL_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT 'orders' AS table_name, id::VARCHAR AS key, 'customer_id_null' AS rule FROM current_orders WHERE customer_id IS NULL
UNION SELECT 'orders', id::VARCHAR, 'order_date_null' FROM current_orders WHERE order_date IS NULL
UNION SELECT 'orders', id::VARCHAR, 'product_id_null' FROM current_orders WHERE product_id IS NULL
UNION SELECT 'orders', id::VARCHAR, 'quantity_null' FROM current_orders WHERE quantity_product IS NULL
UNION SELECT 'products', id, 'product_null' FROM raw_products WHERE product IS NULL
UNION SELECT 'products', id, 'price_null' FROM raw_products WHERE price IS NULL"""

_CUSTOMER_LENGTHS = [
    ("first_name", 255), ("last_name", 255), ("email", 255), ("gender", 50), ("phone", 50),
    ("country", 100), ("city", 100), ("company", 100), ("department_comp", 100), ("job", 100),
]

CHECK_TYPES_SQL = f"WITH {CURRENT_ORDERS_SQL}\n" + "\nUNION\n".join(
    [f"SELECT 'customers' AS table_name, id::VARCHAR AS key, '{c}_too_long' AS rule FROM raw_customers WHERE length({c}) > {n}"
     for c, n in _CUSTOMER_LENGTHS]
    + [
        f"SELECT 'customers', id::VARCHAR, 'birthday_invalid' FROM raw_customers "
        f"WHERE birthday IS NOT NULL AND {MDY_SQL.format(c='birthday')} IS NULL",
        f"SELECT 'products', id, 'id_invalid' FROM raw_products WHERE {PRODUCT_ID_SQL} IS NULL",
        "SELECT 'products', id, 'price_invalid' FROM raw_products "
        "WHERE price IS NOT NULL AND try_cast(price AS DECIMAL(10,2)) IS NULL",
        "SELECT 'products', id, 'product_too_long' FROM raw_products WHERE length(product) > 255",
        "SELECT 'products', id, 'category_too_long' FROM raw_products WHERE length(category) > 100",
        "SELECT 'orders', id::VARCHAR, 'id_out_of_range' FROM current_orders "
        "WHERE id < -2147483648 OR id > 2147483647",
        "SELECT 'orders', id::VARCHAR, 'credit_card_too_long' FROM current_orders "
        "WHERE length(credit_card) > 20",
    ]
)
