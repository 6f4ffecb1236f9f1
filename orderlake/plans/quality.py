"""Data-quality audits of the landing zone and the sources: how dates
parse, which rows break the serving contracts, which orders reference
missing customers or products, how records repeat and how late they land."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions import mdy_is_valid, parse_mdy, utc_date
from orderlake.operators import contracts
from orderlake.operators.spread import spread
from orderlake.operators.versions import distinct_arrivals
from orderlake.plans import inputs
from orderlake.plans.inputs import CATALOGUE_SQL, CURRENT_ORDERS_SQL, MDY_SQL, PRODUCT_ID_SQL
from orderlake.sources.raw import RawTables
from orderlake.workspace import shared_dir


def date_parse_audit(raw_orders: DataFrame) -> DataFrame:
    """Per date column: how many raw values are NULL, parse as
    month/day/year, or do not parse."""

    def outcome(c: str):
        return F.when(F.col(c).isNull(), "null").when(mdy_is_valid(c), "parsed").otherwise("unparsed")

    tagged = raw_orders.select(
        F.explode(
            F.array(
                F.struct(F.lit("order_date").alias("column_name"), outcome("order_date").alias("outcome")),
                F.struct(F.lit("delivery_date").alias("column_name"), outcome("delivery_date").alias("outcome")),
            )
        ).alias("t")
    ).select("t.*")
    return tagged.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def customer_birthday_check(raw_customers: DataFrame) -> DataFrame:
    """Customers whose birthday text would stop the strict customer load."""
    return raw_customers.where(F.col("birthday").isNotNull() & ~mdy_is_valid("birthday")).select("id", "birthday")


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count, empty-text count and exact distinct count of every
    top-level column.  Each column is read and counted per distinct value on its
    own, so a task never holds the values of more than one.  The columns of an
    empty table count zero rows."""
    parts = []
    for table, df in tables.items():
        for field in df.schema.fields:
            per_value = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            is_empty = F.col("value") == "" if isinstance(field.dataType, StringType) else F.lit(False)

            def rows(condition):
                return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

            parts.append(
                per_value.agg(
                    rows(F.lit(True)).alias("total_rows"),
                    rows(F.col("value").isNull()).alias("null_rows"),
                    rows(is_empty).alias("empty_rows"),
                    F.count("value").alias("distinct_values"),
                ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")
            )
    return reduce(DataFrame.unionByName, parts)


def landing_file_audit(raw_orders: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Per landing file: records, distinct orders, exact repeats, unreadable
    order dates and the arrival span.  Copies of a record agree on (id,
    received_at), so records are first counted per (file, id, received_at).

    Nearly every record is a group of its own, so the records are dealt to tasks of
    about ``rows_per_task``, each with whole orders of a file."""
    bad = (F.col("order_date").isNotNull() & parse_mdy("order_date").isNull()).cast("int")
    records = raw_orders.select("source_file", "id", "received_at", bad.alias("bad"))
    per_record = spread(records, raw_orders.count(), rows_per_task, "source_file", "id").groupBy("source_file", "id", "received_at").agg(
        F.count(F.lit(1)).alias("c"), F.max("bad").alias("bad")
    )
    per_order = per_record.groupBy("source_file", "id").agg(
        F.sum("c").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.sum(F.col("c") * F.col("bad")).alias("bad"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return per_order.groupBy("source_file").agg(
        F.sum("records").alias("records"),
        F.count("id").alias("orders"),
        (F.sum("records") - F.sum("distinct_records")).alias("repeated_records"),
        F.sum("bad").alias("bad_order_dates"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
    )


def duplicate_order_versions(raw_orders: DataFrame) -> DataFrame:
    """Order ids landed more than once: copies, distinct arrival times, the
    arrival span and whether the delivery date went from NULL to set."""
    per_id = raw_orders.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("received_at").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("delivery_date").alias("_with_date"),
    )
    changed = (F.col("_with_date") > 0) & (F.col("_with_date") < F.col("copies"))
    return per_id.where(F.col("copies") > 1).select(
        "id", "copies", "versions", "first_received_at", "last_received_at", changed.alias("delivery_changed")
    )


def orphan_orders(orders: DataFrame, customers: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current orders whose customer or product is missing or unknown.

    The referenced ids are collapsed first (so a hot customer id costs one
    row) and checked against the dimension tables; only the (usually few)
    unknown ids are joined back to the orders.  Their size is only known at
    run time, so the joins back are left to adaptive execution, which
    broadcasts a side whose measured shuffle output is small and otherwise
    keeps the shuffle join with skew splitting.  The three columns in use are
    checkpointed, so the orders are read and reduced to current ones once.
    """
    orders = orders.select("id", "customer_id", "product_id").checkpoint()
    used_customers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    unknown_customers = used_customers.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"
    ).withColumn("customer_unknown", F.lit(True))
    product_ids = catalogue.where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("product_id")).distinct()
    used_products = orders.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    unknown_products = used_products.join(product_ids, "product_id", "left_anti").withColumn(
        "product_unknown", F.lit(True)
    )
    tagged = orders.join(unknown_customers, "customer_id", "left").join(unknown_products, "product_id", "left")
    rules = {
        "customer_missing": F.col("customer_id").isNull(),
        "customer_unknown": F.coalesce(F.col("customer_unknown"), F.lit(False)),
        "product_missing": F.col("product_id").isNull(),
        "product_unknown": F.coalesce(F.col("product_unknown"), F.lit(False)),
    }
    return tagged.select(
        "id", F.explode(contracts.broken_rules(rules)).alias("reason"), "customer_id", "product_id"
    )


LATENESS_BUCKETS = [(0, "same_day"), (1, "1_day"), (7, "2_7_days"), (30, "8_30_days")]


def late_arrival_report(raw_orders: DataFrame) -> DataFrame:
    """How late distinct order records land after their order date (UTC
    arrival day minus order day), per order month and lateness bucket."""
    records = distinct_arrivals(raw_orders).select(
        parse_mdy("order_date").alias("od"), utc_date("received_at").alias("arrived")
    )
    lag = F.datediff("arrived", "od")
    bucket = F.when(F.col("od").isNull(), "unknown").when(lag < 0, "negative")
    for upper, label in LATENESS_BUCKETS:
        bucket = bucket.when(lag <= upper, label)
    bucket = bucket.otherwise("over_30_days")
    return records.groupBy(F.year("od").alias("year"), F.month("od").alias("month"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max(lag).alias("max_lag_days")
    )


def orders_contract_violations(orders: DataFrame) -> DataFrame:
    return contracts.violations(orders, ["id"], contracts.order_rules())


# -- jobs ---------------------------------------------------------------------


def date_parse_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return date_parse_audit(RawTables(spark, source_dir).orders())


def customer_birthday_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_birthday_check(RawTables(spark, source_dir).customers())


def column_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return column_null_profile(
        {"raw_orders": raw.orders(), "raw_customers": raw.customers(), "raw_products": raw.products()}
    )


def landing_file_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing_file_audit(RawTables(spark, source_dir).orders())


def duplicate_order_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_order_versions(RawTables(spark, source_dir).orders())


def orphan_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    shared_dir(spark)
    return orphan_orders(
        inputs.current(spark, source_dir), inputs.customers(spark, source_dir), inputs.catalogue(spark, source_dir)
    )


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report(RawTables(spark, source_dir).orders())


def orders_contract_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_contract_violations(inputs.current(spark, source_dir))


def customers_contract_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.customer_violations(RawTables(spark, source_dir).customers())


def products_contract_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return contracts.product_violations(RawTables(spark, source_dir).products())


# -- reference SQL (DuckDB) ---------------------------------------------------

_OUTCOME = "CASE WHEN {c} IS NULL THEN 'null' WHEN " + MDY_SQL + " IS NOT NULL THEN 'parsed' ELSE 'unparsed' END"

DATE_PARSE_AUDIT_SQL = f"""SELECT 'order_date' AS column_name, {_OUTCOME.format(c="order_date")} AS outcome, count(*) AS rows
FROM raw_orders GROUP BY 2
UNION ALL
SELECT 'delivery_date', {_OUTCOME.format(c="delivery_date")}, count(*) FROM raw_orders GROUP BY 2"""

CUSTOMER_BIRTHDAY_CHECK_SQL = f"""SELECT id, birthday FROM raw_customers
WHERE birthday IS NOT NULL AND {MDY_SQL.format(c="birthday")} IS NULL"""

LANDING_FILE_AUDIT_SQL = f"""WITH d AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY 1)
SELECT o.source_file, count(*) AS records, count(DISTINCT o.id) AS orders,
  count(*) - max(d.distinct_rows) AS repeated_records,
  count(*) FILTER (WHERE o.order_date IS NOT NULL AND {MDY_SQL.format(c="o.order_date")} IS NULL) AS bad_order_dates,
  min(o.received_at) AS first_received_at, max(o.received_at) AS last_received_at
FROM raw_orders o JOIN d USING (source_file) GROUP BY 1"""

DUPLICATE_ORDER_VERSIONS_SQL = """SELECT id, count(*) AS copies, count(DISTINCT received_at) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(delivery_date) > 0 AND count(delivery_date) < count(*) AS delivery_changed
FROM raw_orders GROUP BY id HAVING count(*) > 1"""

ORPHAN_ORDERS_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {CATALOGUE_SQL}
SELECT id, 'customer_missing' AS reason, customer_id, product_id FROM current_orders WHERE customer_id IS NULL
UNION ALL SELECT id, 'customer_unknown', customer_id, product_id FROM current_orders
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM raw_customers)
UNION ALL SELECT id, 'product_missing', customer_id, product_id FROM current_orders WHERE product_id IS NULL
UNION ALL SELECT id, 'product_unknown', customer_id, product_id FROM current_orders
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM catalogue WHERE id IS NOT NULL)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH r AS (SELECT DISTINCT * FROM raw_orders),
l AS (SELECT {MDY_SQL.format(c="order_date")} AS od, (timezone('UTC', received_at))::DATE AS arrived FROM r),
b AS (SELECT od, arrived - od AS lag,
        CASE WHEN od IS NULL THEN 'unknown' WHEN arrived - od < 0 THEN 'negative'
          WHEN arrived - od = 0 THEN 'same_day' WHEN arrived - od = 1 THEN '1_day'
          WHEN arrived - od <= 7 THEN '2_7_days' WHEN arrived - od <= 30 THEN '8_30_days'
          ELSE 'over_30_days' END AS bucket FROM l)
SELECT year(od)::INTEGER AS year, month(od)::INTEGER AS month, bucket, count(*) AS records,
  max(lag)::INTEGER AS max_lag_days
FROM b GROUP BY 1, 2, 3"""

ORDERS_CONTRACT_VIOLATIONS_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT id, 'customer_id_null' AS rule FROM current_orders WHERE customer_id IS NULL
UNION ALL SELECT id, 'order_date_null' FROM current_orders WHERE order_date IS NULL
UNION ALL SELECT id, 'product_id_null' FROM current_orders WHERE product_id IS NULL
UNION ALL SELECT id, 'quantity_null' FROM current_orders WHERE quantity_product IS NULL
UNION ALL SELECT id, 'id_out_of_range' FROM current_orders WHERE id < -2147483648 OR id > 2147483647
UNION ALL SELECT id, 'credit_card_too_long' FROM current_orders WHERE length(credit_card) > 20"""

_CUSTOMER_LIMITS = [
    ("first_name", 255), ("last_name", 255), ("email", 255), ("gender", 50), ("phone", 50),
    ("country", 100), ("city", 100), ("company", 100), ("department_comp", 100), ("job", 100),
]

CUSTOMERS_CONTRACT_VIOLATIONS_SQL = "\nUNION\n".join(
    [f"SELECT id, '{c}_too_long' AS rule FROM raw_customers WHERE length({c}) > {n}" for c, n in _CUSTOMER_LIMITS]
    + [
        f"SELECT id, 'birthday_invalid' FROM raw_customers WHERE birthday IS NOT NULL AND {MDY_SQL.format(c='birthday')} IS NULL",
        "SELECT id, 'id_repeated' FROM raw_customers GROUP BY id HAVING count(*) > 1",
    ]
)

PRODUCTS_CONTRACT_VIOLATIONS_SQL = f"""WITH p AS (SELECT id AS id_text, {PRODUCT_ID_SQL} AS pid, category, product, price FROM raw_products),
r AS (SELECT pid FROM p WHERE pid IS NOT NULL GROUP BY pid HAVING count(*) > 1)
SELECT id_text, 'id_invalid' AS rule FROM p WHERE pid IS NULL
UNION SELECT id_text, 'id_repeated' FROM p WHERE pid IN (SELECT pid FROM r)
UNION SELECT id_text, 'price_null' FROM p WHERE price IS NULL
UNION SELECT id_text, 'price_invalid' FROM p WHERE price IS NOT NULL AND try_cast(price AS DECIMAL(10,2)) IS NULL
UNION SELECT id_text, 'product_null' FROM p WHERE product IS NULL
UNION SELECT id_text, 'product_too_long' FROM p WHERE length(product) > 255
UNION SELECT id_text, 'category_too_long' FROM p WHERE length(category) > 100"""

_PROFILED = {
    "raw_orders": [
        ("id", False), ("customer_id", False), ("credit_card", True), ("order_date", True),
        ("delivery_date", True), ("product", False), ("received_at", False), ("source_file", True),
    ],
    "raw_customers": [("id", False)] + [
        (c, True) for c in ("first_name", "last_name", "email", "gender", "phone", "country", "city",
                            "birthday", "company", "department_comp", "job")
    ],
    "raw_products": [(c, True) for c in ("id", "category", "sub_category", "product", "price")],
}

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows, "
    + (f"count(*) FILTER (WHERE {c} = '')" if text else "0")
    + f" AS empty_rows, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in _PROFILED.items()
    for c, text in cols
)
