"""Sales reports over order lines (current orders matched to the catalogue).

Every report aggregates the orders side per (report keys, product_id) before
it meets the catalogue, and per customer before it meets the customer table,
so the wide joins only ever see pre-aggregated rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE, parse_mdy
from orderlake.operators.lines import sales_by
from orderlake.plans import inputs
from orderlake.plans.inputs import CATALOGUE_SQL, CURRENT_ORDERS_SQL, LINE_CTES, MDY_SQL

def _year():
    return F.year("order_date").alias("year")


def _month():
    return F.month("order_date").alias("month")


def _with_customer(per_customer: DataFrame, customers: DataFrame, *cols: str) -> DataFrame:
    """Attach customer columns to rows keyed by ``customer_id`` (left join;
    unknown or NULL ids get NULLs)."""
    people = customers.select(F.col("id").alias("customer_id"), *cols)
    return per_customer.join(people, "customer_id", "left")


def _total(*cols: str) -> list:
    out = []
    for c in cols:
        agg = F.sum(c)
        out.append((agg.cast(SALES_TYPE) if c == "sales" else agg).alias(c))
    return out


def sales_by_country_year(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = sales_by(orders, catalogue, [_year(), "customer_id"])
    return (
        _with_customer(per_customer, customers, "country")
        .groupBy("year", "country")
        .agg(*_total("orders", "units", "sales"))
        .select("year", "country", "orders", "units", "sales")
    )


def monthly_sales_by_category(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    return sales_by(orders, catalogue, [_year(), _month()], ["category"]).select(
        "year", "month", "category", "orders", "units", "sales"
    )


def top_products_by_sales_per_year(orders: DataFrame, catalogue: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by sales in every order year (NULL year is its
    own year); ties by product id."""
    per_product = sales_by(orders, catalogue, [_year(), "product_id"])
    w = Window.partitionBy("year").orderBy(F.desc_nulls_last("sales"), F.asc("product_id"))
    ranked = per_product.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = catalogue.groupBy(F.col("id").cast("bigint").alias("product_id")).agg(
        F.min("product").alias("product"), F.min("category").alias("category")
    )
    return ranked.join(names, "product_id", "left").select(
        "year", "rank", "product_id", "product", "category", "orders", "sales"
    )


def top_customers_by_spend(orders: DataFrame, catalogue: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customer ids by total sales, NULL sales last, ties by id.
    A distributed top-k: each task keeps its best ``top`` rows."""
    per_customer = sales_by(orders.where(F.col("customer_id").isNotNull()), catalogue, ["customer_id"])
    best = per_customer.orderBy(F.desc_nulls_last("sales"), F.asc("customer_id")).limit(top)
    w = Window.orderBy(F.desc_nulls_last("sales"), F.asc("customer_id"))
    return best.select(F.row_number().over(w).alias("rank"), "customer_id", "orders", "sales")


def customer_order_summary(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per ordering customer id: order counts, first and last order
    date, units, payment split and exact sales over matched products."""
    known = orders.where(F.col("customer_id").isNotNull())
    base = known.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("cash_or_card") == "card").alias("card_orders"),
        F.count_if(F.col("cash_or_card") == "cash").alias("cash_orders"),
        F.sum("quantity_product").alias("units"),
    )
    sales = sales_by(known, catalogue, ["customer_id"]).select("customer_id", "sales")
    return base.join(sales, "customer_id", "left").select(
        "customer_id",
        "orders",
        "first_order_date",
        "last_order_date",
        "card_orders",
        "cash_orders",
        "units",
        "sales",
    )


def category_share_of_year_sales(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    groups = sales_by(orders, catalogue, [_year()], ["category"])
    year_sales = F.sum("sales").over(Window.partitionBy("year")).cast(SALES_TYPE)
    out = groups.select("year", "category", "sales", year_sales.alias("year_sales"))
    share = F.when(
        F.col("sales").isNotNull() & (F.col("year_sales") != 0),
        F.col("sales").cast("double") / F.col("year_sales").cast("double"),
    )
    return out.withColumn("share", share)


def yoy_category_sales_growth(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    cur = sales_by(orders.where(F.col("order_date").isNotNull()), catalogue, [_year()], ["category"]).select(
        "year", "category", "sales"
    )
    prev = cur.select((F.col("year") + 1).alias("year"), "category", F.col("sales").alias("prev_sales"))
    growth = F.when(
        F.col("prev_sales") != 0,
        (F.col("sales") - F.col("prev_sales")).cast("double") / F.col("prev_sales").cast("double"),
    )
    return (
        cur.join(prev, ["year", "category"], "left")
        .withColumn("growth", growth)
        .select("year", "category", "sales", "prev_sales", "growth")
    )


def cumulative_monthly_sales(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Monthly sales and their running total in time order.  The window runs
    over the (at most a few hundred) monthly rows, not over orders."""
    monthly = sales_by(orders.where(F.col("order_date").isNotNull()), catalogue, [_year(), _month()]).select(
        "year", "month", "orders", F.coalesce("sales", F.lit(0).cast(SALES_TYPE)).alias("sales")
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", F.sum("sales").over(w).cast(SALES_TYPE))


def sales_rollup_year_category(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Sales per (year, category) with year subtotals and a grand total;
    ``level`` tells them apart, so a NULL year or category at level 0 stays
    a real value."""
    groups = sales_by(orders, catalogue, [_year()], ["category"])
    rolled = groups.rollup("year", "category").agg(
        F.grouping_id().alias("_gid"), *_total("orders", "sales")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.alias("level"), "year", "category", "orders", "sales")


def daily_sales(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    return sales_by(orders.where(F.col("order_date").isNotNull()), catalogue, [F.col("order_date").alias("day")])


def daily_sales_filled(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last order day, with
    zeros on days without lines."""
    daily = daily_sales(orders, catalogue)
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (
        calendar.join(daily, "day", "left")
        .select(
            "day",
            F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
            F.coalesce("sales", F.lit(0).cast(SALES_TYPE)).alias("sales"),
        )
    )


def rolling_7day_sales(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    filled = daily_sales_filled(orders, catalogue)
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "day",
        "sales",
        F.sum("sales").over(w).cast(SALES_TYPE).alias("sales_7d"),
        F.sum("orders").over(w).alias("orders_7d"),
    )


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54")]


def age_in_years(birthday, on):
    """Whole years completed from ``birthday`` to ``on``; a 29 February
    birthday completes a year on 1 March in non-leap years."""
    before = (F.month(on) < F.month(birthday)) | (
        (F.month(on) == F.month(birthday)) & (F.dayofmonth(on) < F.dayofmonth(birthday))
    )
    return F.year(on) - F.year(birthday) - before.cast("int")


def customer_age_band_sales(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    per_day = sales_by(orders, catalogue, ["customer_id", "order_date"])
    people = customers.select("id", parse_mdy("birthday").alias("birthday"))
    joined = _with_customer(per_day, people, "birthday")
    age = age_in_years(F.col("birthday"), F.col("order_date"))
    band = F.when(F.col("birthday").isNull() | F.col("order_date").isNull(), "unknown")
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, label)
    band = band.otherwise("55+")
    return joined.groupBy(band.alias("band")).agg(*_total("orders", "sales"))


def sales_by_gender_year(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = sales_by(orders, catalogue, [_year(), "customer_id"])
    return (
        _with_customer(per_customer, customers, "gender")
        .groupBy("year", "gender")
        .agg(*_total("orders", "sales"))
    )


def company_vs_individual_sales(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = sales_by(orders, catalogue, [_year(), "customer_id"])
    people = customers.select("id", "company", F.lit(True).alias("known"))
    joined = _with_customer(per_customer, people, "company", "known")
    buyer = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("company").isNotNull(), "company")
        .otherwise("individual")
    )
    return joined.groupBy("year", buyer.alias("buyer_type")).agg(*_total("orders", "sales"))


AGING_BUCKETS = [(7, "0-7"), (30, "8-30"), (90, "31-90")]


def open_orders_aging(orders: DataFrame, catalogue: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Undelivered current orders placed on or before ``as_of`` (or with no
    readable order date), by age bucket, with their sales."""
    a = F.lit(as_of)
    open_orders = orders.where(
        (F.col("is_delivered") == 0) & (F.col("order_date").isNull() | (F.col("order_date") <= a))
    )
    age = F.datediff(a, F.col("order_date"))
    bucket = F.when(F.col("order_date").isNull(), "unknown")
    for upper, label in AGING_BUCKETS:
        bucket = bucket.when(age <= upper, label)
    bucket = bucket.otherwise("91+").alias("bucket")
    counts = open_orders.groupBy(bucket).agg(F.count(F.lit(1)).alias("orders"))
    sales = sales_by(open_orders, catalogue, [bucket]).select("bucket", "sales")
    return counts.join(sales, "bucket", "left").select("bucket", "orders", "sales")


def line_value_quantiles_by_category(
    orders: DataFrame, catalogue: DataFrame, quantiles=(0.5, 0.9, 0.99)
) -> DataFrame:
    """Exact quantiles of line value (price x quantity) per category.

    Lines are counted per (product, quantity) map-side, so the ranking runs
    over distinct values with weights, never over single orders.  The q
    quantile is the smallest value whose cumulative count reaches
    ceil(q x n).
    """
    pre = (
        orders.where(F.col("product_id").isNotNull() & F.col("quantity_product").isNotNull())
        .groupBy("product_id", "quantity_product")
        .agg(F.count(F.lit(1)).alias("w"))
    )
    cat = catalogue.select(F.col("id").cast("bigint").alias("product_id"), "category", "price")
    values = (
        pre.join(cat, "product_id")
        .where(F.col("price").isNotNull())
        .groupBy("category", (F.col("price") * F.col("quantity_product")).cast(SALES_TYPE).alias("value"))
        .agg(F.sum("w").alias("w"))
    )
    by_value = Window.partitionBy("category").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.select(
        "category",
        "value",
        F.sum("w").over(by_value).alias("cum"),
        F.sum("w").over(Window.partitionBy("category")).alias("n"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(Decimal(str(q))) * F.col("n")), F.col("value"))).alias(
            "p" + str(round(q * 100))
        )
        for q in quantiles
    ]
    return cum.groupBy("category").agg(F.first("n").alias("lines"), *picks)


def delivery_lead_time_by_category(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Days from order to delivery per category over delivered lines with
    both dates readable; percentiles interpolate linearly between ranks."""
    lead = F.datediff("delivery_date", "order_date").alias("lead")
    pre = (
        orders.where(F.col("order_date").isNotNull() & F.col("delivery_date").isNotNull())
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", lead)
        .agg(F.count(F.lit(1)).alias("w"))
    )
    cat = catalogue.select(F.col("id").cast("bigint").alias("product_id"), "category")
    leads = pre.join(cat, "product_id").groupBy("category", "lead").agg(F.sum("w").alias("w"))
    return leads.groupBy("category").agg(
        F.sum("w").alias("deliveries"),
        (F.sum(F.col("lead") * F.col("w")) / F.sum("w")).alias("avg_days"),
        F.percentile("lead", 0.5, F.col("w")).alias("median_days"),
        F.percentile("lead", 0.9, F.col("w")).alias("p90_days"),
        F.min("lead").alias("min_days"),
        F.max("lead").alias("max_days"),
    )


def monthly_sales_trend_forecast(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Least-squares line through each category's monthly sales, months
    without lines counting 0, and its value one month past the last.

    The gap-filled series is never built: over t = 0..n-1 the sums of t and
    t squared have closed forms and empty months add nothing to the sums of
    y and t*y, so one aggregation per category gives the fit.
    """
    monthly = sales_by(
        orders.where(F.col("order_date").isNotNull()),
        catalogue,
        [(F.year("order_date") * 12 + F.month("order_date") - 1).alias("m")],
        ["category"],
    ).select("category", "m", F.coalesce(F.col("sales").cast("double"), F.lit(0.0)).alias("y"))
    first = F.min("m").over(Window.partitionBy("category"))
    indexed = monthly.select("category", "m", "y", (F.col("m") - first).alias("t"))
    sums = indexed.groupBy("category").agg(
        (F.max("t") + 1).alias("n"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
    )
    n = F.col("n").cast("double")
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    denom = n * stt - st * st
    slope = F.when(F.col("n") > 1, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = sums.select("category", F.col("n").cast("int").alias("months"), slope.alias("slope"), "sy", n.alias("nd"))
    intercept = (F.col("sy") - F.col("slope") * (F.col("nd") * (F.col("nd") - 1) / 2)) / F.col("nd")
    return fitted.select(
        "category",
        "months",
        "slope",
        intercept.alias("intercept"),
        (intercept + F.col("slope") * F.col("nd")).alias("forecast"),
    )


def delivery_rate_by_month(orders: DataFrame) -> DataFrame:
    """Current orders per order month and the share with a delivery date
    given (even an unreadable one); unreadable order dates form one row."""
    return (
        orders.groupBy(_year(), _month())
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_delivered").cast("bigint").alias("delivered"))
        .withColumn("delivered_rate", F.col("delivered") / F.col("orders"))
    )


# -- jobs over a folder of raw tables ---------------------------------------


def sales_bridge_by_year(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How sales moved from each year to the next: by customers ``gained`` and
    ``lost``, and by those who bought in both years and spent more or less.

    Every customer's total of a year is also entered for the year after it, so one
    grouping by customer and year sets the two side by side, without a join.
    Orders without a customer count as one more customer."""
    totals = sales_by(orders.where("order_date is not null"), catalogue, [_year(), "customer_id"])
    totals = totals.select("year", "customer_id", F.coalesce("sales", F.lit(0)).cast(SALES_TYPE).alias("sales"))
    none = F.lit(None).cast(SALES_TYPE)
    entered = totals.select("year", "customer_id", "sales", none.alias("before")).union(
        totals.select(F.col("year") + 1, "customer_id", none, "sales")
    )
    # NULL stands for a year without a line, 0 for lines without a price or quantity.
    both = entered.groupBy("year", "customer_id").agg(F.max("sales").alias("sales"), F.max("before").alias("before"))
    change = F.col("sales") - F.col("before")
    parts = {
        "previous_sales": F.col("before"),
        "gained": F.when(F.col("before").isNull(), F.col("sales")),
        "lost": F.when(F.col("sales").isNull(), -F.col("before")),
        "increased": F.when(change > 0, change),
        "decreased": F.when(change < 0, change),
        "sales": F.col("sales"),
    }
    moved = both.groupBy("year").agg(*(F.sum(c).alias(name) for name, c in parts.items()), F.count("sales").alias("buyers"))
    span = moved.where("buyers > 0").agg(F.min("year").alias("first"), F.max("year").alias("last")).where("first is not null")
    years = span.select(F.explode(F.sequence("first", "last")).alias("year"))
    return years.join(moved, "year", "left").select("year", *(F.coalesce(c, F.lit(0)).cast(SALES_TYPE).alias(c) for c in parts))


def _oc(spark: SparkSession, source_dir: str):
    return inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir)


def _occ(spark: SparkSession, source_dir: str):
    return (*_oc(spark, source_dir), inputs.customers(spark, source_dir))


def sales_by_country_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_country_year(*_occ(spark, source_dir))


def monthly_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_by_category(*_oc(spark, source_dir))


def top_products_by_sales_per_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_sales_per_year(*_oc(spark, source_dir))


def top_customers_by_spend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_spend(*_oc(spark, source_dir))


def customer_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_summary(*_oc(spark, source_dir))


def category_share_of_year_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share_of_year_sales(*_oc(spark, source_dir))


def sales_bridge_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_bridge_by_year(*_oc(spark, source_dir))


def yoy_category_sales_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return yoy_category_sales_growth(*_oc(spark, source_dir))


def cumulative_monthly_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_monthly_sales(*_oc(spark, source_dir))


def sales_rollup_year_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup_year_category(*_oc(spark, source_dir))


def daily_sales_filled_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_sales_filled(*_oc(spark, source_dir))


def rolling_7day_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling_7day_sales(*_oc(spark, source_dir))


def customer_age_band_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_age_band_sales(*_occ(spark, source_dir))


def sales_by_gender_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_gender_year(*_occ(spark, source_dir))


def company_vs_individual_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_vs_individual_sales(*_occ(spark, source_dir))


def open_orders_aging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_aging(*_oc(spark, source_dir))


def line_value_quantiles_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return line_value_quantiles_by_category(*_oc(spark, source_dir))


def delivery_lead_time_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_lead_time_by_category(*_oc(spark, source_dir))


def delivery_rate_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_rate_by_month(inputs.current(spark, source_dir))


def monthly_sales_trend_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_trend_forecast(*_oc(spark, source_dir))


# -- reference SQL (DuckDB) ---------------------------------------------------

SALES_BY_COUNTRY_YEAR_SQL = f"""WITH {LINE_CTES}
SELECT year(l.order_date)::INTEGER AS year, c.country, count(*) AS orders,
  sum(l.quantity_product) AS units, sum(l.amount)::DECIMAL(38,2) AS sales
FROM lines l LEFT JOIN raw_customers c ON l.customer_id = c.id
GROUP BY 1, 2"""

MONTHLY_SALES_BY_CATEGORY_SQL = f"""WITH {LINE_CTES}
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, category,
  count(*) AS orders, sum(quantity_product) AS units, sum(amount)::DECIMAL(38,2) AS sales
FROM lines GROUP BY 1, 2, 3"""

TOP_PRODUCTS_BY_SALES_PER_YEAR_SQL = f"""WITH {LINE_CTES},
per AS (SELECT year(order_date)::INTEGER AS year, product_id, count(*) AS orders,
          sum(amount)::DECIMAL(38,2) AS sales FROM lines GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY sales DESC NULLS LAST, product_id) AS rank
           FROM per),
names AS (SELECT id, min(product) AS product, min(category) AS category FROM catalogue GROUP BY id)
SELECT r.year, r.rank::INTEGER AS rank, r.product_id, n.product, n.category, r.orders, r.sales
FROM ranked r LEFT JOIN names n ON r.product_id = n.id WHERE r.rank <= 10"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {LINE_CTES},
per AS (SELECT customer_id, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS sales
        FROM lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sales DESC NULLS LAST, customer_id)::INTEGER AS rank,
    customer_id, orders, sales FROM per)
WHERE rank <= 100 ORDER BY rank"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {LINE_CTES},
base AS (SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
           max(order_date) AS last_order_date,
           count(*) FILTER (WHERE cash_or_card = 'card') AS card_orders,
           count(*) FILTER (WHERE cash_or_card = 'cash') AS cash_orders,
           sum(quantity_product) AS units
         FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT customer_id, sum(amount)::DECIMAL(38,2) AS sales FROM lines GROUP BY 1)
SELECT b.*, s.sales FROM base b LEFT JOIN s USING (customer_id)"""

CATEGORY_SHARE_OF_YEAR_SALES_SQL = f"""WITH {LINE_CTES},
g AS (SELECT year(order_date)::INTEGER AS year, category, sum(amount)::DECIMAL(38,2) AS sales
      FROM lines GROUP BY 1, 2),
w AS (SELECT *, (sum(sales) OVER (PARTITION BY year))::DECIMAL(38,2) AS year_sales FROM g)
SELECT year, category, sales, year_sales,
  CASE WHEN sales IS NOT NULL AND year_sales <> 0 THEN sales::DOUBLE / year_sales::DOUBLE END AS share
FROM w"""

YOY_CATEGORY_SALES_GROWTH_SQL = f"""WITH {LINE_CTES},
g AS (SELECT year(order_date)::INTEGER AS year, category, sum(amount)::DECIMAL(38,2) AS sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.category, a.sales, b.sales AS prev_sales,
  CASE WHEN b.sales <> 0 THEN (a.sales - b.sales)::DOUBLE / b.sales::DOUBLE END AS growth
FROM g a LEFT JOIN g b ON b.year = a.year - 1 AND b.category = a.category"""

CUMULATIVE_MONTHLY_SALES_SQL = f"""WITH {LINE_CTES},
m AS (SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS orders,
        coalesce(sum(amount), 0)::DECIMAL(38,2) AS sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month, orders, sales,
  (sum(sales) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(38,2)
    AS running_sales
FROM m"""

SALES_ROLLUP_YEAR_CATEGORY_SQL = f"""WITH {LINE_CTES}
SELECT CASE grouping(year, category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS level,
  year, category, count(*) AS orders, sum(amount)::DECIMAL(38,2) AS sales
FROM (SELECT year(order_date)::INTEGER AS year, category, amount FROM lines)
GROUP BY ROLLUP (year, category)"""

DAILY_SALES_FILLED_SQL = f"""WITH {LINE_CTES},
d AS (SELECT order_date AS day, count(*) AS orders, sum(amount) AS sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d)
SELECT cal.day, coalesce(d.orders, 0) AS orders, coalesce(d.sales, 0)::DECIMAL(38,2) AS sales
FROM cal LEFT JOIN d USING (day)"""

ROLLING_7DAY_SALES_SQL = f"""WITH {LINE_CTES},
d AS (SELECT order_date AS day, count(*) AS orders, sum(amount) AS sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d),
f AS (SELECT cal.day, coalesce(d.orders, 0) AS orders, coalesce(d.sales, 0)::DECIMAL(38,2) AS sales
      FROM cal LEFT JOIN d USING (day))
SELECT day, sales, (sum(sales) OVER w)::DECIMAL(38,2) AS sales_7d, sum(orders) OVER w AS orders_7d
FROM f WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

CUSTOMER_AGE_BAND_SALES_SQL = f"""WITH {LINE_CTES},
c AS (SELECT id, {MDY_SQL.format(c="birthday")} AS birthday FROM raw_customers),
x AS (SELECT l.amount, l.order_date AS od, c.birthday AS bd FROM lines l LEFT JOIN c ON l.customer_id = c.id),
y AS (SELECT amount, CASE WHEN bd IS NULL OR od IS NULL THEN NULL
        ELSE year(od) - year(bd) - CASE WHEN month(od) < month(bd)
          OR (month(od) = month(bd) AND day(od) < day(bd)) THEN 1 ELSE 0 END END AS age FROM x)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
  WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' ELSE '55+' END AS band,
  count(*) AS orders, sum(amount)::DECIMAL(38,2) AS sales
FROM y GROUP BY 1"""

SALES_BY_GENDER_YEAR_SQL = f"""WITH {LINE_CTES}
SELECT year(l.order_date)::INTEGER AS year, c.gender, count(*) AS orders, sum(l.amount)::DECIMAL(38,2) AS sales
FROM lines l LEFT JOIN raw_customers c ON l.customer_id = c.id GROUP BY 1, 2"""

COMPANY_VS_INDIVIDUAL_SALES_SQL = f"""WITH {LINE_CTES}
SELECT year(l.order_date)::INTEGER AS year,
  CASE WHEN c.id IS NULL THEN 'unknown' WHEN c.company IS NOT NULL THEN 'company' ELSE 'individual' END
    AS buyer_type,
  count(*) AS orders, sum(l.amount)::DECIMAL(38,2) AS sales
FROM lines l LEFT JOIN raw_customers c ON l.customer_id = c.id GROUP BY 1, 2"""

OPEN_ORDERS_AGING_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {CATALOGUE_SQL},
o AS (SELECT *, CASE WHEN order_date IS NULL THEN 'unknown'
        WHEN DATE '2024-12-31' - order_date <= 7 THEN '0-7'
        WHEN DATE '2024-12-31' - order_date <= 30 THEN '8-30'
        WHEN DATE '2024-12-31' - order_date <= 90 THEN '31-90' ELSE '91+' END AS bucket
      FROM current_orders
      WHERE is_delivered = 0 AND (order_date IS NULL OR order_date <= DATE '2024-12-31')),
cnt AS (SELECT bucket, count(*) AS orders FROM o GROUP BY 1),
s AS (SELECT o.bucket, sum(p.price * o.quantity_product)::DECIMAL(38,2) AS sales
      FROM o JOIN catalogue p ON o.product_id = p.id GROUP BY 1)
SELECT cnt.bucket, cnt.orders, s.sales FROM cnt LEFT JOIN s USING (bucket)"""

LINE_VALUE_QUANTILES_BY_CATEGORY_SQL = f"""WITH {LINE_CTES},
r AS (SELECT category, amount::DECIMAL(38,2) AS value,
        row_number() OVER (PARTITION BY category ORDER BY amount) AS rn,
        count(*) OVER (PARTITION BY category) AS n
      FROM lines WHERE amount IS NOT NULL)
SELECT category, max(n) AS lines,
  min(value) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
  min(value) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
  min(value) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY 1"""

DELIVERY_LEAD_TIME_BY_CATEGORY_SQL = f"""WITH {LINE_CTES},
d AS (SELECT category, delivery_date - order_date AS lead FROM lines
      WHERE order_date IS NOT NULL AND delivery_date IS NOT NULL)
SELECT category, count(*) AS deliveries, avg(lead) AS avg_days,
  quantile_cont(lead, 0.5) AS median_days, quantile_cont(lead, 0.9) AS p90_days,
  min(lead)::INTEGER AS min_days, max(lead)::INTEGER AS max_days
FROM d GROUP BY 1"""

MONTHLY_SALES_TREND_FORECAST_SQL = f"""WITH {LINE_CTES},
m AS (SELECT category, year(order_date) * 12 + month(order_date) - 1 AS m,
        coalesce(sum(amount), 0)::DOUBLE AS y
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
b AS (SELECT category, min(m) AS lo, max(m) AS hi FROM m GROUP BY 1),
f AS (SELECT b.category, g.t, coalesce(m.y, 0) AS y
      FROM b, range(0, b.hi - b.lo + 1) g(t)
      LEFT JOIN m ON m.category = b.category AND m.m = b.lo + g.t),
fit AS (SELECT category, count(*) AS n, coalesce(regr_slope(y, t), 0) AS slope,
          CASE WHEN count(*) = 1 THEN max(y) ELSE regr_intercept(y, t) END AS intercept
        FROM f GROUP BY 1)
SELECT category, n::INTEGER AS months, slope, intercept, intercept + slope * n AS forecast FROM fit"""

DELIVERY_RATE_BY_MONTH_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, count(*) AS orders,
  sum(is_delivered) AS delivered, sum(is_delivered)::DOUBLE / count(*) AS delivered_rate
FROM current_orders GROUP BY 1, 2"""

SALES_BRIDGE_BY_YEAR_SQL = f"""WITH {LINE_CTES},
t AS (SELECT year(order_date) AS year, coalesce(customer_id::VARCHAR, '') AS customer, coalesce(sum(amount), 0) AS sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2),
years AS (SELECT unnest(generate_series((SELECT min(year) FROM t), (SELECT max(year) FROM t))) AS year),
b AS (SELECT coalesce(n.year, p.year + 1) AS year, n.sales AS now, p.sales AS before
      FROM t n FULL JOIN t p ON n.customer = p.customer AND n.year = p.year + 1)
SELECT y.year::INTEGER AS year, coalesce(sum(before), 0)::DECIMAL(38,2) AS previous_sales,
  coalesce(sum(now) FILTER (before IS NULL), 0)::DECIMAL(38,2) AS gained,
  coalesce(-sum(before) FILTER (now IS NULL), 0)::DECIMAL(38,2) AS lost,
  coalesce(sum(now - before) FILTER (now > before), 0)::DECIMAL(38,2) AS increased,
  coalesce(sum(now - before) FILTER (now < before), 0)::DECIMAL(38,2) AS decreased,
  coalesce(sum(now), 0)::DECIMAL(38,2) AS sales
FROM years y LEFT JOIN b USING (year) GROUP BY 1"""
