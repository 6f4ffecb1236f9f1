"""Customer analytics: payment mix, repeat buying, cohorts, RFM scores,
order gaps, concentration, shared cards, contact keys and identity
clusters, market sizes, and the cheap estimates for whole-history scans.

A shared guest checkout may hold a large share of all orders, so every
per-customer computation first collapses orders per (customer, day) or
(customer, month) with a map-side aggregate; a window or join per customer
then sees at most one row per day or month of that customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE, card_digits, card_fingerprint, country_key, email_key, phone_key
from orderlake.operators.graph import connected_components
from orderlake.operators.ranking import ordinal_positions, positions_within
from orderlake.plans import inputs
from orderlake.plans.inputs import CURRENT_ORDERS_SQL, LINE_CTES
from orderlake.plans.sales import customer_order_summary


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def payment_mix_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cash_or_card") == "card").alias("card"),
        F.count_if(F.col("cash_or_card") == "cash").alias("cash"),
    )
    people = customers.select(F.col("id").alias("customer_id"), "country")
    return (
        per_customer.join(people, "customer_id", "left")
        .groupBy("country")
        .agg(F.sum("n").alias("orders"), F.sum("card").alias("card_orders"), F.sum("cash").alias("cash_orders"))
        .withColumn("card_share", F.col("card_orders") / F.col("orders"))
    )


def repeat_purchase_rate_by_year(orders: DataFrame) -> DataFrame:
    per = _dated(orders).groupBy(F.year("order_date").alias("year"), "customer_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per.groupBy("year")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by month of first order, and how many of them order in each
    later month."""
    active = _dated(orders).select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_month")
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def _quintile(position: str, n: int):
    return (F.lit(1) + F.floor(F.col(position) * 5 / F.lit(n))).cast("int")


def rfm_scores(summary: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 is best) from the
    per-customer order summary.  Positions come from a distributed global
    sort, never from a single-partition window."""
    base = summary.where(F.col("last_order_date").isNotNull()).select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_order_date").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce("sales", F.lit(0).cast(SALES_TYPE)).alias("monetary"),
    )
    base = base.checkpoint()
    n = base.count()
    if n == 0:
        return base.select(
            "*", *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
            F.lit(None).cast("string").alias("rfm"),
        )
    cid = F.asc("customer_id")
    r = ordinal_positions(base, [F.desc("recency_days"), cid], "r_pos").select("customer_id", _quintile("r_pos", n).alias("r_score"))
    f = ordinal_positions(base, [F.asc("frequency"), cid], "f_pos").select("customer_id", _quintile("f_pos", n).alias("f_score"))
    m = ordinal_positions(base, [F.asc("monetary"), cid], "m_pos").select("customer_id", _quintile("m_pos", n).alias("m_score"))
    return (
        base.join(r, "customer_id")
        .join(f, "customer_id")
        .join(m, "customer_id")
        .withColumn("rfm", F.concat_ws("", "r_score", "f_score", "m_score"))
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Gaps in days between a customer's consecutive orders.  Orders are
    counted per (customer, day) first: c orders on one day give c-1 gaps of
    0, and neighbouring days give one gap each."""
    per_day = _dated(orders).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    steps = per_day.select(
        "customer_id", F.datediff("order_date", F.lag("order_date").over(w)).alias("gap"), F.lit(1).alias("w")
    ).where(F.col("gap").isNotNull())
    same_day = per_day.where(F.col("c") > 1).select("customer_id", F.lit(0).alias("gap"), (F.col("c") - 1).alias("w"))
    gaps = steps.unionByName(same_day)
    return gaps.groupBy("customer_id").agg(
        F.sum("w").alias("gaps"),
        (F.sum(F.col("gap") * F.col("w")) / F.sum("w")).alias("avg_gap_days"),
        F.percentile("gap", 0.5, F.col("w")).alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def customer_concentration(orders: DataFrame, tops=(1, 10, 100, 1000)) -> DataFrame:
    """Share of all current orders placed by the top 1, 10, 100 and 1000
    customers (by order count, ties by id).  A distributed top-k keeps the
    best ``max(tops)`` customers; running totals over those rows are read at
    each level's rank by an equi-join."""
    spark = orders.sparkSession
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = orders.agg(F.count(F.lit(1)).alias("all"), F.count_distinct("customer_id").alias("buyers")).first()
    best = per.orderBy(F.desc("n"), F.asc("customer_id")).limit(max(tops))
    w = Window.orderBy(F.desc("n"), F.asc("customer_id"))
    running = best.select(
        F.row_number().over(w).alias("customers"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("orders"),
    )
    buyers, total = totals["buyers"], totals["all"]
    levels = spark.createDataFrame([(t, min(t, buyers)) for t in tops], "top_n int, customers int")
    out = levels.join(running, "customers", "left").select(
        "top_n",
        F.col("customers").cast("bigint").alias("customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
    )
    share = F.col("orders") / F.lit(total) if total else F.lit(None).cast("double")
    return out.select("top_n", "customers", "orders", share.alias("share"))


def card_shared_by_customers(orders: DataFrame) -> DataFrame:
    """Card numbers used by two or more customers, shown only as a SHA-256
    fingerprint of the digits and the last four digits."""
    keyed = orders.select("customer_id", card_digits("credit_card").alias("card")).where(
        F.col("customer_id").isNotNull() & F.col("card").isNotNull() & (F.col("card") != "")
    )
    per = keyed.groupBy("card", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    shared = per.groupBy("card").agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("orders")).where(
        F.col("customers") >= 2
    )
    return shared.select(
        card_fingerprint("card").alias("card_hash"),
        F.substring("card", -4, 4).alias("card_last4"),
        "customers",
        "orders",
    )


def customer_contact_keys(customers: DataFrame) -> DataFrame:
    return customers.select(
        "id",
        email_key("email").alias("email_key"),
        phone_key("phone").alias("phone_key"),
        country_key("country").alias("country_key"),
    )


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers linked by an equal e-mail key or phone key, chained into
    connected groups; the cluster id is the group's smallest customer id."""
    keys = customer_contact_keys(customers)
    links = keys.select("id", F.concat(F.lit("e:"), "email_key").alias("key")).unionByName(
        keys.select("id", F.concat(F.lit("p:"), "phone_key").alias("key"))
    )
    comp = connected_components(customers.select("id"), links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select("id", F.col("component").alias("cluster_id"), "cluster_size")


def customer_distribution_by_country(customers: DataFrame) -> DataFrame:
    variant = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    per = customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("city").alias("cities")
    )
    return per.select(
        "country",
        variant.alias("variant_group"),
        "customers",
        "cities",
        (F.col("customers") / F.sum("customers").over(Window.partitionBy())).alias("share"),
    )


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders per month and a HyperLogLog estimate of distinct customers
    (relative standard error ``rsd``); sketches merge map-side, so the cost
    stays one pass whatever the history length."""
    return orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def heavy_products(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of current orders with a
    product.  The product key space is bounded by the catalogue, so the
    partial aggregate sends at most one row per product per task and exact
    counts cost no more than a sketch; the estimates are the exact counts."""
    per = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders_estimate")
    )
    total = F.sum("orders_estimate").over(Window.partitionBy())
    return (
        per.select("product_id", "orders_estimate", (F.col("orders_estimate") / total).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def sample_orders_by_year(orders: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Exactly ceil(fraction x n) orders from each order year (unreadable
    dates one stratum), every subset equally likely, reproducible by seed.

    Each order gets a seeded hash in [0, 1); a stratum's sample is its k
    smallest.  Only rows under a per-year cut a few standard deviations
    above k/n reach the per-year ranking; a year short of k candidates is
    ranked over all of its rows, so the sample is always exact.  The
    ranking is distributed within each year, so a year holding most orders
    does not land in one task.
    """
    u = (F.xxhash64(F.lit(seed), "id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))).alias("_u")
    keyed = orders.select(F.year("order_date").alias("year"), "*", u)
    counts = keyed.groupBy("year").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("bigint")
    )
    margin = F.col("_k") + F.lit(6) * F.sqrt(F.col("_k")) + F.lit(20)
    counts = counts.withColumn("_cut", F.least(F.lit(1.0), margin / F.col("_n")))
    # one row per order year: bounded
    cand = keyed.join(F.broadcast(counts), keyed["year"].eqNullSafe(counts["year"])).drop(counts["year"])
    short = (
        cand.where(F.col("_u") < F.col("_cut"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("_got"), F.first("_k").alias("_k"))
        .where(F.col("_got") < F.col("_k"))
        .select("year")
        .collect()
    )
    if short:
        years = [r["year"] for r in short]
        widen = F.col("year").isin([y for y in years if y is not None])
        if None in years:
            widen = widen | F.col("year").isNull()
        cand = cand.withColumn("_cut", F.when(widen, F.lit(1.01)).otherwise(F.col("_cut")))
    ranked = positions_within(cand.where(F.col("_u") < F.col("_cut")), ["year"], ["_u", "id"], "_r")
    picked = ranked.where(F.col("_r") < F.col("_k"))
    return picked.select(
        "year", "id", "customer_id", "order_date", "cash_or_card", "is_delivered", "product_id", "quantity_product"
    )


# -- jobs ---------------------------------------------------------------------


def payment_mix_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix_by_country(inputs.current(spark, source_dir), inputs.customers(spark, source_dir))


def repeat_purchase_rate_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_purchase_rate_by_year(inputs.current(spark, source_dir))


def cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(inputs.current(spark, source_dir))


def rfm_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    summary = customer_order_summary(inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir))
    return rfm_scores(summary)


def days_between_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return days_between_orders(inputs.current(spark, source_dir))


def customer_concentration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_concentration(inputs.current(spark, source_dir))


def card_shared_by_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return card_shared_by_customers(inputs.current(spark, source_dir))


def customer_contact_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_contact_keys(inputs.customers(spark, source_dir))


def customer_identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_clusters(inputs.customers(spark, source_dir))


def customer_distribution_by_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_distribution_by_country(inputs.customers(spark, source_dir))


def approx_distinct_customers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_month(inputs.current(spark, source_dir))


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_products(inputs.current(spark, source_dir))


def sample_orders_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_orders_by_year(inputs.current(spark, source_dir))


# -- reference SQL (DuckDB) ---------------------------------------------------

PAYMENT_MIX_BY_COUNTRY_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT c.country, count(*) AS orders,
  count(*) FILTER (WHERE o.cash_or_card = 'card') AS card_orders,
  count(*) FILTER (WHERE o.cash_or_card = 'cash') AS cash_orders,
  (count(*) FILTER (WHERE o.cash_or_card = 'card'))::DOUBLE / count(*) AS card_share
FROM current_orders o LEFT JOIN raw_customers c ON o.customer_id = c.id GROUP BY 1"""

REPEAT_PURCHASE_RATE_BY_YEAR_SQL = f"""WITH {CURRENT_ORDERS_SQL},
p AS (SELECT year(order_date)::INTEGER AS year, customer_id, count(*) AS n FROM current_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
  (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_rate
FROM p GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {CURRENT_ORDERS_SQL},
a AS (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month FROM current_orders
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
r AS (SELECT c.cohort_month,
        ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INTEGER
          AS months_since,
        count(*) AS active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT r.cohort_month, r.months_since, r.active_customers, s.cohort_size,
  r.active_customers::DOUBLE / s.cohort_size AS retention
FROM r JOIN s USING (cohort_month)"""

RFM_SCORES_SQL = f"""WITH {LINE_CTES},
base AS (SELECT customer_id, count(*) AS orders, max(order_date) AS last_order_date
         FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT customer_id, sum(amount)::DECIMAL(38,2) AS sales FROM lines GROUP BY 1),
b AS (SELECT b.customer_id, (DATE '2024-12-31' - b.last_order_date)::INTEGER AS recency_days,
        b.orders AS frequency, coalesce(s.sales, 0)::DECIMAL(38,2) AS monetary
      FROM base b LEFT JOIN s USING (customer_id) WHERE b.last_order_date IS NOT NULL),
k AS (SELECT *, count(*) OVER () AS n,
        row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1 AS rk,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS fk,
        row_number() OVER (ORDER BY monetary, customer_id) - 1 AS mk FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  (1 + floor(5 * rk / n))::INTEGER AS r_score, (1 + floor(5 * fk / n))::INTEGER AS f_score,
  (1 + floor(5 * mk / n))::INTEGER AS m_score,
  (1 + floor(5 * rk / n))::INTEGER::VARCHAR || (1 + floor(5 * fk / n))::INTEGER::VARCHAR
    || (1 + floor(5 * mk / n))::INTEGER::VARCHAR AS rfm
FROM k"""

DAYS_BETWEEN_ORDERS_SQL = f"""WITH {CURRENT_ORDERS_SQL},
d AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
      FROM current_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, count(gap) AS gaps, avg(gap) AS avg_gap_days, quantile_cont(gap, 0.5) AS median_gap_days,
  max(gap)::INTEGER AS max_gap_days
FROM d WHERE gap IS NOT NULL GROUP BY 1"""

CUSTOMER_CONCENTRATION_SQL = f"""WITH {CURRENT_ORDERS_SQL},
p AS (SELECT customer_id, count(*) AS n FROM current_orders WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (SELECT n, row_number() OVER (ORDER BY n DESC, customer_id) AS rank FROM p),
t AS (SELECT unnest([1, 10, 100, 1000]) AS top_n)
SELECT t.top_n::INTEGER AS top_n, least(t.top_n, (SELECT count(*) FROM p)) AS customers,
  coalesce(sum(r.n), 0) AS orders,
  coalesce(sum(r.n), 0)::DOUBLE / (SELECT count(*) FROM current_orders) AS share
FROM t LEFT JOIN r ON r.rank <= t.top_n GROUP BY t.top_n"""

CARD_SHARED_BY_CUSTOMERS_SQL = f"""WITH {CURRENT_ORDERS_SQL},
k AS (SELECT customer_id, regexp_replace(credit_card, '[^0-9]', '', 'g') AS card FROM current_orders
      WHERE customer_id IS NOT NULL AND credit_card IS NOT NULL),
g AS (SELECT card, count(DISTINCT customer_id) AS customers, count(*) AS orders FROM k
      WHERE card <> '' GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2)
SELECT sha256(card) AS card_hash, right(card, 4) AS card_last4, customers, orders FROM g"""

CUSTOMER_CONTACT_KEYS_SQL = """SELECT id,
  nullif(lower(trim(email)), '') AS email_key,
  CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) = 11
         AND starts_with(regexp_replace(phone, '[^0-9]', '', 'g'), '1')
       THEN substr(regexp_replace(phone, '[^0-9]', '', 'g'), 2)
       ELSE nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') END AS phone_key,
  nullif(lower(trim(country)), '') AS country_key
FROM raw_customers"""

CUSTOMER_DISTRIBUTION_BY_COUNTRY_SQL = """SELECT country, lower(trim(country)) AS variant_group,
  count(*) AS customers, count(DISTINCT city) AS cities,
  count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM raw_customers GROUP BY country"""

APPROX_TOP_PRODUCTS_SQL = f"""WITH {CURRENT_ORDERS_SQL},
p AS (SELECT product_id, count(*)::DOUBLE AS orders_estimate FROM current_orders
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, orders_estimate, orders_estimate / sum(orders_estimate) OVER () AS share_estimate
FROM p QUALIFY share_estimate >= 0.01"""

CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""WITH RECURSIVE
k AS ({CUSTOMER_CONTACT_KEYS_SQL}),
e AS (SELECT a.id AS src, b.id AS dst FROM k a JOIN k b ON a.email_key = b.email_key
      UNION SELECT a.id, b.id FROM k a JOIN k b ON a.phone_key = b.phone_key
      UNION SELECT id, id FROM raw_customers),
reach(src, dst) AS (SELECT src, dst FROM e
      UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src)
SELECT src AS id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size FROM reach GROUP BY src"""
