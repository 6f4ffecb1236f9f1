"""Order tables derived from the landing zone: current state, exact
de-duplication, a masked export, a month-partitioned table, a wide fact
table, the version history, merging new arrivals into a stored table, and
incremental staging by arrival window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE, card_digits, card_last4
from orderlake.operators.cleaning import clean_orders, stage_orders_frame
from orderlake.operators.ranking import positions_within
from orderlake.operators.versions import current_orders, distinct_arrivals, latest_per_key
from orderlake.plans import inputs
from orderlake.plans.inputs import CATALOGUE_SQL, CURRENT_ORDERS_SQL, MDY_SQL
from orderlake.sources.batches import read_batches, stage_batch
from orderlake.sources.files import is_missing_path, read_parquet_or_none, write_parquet
from orderlake.sources.raw import RawTables
from orderlake.workspace import Lake, new_run_dir, run_timestamp

UTC = dt.timezone.utc
CURRENT_COLUMNS = [
    "id", "customer_id", "credit_card", "order_date", "delivery_date", "cash_or_card", "is_delivered",
    "product_id", "quantity_product", "received_at", "source_file",
]


def orders_exact_dedup(raw_orders: DataFrame) -> DataFrame:
    """Landed records with exact repeats dropped; distinct versions of an id
    are all kept."""
    return raw_orders.dropDuplicates()


def orders_card_masked(orders: DataFrame) -> DataFrame:
    """Current orders with the card reduced to its last four digits and
    its digit count."""
    digits = card_digits("credit_card")
    return orders.select(
        "id",
        "customer_id",
        "cash_or_card",
        card_last4("credit_card").alias("card_last4"),
        F.length(digits).alias("card_digits"),
        "order_date",
    )


def with_order_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date"))


def write_orders_by_month(orders: DataFrame, path: str) -> DataFrame:
    """Replace ``path`` with the orders as Parquet partitioned by order year
    and month (NULL dates in one NULL partition); reads prune on both."""
    by_month = with_order_month(orders).hint("rebalance", "order_year", "order_month")
    write_parquet(by_month, path, partition_by=("order_year", "order_month"))
    spark = orders.sparkSession
    return spark.read.parquet(path).select(*CURRENT_COLUMNS, F.col("order_year").cast("int"), F.col("order_month").cast("int"))


def order_facts_wide(orders: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders with their product rows (one row per matching row,
    once with NULLs when none matches), customer country and gender, and the
    line's exact sales amount."""
    cat = (
        catalogue.select(F.col("id").cast("bigint").alias("product_id"), "category", "sub_category", "price")
    )
    people = customers.select(F.col("id").alias("customer_id"), "country", "gender")
    return (
        orders.join(cat, "product_id", "left")
        .join(people, "customer_id", "left")
        .select(
            "id", "customer_id", "country", "gender", "order_date",
            F.year("order_date").alias("order_year"), "cash_or_card", "is_delivered", "product_id",
            "category", "sub_category", "price", "quantity_product",
            (F.col("price") * F.col("quantity_product")).cast(SALES_TYPE).alias("sales"),
        )
    )


# -- version history ---------------------------------------------------------------

HISTORY_COLUMNS = [
    "id", "version", "valid_from", "valid_to", "is_current", "customer_id", "order_date", "delivery_date",
    "is_delivered", "product_id", "quantity_product", "cash_or_card",
]


def version_history(versions: DataFrame) -> DataFrame:
    """Validity intervals of each order's versions: a version is valid from
    its arrival until the id's next arrival; the latest is open and current.
    Works on cleaned rows with one row per (id, received_at).

    Versions are numbered with a distributed in-group ranking (an id with
    very many versions spans several tasks), and each version finds its
    successor by an equi-join on (id, version + 1).
    """
    numbered = positions_within(versions, ["id"], [F.asc("received_at")], "_pos")
    successor = numbered.select("id", (F.col("_pos") - 1).alias("_pos"), F.col("received_at").alias("valid_to"))
    linked = numbered.join(successor, ["id", "_pos"], "left")
    return linked.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "customer_id", "order_date", "delivery_date", "is_delivered", "product_id", "quantity_product",
        "cash_or_card",
    )


def merge_history(spark: SparkSession, raw_batch: DataFrame, path: str) -> DataFrame:
    """Merge newly landed records into the history table at ``path``.

    Only ids present in the batch are renumbered: their stored versions and
    the batch's versions are combined (a record already stored counts once)
    and re-windowed; rows of other ids are kept as stored.  The new table is
    checkpointed before it replaces the old one in place.
    """
    fresh = clean_orders(distinct_arrivals(raw_batch), keep=("received_at",))
    stored = read_parquet_or_none(spark, path)
    if stored is None:
        merged = version_history(fresh)
    else:
        touched = fresh.select("id").distinct()
        keep = stored.join(touched, "id", "left_anti")
        old = stored.join(touched, "id", "left_semi").select(
            "id", F.col("valid_from").alias("received_at"), "customer_id", "order_date", "delivery_date",
            "is_delivered", "product_id", "quantity_product", "cash_or_card",
        )
        combined = old.unionByName(fresh.select(*old.columns)).dropDuplicates(["id", "received_at"])
        merged = keep.unionByName(version_history(combined))
    merged = merged.checkpoint()
    write_parquet(merged, path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


# -- merging arrivals into a stored current-state table ------------------------------

# Ids per bucket of a stored current-state table.  Order ids grow over time,
# so a batch of new orders and recent status updates falls into the newest
# buckets; a merge rewrites only the buckets it touches.  A table keeps the
# width it was first written with.
BUCKET_WIDTH = 1_000_000


def _bucketed(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn("bucket", F.floor(F.col("id") / F.lit(width)).cast("bigint"))


def write_current_table(orders: DataFrame, path: str, width: int = BUCKET_WIDTH) -> None:
    """Store current orders partitioned by id range bucket."""
    bucketed = _bucketed(orders.select(*CURRENT_COLUMNS), width)
    write_parquet(bucketed.hint("rebalance", "bucket"), path, partition_by=("bucket",))


def _touched(bucketed: DataFrame) -> list[int]:
    """Id-range buckets a batch falls into (a short list: a batch of new
    orders and recent updates touches the newest buckets)."""
    return [r["bucket"] for r in bucketed.select("bucket").distinct().collect()]


def stored_rows_for(spark: SparkSession, path: str, ids: DataFrame, width: int = BUCKET_WIDTH) -> DataFrame | None:
    """Stored current-state rows of the given ids, reading only the buckets
    those ids fall into; None when nothing is stored yet."""
    stored = read_parquet_or_none(spark, path)
    if stored is None:
        return None
    buckets = _touched(_bucketed(ids.select("id"), width))
    return stored.where(F.col("bucket").isin(buckets)).join(ids.select("id").distinct(), "id", "left_semi").select(
        *CURRENT_COLUMNS
    )


def merge_orders(spark: SparkSession, raw_batch: DataFrame, path: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Upsert a batch of landed records into the stored current-state table.

    New ids are inserted from their latest batch row; a stored id is
    replaced only by a batch row with a later ``received_at``, so a late
    older record never overwrites a newer one and merging the same batch
    again changes nothing.  Only the touched id-range buckets are read
    (partition pruning) and rewritten (dynamic partition overwrite).
    """
    batch = _bucketed(current_orders(raw_batch).select(*CURRENT_COLUMNS), width)
    stored = read_parquet_or_none(spark, path)
    if stored is None:
        merged = batch
    else:
        affected = stored.where(F.col("bucket").isin(_touched(batch))).select(*CURRENT_COLUMNS, "bucket")
        merged = latest_per_key(affected.unionByName(batch), ["id"], "received_at")
    merged = merged.checkpoint()
    (
        merged.hint("rebalance", "bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy("bucket")
        .parquet(path)
    )
    return spark.read.parquet(path).select(*CURRENT_COLUMNS)


# -- incremental staging by arrival window -----------------------------------------------


def stage_arrival_window(
    raw_orders: DataFrame, lake: Lake, start: dt.datetime, end: dt.datetime, run_ts: dt.datetime
) -> DataFrame:
    """Stage the records that landed in [start, end), late rows included, beside
    what is staged already; then record ``end`` as the next window's start.

    The window replaces all staged records that landed in it, so neither a retry
    nor a window that a full load covers doubles any.  Returns its staged rows."""
    spark = raw_orders.sparkSession
    window = raw_orders.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
    stage_batch(stage_orders_frame(window, run_ts), lake.staged("orders"), lake.state("staged_orders"), (start, end))
    spark.createDataFrame([(end,)], "next_start timestamp").write.mode("overwrite").json(lake.state("next_start"))
    staged = read_batches(spark, lake.state("staged_orders"), (start, end))
    return staged.select(
        "id", "customer_id", "credit_card", "order_date", "delivery_date", "cash_or_card", "is_delivered",
        "product_id", "quantity_product", "received_at", "load_date",
    )


def next_window_start(spark: SparkSession, lake: Lake) -> dt.datetime | None:
    try:
        row = spark.read.schema("next_start timestamp").json(lake.state("next_start")).first()
    except Exception as e:
        if is_missing_path(e):
            return None
        raise
    return row["next_start"] if row else None


# -- jobs --------------------------------------------------------------------------------

DEFAULT_MERGE_CUT = dt.datetime(2024, 1, 1, tzinfo=UTC)
DEFAULT_WINDOW = (dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 4, 1, tzinfo=UTC))


def orders_latest_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.current(spark, source_dir).select(*CURRENT_COLUMNS)


def orders_exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_exact_dedup(RawTables(spark, source_dir).orders())


def orders_card_masked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_card_masked(inputs.current(spark, source_dir))


def orders_partitioned_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'orders_by_month')}/orders"
    return write_orders_by_month(inputs.current(spark, source_dir), path)


def order_facts_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_facts_wide(
        inputs.current(spark, source_dir), inputs.catalogue(spark, source_dir), inputs.customers(spark, source_dir)
    )


def orders_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'order_history')}/history"
    return merge_history(spark, RawTables(spark, source_dir).orders(), path)


def orders_merge_upsert_job(spark: SparkSession, source_dir: str, cut: dt.datetime = DEFAULT_MERGE_CUT) -> DataFrame:
    """Initial load of everything landed before ``cut``, then a merge of
    everything landed since."""
    raw = RawTables(spark, source_dir).orders()
    path = f"{new_run_dir(spark, 'orders_merge')}/orders"
    before = raw.where(F.col("received_at") < F.lit(cut))
    write_current_table(current_orders(before), path)
    return merge_orders(spark, raw.where(F.col("received_at") >= F.lit(cut)), path)


def orders_incremental_by_arrival_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.datetime = DEFAULT_WINDOW[0],
    end: dt.datetime = DEFAULT_WINDOW[1],
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    lake = Lake.fresh(spark, "orders_incremental")
    return stage_arrival_window(RawTables(spark, source_dir).orders(), lake, start, end, run_timestamp(run_ts))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

ORDERS_LATEST_VERSION_SQL = f"WITH {CURRENT_ORDERS_SQL} SELECT * FROM current_orders"

ORDERS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM raw_orders"

ORDERS_CARD_MASKED_SQL = f"""WITH {CURRENT_ORDERS_SQL},
d AS (SELECT *, regexp_replace(credit_card, '[^0-9]', '', 'g') AS digits FROM current_orders)
SELECT id, customer_id, cash_or_card, CASE WHEN length(digits) >= 4 THEN right(digits, 4) END AS card_last4,
  length(digits)::INTEGER AS card_digits, order_date
FROM d"""

ORDERS_PARTITIONED_BY_MONTH_SQL = f"""WITH {CURRENT_ORDERS_SQL}
SELECT *, year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month FROM current_orders"""

ORDER_FACTS_WIDE_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {CATALOGUE_SQL}
SELECT o.id, o.customer_id, c.country, c.gender, o.order_date, year(o.order_date)::INTEGER AS order_year,
  o.cash_or_card, o.is_delivered, o.product_id, p.category, p.sub_category, p.price, o.quantity_product,
  (p.price * o.quantity_product)::DECIMAL(38,2) AS sales
FROM current_orders o LEFT JOIN catalogue p ON o.product_id = p.id LEFT JOIN raw_customers c ON o.customer_id = c.id"""

ORDERS_VERSION_HISTORY_SQL = f"""WITH v AS (SELECT DISTINCT ON (id, received_at) * FROM raw_orders),
c AS (SELECT id, received_at, customer_id,
  {MDY_SQL.format(c="order_date")} AS order_date, {MDY_SQL.format(c="delivery_date")} AS delivery_date,
  CASE WHEN delivery_date IS NULL THEN 0 ELSE 1 END AS is_delivered,
  product.product_id AS product_id, product.quantity AS quantity_product,
  CASE WHEN credit_card IS NULL THEN 'cash' ELSE 'card' END AS cash_or_card FROM v)
SELECT id, (row_number() OVER w)::INTEGER AS version, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
  lead(received_at) OVER w IS NULL AS is_current, customer_id, order_date, delivery_date, is_delivered,
  product_id, quantity_product, cash_or_card
FROM c WINDOW w AS (PARTITION BY id ORDER BY received_at)"""

ORDERS_MERGE_UPSERT_SQL = ORDERS_LATEST_VERSION_SQL
