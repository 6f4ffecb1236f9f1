"""The load: extract, stage, check and publish the three serving tables.

::

    raw customers --parse birthday, stamp----------------------append---> customers
    raw products  --type id/price, stamp--> staged Parquet --check--replace--> products
    raw orders    --flatten, flags, dates--> staged Parquet --latest, check--replace--> orders

The load writes all three serving tables to new folders and then switches to
them in one step, so a load that stops anywhere leaves the published tables as
they were.  Publishing one table alone works the same way.  A full load replaces
what is staged, and customers are added only for ids not yet stored, so rerunning
an interrupted load ends with the same tables as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators import contracts
from orderlake.operators.cleaning import clean_customers, stage_orders_frame, stage_products_frame
from orderlake.operators.versions import latest_per_key
from orderlake.schemas import SERVING_CONTRACTS, TableContract
from orderlake.sources.batches import list_batch, list_load, read_batches, write_batch
from orderlake.sources.change_log import last_change
from orderlake.sources.files import read_parquet_or_none, read_staged, write_counted, write_parquet
from orderlake.sources.raw import RawTables, read_checked, table_path
from orderlake.workspace import Lake, current_release, new_release, new_run_dir, publish_release, run_timestamp
from orderlake.plans.inputs import MDY_SQL, PRODUCT_ID_SQL


def stored_ids(spark: SparkSession, path: str) -> DataFrame | None:
    """Ids already in a serving folder, or None when it holds no table yet."""
    stored = read_parquet_or_none(spark, path)
    return None if stored is None else stored.select("id")


# -- staging --------------------------------------------------------------------


@dataclass(frozen=True)
class Staged:
    """The staged rows read back, how many the staging wrote, and their folder.
    Other jobs find them once the folder is listed."""

    rows: DataFrame
    written: int
    folder: str


def _staged(rows: DataFrame, folder: str) -> Staged:
    path, written = write_batch(rows, folder)
    return Staged(read_staged(rows.sparkSession, path), written, path)


def stage_products_counted(raw_products: DataFrame, lake: Lake, run_ts: dt.datetime) -> Staged:
    return _staged(stage_products_frame(raw_products, run_ts), lake.staged("products"))


def stage_orders_counted(raw_orders: DataFrame, lake: Lake, run_ts: dt.datetime) -> Staged:
    return _staged(stage_orders_frame(raw_orders, run_ts), lake.staged("orders"))


def staged_orders(spark: SparkSession, lake: Lake) -> DataFrame:
    """All staged order records: the last full load, and the arrival windows
    staged since.  Nothing staged is an error."""
    return read_batches(spark, lake.state("staged_orders"))


def stage_products(raw_products: DataFrame, lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Type the catalogue export (integer id, decimal(10,2) price), stamp
    it and replace the staged products.  An unparsable id or price fails the
    write, which then stages nothing."""
    staged = stage_products_counted(raw_products, lake, run_ts)
    list_batch(raw_products.sparkSession, lake.state("staged_products"), staged.folder)
    return staged.rows


def stage_orders(raw_orders: DataFrame, lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Flatten, flag and date-parse every landed order row (repeats kept),
    stamp it and replace all staged orders."""
    staged = stage_orders_counted(raw_orders, lake, run_ts)
    list_batch(raw_orders.sparkSession, lake.state("staged_orders"), staged.folder)
    return staged.rows


# -- customers --------------------------------------------------------------------


class KeyConflict(RuntimeError):
    """Rows of a batch carry keys the serving table already holds."""


def new_customers(
    raw_customers: DataFrame,
    lake: Lake,
    run_ts: dt.datetime,
    on_conflict: str = "skip",
) -> DataFrame:
    """Customer rows of this run to append.

    ``on_conflict`` says what happens to ids the serving table already
    holds: ``"skip"`` leaves them out (reruns append nothing), ``"error"``
    fails the run, ``"append"`` appends them again (no key).
    """
    spark = raw_customers.sparkSession
    rows = clean_customers(raw_customers, run_ts, strict=True)
    stored = stored_ids(spark, lake.serving("customers"))
    if stored is None or on_conflict == "append":
        return rows
    merged = stored_ids(spark, lake.serving("merged_customers"))
    stored = stored if merged is None else stored.union(merged)
    if on_conflict == "error":
        if clean_customers(raw_customers, run_ts, strict=False).join(stored, "id", "left_semi").limit(1).count():
            raise KeyConflict("customer ids already stored in the serving table")
        return rows
    if on_conflict != "skip":
        raise ValueError(f"unknown on_conflict: {on_conflict}")
    return rows.join(stored, "id", "left_anti")


def check_birthdays(raw_customers: DataFrame) -> None:
    """Fail before any write when a birthday would not parse."""
    from orderlake.plans.quality import customer_birthday_check

    if customer_birthday_check(raw_customers).limit(1).count():
        raise ValueError("customer extract holds birthdays that are not month/day/year dates")


@dataclass(frozen=True)
class Appended:
    """Rows a customer load appended, and how many rows it extracted."""

    rows: DataFrame
    read: int
    appended: int


def load_customers_counted(
    raw_customers: DataFrame,
    lake: Lake,
    run_ts: dt.datetime,
    on_conflict: str = "skip",
) -> Appended:
    spark = raw_customers.sparkSession
    check_birthdays(raw_customers)
    before, release = current_release(spark, lake), new_release(lake)
    batch_dir = f"{release.state('customer_batches')}/{release.release}"
    appended = write_counted(new_customers(raw_customers, before, run_ts, on_conflict), batch_dir)
    rows = spark.read.parquet(batch_dir)
    write_customers(rows, before, release)
    publish_release(spark, release, ["customers"], based_on=before)
    return Appended(rows, raw_customers.count(), appended)


def write_customers(added: DataFrame, before: Lake, release: Lake) -> int:
    """Write the release's serving customers: the added rows and those stored
    before, with all columns of the stored table.  Returns how many were added."""
    stored = read_parquet_or_none(added.sparkSession, before.serving("customers"))
    if stored is not None:
        added = stored.limit(0).unionByName(added, allowMissingColumns=True)
    count = write_counted(added, release.serving("customers"))
    if stored is not None:
        write_parquet(stored, release.serving("customers"), mode="append")
    return count


def load_customers(
    raw_customers: DataFrame, lake: Lake, run_ts: dt.datetime, on_conflict: str = "skip"
) -> DataFrame:
    """Append this run's customers to the serving table, by default skipping
    ids it already holds; returns the rows appended.  The batch is written
    once to a folder of its own first, so the append copies exactly the rows
    that were checked.  If another run publishes customers in the meantime,
    this one fails and appends nothing."""
    return load_customers_counted(raw_customers, lake, run_ts, on_conflict).rows


def repair_appended_customers(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite a serving customers folder into which an extract was
    appended several times: one row per id, the earliest load.  The repaired
    rows are checkpointed first, so the folder can be replaced in place."""
    stored = spark.read.parquet(path)
    repaired = stored.withColumn(
        "_r", F.row_number().over(Window.partitionBy("id").orderBy(F.asc("load_date")))
    ).where("_r = 1").drop("_r").checkpoint()
    write_parquet(repaired, path)
    return spark.read.parquet(path)


# -- publishing ---------------------------------------------------------------------


@dataclass(frozen=True)
class Published:
    """A serving table and its quarantine after publishing, with the rows
    written to each."""

    serving: DataFrame
    quarantine: DataFrame
    published: int
    quarantined: int


def _write_split(
    tagged: DataFrame, serving_cols: list[str], quarantine_cols: list[str], lake: Lake, table: str
) -> tuple[int, int]:
    """Write quarantined, then serving rows from one tagged frame and return
    (serving rows, quarantined rows).  The frame is persisted (memory,
    spilling to disk) so rule tagging and the shuffles before it run once
    for both writes; a lost block is recomputed."""
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        broken = F.size("rules") > 0
        quarantined = write_counted(tagged.where(broken).select(*quarantine_cols), lake.quarantine(table))
        published = write_counted(tagged.where(~broken).select(*serving_cols), lake.serving(table))
    finally:
        tagged.unpersist()
    return published, quarantined


def tag_products(staged: DataFrame) -> DataFrame:
    """Staged products, identical rows once, with the names of the contract
    rules each row breaks in ``rules``."""
    rows = staged.distinct()
    rows = rows.withColumn("_rows_per_id", F.count(F.lit(1)).over(Window.partitionBy("id")))
    rows = rows.withColumn("_rows_per_id", F.when(F.col("id").isNotNull(), F.col("_rows_per_id")))
    return rows.withColumn("rules", contracts.broken_rules(contracts.staged_product_rules())).drop("_rows_per_id")


def _alone(publish: Callable[[SparkSession, Lake], Published], spark: SparkSession, lake: Lake, table: str) -> Published:
    """Publish one table in a release of its own."""
    before, release = current_release(spark, lake), new_release(lake)
    published = publish(spark, release)
    publish_release(spark, release, [table], based_on=before)
    return published


def publish_products(spark: SparkSession, lake: Lake, staged: DataFrame | None = None) -> Published:
    """Check every staged product row against the products contract and
    replace the serving table with the passing rows; the rest go to the
    quarantine with their rule names.

    Given the lake of a new release, the tables are only written, for the caller
    to publish with others.  ``staged`` replaces the staged products."""
    if not lake.release:
        return _alone(lambda spark, release: publish_products(spark, release, staged), spark, lake, "products")
    staged = read_batches(spark, lake.state("staged_products")) if staged is None else staged
    quarantine_cols = [*schemas.PRODUCT_COLUMNS, "rules"]
    published, quarantined = _write_split(
        tag_products(staged), schemas.PRODUCT_COLUMNS, quarantine_cols, lake, "products"
    )
    return Published(
        spark.read.parquet(lake.serving("products")),
        spark.read.parquet(lake.quarantine("products")),
        published,
        quarantined,
    )


def _write_orders(staged: DataFrame, lake: Lake) -> tuple[int, int]:
    """Write each order's latest version, if it breaks no contract rule, to the
    serving table, and the ids of the others to the quarantine; returns the rows of
    both.  What is quarantined follows from a few short columns, so it is found in
    a pass of its own instead of keeping all checked orders for two writes.

    Both passes order an id's records alike: by arrival, and at the same time those
    that break no rule last.  So each order ends up in exactly one of the tables."""
    rules = contracts.order_rules()
    broken = sum(F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values()))
    arrival = F.coalesce(F.unix_micros("received_at"), F.lit(-(1 << 62))) * 2 + (F.col("_broken") == 0).cast("int")
    records = staged.withColumn("_broken", broken).withColumn("_arrival", arrival)

    current = latest_per_key(records, ["id"], "_arrival").where("_broken = 0")
    published = write_counted(current.select(*schemas.SERVING_ORDER_COLUMNS), lake.serving("orders"))

    last = records.groupBy("id").agg(*(F.max_by(c, "_arrival").alias(c) for c in ("_broken", "load_date"))).where("_broken > 0")
    names = contracts.broken_rules({name: F.col("_broken").bitwiseAND(1 << i) > 0 for i, name in enumerate(rules)})
    quarantined = write_counted(last.select("id", names.alias("rules"), "load_date"), lake.quarantine("orders"))
    return published, quarantined


def publish_orders(spark: SparkSession, lake: Lake, staged: DataFrame | None = None) -> Published:
    """Keep each staged order's latest version, check it against the orders
    contract and replace the serving table; breaking rows are quarantined
    by id and rule names only, never with the card number.

    Given the lake of a new release, the tables are only written, for the caller
    to publish with others.  ``staged`` replaces the staged orders, and may be
    empty."""
    if not lake.release:
        return _alone(lambda spark, release: publish_orders(spark, release, staged), spark, lake, "orders")
    staged = staged_orders(spark, lake) if staged is None else staged
    published, quarantined = _write_orders(staged, lake)
    return Published(
        spark.read.parquet(lake.serving("orders")),
        spark.read.parquet(lake.quarantine("orders")),
        published,
        quarantined,
    )


# -- the whole load -------------------------------------------------------------------


@dataclass(frozen=True)
class LoadSources:
    orders: DataFrame
    products: DataFrame
    customers: DataFrame


def run_load(sources: LoadSources, lake: Lake, run_ts: dt.datetime) -> DataFrame:
    """Run the whole load with one timestamp; returns rows read, published
    and quarantined per serving table.  Counts come from the written files'
    metadata, not from extra passes over the data.

    The new tables become current together, as the last step; read them
    through :func:`orderlake.workspace.current_release`.  If another run has
    published since this one began, or a load with a later ``run_ts`` ever has, the
    load fails and changes nothing.  Other jobs find what it staged once it has
    published; a load that stops right between the two is mended by the next."""
    spark = sources.orders.sparkSession
    check_birthdays(sources.customers)
    before, release = current_release(spark, lake), new_release(lake)
    logs = [lake.state("staged_products"), lake.state("staged_orders")]
    seen = [last_change(spark, log)[1] or [] for log in logs]
    staged_products = stage_products_counted(sources.products, lake, run_ts)
    staged_orders = stage_orders_counted(sources.orders, lake, run_ts)
    products = publish_products(spark, release, staged_products.rows)
    orders = publish_orders(spark, release, staged_orders.rows)
    added = write_customers(new_customers(sources.customers, before, run_ts), before, release)
    publish_release(spark, release, based_on=before, loaded_at=run_ts)
    for log, batches, staged in zip(logs, seen, (staged_products, staged_orders)):
        list_load(spark, log, staged.folder, batches, run_ts)
    counts = [
        ("customers", sources.customers.count(), added, 0),
        ("products", staged_products.written, products.published, products.quarantined),
        ("orders", staged_orders.written, orders.published, orders.quarantined),
    ]
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_published bigint, rows_quarantined bigint"
    )


def quarantine_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows a load set aside, per serving table and broken rule (a row
    breaking two rules counts under both)."""
    parts = [
        spark.read.parquet(lake.quarantine(table)).select(
            F.lit(table).alias("table_name"), F.explode("rules").alias("rule")
        )
        for table in ("products", "orders")
    ]
    return parts[0].unionByName(parts[1]).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("rows"))


def sources_from(spark: SparkSession, source_dir: str) -> LoadSources:
    return LoadSources(
        orders=read_checked(spark, table_path(source_dir, "raw_orders"), schemas.RAW_ORDERS),
        products=read_checked(spark, table_path(source_dir, "raw_products"), schemas.RAW_PRODUCTS),
        customers=read_checked(spark, table_path(source_dir, "raw_customers"), schemas.RAW_CUSTOMERS),
    )


# -- declared tables ------------------------------------------------------------------


def fit_to_contract(df: DataFrame, contract: TableContract, rename: dict[str, str], run_ts: dt.datetime) -> DataFrame:
    """Shape rows as the contract declares them: supplied columns (after
    ``rename``) are kept, explicit NULLs included; omitted columns take the
    declared default, or NULL when none is declared."""
    supplied = {rename.get(c, c): c for c in df.columns}
    cols = []
    for col in contract.columns:
        base = col.data_type if not col.data_type.startswith("varchar") else "string"
        if col.name in supplied:
            cols.append(F.col(supplied[col.name]).cast(base).alias(col.name))
        elif col.default == "current_timestamp":
            cols.append(F.lit(run_ts).cast("timestamp").alias(col.name))
        elif col.default is not None:
            cols.append(F.lit(col.default).cast(base).alias(col.name))
        else:
            cols.append(F.lit(None).cast(base).alias(col.name))
    return df.select(*cols)


def products_ddl_shape(raw_products: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The catalogue export in the serving products table's declared shape
    (``product`` becomes ``name``, ``stock_quantity`` 0, ``description``
    NULL, ``load_date`` the run time); ``sub_category`` is not carried."""
    typed = stage_products_frame(raw_products, run_ts).drop("load_date", "sub_category")
    return fit_to_contract(typed, schemas.PRODUCTS_CONTRACT, {"product": "name"}, run_ts)


def create_serving_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the three serving tables, empty, as Parquet catalog tables in
    ``database``; returns one row per declared column.  Types come from the
    catalog; keys, required flags and defaults from the contracts (Parquet
    tables store defaults but not keys or NOT NULL)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    rows = []
    for contract in SERVING_CONTRACTS:
        name = f"{database}.{contract.name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({contract.ddl()}) USING parquet")
        described = {
            r["col_name"]: r["data_type"]
            for r in spark.sql(f"DESCRIBE TABLE {name}").collect()
            if r["col_name"] and not r["col_name"].startswith("#")
        }
        for col in contract.columns:
            rows.append(
                (contract.name, col.name, described[col.name], col.nullable and not col.is_key, col.is_key, col.default)
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, nullable boolean, is_key boolean, default_value string",
    )


def seed_warehouse_customers(spark: SparkSession, raw_customers: DataFrame, database: str, location: str) -> DataFrame:
    """Create the warehouse customer table (id bigint, eleven text columns)
    and fill it by INSERT from the given customer rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.RAW_CUSTOMERS.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.customers ({ddl}) USING parquet")
    raw_customers.select(*schemas.RAW_CUSTOMERS.fieldNames()).write.insertInto(f"{database}.customers")
    return spark.table(f"{database}.customers")


# -- jobs over a folder of raw tables ---------------------------------------------------
# Each job runs in a fresh lake folder under the cluster's shared folder and
# stamps the current time unless a run timestamp is given.


def stage_products_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    raw = read_checked(spark, table_path(source_dir, "raw_products"), schemas.RAW_PRODUCTS)
    return stage_products(raw, Lake.fresh(spark, "stage_products"), run_timestamp(run_ts))


def stage_orders_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    raw = read_checked(spark, table_path(source_dir, "raw_orders"), schemas.RAW_ORDERS)
    return stage_orders(raw, Lake.fresh(spark, "stage_orders"), run_timestamp(run_ts))


def load_customers_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    raw = read_checked(spark, table_path(source_dir, "raw_customers"), schemas.RAW_CUSTOMERS)
    return load_customers(raw, Lake.fresh(spark, "load_customers"), run_timestamp(run_ts))


def publish_products_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    lake = Lake.fresh(spark, "publish_products")
    stage_products(RawTables(spark, source_dir).products(), lake, run_timestamp(run_ts))
    return publish_products(spark, lake).serving


def publish_orders_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    lake = Lake.fresh(spark, "publish_orders")
    stage_orders(RawTables(spark, source_dir).orders(), lake, run_timestamp(run_ts))
    return publish_orders(spark, lake).serving


def etl_end_to_end_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return run_load(sources_from(spark, source_dir), Lake.fresh(spark, "etl"), run_timestamp(run_ts))


def quarantine_summary_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the load, then summarise what its contract checks set aside."""
    lake = Lake.fresh(spark, "quarantine_summary")
    run_load(sources_from(spark, source_dir), lake, run_timestamp(run_ts))
    return quarantine_summary(spark, current_release(spark, lake))


def serving_category_sales_by_year_job(
    spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None
) -> DataFrame:
    """Run the load, then report orders and sales per year and category over
    the published serving tables, as the serving database's report does:
    only orders and products that passed their contracts count."""
    from orderlake.plans.kpis import category_sales_by_year

    lake = Lake.fresh(spark, "serving_report")
    run_load(sources_from(spark, source_dir), lake, run_timestamp(run_ts))
    published = current_release(spark, lake)
    orders = spark.read.parquet(published.serving("orders"))
    products = spark.read.parquet(published.serving("products"))
    return category_sales_by_year(orders, products)


def products_ddl_shape_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return products_ddl_shape(RawTables(spark, source_dir).products(), run_timestamp(run_ts))


def _database_name(run_dir: str) -> str:
    return "orderlake_" + run_dir.rsplit("-", 1)[-1]


def create_serving_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "serving_tables")
    return create_serving_tables(spark, _database_name(run_dir), run_dir)


def seed_customers_insert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "warehouse")
    return seed_warehouse_customers(spark, RawTables(spark, source_dir).customers(), _database_name(run_dir), run_dir)


# -- reference SQL (DuckDB); ':run_ts' stands for the run timestamp literal -------------

STAGE_ORDERS_SQL = f"""SELECT id, customer_id, credit_card,
  {MDY_SQL.format(c="order_date")} AS order_date, {MDY_SQL.format(c="delivery_date")} AS delivery_date,
  CASE WHEN credit_card IS NULL THEN 'cash' ELSE 'card' END AS cash_or_card,
  CASE WHEN delivery_date IS NULL THEN 0 ELSE 1 END AS is_delivered,
  product.product_id AS product_id, product.quantity AS quantity_product,
  :run_ts AS load_date, received_at
FROM raw_orders"""

STAGE_PRODUCTS_SQL = f"""SELECT {PRODUCT_ID_SQL} AS id, category, sub_category, product,
  CAST(price AS DECIMAL(10,2)) AS price, :run_ts AS load_date
FROM raw_products"""

LOAD_CUSTOMERS_SQL = f"""SELECT id, first_name, last_name, email, gender, phone, country, city,
  {MDY_SQL.format(c="birthday")} AS birthday, company, department_comp, job, :run_ts AS load_date
FROM raw_customers"""

_STAGED_PRODUCTS = f"""staged AS (SELECT DISTINCT * FROM ({STAGE_PRODUCTS_SQL})),
counted AS (SELECT *, CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS n FROM staged),
checked AS (SELECT *, id IS NULL OR n > 1 OR product IS NULL OR price IS NULL
    OR length(category) > 100 OR length(product) > 255 AS broken FROM counted)"""

PUBLISH_PRODUCTS_SQL = f"""WITH {_STAGED_PRODUCTS}
SELECT id, category, sub_category, product, price, load_date FROM checked WHERE NOT coalesce(broken, false)"""

_CURRENT_STAGED = f"""cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
    FROM ({STAGE_ORDERS_SQL})) WHERE rn = 1),
checked AS (SELECT *, customer_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity_product IS NULL
    OR id < -2147483648 OR id > 2147483647 OR coalesce(length(credit_card) > 20, false) AS broken FROM cur)"""

PUBLISH_ORDERS_SQL = f"""WITH {_CURRENT_STAGED}
SELECT id, customer_id, credit_card, order_date, delivery_date, cash_or_card, is_delivered, product_id,
  quantity_product, load_date
FROM checked WHERE NOT broken"""

ETL_END_TO_END_SQL = f"""WITH {_STAGED_PRODUCTS.replace("checked AS", "pchecked AS")},
{_CURRENT_STAGED.replace("checked AS", "ochecked AS")}
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_read,
  (SELECT count(*) FROM raw_customers) AS rows_published, 0 AS rows_quarantined
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products),
  (SELECT count(*) FROM pchecked WHERE NOT coalesce(broken, false)), (SELECT count(*) FROM pchecked WHERE broken)
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders),
  (SELECT count(*) FROM ochecked WHERE NOT broken), (SELECT count(*) FROM ochecked WHERE broken)"""

PRODUCTS_DDL_SHAPE_SQL = f"""SELECT {PRODUCT_ID_SQL} AS id, product AS name, category,
  CAST(price AS DECIMAL(10,2)) AS price, 0 AS stock_quantity, NULL::VARCHAR AS description, :run_ts AS load_date
FROM raw_products"""

# The per-table counts do not depend on the run time.
ETL_END_TO_END_COUNTS_SQL = ETL_END_TO_END_SQL.replace(":run_ts", "current_timestamp")

QUARANTINE_SUMMARY_SQL = f"""WITH {_STAGED_PRODUCTS.replace("checked AS", "pchecked AS")},
{_CURRENT_STAGED.replace("checked AS", "ochecked AS")},
p AS (SELECT 'products' AS table_name, unnest(list_filter([
    CASE WHEN id IS NULL THEN 'id_null' END, CASE WHEN n > 1 THEN 'id_repeated' END,
    CASE WHEN product IS NULL THEN 'product_null' END, CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN length(category) > 100 THEN 'category_too_long' END,
    CASE WHEN length(product) > 255 THEN 'product_too_long' END], lambda x: x IS NOT NULL)) AS rule FROM pchecked),
o AS (SELECT 'orders' AS table_name, unnest(list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id_null' END, CASE WHEN order_date IS NULL THEN 'order_date_null' END,
    CASE WHEN product_id IS NULL THEN 'product_id_null' END, CASE WHEN quantity_product IS NULL THEN 'quantity_null' END,
    CASE WHEN id < -2147483648 OR id > 2147483647 THEN 'id_out_of_range' END,
    CASE WHEN length(credit_card) > 20 THEN 'credit_card_too_long' END], lambda x: x IS NOT NULL)) AS rule FROM ochecked)
SELECT table_name, rule, count(*) AS rows FROM (SELECT * FROM p UNION ALL SELECT * FROM o) GROUP BY 1, 2""".replace(
    ":run_ts", "current_timestamp"
)

SERVING_CATEGORY_SALES_BY_YEAR_SQL = f"""WITH o AS ({PUBLISH_ORDERS_SQL}),
p AS ({PUBLISH_PRODUCTS_SQL}),
l AS (SELECT o.order_date, p.category, p.price * o.quantity_product AS amount FROM o JOIN p ON o.product_id = p.id)
SELECT year(order_date)::INTEGER AS year, category, count(*) AS quantity, sum(amount)::DECIMAL(38,2) AS sales
FROM l GROUP BY 1, 2
ORDER BY year ASC NULLS LAST, sales DESC NULLS FIRST, category""".replace(":run_ts", "current_timestamp")
