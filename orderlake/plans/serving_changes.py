"""Changes to published serving tables: taking over an older orders table,
removing personal data, merging customers, and tracing landed records into what
was published.

Every change writes new folders and publishes them as one release, so readers
find either all of it or none."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.versions import current_orders, latest_per_key
from orderlake.plans import pipeline
from orderlake.plans.customers import CUSTOMER_IDENTITY_CLUSTERS_SQL, customer_identity_clusters
from orderlake.plans.inputs import CURRENT_ORDERS_SQL, MDY_SQL
from orderlake.sources.change_log import ENTRY
from orderlake.sources.files import read_parquet_or_none, write_parquet
from orderlake.sources.raw import RawTables
from orderlake.workspace import SERVING_TABLES, Lake, current_release, new_release, publish_release, run_timestamp

# -- an older orders table --------------------------------------------------------------

ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_day_or_fail(column: str) -> Column:
    """Text in the layout yyyy-MM-dd as a date; NULL stays NULL, and any other
    text fails the query, whatever the session's ANSI setting."""
    text = F.col(column).cast("string")
    day = F.when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))
    wrong = F.raise_error(F.lit(f"{column}: text is no day as yyyy-MM-dd")).cast("date")
    return F.when(text.isNotNull() & day.isNull(), wrong).otherwise(day).alias(column)


@dataclass(frozen=True)
class Migrated:
    """The merged serving orders, and the ids that both tables held."""

    orders: DataFrame
    stored_already: DataFrame


def migrate_orders(spark: SparkSession, typed: DataFrame, lake: Lake) -> Migrated:
    """Replace serving orders that an older load published by the ``typed`` table
    that newer loads fill, with the old rows added to it.

    The old table holds both dates as text and names its load time
    ``current_timestamp``.  Of an id in both tables the typed row stays, and the
    quarantine reports the id.  Table and schema are switched in one step.  One old
    date that is no real day fails the job, which then changes nothing.  A second
    run gives the same table."""
    before, release = current_release(spark, lake), new_release(lake)
    old = spark.read.parquet(before.serving("orders")).withColumnRenamed("current_timestamp", "load_date")
    dated = old.withColumns({c: iso_day_or_fail(c) for c in ("order_date", "delivery_date")})
    # By name, in the typed table's order and types.
    dated = latest_per_key(dated.select(*(F.col(f.name).cast(f.dataType) for f in typed.schema.fields)), ["id"], "load_date")
    matched = dated.join(typed.select("id", F.lit(True).alias("_stored")), "id", "left")
    # Written first: this checks every old date before the merged table is begun.
    checked = f"{release.state('migrated_orders')}/{release.release}"
    write_parquet(matched, checked)
    matched = spark.read.parquet(checked)
    added = matched.where("_stored is null").select(*typed.columns)
    write_parquet(typed.unionByName(added), release.serving("orders"))
    reported = matched.where("_stored").select("id", F.array(F.lit("id_stored_already")).alias("rules"), "load_date")
    write_parquet(reported, release.quarantine("orders"))
    publish_release(spark, release, ["orders"], based_on=before)
    return Migrated(spark.read.parquet(release.serving("orders")), spark.read.parquet(release.quarantine("orders")).select("id"))


# -- personal data ----------------------------------------------------------------------

KEPT_OF_INACTIVE = ("id", "gender", "country", "city", "load_date")


def active_customers(orders: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """``(customer_id)`` of those with an order dated later than ``months``
    calendar months before ``as_of``."""
    since = F.add_months(F.lit(as_of), -months)
    return orders.where(F.col("order_date") > since).where("customer_id is not null").select("customer_id").distinct()


def anonymise_inactive_customers(spark: SparkSession, orders: DataFrame, lake: Lake, as_of: dt.date, months: int = 24) -> DataFrame:
    """Remove the personal data of customers without a recent order from the
    serving customers and orders, in one release; returns the customers.

    ``orders`` are all current orders, those that broke the serving contract
    included.  Inactive customers keep id, gender, country and city, so reports by
    country don't change; their orders lose the card number but keep the payment
    method.  Orders of unknown customers stay as they are.  A second run changes
    nothing.

    Earlier releases and the staged records still hold the removed values.  Delete
    the folders that :func:`replaced_folders` names by your retention rules."""
    before, release = current_release(spark, lake), new_release(lake)
    active = active_customers(orders, as_of, months).withColumn("_active", F.lit(True))
    stored = spark.read.parquet(before.serving("customers")).drop("anonymised")
    marked = stored.join(active.withColumnRenamed("customer_id", "id"), "id", "left")
    kept = [F.col(c) if c in KEPT_OF_INACTIVE else F.when(F.col("_active"), F.col(c)).alias(c) for c in stored.columns]
    write_parquet(marked.select(*kept, F.col("_active").isNull().alias("anonymised")), release.serving("customers"))
    customers = spark.read.parquet(release.serving("customers"))

    # An order's customer is looked up among the inactive ones: a third of all
    # orders may be one customer's, which adaptive joins split.
    inactive = customers.where("anonymised").select(F.col("id").alias("customer_id"), F.lit(True).alias("_inactive"))
    sold = spark.read.parquet(before.serving("orders"))
    card = F.when(F.col("_inactive").isNull(), F.col("credit_card")).alias("credit_card")
    joined = sold.join(inactive, "customer_id", "left")
    write_parquet(joined.select(*(card if c == "credit_card" else F.col(c) for c in sold.columns)), release.serving("orders"))
    write_parquet(spark.read.parquet(before.quarantine("orders")), release.quarantine("orders"))
    publish_release(spark, release, ["customers", "orders"], based_on=before)
    return customers.drop("load_date")


def replaced_folders(spark: SparkSession, lake: Lake) -> list[str]:
    """Folders of serving tables that newer releases have replaced, oldest first."""
    current = current_release(spark, lake).published
    listed = spark.read.schema(ENTRY).json(lake.state("releases"))
    named = listed.select("number", F.explode(F.from_json("value", "map<string,string>")).alias("table", "release"))
    named = named.where(F.col("table").isin(*SERVING_TABLES))
    rows = named.groupBy("release", "table").agg(F.min("number").alias("number")).orderBy("number", "table").collect()
    return [replace(lake, release=r.release).serving(r.table) for r in rows if current[r.table] != r.release]


# -- one record per person --------------------------------------------------------------


def _filled(column: str, data_type: str) -> Column:
    """Over a person's records: the value of the smallest id whose value is not
    blank; if all are blank, the smallest id's own."""
    filled = F.col(column).isNotNull()
    if data_type == "string":
        filled &= ~F.col(column).rlike(r"(?U)^\s*$")
    return F.coalesce(F.min_by(column, F.when(filled, F.col("id"))), F.min_by(column, "id")).alias(column)


def merge_duplicate_customers(spark: SparkSession, lake: Lake) -> DataFrame:
    """Merge serving customers who share an e-mail or phone, directly or through
    others, into the one with the smallest id, and move their orders there, in one
    release.

    The serving table ``merged_customers`` keeps where each id went.  So later loads
    don't bring merged ids back, orders published again are moved again by the next
    run, and a run without new duplicates changes nothing.  Orders of unknown
    customers stay as they are.  Returns the customers with their number of ids and
    of serving orders."""
    before, release = current_release(spark, lake), new_release(lake)
    stored = spark.read.parquet(before.serving("customers"))
    clusters = customer_identity_clusters(stored).select("id", "cluster_id")

    moved = clusters.where("id != cluster_id").withColumnRenamed("cluster_id", "merged_into")
    earlier = read_parquet_or_none(spark, before.serving("merged_customers"))
    if earlier is not None:
        target = clusters.select(F.col("id").alias("merged_into"), "cluster_id")
        moved = moved.union(earlier.join(target, "merged_into", "left").select("id", F.coalesce("cluster_id", "merged_into")))
    write_parquet(moved, release.serving("merged_customers"))
    moved = spark.read.parquet(release.serving("merged_customers"))

    others = [_filled(c, t) for c, t in stored.dtypes if c != "id"]
    merged = stored.join(clusters, "id").groupBy("cluster_id").agg(*others).withColumnRenamed("cluster_id", "id")
    write_parquet(merged, release.serving("customers"))

    sold = spark.read.parquet(before.serving("orders"))
    joined = sold.join(moved.withColumnRenamed("id", "customer_id"), "customer_id", "left")
    owner = F.coalesce("merged_into", "customer_id").alias("customer_id")
    write_parquet(joined.select(*(owner if c == "customer_id" else F.col(c) for c in sold.columns)), release.serving("orders"))
    write_parquet(spark.read.parquet(before.quarantine("orders")), release.quarantine("orders"))
    publish_release(spark, release, ["customers", "orders", "merged_customers"], based_on=before)

    ids = moved.groupBy(F.col("merged_into").alias("id")).agg((F.count("*") + 1).alias("merged_ids"))
    orders = spark.read.parquet(release.serving("orders")).groupBy(F.col("customer_id").alias("id")).agg(F.count("*").alias("orders"))
    customers = spark.read.parquet(release.serving("customers")).drop("load_date")
    counts = [F.coalesce("merged_ids", F.lit(1)).alias("merged_ids"), F.coalesce("orders", F.lit(0)).alias("orders")]
    return customers.join(ids, "id", "left").join(orders, "id", "left").select(*customers.columns, *counts)


# -- where landed records ended ---------------------------------------------------------


def record_outcomes(raw_orders: DataFrame, serving_ids: DataFrame, quarantined_ids: DataFrame) -> DataFrame:
    """What became of every landed record, counted per source file.

    Records that repeat an (id, received_at) are ``repeats``.  Of the others, all
    but an id's latest are ``superseded``.  The latest is ``published``,
    ``quarantined`` or, if neither table holds the id, ``missing``.

    Published and quarantined ids join the records as rows of their own, so one
    grouping by id gives each latest record's file and outcome."""
    arrivals = raw_orders.groupBy("source_file", "id", "received_at").agg(F.count("*").alias("n"))
    landed = arrivals.groupBy("source_file").agg(F.sum("n").alias("records"), F.count("*").alias("arrivals"))

    record = F.struct("received_at", "source_file")
    found = lambda ids, table: ids.select("id", F.lit(None).cast("struct<received_at: timestamp, source_file: string>").alias("latest"), F.lit(table).alias("held"))
    rows = raw_orders.select("id", record.alias("latest"), F.lit(None).cast("string").alias("held"))
    rows = rows.unionByName(found(serving_ids, "published")).unionByName(found(quarantined_ids, "quarantined"))
    ends = rows.groupBy("id").agg(F.max("latest").alias("latest"), F.coalesce(F.min("held"), F.lit("missing")).alias("outcome")).where("latest is not null")
    # "published" is the smaller word, but an id is never in both tables.
    outcomes = ("published", "quarantined", "missing")
    ended = ends.groupBy(F.col("latest.source_file").alias("source_file")).agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in outcomes))

    counts = landed.unionByName(ended, allowMissingColumns=True).groupBy("source_file").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "arrivals", *outcomes))
    )
    superseded = F.col("arrivals") - F.col("published") - F.col("quarantined") - F.col("missing")
    return counts.select("source_file", "records", (F.col("records") - F.col("arrivals")).alias("repeats"), superseded.alias("superseded"), *outcomes)


# -- jobs -------------------------------------------------------------------------------

DEFAULT_AS_OF = dt.date(2024, 12, 31)


def _published_lake(spark: SparkSession, source_dir: str, name: str, run_ts: dt.datetime | None, customers: bool = False) -> Lake:
    """A fresh lake with published orders and, if asked for, customers."""
    lake, raw, run_ts = Lake.fresh(spark, name), RawTables(spark, source_dir), run_timestamp(run_ts)
    if customers:
        pipeline.load_customers(raw.customers(), lake, run_ts)
    pipeline.stage_orders(raw.orders(), lake, run_ts)
    pipeline.publish_orders(spark, lake)
    return lake


def anonymise_inactive_customers_job(
    spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF, months: int = 24, run_ts: dt.datetime | None = None
) -> DataFrame:
    lake = _published_lake(spark, source_dir, "anonymise", run_ts, customers=True)
    return anonymise_inactive_customers(spark, current_orders(RawTables(spark, source_dir).orders()), lake, as_of, months)


def merge_duplicate_customers_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    return merge_duplicate_customers(spark, _published_lake(spark, source_dir, "merge_customers", run_ts, customers=True))


def landed_record_outcomes_job(spark: SparkSession, source_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Load the orders, then trace every record into the tables written."""
    written = current_release(spark, _published_lake(spark, source_dir, "outcomes", run_ts))
    read = lambda path: spark.read.parquet(path).select("id")
    return record_outcomes(RawTables(spark, source_dir).orders(), read(written.serving("orders")), read(written.quarantine("orders")))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

ANONYMISE_INACTIVE_CUSTOMERS_SQL = f"""WITH {CURRENT_ORDERS_SQL},
active AS (SELECT DISTINCT customer_id FROM current_orders WHERE order_date > DATE '2024-12-31' - INTERVAL 24 MONTH),
c AS (SELECT *, id IN (SELECT customer_id FROM active WHERE customer_id IS NOT NULL) AS active FROM raw_customers)
SELECT id, CASE WHEN active THEN first_name END AS first_name, CASE WHEN active THEN last_name END AS last_name,
  CASE WHEN active THEN email END AS email, gender, CASE WHEN active THEN phone END AS phone, country, city,
  CASE WHEN active THEN {MDY_SQL.format(c="birthday")} END AS birthday, CASE WHEN active THEN company END AS company,
  CASE WHEN active THEN department_comp END AS department_comp, CASE WHEN active THEN job END AS job, NOT active AS anonymised
FROM c"""

LANDED_RECORD_OUTCOMES_SQL = f"""WITH {CURRENT_ORDERS_SQL},
pairs AS (SELECT DISTINCT source_file, id, received_at FROM raw_orders),
ends AS (SELECT id, received_at, customer_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity_product IS NULL
    OR id < -2147483648 OR id > 2147483647 OR coalesce(length(credit_card) > 20, false) AS broken FROM current_orders),
traced AS (SELECT p.source_file, e.id IS NULL AS superseded, e.broken FROM pairs p LEFT JOIN ends e USING (id, received_at)),
files AS (SELECT source_file, count(*) AS records FROM raw_orders GROUP BY 1),
counted AS (SELECT source_file, count(*) AS arrivals, count(*) FILTER (superseded) AS superseded,
    count(*) FILTER (NOT broken) AS published, count(*) FILTER (broken) AS quarantined FROM traced GROUP BY 1)
SELECT f.source_file, records, records - arrivals AS repeats, superseded, published, quarantined, 0 AS missing
FROM files f JOIN counted c ON f.source_file IS NOT DISTINCT FROM c.source_file"""

_FILLED_SQL = ", ".join(
    f"coalesce(arg_min({c}, id) FILTER (regexp_matches({c}, '\\S')), (list({c} ORDER BY id))[1]) AS {c}"
    for c in ("first_name", "last_name", "email", "gender", "phone", "country", "city", "birthday", "company", "department_comp", "job")
)
MERGE_DUPLICATE_CUSTOMERS_SQL = f"""WITH clusters AS ({CUSTOMER_IDENTITY_CLUSTERS_SQL}),
{CURRENT_ORDERS_SQL},
sold AS (SELECT coalesce(c.cluster_id, o.customer_id) AS id, count(*) AS orders FROM current_orders o LEFT JOIN clusters c ON o.customer_id = c.id
  WHERE NOT (customer_id IS NULL OR order_date IS NULL OR product_id IS NULL OR quantity_product IS NULL
    OR o.id < -2147483648 OR o.id > 2147483647 OR coalesce(length(credit_card) > 20, false)) GROUP BY 1),
people AS (SELECT cluster_id, {_FILLED_SQL}, count(*) AS merged_ids FROM raw_customers JOIN clusters USING (id) GROUP BY 1)
SELECT cluster_id AS id, p.* EXCLUDE (cluster_id, merged_ids) REPLACE ({MDY_SQL.format(c="birthday")} AS birthday), merged_ids, coalesce(orders, 0) AS orders
FROM people p LEFT JOIN sold s ON p.cluster_id = s.id"""
