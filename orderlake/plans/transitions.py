"""What customers buy next: how often an order in one product category is
followed by an order in another."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.lines import product_catalogue
from orderlake.plans import inputs
from orderlake.plans.inputs import CATALOGUE_SQL, CURRENT_ORDERS_SQL
from orderlake.sources.raw import RawTables

STEPS = "part int, customer_id bigint, category string, next_customer bigint, next_category string, transitions bigint"


def product_categories(catalogue: DataFrame) -> DataFrame:
    """``(product_id, category)`` of the products whose catalogue rows all have
    the same category."""
    per_id = catalogue.where("id is not null").groupBy(F.col("id").cast("bigint").alias("product_id"))
    named = per_id.agg(F.min("category").alias("category"), F.max("category").alias("_last"), F.bool_or(F.col("category").isNull()).alias("_unnamed"))
    return named.where("category = _last and not _unnamed").select("product_id", "category")


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted steps between neighbouring rows of one sorted partition, and a row
    without a count that holds the partition's first and last order."""
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last, batch])
        first = batch.slice(0, 1) if first is None else first
        last = batch.slice(batch.num_rows - 1)
        here, following = rows.slice(0, rows.num_rows - 1), rows.slice(1)
        same = pc.equal(here["customer_id"], following["customer_id"])
        pairs = pa.table({"category": here["category"], "next_category": following["category"]}).filter(same)
        counted = pairs.group_by(["category", "next_category"]).aggregate([([], "count_all")])
        n = len(counted)
        yield from pa.table({
            "part": pa.nulls(n, pa.int32()), "customer_id": pa.nulls(n, pa.int64()), "category": counted["category"],
            "next_customer": pa.nulls(n, pa.int64()), "next_category": counted["next_category"], "transitions": counted["count_all"],
        }).to_batches()
    if first is not None:
        yield pa.RecordBatch.from_arrays(
            [first["part"], first["customer_id"], first["category"], last["customer_id"], last["category"], pa.nulls(1, pa.int64())],
            ["part", "customer_id", "category", "next_customer", "next_category", "transitions"],
        )


def category_steps(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(from_category, to_category, transitions)`` over the orders
    ``(customer_id, order_date, id, category)``, each customer's taken in the
    order of date and id.

    The orders are sorted over all partitions, so the orders of a customer with
    very many span several.  Steps inside a partition are counted where they lie.
    Of each partition only the first and last order move on, to count the steps
    from one partition to the next."""
    n = partitions or int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["customer_id", "order_date", "id"]
    placed = orders.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = placed.select(F.spark_partition_id().alias("part"), "customer_id", "category")
    steps = placed.mapInArrow(_steps, STEPS).checkpoint()
    # one row per partition: bounded by the partition count
    before = Window.orderBy("part")
    edges = steps.where("transitions is null").select(
        F.lag("next_customer").over(before).alias("_customer"), F.lag("next_category").over(before).alias("from_category"),
        F.col("category").alias("to_category"), "customer_id",
    )
    across = edges.where("_customer = customer_id").select("from_category", "to_category", F.lit(1).cast("bigint").alias("transitions"))
    inside = steps.where("transitions is not null").select(
        F.col("category").alias("from_category"), F.col("next_category").alias("to_category"), "transitions"
    )
    return inside.unionByName(across).groupBy("from_category", "to_category").agg(F.sum("transitions").alias("transitions"))


def next_category_transitions(orders: DataFrame, catalogue: DataFrame, partitions: int | None = None) -> DataFrame:
    """Steps from each order's category to that of the same customer's next
    order, with their share of all steps from the category.

    Orders without a customer, a parsed date or a single category are left out,
    as if never placed.  Sales to the shared guest account count like any
    other's."""
    dated = orders.where("customer_id is not null and order_date is not null")
    named = dated.select("customer_id", "order_date", "id", "product_id").join(product_categories(catalogue), "product_id")
    steps = category_steps(named, partitions)
    # at most one row per pair of categories
    total = F.sum("transitions").over(Window.partitionBy("from_category"))
    return steps.withColumn("share", F.col("transitions") / total)


def next_category_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return next_category_transitions(inputs.current(spark, source_dir), product_catalogue(RawTables(spark, source_dir).products()))


# -- reference SQL (DuckDB) ---------------------------------------------------------------

NEXT_CATEGORY_TRANSITIONS_SQL = f"""WITH {CURRENT_ORDERS_SQL}, {CATALOGUE_SQL},
named AS (SELECT id, min(category) AS category FROM catalogue WHERE id IS NOT NULL
  GROUP BY id HAVING count(DISTINCT category) = 1 AND count(category) = count(*)),
steps AS (SELECT n.category AS from_category,
    lead(n.category) OVER (PARTITION BY o.customer_id ORDER BY o.order_date, o.id) AS to_category
  FROM current_orders o JOIN named n ON o.product_id = n.id
  WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL),
counted AS (SELECT from_category, to_category, count(*) AS transitions FROM steps WHERE to_category IS NOT NULL GROUP BY 1, 2)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_category) AS share FROM counted"""
