"""Running reports kept up to date per micro-batch at the cost of the batch,
not of the whole state.

Each batch is compared with the stored current state: rows that win (new
ids, or newer versions) add their contribution to the report, and the
stored rows they replace subtract theirs.  Measures are additive: counts,
sums, and the number of non-NULL sales terms, so a sum whose terms were all
NULL stays NULL.

Exactly once across restarts: the batch's delta is written (with a marker
naming its batch id) before the state is merged, and a replay of the batch
reuses it; the merge is idempotent; running totals live in two slots that
alternate by batch id, so rebuilding batch N always starts from the totals
of batch N-1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE
from orderlake.operators.versions import current_orders
from orderlake.sources.files import is_missing_path
from orderlake.plans.orders import CURRENT_COLUMNS, merge_orders, stored_rows_for


@dataclass(frozen=True)
class AdditiveReport:
    """``contribution(rows)`` gives (keys..., measures...) for a set of
    current order rows; ``finish(totals)`` turns running totals into the
    report, dropping groups whose count fell to zero."""

    keys: Sequence[str]
    measures: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]


def orders_by_country_report(customers: DataFrame) -> AdditiveReport:
    """Current orders per customer country (NULL for unknown)."""
    people = customers.select(F.col("id").alias("customer_id"), "country")

    def contribution(rows: DataFrame) -> DataFrame:
        per_customer = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
        return (
            per_customer.join(people, "customer_id", "left")
            .groupBy("country")
            .agg(F.sum("orders").alias("orders"))
        )

    def finish(totals: DataFrame) -> DataFrame:
        return totals.where(F.col("orders") > 0).select("country", F.col("orders").cast("bigint"))

    return AdditiveReport(["country"], ["orders"], contribution, finish)


def category_sales_report(catalogue: DataFrame) -> AdditiveReport:
    """Matched orders and exact sales per order year and category."""
    cat = catalogue.select(F.col("id").cast("bigint").alias("product_id"), "category", "price")

    def contribution(rows: DataFrame) -> DataFrame:
        per_product = (
            rows.where(F.col("product_id").isNotNull())
            .groupBy(F.year("order_date").alias("year"), "product_id")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("quantity_product").alias("units"),
                F.count("quantity_product").alias("n_q"),
            )
        )
        lines = per_product.join(cat, "product_id")
        return lines.groupBy("year", "category").agg(
            F.sum("n").alias("quantity"),
            F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0)).cast(SALES_TYPE).alias("sales_sum"),
            F.sum(F.when(F.col("price").isNotNull(), F.col("n_q")).otherwise(F.lit(0))).alias("sales_terms"),
        )

    def finish(totals: DataFrame) -> DataFrame:
        sales = F.when(F.col("sales_terms") > 0, F.col("sales_sum")).cast(SALES_TYPE)
        return totals.where(F.col("quantity") > 0).select(
            "year", "category", F.col("quantity").cast("bigint"), sales.alias("sales")
        )

    return AdditiveReport(["year", "category"], ["quantity", "sales_sum", "sales_terms"], contribution, finish)


class IncrementalReport:
    """The per-batch update of one running report, for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, report: AdditiveReport, root: str):
        self.spark = spark
        self.report = report
        self.root = root
        self.state = f"{root}/state"
        self.output = f"{root}/output"

    # two alternating slots per kind, each with a marker naming its batch
    def _slot(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/slot={batch_id % 2}"

    def _marker(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/marker={batch_id % 2}"

    def _holds(self, kind: str, batch_id: int) -> bool:
        try:
            row = self.spark.read.schema("batch_id long").json(self._marker(kind, batch_id)).first()
        except Exception as e:
            if is_missing_path(e):
                return False
            raise
        return row is not None and row["batch_id"] == batch_id

    def _store(self, kind: str, batch_id: int, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self._slot(kind, batch_id))
        marker = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        marker.coalesce(1).write.mode("overwrite").json(self._marker(kind, batch_id))
        return self.spark.read.parquet(self._slot(kind, batch_id))

    def _sum(self, df: DataFrame) -> DataFrame:
        rep = self.report
        return df.groupBy(*rep.keys).agg(*[F.sum(m).alias(m) for m in rep.measures])

    def delta(self, batch: DataFrame) -> DataFrame:
        """Contribution of the batch's winning rows minus that of the stored
        rows they replace (computed against the state before merging)."""
        rep = self.report
        latest = current_orders(batch).select(*CURRENT_COLUMNS)
        stored = stored_rows_for(self.spark, self.state, latest.select("id"))
        if stored is None:
            return self._sum(rep.contribution(latest))
        old = stored.select("id", F.col("received_at").alias("_old_at"))
        winners = (
            latest.join(old, "id", "left")
            .where(F.col("_old_at").isNull() | (F.col("received_at") > F.col("_old_at")))
            .drop("_old_at")
        )
        replaced = stored.join(winners.select("id"), "id", "left_semi")
        minus = rep.contribution(replaced).select(*rep.keys, *[(-F.col(m)).alias(m) for m in rep.measures])
        return self._sum(rep.contribution(winners).unionByName(minus))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._holds("deltas", batch_id):
            delta = self.spark.read.parquet(self._slot("deltas", batch_id))
        else:
            delta = self._store("deltas", batch_id, self.delta(batch))
        merge_orders(self.spark, batch, self.state)
        if batch_id == 0:
            combined = delta
        else:
            if not self._holds("totals", batch_id - 1):
                raise RuntimeError(f"running totals of batch {batch_id - 1} are missing")
            previous = self.spark.read.parquet(self._slot("totals", batch_id - 1))
            combined = previous.unionByName(delta)
        totals = self._store("totals", batch_id, self._sum(combined))
        self.report.finish(totals).write.mode("overwrite").parquet(self.output)
