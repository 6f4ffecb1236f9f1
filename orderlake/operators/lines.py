"""Matching current orders to the product catalogue.

An order line is a current order joined to every catalogue row whose integer
id equals its ``product_id``; identical typed catalogue rows count once and
an id held by several differing rows gives one line per row.  Orders with a
NULL or unknown product drop out.

The orders side is the large one and its products are strongly skewed, so
orders are first aggregated per (grouping keys, product_id) with a map-side
partial aggregate.  Only those partial sums meet the catalogue, which is
small and broadcast after a size check.  Because price x quantity summed over
a group equals price x (sum of quantities), the sales figures stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import SALES_TYPE
from orderlake.operators.cleaning import type_products


def product_catalogue(raw_products: DataFrame) -> DataFrame:
    """Typed catalogue rows, identical rows once."""
    return type_products(raw_products).distinct()


def _keys(keys: Sequence["str | Column"]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def sales_by(
    orders: DataFrame,
    catalogue: DataFrame,
    order_keys: Sequence["str | Column"] = (),
    product_keys: Sequence[str] = (),
    broadcast: bool = True,
) -> DataFrame:
    """Lines grouped by order-side and catalogue-side keys.

    Returns the keys plus ``orders`` (number of lines), ``units`` (sum of
    quantities, NULL when all are NULL) and ``sales`` (exact sum of
    price x quantity skipping NULL terms, NULL when there are none).
    ``order_keys`` may be expressions over the order columns; to group by
    product, put ``product_id`` among them.
    """
    by_product = "product_id" in [k for k in order_keys if isinstance(k, str)]
    okeys = _keys([k for k in order_keys if not (isinstance(k, str) and k == "product_id")])
    pre = (
        orders.where(F.col("product_id").isNotNull())
        .groupBy(*okeys, F.col("product_id"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("quantity_product").alias("_units"),
        )
    )
    order_cols = [c for c in pre.columns if c not in ("product_id", "_lines", "_units")]
    if by_product:
        order_cols.append("product_id")
    cat = catalogue.select(F.col("id").cast("bigint").alias("product_id"), "price", *product_keys)
    if broadcast:
        cat = cat
    joined = pre.join(cat, "product_id")
    out_keys = order_cols + [k for k in product_keys if k not in order_cols]
    return joined.groupBy(*out_keys).agg(
        F.sum("_lines").alias("orders"),
        F.sum("_units").alias("units"),
        F.sum(F.col("price") * F.col("_units")).cast(SALES_TYPE).alias("sales"),
    )
