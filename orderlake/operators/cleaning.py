"""Cleaning of the three raw inputs into their staged shapes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    delivery_flag,
    parse_id,
    parse_id_or_fail,
    parse_mdy,
    parse_mdy_or_fail,
    parse_price,
    parse_price_or_fail,
    payment_method,
)
from orderlake.schemas import RAW_CUSTOMERS


def order_fields() -> list:
    """Cleaned order columns, all derived from one raw row.

    Flags come from the raw values (before parsing), so an unparsable
    delivery date still counts as delivered, and '' as a card payment.
    """
    c = F.col
    return [
        c("id"),
        c("customer_id"),
        c("credit_card"),
        parse_mdy(c("order_date")).alias("order_date"),
        parse_mdy(c("delivery_date")).alias("delivery_date"),
        payment_method(c("credit_card")).alias("cash_or_card"),
        delivery_flag(c("delivery_date")).alias("is_delivered"),
        c("product.product_id").alias("product_id"),
        c("product.quantity").alias("quantity_product"),
    ]


def stage_orders_frame(raw_orders: DataFrame, run_ts: datetime) -> DataFrame:
    """One staged row per raw order row (repeats included), stamped with the
    run time; ``received_at`` is kept for versioning downstream."""
    return raw_orders.select(
        *order_fields(), F.lit(run_ts).cast("timestamp").alias("load_date"), F.col("received_at")
    )


def clean_orders(raw_orders: DataFrame, keep: tuple[str, ...] = ("received_at", "source_file")) -> DataFrame:
    """Cleaned order rows without a load stamp, keeping the arrival columns."""
    return raw_orders.select(*order_fields(), *[F.col(k) for k in keep])


def type_products(raw_products: DataFrame, strict: bool = False) -> DataFrame:
    """Typed catalogue rows: integer id and decimal(10,2) price, text kept.

    ``strict`` makes an unparsable id or price fail the query (the staging
    rule); otherwise such values become NULL and match nothing.
    """
    pid = parse_id_or_fail("id") if strict else parse_id("id")
    price = parse_price_or_fail("price") if strict else parse_price("price")
    return raw_products.select(
        pid.alias("id"), "category", "sub_category", "product", price.alias("price")
    )


def stage_products_frame(raw_products: DataFrame, run_ts: datetime) -> DataFrame:
    return type_products(raw_products, strict=True).withColumn(
        "load_date", F.lit(run_ts).cast("timestamp")
    )


def customer_fields(strict: bool) -> list:
    birthday = parse_mdy_or_fail("birthday", "birthday") if strict else parse_mdy("birthday")
    return [
        birthday.alias(f.name) if f.name == "birthday" else F.col(f.name) for f in RAW_CUSTOMERS.fields
    ]


def clean_customers(raw_customers: DataFrame, run_ts: datetime | None = None, strict: bool = True) -> DataFrame:
    """Customers with ``birthday`` as a date.  In strict mode a non-NULL
    birthday that does not parse fails the query."""
    cols = customer_fields(strict)
    if run_ts is not None:
        cols.append(F.lit(run_ts).cast("timestamp").alias("load_date"))
    return raw_customers.select(*cols)
