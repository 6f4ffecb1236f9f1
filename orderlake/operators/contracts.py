"""Serving-table contracts as DataFrame checks.

Parquet tables accept NOT NULL without enforcing it and cannot declare a
primary key, so the rules of the serving tables run as ordinary Spark
expressions before a write.  Each check returns its violations as rows of
(key, rule name); a loader splits rows into passing and quarantined sets in
the same pass.  No rule output carries a card number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import mdy_is_valid, parse_id, parse_price
from orderlake.schemas import CUSTOMERS_CONTRACT, TableContract

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Array of the names of the rules a row breaks (empty when clean)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))


def violations(df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]) -> DataFrame:
    """One row per (keys..., rule) broken; clean rows give none."""
    return df.select(*keys, F.explode(broken_rules(rules)).alias("rule")).distinct()


def split_by_rules(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with a ``rules`` array) from one tagging
    projection."""
    tagged = df.withColumn("_broken", broken_rules(rules))
    passing = tagged.where(F.size("_broken") == 0).drop("_broken")
    failing = tagged.where(F.size("_broken") > 0).withColumnRenamed("_broken", "rules")
    return passing, failing


def too_long(column: str, limit: int) -> Column:
    """Longer than ``limit`` characters (Unicode code points, blanks
    included); NULL breaks no length rule."""
    return F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))


def length_rules(contract: TableContract, columns: Sequence[str]) -> dict[str, Column]:
    return {
        f"{c.name}_too_long": too_long(c.name, c.max_length)
        for c in contract.columns
        if c.max_length is not None and c.name in columns
    }


def order_rules() -> dict[str, Column]:
    """Rules of the serving orders table over cleaned order rows."""
    c = F.col
    return {
        "customer_id_null": c("customer_id").isNull(),
        "order_date_null": c("order_date").isNull(),
        "product_id_null": c("product_id").isNull(),
        "quantity_null": c("quantity_product").isNull(),
        "id_out_of_range": (c("id") < INT32_MIN) | (c("id") > INT32_MAX),
        "credit_card_too_long": too_long("credit_card", 20),
    }


def customer_rules(columns: Sequence[str]) -> dict[str, Column]:
    """Length and birthday rules of the serving customers table over raw
    customer rows (the key rule needs a count, see
    :func:`customer_violations`)."""
    rules = length_rules(CUSTOMERS_CONTRACT, columns)
    rules["birthday_invalid"] = F.coalesce(~mdy_is_valid("birthday"), F.lit(False))
    return rules


def customer_violations(raw_customers: DataFrame) -> DataFrame:
    counted = raw_customers.withColumn("_rows_per_id", F.count(F.lit(1)).over(Window.partitionBy("id")))
    rules = customer_rules(raw_customers.columns)
    rules["id_repeated"] = F.col("_rows_per_id") > 1
    return violations(counted, ["id"], rules)


def product_line_rules() -> dict[str, Column]:
    """Rules of the serving products table over raw catalogue lines, whose
    fields are all text.  ``_lines_per_id`` must hold the number of raw lines
    with the same integer id."""
    pid = parse_id("id")
    return {
        "id_invalid": pid.isNull(),
        "id_repeated": F.coalesce(F.col("_lines_per_id") > 1, F.lit(False)),
        "price_null": F.col("price").isNull(),
        "price_invalid": F.col("price").isNotNull() & parse_price("price").isNull(),
        "product_null": F.col("product").isNull(),
        "product_too_long": too_long("product", 255),
        "category_too_long": too_long("category", 100),
    }


def product_violations(raw_products: DataFrame) -> DataFrame:
    """Violations per distinct raw id text.  Lines whose id does not parse
    share no integer id, so they never count as repeats of each other."""
    pid = parse_id("id")
    per_id = Window.partitionBy(pid)
    lines = raw_products.withColumn("_lines_per_id", F.when(pid.isNotNull(), F.count(F.lit(1)).over(per_id)))
    return violations(lines.withColumnRenamed("id", "id_text").withColumn("id", F.col("id_text")), ["id_text"], product_line_rules())


def staged_product_rules() -> dict[str, Column]:
    """Rules of the serving products table over typed, staged rows; the
    key rule needs ``_rows_per_id`` (remaining rows holding the id)."""
    return {
        "id_null": F.col("id").isNull(),
        "id_repeated": F.coalesce(F.col("_rows_per_id") > 1, F.lit(False)),
        "product_null": F.col("product").isNull(),
        "price_null": F.col("price").isNull(),
        "category_too_long": too_long("category", 100),
        "product_too_long": too_long("product", 255),
    }
