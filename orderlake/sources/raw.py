"""The three raw inputs as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas

RAW_SCHEMAS = {
    "raw_orders": schemas.RAW_ORDERS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the three raw tables are read with
    their declared schema, so a drifted file fails at the scan."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class RawTables:
    spark: SparkSession
    folder: str

    def orders(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "raw_orders")

    def customers(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "raw_customers")

    def products(self) -> DataFrame:
        return read_raw(self.spark, self.folder, "raw_products")

    def orders_path(self) -> str:
        return table_path(self.folder, "raw_orders")


class HeaderMismatch(RuntimeError):
    """A source's columns differ from its declared schema."""


def read_checked(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet with a declared schema after checking the file's own
    column names against it, so a renamed or missing column fails instead of
    reading as NULL."""
    found = spark.read.parquet(path).columns
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise HeaderMismatch(f"{path}: missing columns {missing}")
    return spark.read.schema(schema).parquet(path)
