"""Catalog tables and JDBC databases as serving stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import TableContract


def create_table(
    spark: SparkSession,
    name: str,
    contract: TableContract,
    location: str | None = None,
    replace: bool = False,
) -> None:
    """Declare an empty Parquet catalog table with the contract's columns,
    types, NOT NULL flags and defaults.  Keys are checked by the contract
    operators, since Parquet tables cannot declare them."""
    verb = "CREATE OR REPLACE TABLE" if replace else "CREATE TABLE IF NOT EXISTS"
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"{verb} {name} ({contract.ddl()}) USING parquet{loc}")


def append_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Append by column name to a catalog table, creating it (at
    ``location`` when given) if it does not exist."""
    if _exists(df, name):
        # insertInto goes by position, so the columns take the table's order first
        df.select(*df.sparkSession.table(name).columns).write.insertInto(name)
    else:
        _create(df, name, location)


def replace_table(df: DataFrame, name: str, location: str | None = None) -> None:
    """Replace a catalog table and its schema (at ``location`` when given),
    creating it if it does not exist.  ``df`` must not read the table itself."""
    _create(df, name, location, "overwrite")


def _create(df: DataFrame, name: str, location: str | None, mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode).format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def _exists(df: DataFrame, name: str) -> bool:
    return df.sparkSession.catalog.tableExists(name)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table or a query over JDBC.  With a partition column and bounds
    the read is split into ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        reader = reader.option("query", query)
    else:
        reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
    truncate: bool = True,
    column_types: str | None = None,
) -> None:
    """Write over JDBC from the executors in batches.  ``num_partitions``
    caps concurrent connections; an overwrite truncates instead of dropping
    so the target's declared types survive."""
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    writer = (
        df.write.format("jdbc")
        .mode(mode)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("truncate", truncate)
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
