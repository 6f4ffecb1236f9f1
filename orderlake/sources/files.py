"""Landing files and staged Parquet folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas


class EmptyInputError(RuntimeError):
    """A folder that must hold data holds no data files."""


def read_product_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue export: CSV with a header, every field text.

    Quotes are escaped by doubling them, as CSV writers do; blanks around
    fields are kept; the header is checked against the declared column
    names, so a reordered export fails instead of binding columns by
    position.
    """
    return (
        spark.read.schema(schemas.RAW_PRODUCTS)
        .options(
            header=True,
            sep=",",
            quote='"',
            escape='"',
            enforceSchema=False,
            mode="FAILFAST",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        .csv(path)
    )


def read_order_documents(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    schema: StructType = schemas.ORDER_DOCUMENT,
) -> DataFrame:
    """Read landed order documents with a declared nested schema.

    ``multi_line`` reads files that each hold one JSON array or object; the
    default reads JSON Lines, which splits across tasks.  Malformed records
    fail the read.
    """
    return spark.read.schema(schema).options(multiLine=multi_line, mode="FAILFAST").json(path)


def is_missing_path(error: Exception) -> bool:
    """Whether a read failed because the location holds no table yet."""
    text = str(error)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there
    yet."""
    try:
        return spark.read.parquet(path)
    except Exception as e:
        if is_missing_path(e):
            return None
        raise


def read_staged(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every part file of a staged Parquet folder; a folder without
    data rows (no files, or only empty part files) is an error, not an empty
    table.  The check reads at most one row."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
    except Exception as e:
        if is_missing_path(e):
            raise EmptyInputError(f"no staged data under {path}") from None
        raise
    if df.isEmpty():
        raise EmptyInputError(f"no staged data under {path}")
    return df


def write_counted(df: DataFrame, path: str, compression: str = "snappy") -> int:
    """Replace ``path`` with ``df`` as Parquet and return how many rows were
    written.  The count comes from the written files, where Parquet keeps
    row counts in its metadata, so the data is not computed twice.
    (``DataFrame.observe`` would avoid even that, but on Spark 4.1 an
    observation left on the session can break later MLlib jobs.)"""
    write_parquet(df, path, "overwrite", compression=compression)
    return df.sparkSession.read.parquet(path).count()


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> None:
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
