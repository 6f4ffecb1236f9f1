"""Readers and writers: the raw tables, CSV and JSON landing files, staged
Parquet folders, catalog tables and JDBC databases."""

from orderlake.sources.files import (
    EmptyInputError,
    read_order_documents,
    read_product_export,
    read_staged,
    write_parquet,
)
from orderlake.sources.raw import RawTables, read_raw
from orderlake.sources.tables import (
    append_table,
    create_table,
    read_jdbc,
    replace_table,
    write_jdbc,
)

__all__ = [
    "EmptyInputError",
    "RawTables",
    "append_table",
    "create_table",
    "read_jdbc",
    "read_order_documents",
    "read_product_export",
    "read_raw",
    "read_staged",
    "replace_table",
    "write_jdbc",
    "write_parquet",
]
