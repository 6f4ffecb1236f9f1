"""Declared schemas of the raw inputs and contracts of the serving tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_id", LongType()),
        StructField("credit_card", StringType()),
        StructField("order_date", StringType()),
        StructField("delivery_date", StringType()),
        StructField(
            "product",
            StructType([StructField("product_id", LongType()), StructField("quantity", LongType())]),
        ),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

# The order documents as landed by the upstream system, before the landing
# zone adds its own arrival columns.
ORDER_DOCUMENT = StructType([f for f in RAW_ORDERS.fields if f.name not in ("received_at", "source_file")])

RAW_CUSTOMERS = StructType(
    [StructField("id", LongType())]
    + [
        StructField(name, StringType())
        for name in (
            "first_name",
            "last_name",
            "email",
            "gender",
            "phone",
            "country",
            "city",
            "birthday",
            "company",
            "department_comp",
            "job",
        )
    ]
)

# The catalogue export is read with every field as text.
RAW_PRODUCTS = StructType(
    [StructField(name, StringType()) for name in ("id", "category", "sub_category", "product", "price")]
)

STAGED_ORDER_COLUMNS = [
    "id",
    "customer_id",
    "credit_card",
    "order_date",
    "delivery_date",
    "cash_or_card",
    "is_delivered",
    "product_id",
    "quantity_product",
    "load_date",
    "received_at",
]
SERVING_ORDER_COLUMNS = STAGED_ORDER_COLUMNS[:-1]
CURRENT_ORDER_COLUMNS = [c for c in STAGED_ORDER_COLUMNS if c != "load_date"] + ["source_file"]
PRODUCT_COLUMNS = ["id", "category", "sub_category", "product", "price", "load_date"]
CUSTOMER_COLUMNS = [f.name for f in RAW_CUSTOMERS.fields] + ["load_date"]


@dataclass(frozen=True)
class Column:
    """One declared column of a serving table."""

    name: str
    data_type: str
    nullable: bool = True
    is_key: bool = False
    default: str | None = None
    max_length: int | None = None

    def ddl(self) -> str:
        parts = [f"`{self.name}`", self.data_type]
        if not self.nullable:
            parts.append("NOT NULL")
        if self.default is not None:
            parts.append(f"DEFAULT {self.default_sql()}")
        return " ".join(parts)

    def default_sql(self) -> str:
        if self.default == "current_timestamp":
            return "current_timestamp()"
        return self.default


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.is_key]

    def ddl(self) -> str:
        return ", ".join(c.ddl() for c in self.columns)


CUSTOMERS_CONTRACT = TableContract(
    "customers",
    (
        Column("id", "bigint", nullable=False, is_key=True),
        Column("first_name", "varchar(255)", max_length=255),
        Column("last_name", "varchar(255)", max_length=255),
        Column("email", "varchar(255)", max_length=255),
        Column("gender", "varchar(50)", max_length=50),
        Column("phone", "varchar(50)", max_length=50),
        Column("country", "varchar(100)", max_length=100),
        Column("city", "varchar(100)", max_length=100),
        Column("birthday", "date"),
        Column("company", "varchar(100)", max_length=100),
        Column("department_comp", "varchar(100)", max_length=100),
        Column("job", "varchar(100)", max_length=100),
        Column("load_date", "timestamp"),
    ),
)

PRODUCTS_CONTRACT = TableContract(
    "products",
    (
        Column("id", "int", nullable=False, is_key=True),
        Column("name", "varchar(255)", nullable=False, max_length=255),
        Column("category", "varchar(100)", max_length=100),
        Column("price", "decimal(10,2)", nullable=False),
        Column("stock_quantity", "int", default="0"),
        Column("description", "string"),
        Column("load_date", "timestamp", default="current_timestamp"),
    ),
)

ORDERS_CONTRACT = TableContract(
    "orders",
    (
        Column("id", "int", nullable=False, is_key=True),
        Column("customer_id", "bigint", nullable=False),
        Column("credit_card", "varchar(20)", max_length=20),
        Column("order_date", "date", nullable=False),
        Column("delivery_date", "date"),
        Column("cash_or_card", "varchar(4)", nullable=False, max_length=4),
        Column("is_delivered", "int", nullable=False),
        Column("product_id", "int", nullable=False),
        Column("quantity_product", "int", nullable=False),
        Column("load_date", "timestamp", default="current_timestamp"),
    ),
)

SERVING_CONTRACTS = (CUSTOMERS_CONTRACT, PRODUCTS_CONTRACT, ORDERS_CONTRACT)

__all__ = [
    "CURRENT_ORDER_COLUMNS",
    "CUSTOMERS_CONTRACT",
    "CUSTOMER_COLUMNS",
    "Column",
    "ORDERS_CONTRACT",
    "ORDER_DOCUMENT",
    "PRODUCTS_CONTRACT",
    "PRODUCT_COLUMNS",
    "RAW_CUSTOMERS",
    "RAW_ORDERS",
    "RAW_PRODUCTS",
    "SERVING_CONTRACTS",
    "SERVING_ORDER_COLUMNS",
    "STAGED_ORDER_COLUMNS",
    "TableContract",
]
