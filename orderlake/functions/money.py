"""Keys and money held as text in the catalogue export."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlake.functions._util import as_col

# Serving price type and the exact type sales are reported in.
PRICE_TYPE = DecimalType(10, 2)
SALES_TYPE = DecimalType(38, 2)

INTEGER_SHAPE = r"^[+-]?[0-9]+$"
_EDGE_BLANKS = r"^\s+|\s+$"


def strip_blanks(c: "Column | str") -> Column:
    return F.regexp_replace(as_col(c), _EDGE_BLANKS, "")


def parse_id(c: "Column | str") -> Column:
    """Id text as a 32-bit integer: blanks around it dropped, base 10, so
    '00123' and ' 123' give 123.  Invalid or overflowing text gives NULL."""
    t = strip_blanks(c)
    return F.when(t.rlike(INTEGER_SHAPE), t.try_cast("int"))


def parse_id_or_fail(c: "Column | str") -> Column:
    c = as_col(c)
    v = parse_id(c)
    return F.when(
        c.isNotNull() & v.isNull(),
        F.raise_error(F.lit("product id is not a 32-bit integer")).cast("int"),
    ).otherwise(v)


def parse_price(c: "Column | str") -> Column:
    """Price text as decimal(10,2), rounding half up; '15' gives 15.00.
    Text that is not a number or does not fit gives NULL."""
    return as_col(c).try_cast(PRICE_TYPE)


def parse_price_or_fail(c: "Column | str") -> Column:
    c = as_col(c)
    v = parse_price(c)
    return F.when(
        c.isNotNull() & v.isNull(),
        F.raise_error(F.lit("price is not a decimal(10,2) number")).cast(PRICE_TYPE),
    ).otherwise(v)


def line_amount(price: "Column | str", quantity: "Column | str") -> Column:
    """Exact price x quantity; NULL when either side is NULL."""
    return (as_col(price) * as_col(quantity)).cast(SALES_TYPE)
