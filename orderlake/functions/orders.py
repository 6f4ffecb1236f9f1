"""Flags derived from raw order fields.  Both test the raw value for NULL
only, so they must be taken before the dates are parsed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions._util import as_col


def payment_method(credit_card: "Column | str") -> Column:
    """'cash' when no card number was given, otherwise 'card' ('' is card)."""
    return F.when(as_col(credit_card).isNull(), F.lit("cash")).otherwise(F.lit("card"))


def delivery_flag(delivery_date: "Column | str") -> Column:
    """0 when the raw delivery date is NULL, else 1 (junk text counts as 1)."""
    return as_col(delivery_date).isNotNull().cast("int")
