"""Date handling for the month/day/year text the sources carry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions._util import as_col

# Layout of order, delivery and birthday dates in the sources: month and day
# with one or two digits, four-digit year, e.g. 3/7/2024 or 03/07/2024.
MDY_PATTERN = "M/d/yyyy"
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_mdy(c: "Column | str") -> Column:
    """Month/day/four-digit-year text as a date; anything else gives NULL.

    The text is not trimmed, so surrounding blanks, ISO dates, two-digit years
    and impossible dates (2/30/2024) all give NULL and never raise.
    """
    c = as_col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, MDY_PATTERN))


def mdy_is_valid(c: "Column | str") -> Column:
    """True when the text parses with :func:`parse_mdy`; NULL for NULL input."""
    c = as_col(c)
    return F.when(c.isNotNull(), parse_mdy(c).isNotNull())


def parse_mdy_or_fail(c: "Column | str", what: str) -> Column:
    """Like :func:`parse_mdy`, but a non-NULL text that does not parse fails
    the query (the strict parse the customer load requires)."""
    c = as_col(c)
    parsed = parse_mdy(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.lit(f"{what}: text is not a month/day/year date")).cast("date"),
    ).otherwise(parsed)


def parse_iso_or_fail(c: "Column | str", what: str) -> Column:
    """Year-month-day text as a date.  Other non-NULL text fails the query, with
    or without the session's ANSI mode."""
    c = as_col(c)
    parsed = F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    failed = F.raise_error(F.lit(f"{what}: text is not a year-month-day date")).cast("date")
    return F.when(c.isNotNull() & parsed.isNull(), failed).otherwise(parsed)


def utc_date(ts: "Column | str") -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / 86400).cast("int"))
