"""Normalised contact keys, so contacts written differently compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions._util import as_col

# Unicode-aware white space at either end of the text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _folded(c: "Column | str") -> Column:
    t = F.lower(F.regexp_replace(as_col(c), _EDGE_SPACE, ""))
    return F.when(t != "", t)


def email_key(email: "Column | str") -> Column:
    """Trimmed, lower-cased e-mail; NULL when NULL or empty."""
    return _folded(email)


def country_key(country: "Column | str") -> Column:
    """Trimmed, lower-cased country; NULL when NULL or empty."""
    return _folded(country)


def phone_key(phone: "Column | str") -> Column:
    """Digits of the phone; an 11-digit number with a leading 1 (the North
    American country code) loses it; NULL when there are no digits."""
    d = F.regexp_replace(as_col(phone), "[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return F.when(F.length(d) > 0, d)
