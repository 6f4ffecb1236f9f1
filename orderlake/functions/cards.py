"""Card numbers reduced to what may be shared: digits count, last four and a
one-way fingerprint.  No expression here returns more than four digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions._util import as_col


def card_digits(credit_card: "Column | str") -> Column:
    """Only the ASCII digits of the card text (NULL stays NULL)."""
    return F.regexp_replace(as_col(credit_card), "[^0-9]", "")


def card_last4(credit_card: "Column | str", allow_short: bool = False) -> Column:
    """Last four digits; with fewer than four digits NULL, or all of them
    when ``allow_short`` is set."""
    d = card_digits(credit_card)
    last = F.substring(d, -4, 4)
    if allow_short:
        return F.when(F.length(d) > 0, last)
    return F.when(F.length(d) >= 4, last)


def card_fingerprint(digits: "Column | str") -> Column:
    """Lower-case hex SHA-256 of the digit text."""
    return F.sha2(as_col(digits), 256)
