"""Column expressions used across the package; all are built-in Spark
functions, so they stay inside whole-stage code generation."""

from orderlake.functions.cards import card_digits, card_fingerprint, card_last4
from orderlake.functions.contact import country_key, email_key, phone_key
from orderlake.functions.dates import (
    MDY_PATTERN,
    mdy_is_valid,
    parse_iso_or_fail,
    parse_mdy,
    parse_mdy_or_fail,
    utc_date,
)
from orderlake.functions.money import (
    PRICE_TYPE,
    SALES_TYPE,
    line_amount,
    parse_id,
    parse_id_or_fail,
    parse_price,
    parse_price_or_fail,
)
from orderlake.functions.orders import delivery_flag, payment_method

__all__ = [
    "MDY_PATTERN",
    "PRICE_TYPE",
    "SALES_TYPE",
    "card_digits",
    "card_fingerprint",
    "card_last4",
    "country_key",
    "delivery_flag",
    "email_key",
    "line_amount",
    "mdy_is_valid",
    "parse_id",
    "parse_id_or_fail",
    "parse_iso_or_fail",
    "parse_mdy",
    "parse_mdy_or_fail",
    "parse_price",
    "parse_price_or_fail",
    "payment_method",
    "phone_key",
    "utc_date",
]
