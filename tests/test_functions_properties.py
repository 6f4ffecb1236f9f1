"""Column functions against plain Python implementations on random and
odd text (Hypothesis), evaluated by Spark in one batch per property."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions import email_key, parse_id, parse_mdy, parse_price, phone_key

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def py_mdy(s):
    if s is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        return None
    m, d, y = (int(x) for x in s.split("/"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def py_id(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_price(s):
    if s is None:
        return None
    t = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("1e8") else None


def py_phone(s):
    if s is None:
        return None
    d = re.sub(r"[^0-9]", "", s)
    if len(d) == 11 and d.startswith("1"):
        d = d[1:]
    return d or None


def py_email(s):
    if s is None:
        return None
    t = s.strip().lower()
    return t or None


dates = st.one_of(
    st.none(),
    st.builds(lambda m, d, y, pad: (f"{m:02d}/{d:02d}/{y}" if pad else f"{m}/{d}/{y}"),
              st.integers(0, 13), st.integers(0, 32), st.integers(1000, 9999), st.booleans()),
    st.text(alphabet="0123456789/ -", max_size=12),
)
ids = st.one_of(st.none(), st.integers(-(2**33), 2**33).map(str),
                st.builds(lambda n, pad: " " * pad + str(n).zfill(6), st.integers(0, 10**6), st.integers(0, 2)),
                st.text(alphabet="0123456789+-. x", max_size=8))
prices = st.one_of(st.none(), st.decimals(min_value=-10**9, max_value=10**9, places=3, allow_nan=False).map(str),
                   st.text(alphabet="0123456789.-", max_size=10))
phones = st.one_of(st.none(), st.text(alphabet="0123456789()+- .", max_size=16))
emails = st.one_of(st.none(), st.text(alphabet="AbC@x. \t", max_size=10))


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn("v").alias("o")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(dates, min_size=1, max_size=40))
def test_parse_mdy(spark, values):
    assert _column(spark, values, parse_mdy) == [py_mdy(v) for v in values]


@SETTINGS
@given(st.lists(ids, min_size=1, max_size=40))
def test_parse_id(spark, values):
    assert _column(spark, values, parse_id) == [py_id(v) for v in values]


@SETTINGS
@given(st.lists(prices, min_size=1, max_size=40))
def test_parse_price(spark, values):
    assert _column(spark, values, parse_price) == [py_price(v) for v in values]


@SETTINGS
@given(st.lists(phones, min_size=1, max_size=40))
def test_phone_key(spark, values):
    assert _column(spark, values, phone_key) == [py_phone(v) for v in values]


@SETTINGS
@given(st.lists(emails, min_size=1, max_size=40))
def test_email_key(spark, values):
    assert _column(spark, values, email_key) == [py_email(v) for v in values]
