"""Column expressions: dates, recoding, stripping, whole numbers, names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions.dates import month_first_date
from feedloom.functions.numbers import whole_number
from feedloom.functions.text import GENDER_CODES, recode, rename_names, standardize_name, strip
from feedloom.functions.time import wall_clock

DATE_CASES = [
    # input, strict, lenient
    ("04-10-2018", dt.date(2018, 4, 10), dt.date(2018, 4, 10)),
    ("9/21/2020", dt.date(2020, 9, 21), dt.date(2020, 9, 21)),
    ("2/29/2020", dt.date(2020, 2, 29), dt.date(2020, 2, 29)),
    ("04/10/2018 08:30", dt.date(2018, 4, 10), dt.date(2018, 4, 10)),
    ("12/5/2020", None, dt.date(2020, 12, 5)),
    ("1/5/2020", None, dt.date(2020, 1, 5)),
    ("1/5/20", None, None),
    ("02/30/2020", None, None),
    ("2/29/2023", None, None),
    ("13/01/2020", None, None),
    ("2020-01-05", None, None),
    ("", None, None),
    (" ", None, None),
    ("unknown", None, None),
    (" 9/21/2020", None, None),
    ("1-1-202012", None, None),
    (None, None, None),
]


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,strict,lenient", DATE_CASES)
def test_dates(spark, text, strict, lenient):
    assert _one(spark, lambda c: month_first_date(c, lenient=False), text) == strict
    assert _one(spark, lambda c: month_first_date(c, lenient=True), text) == lenient


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)), st.booleans(), st.booleans())
def test_date_format_then_parse_round_trips(spark, day, slash, pad):
    sep = "/" if slash else "-"
    m, d = (f"{day.month:02d}", f"{day.day:02d}") if pad else (str(day.month), str(day.day))
    text = f"{m}{sep}{d}{sep}{day.year:04d}"
    assert _one(spark, lambda c: month_first_date(c, lenient=True), text) == day
    strict = _one(spark, lambda c: month_first_date(c, lenient=False), text)
    assert strict is None or strict == day


@pytest.mark.parametrize("raw,out", [
    ("Male", "M"), ("MALE", "M"), ("male", "M"), ("Female", "F"), ("female", "F"), (None, ""),
    ("m", "m"), ("X", "X"), (" Male", " Male"), ("Other", "Other"), ("Female ", "Female "), ("", ""),
])
def test_recode(spark, raw, out):
    assert _one(spark, lambda c: recode(c, GENDER_CODES, ""), raw) == out


@pytest.mark.parametrize("pattern,raw,out", [
    ("policy", "policy3", "3"), ("policy", "Policy3", "Policy3"), ("policy", "policy1policy2", "12"),
    (" Meeting", "Video Meeting", "Video"), (" Meeting", "Video Meeting Meeting", "Video"),
    (" Meeting", " Meeting", ""), (".", "a.b", ""), ("Segment", None, None), ("Segment", "Segment 3", " 3"),
])
def test_strip(spark, pattern, raw, out):
    assert _one(spark, lambda c: strip(c, pattern), raw) == out


def test_strip_is_not_idempotent(spark):
    once = _one(spark, lambda c: strip(c, "policy"), "polpolicyicy")
    assert once == "policy"
    assert _one(spark, lambda c: strip(c, "policy"), once) == ""


@pytest.mark.parametrize("raw,out", [
    ("12.5", Decimal(13)), ("-12.5", Decimal(-13)), (" 12 ", Decimal(12)), ("1e3", Decimal(1000)),
    ("0012", Decimal(12)), ("2.5E4", Decimal(25000)), ("-0.4", Decimal(0)), ("9" * 38, Decimal("9" * 38)),
    ("abc", None), ("1,000", None), ("9" * 39, None), ("C-12", None), ("", None), (" ", None), ("\t5", None),
    ("5.", None), (".5", None), ("N/A", None), (None, None), ("99999999999999999999999999999999999999.5", None),
])
def test_whole_number(spark, raw, out):
    assert _one(spark, whole_number, raw) == out


def test_wall_clock_is_zone_local_and_whole_seconds(spark):
    at = dt.datetime(2024, 7, 20, 2, 30, 45, 678901, tzinfo=dt.timezone.utc)
    got = spark.range(1).select(wall_clock(at, "America/Argentina/Buenos_Aires").alias("t")).first()["t"]
    assert got == dt.datetime(2024, 7, 19, 23, 30, 45)


@pytest.mark.parametrize("names,mapping,out", [
    (["a", "b"], {"q": "r"}, ["a", "b"]),
    (["a", "b"], {"A": "z"}, ["z", "b"]),
    (["a", "b"], {"a": "x", "x": "y"}, ["y", "b"]),
])
def test_rename_names(names, mapping, out):
    assert rename_names(names, mapping) == out


@pytest.mark.parametrize("name,out", [("Unit  Price", "UNIT__PRICE"), (" e-mail.addr", "_E-MAIL.ADDR"),
                                      ("Customer ID", "CUSTOMER_ID")])
def test_standardize_name(name, out):
    assert standardize_name(name) == out


@given(st.text(max_size=20))
def test_standardize_name_is_idempotent(name):
    assert standardize_name(standardize_name(name)) == standardize_name(name)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="0123456789/- :aX", max_size=14), min_size=1, max_size=40))
def test_strict_dates_agree_with_lenient(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(month_first_date("v", lenient=False).alias("s"), month_first_date("v", lenient=True).alias("l"))
    for r in rows.collect():
        assert r["s"] is None or r["s"] == r["l"]


def test_whole_number_edges(spark):
    from feedloom.functions.numbers import whole_number
    texts = ["12\n", "0e50", "-0.0E99", " 12 ", "1e2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", whole_number("t").alias("n")).collect()
    assert {r["t"]: None if r["n"] is None else int(r["n"]) for r in rows} == {"12\n": None, "0e50": 0, "-0.0E99": 0, " 12 ": 12, "1e2": 100}
