"""Cleaning expressions on hand-written values, including odd ones."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlark.functions import (
    bounded_amount,
    clean_text,
    contains_markers,
    feed_date,
    grouped_integer,
    grouped_integer_text,
    hash_key,
    is_null_or_zero_text,
    last_token,
    lenient_number,
    md5_concat,
    period_from_name,
    strict_double,
    strip_commas,
)
from ledgerlark.functions.dates import day_month_year


def one(spark, value, expr, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr(F.col("x")).alias("y")).collect()[0]["y"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1.234.567", 1234567),
        ("1,234,567", 1234567),
        ("1 234 567", 1234567),
        ("-200", -200),
        ("12.0", 120),
        ("123.0", 1230),
        (" 1 000 ", 1000),
        ("0", 0),
        ("(500)", None),
        ("-", None),
        ("", None),
        (None, None),
        ("1e5", None),
        ("١٢", None),
        ("0" * 40 + "7", 7),
    ],
)
def test_grouped_integer(spark, text, expected):
    got = one(spark, text, grouped_integer)
    assert (None if got is None else int(got)) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1000000000000000", 10**15),
        ("-1000000000000000", -(10**15)),
        ("1000000000000001", None),
        ("2000000000000000", None),
        ("9" * 40, None),
        ("12", 12),
    ],
)
def test_bounded_amount(spark, text, expected):
    got = one(spark, text, lambda c: bounded_amount(grouped_integer_text(c)))
    assert (None if got is None else int(got)) == expected


@pytest.mark.parametrize("text,expected", [(None, True), ("", True), ("0", True), ("-0", True), ("0.0", True), ("(5)", True), ("5", False), ("9" * 40, False)])
def test_null_or_zero(spark, text, expected):
    assert one(spark, text, lambda c: is_null_or_zero_text(grouped_integer_text(c))) is expected


def test_clean_text(spark):
    assert one(spark, "  Cash \t　", clean_text) == "Cash"
    assert one(spark, "   ", lambda c: clean_text(c, blank_to_null=True)) is None
    assert one(spark, "a b", clean_text) == "a b"


@pytest.mark.parametrize(
    "name,expected",
    [("bs_20250930.xlsx", 20250930), ("x_2025093012.xlsx", 20250930), ("x_00000000.xlsx", 0), ("báo cáo.xlsx", None), ("a1234567b.xlsx", None)],
)
def test_period_from_name(spark, name, expected):
    assert one(spark, name, period_from_name) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Mon, 13 May 2024 06:30:00 +0700", dt.date(2024, 5, 13)),
        ("Sun, 01 Dec 2025 23:59:59 -0500", dt.date(2025, 12, 1)),
        ("Tue, 1 Oct 2024 00:00:01 +0000", dt.date(2024, 10, 1)),
        ("garbage", None),
    ],
)
def test_feed_date(spark, text, expected):
    assert one(spark, text, feed_date) == expected


def test_day_month_year(spark):
    assert one(spark, "5/3/2024", day_month_year) == dt.date(2024, 3, 5)
    assert one(spark, "15/11/2024", day_month_year) == dt.date(2024, 11, 15)
    assert one(spark, "", day_month_year) is None
    assert one(spark, "31/02/2024", day_month_year) is None


def test_hash_keys(spark):
    df = spark.createDataFrame([("a", None, 1)], "p string, q string, r int")
    got = df.select(hash_key("p", "q", "r").alias("k"), md5_concat("p", "r").alias("m")).collect()[0]
    assert got["k"] == hashlib.md5("a|None|1".encode()).hexdigest()
    assert got["m"] == hashlib.md5("a1".encode()).hexdigest()


def test_numbers_from_pages(spark):
    assert one(spark, " 6.533 ", strict_double) == pytest.approx(6.533)
    assert one(spark, "1,234.5", strict_double) == pytest.approx(1234.5)
    assert one(spark, "+0.050", lambda c: strict_double(c, delete="+,")) == pytest.approx(0.05)
    assert one(spark, "-", strict_double) is None
    assert one(spark, "1d", strict_double) is None
    assert one(spark, "1.234", lenient_number) == pytest.approx(1.234)
    assert one(spark, "(500)", lenient_number) is None
    assert one(spark, "150,000", strip_commas) == "150000"
    assert one(spark, "   ", strip_commas) == ""
    assert one(spark, "", strip_commas) is None


def test_last_token(spark):
    assert one(spark, "Vietnam  10Y ", last_token) == "10Y"
    assert one(spark, "", last_token) is None


def test_markers(spark):
    rows = [
        (["CHỈ TIÊU", None, "MÃ SỐ", "Số cuối kỳ"],),
        (["Chỉ tiêu", "Mã số"],),
        # decomposed (NFD) text does not match the composed markers
        (["Chỉ tiêu", "Mã số", "Số cuối kỳ"],),
    ]
    df = spark.createDataFrame(rows, "cells array<string>")
    got = [r[0] for r in df.select(contains_markers("cells", ["chỉ tiêu", "mã số", "số cuối kỳ"])).collect()]
    assert got == [True, False, False]
