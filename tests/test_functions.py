"""Parsers, normalisers and keys on small hand-written values, including odd ones."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from quartermart.functions import (
    flag_inverted_range,
    flag_positive,
    normalize_category,
    parse_date,
    parse_flag,
    parse_int,
    parse_money,
    surrogate_key,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    got = one_col(spark, ["$1,250.00", "-$5", "€80", "", "1.250,50", "NaN", None, "n/a"], parse_money)
    assert got[:3] == [1250.0, -5.0, None]
    assert got[3] is None and got[4] == 1.2505 and math.isnan(got[5]) and got[6] is None and got[7] is None


def test_parse_flag_is_exact(spark):
    assert one_col(spark, ["t", "f", "T", "true", "", None, " t"], parse_flag) == [True, False, None, None, None, None, None]


def test_parse_int_truncates_and_bounds(spark):
    values = ["2", "2.0", "2.7", "-2.7", " 3 ", "x", "1e2", "2147483648", "", None, "+4", "1 night"]
    assert one_col(spark, values, parse_int) == [2, 2, 2, -2, 3, None, None, None, None, None, 4, None]


def test_parse_date(spark):
    values = ["2025-9-4", "2025-09-14 10:00", "2025", "2025-02-30", "14/09/2025", "31-12-2024", "", None, "2025-03"]
    want = [date(2025, 9, 4), date(2025, 9, 14), date(2025, 1, 1), None, None, None, None, None, date(2025, 3, 1)]
    assert one_col(spark, values, parse_date) == want


def test_normalize_room_type(spark):
    values = ["ENTIRE loft", "Private room in hotel", "Room in boutique hotel", "Camper/RV", None, "shared room", "Entire condo "]
    want = ["Entire place", "Private room", "Hotel room", "Camper/RV", None, "Shared room", "Entire place"]
    assert one_col(spark, values, normalize_category) == want


def test_flags(spark):
    assert one_col(spark, [3, 0, None], flag_positive, "int") == [True, False, False]
    df = spark.createDataFrame([(5, 2), (2, 2), (5, None)], "lo int, hi int")
    assert [r[0] for r in df.select(flag_inverted_range("lo", "hi")).collect()] == [True, False, False]


def test_surrogate_key_is_the_md5_prefix(spark):
    df = spark.createDataFrame([("alderport", "Harbour I"), ("lisbon", "Alfama")], "city string, name string")
    assert [r[0] for r in df.select(surrogate_key("city", "name")).collect()] == [740841723341969353, 578333030361355585]


@pytest.mark.parametrize("parts", [2, 7])
def test_surrogate_key_ignores_partitioning(spark, parts):
    df = spark.range(200).select(F.lit("c").alias("city"), F.col("id").cast("string").alias("name"))
    a = {tuple(r) for r in df.select("name", surrogate_key("city", "name")).collect()}
    b = {tuple(r) for r in df.repartition(parts).select("name", surrogate_key("city", "name")).collect()}
    assert a == b and len({k for _, k in a}) == 200


def test_parse_int_trims_tabs_and_newlines_alike(spark):
    assert one_col(spark, ["\t3", "3\n", " 3", "\t2.5 ", "\t"], parse_int) == [3, 3, 3, 2, None]


def test_parse_date_needs_a_four_digit_unsigned_year(spark):
    values = ["20245-01-01", "+2025-01-01", "-2025-01-01", "202-01-01", "\t2025-01-01", "2025-01-01T", "2025-1-1 junk", "2025-01-"]
    want = [None, None, None, None, date(2025, 1, 1), date(2025, 1, 1), date(2025, 1, 1), None]
    assert one_col(spark, values, parse_date) == want


def test_parse_double_accepts_decimal_text_only(spark):
    from quartermart.functions import parse_double

    values = ["4.87", " 5 ", "1e3", ".5", "5.", "12.5d", "0x1p3", "1_000", "-", "", "INF", "+nan"]
    got = one_col(spark, values, parse_double)
    assert got == [4.87, 5.0, 1000.0, 0.5, 5.0, None, None, None, None, None, float("inf"), None]
