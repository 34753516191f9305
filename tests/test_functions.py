"""Column functions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from orderlens.functions import (
    coerce_decimal,
    fill_missing_category,
    normalize_label,
    order_month,
    order_year,
    parse_order_date,
    percent,
    round_half_away,
    round_half_even,
    text_issue,
)
from orderlens.functions.dates import clamp_date, iso_date


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_order_dates_parse_strictly(spark):
    texts = ["2025-03-04", "2024-02-29", "2025-07-04T09:15:00", "2025-07-04 09:15", "2025-02-30",
             "2025-13-01", "31/12/2024", "2024-3-7", " 2024-08-09", "", "n/a", None, "20240517",
             "2025-07-04T25:00:00", "２０２５-01-01", "0000-01-01", "2025-00-10", "2025-01-00",
             "2025-01-01T10:00junk", "2025-01-01T"]
    rows = _one_col(spark, texts).select(
        parse_order_date("v").alias("d"), order_year("v").alias("y"), order_month("v").alias("m")
    ).collect()
    got = [(r.d, r.y, r.m) for r in rows]
    assert got[0] == (datetime.date(2025, 3, 4), 2025, 3)
    assert got[1] == (datetime.date(2024, 2, 29), 2024, 2)
    assert got[2] == (datetime.date(2025, 7, 4), 2025, 7)
    assert got[3] == (datetime.date(2025, 7, 4), 2025, 7)
    assert all(g == (None, None, None) for g in got[4:])


def test_decimal_text_coercion(spark):
    cases = {
        " 2 ": 2.0, "2.5": 2.5, "1e3": 1000.0, "-4": -4.0, "+3.25": 3.25, "2.5e-1": 0.25,
        "three": None, "1d": None, "0x1p3": None, "NaN": None, "inf": None, "1,5": None,
        "$19.99": None, "１２": None, "٣٫٥": None, "": None, "   ": None, None: None, "1.234.56": None,
    }
    rows = _one_col(spark, list(cases)).select("v", coerce_decimal("v").alias("x")).collect()
    assert {r.v: r.x for r in rows} == cases


def test_text_issue_labels(spark):
    rows = _one_col(spark, [None, "", "  ", "three", "12"]).select(text_issue("v").alias("i")).collect()
    assert [r.i for r in rows] == ["missing", "missing", "missing", "unparseable", None]


def test_missing_category_markers(spark):
    values = [None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None",
              "   ", "NONE", "null  ", "Kitchen", " Kitchen"]
    rows = _one_col(spark, values).select(fill_missing_category("v").alias("c")).collect()
    got = [r.c for r in rows]
    assert got[:10] == ["Unknown"] * 10
    assert got[10:] == ["   ", "NONE", "null  ", "Kitchen", " Kitchen"]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (1.015,)], "x double")
    rows = df.select(round_half_away("x", 2).alias("a"), round_half_even("x", 2).alias("e")).collect()
    assert [r.a for r in rows[:2]] == [0.13, -0.13]
    assert [r.e for r in rows[:2]] == [0.12, -0.12]


def test_percent_is_null_on_zero_total(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (1.0, 3.0)], "a double, b double")
    rows = df.select(percent("a", "b").alias("p")).collect()
    assert [r.p for r in rows] == [None, None, 33.33]


def test_normalize_label_handles_case_space_and_unicode_form(spark):
    values = ["Café & Thé", "Café & Thé", " CAFÉ & THÉ ", "Café  & Thé", None]
    rows = _one_col(spark, values).select(normalize_label(F.col("v")).alias("n")).collect()
    got = [r.n for r in rows]
    assert got[0] == got[1] == got[2] == "café & thé"
    assert got[3] != got[0]
    assert got[4] is None


def test_iso_date_and_clamp(spark):
    df = spark.createDataFrame([(2024, 12, 28), (2025, 6, 1), (2026, 1, 3)], "y int, m int, d int")
    rows = df.select(
        iso_date(F.col("y"), F.col("m"), F.col("d")).alias("s"),
        clamp_date(F.make_date("y", "m", "d"), "2025-01-01", "2025-12-31").alias("c"),
        clamp_date(F.lit(None).cast("date"), "2025-01-01", "2025-12-31").alias("n"),
    ).collect()
    assert [r.s for r in rows] == ["2024-12-28", "2025-06-01", "2026-01-03"]
    assert [r.c for r in rows] == [datetime.date(2025, 1, 1), datetime.date(2025, 6, 1),
                                   datetime.date(2025, 12, 31)]
    assert all(r.n is None for r in rows)
