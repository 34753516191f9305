"""Golden results on the two small order-line samples and on edge cases."""

from __future__ import annotations

import datetime

import pytest

from orderlens.operators import cleaning, marts, profiling, reports, staff
from orderlens.sources.tables import SALES_DIRTY_SCHEMA

CLEAN_SAMPLE = [(1, "A", 10, 2), (2, "B", 15, 1), (3, "A", 7, 5), (4, "C", 20, 1), (5, "B", 12, 3)]
DIRTY_SAMPLE = [
    (1, "A", "10", "2"), (2, "B", "15", None), (3, "A", "7", "5"), (4, "C", "20", "1"),
    (5, "B", "12", "three"), (6, None, "9", "2"), (7, "A", None, "4"),
]


@pytest.fixture
def clean_lines(spark):
    df = spark.createDataFrame(CLEAN_SAMPLE, "id bigint, category string, price bigint, quantity bigint")
    return df.withColumn("total_value", df.price * df.quantity)


@pytest.fixture
def dirty(spark):
    return spark.createDataFrame(DIRTY_SAMPLE, SALES_DIRTY_SCHEMA)


@pytest.fixture
def complete(dirty):
    return cleaning.cleaned_complete_rows(dirty)


def test_clean_sample_sums_by_category(clean_lines):
    rows = reports.category_revenue_sum(clean_lines).collect()
    assert [(r.category, r.total_value) for r in rows] == [("A", 55), ("B", 51), ("C", 20)]
    assert reports.grand_total(clean_lines).collect()[0].total_revenue == 126.0


def test_dirty_sample_cleaning(dirty):
    rows = {r.id: r for r in cleaning.clean_export(dirty).collect()}
    assert rows[2].quantity is None and rows[2].total_value is None
    assert rows[5].quantity is None
    assert rows[6].category == "Unknown" and rows[6].total_value == 18.0
    assert rows[7].price is None
    assert rows[3].total_value == 35.0


def test_dirty_sample_profiles(dirty):
    before = {r.column_name: r.null_count for r in profiling.profile_nulls(dirty).collect()}
    after = {r.column_name: r.null_count for r in profiling.profile_nulls(cleaning.clean_export(dirty)).collect()}
    assert before == {"id": 0, "category": 1, "price": 1, "quantity": 1}
    assert after == {"id": 0, "category": 0, "price": 1, "quantity": 2, "total_value": 3}
    audit = profiling.cleaning_audit(dirty).collect()[0]
    assert (audit.rows_before, audit.rows_after) == (7, 4)


def test_threshold_reports(complete):
    assert [tuple(r) for r in reports.summary_at_least(complete, 30.0).collect()] == [("A", 55.0)]
    assert [tuple(r) for r in reports.summary_at_least(complete, 30.0, "A").collect()] == [("A", 55.0)]
    assert reports.summary_at_least(complete, 30.0, "C").collect() == []
    assert reports.summary_at_least(complete, 0.0, "").collect() == []


def test_window_reports(complete):
    rows = [tuple(r) for r in reports.category_window_reports(complete).collect()]
    assert rows == [
        ("A", 55.0, 93.0, 59.14, 1, 55.0, 31.0, 1),
        ("C", 20.0, 93.0, 21.51, 2, 75.0, 31.0, 0),
        ("Unknown", 18.0, 93.0, 19.35, 3, 93.0, 31.0, 0),
    ]


def test_feature_table_matches_recorded_output(complete):
    rows = sorted(tuple(r) for r in reports.category_feature_table(complete).collect())
    assert rows == [
        ("A", 2, 55.0, 27.5, 20.0, 35.0, 59.0),
        ("C", 1, 20.0, 20.0, 20.0, 20.0, 22.0),
        ("Unknown", 1, 18.0, 18.0, 18.0, 18.0, 19.0),
    ]


def _totals(spark, pairs):
    return spark.createDataFrame(pairs, "category string, total_value double")


def test_ties_share_rank_and_running_total_is_row_by_row(spark):
    rows = reports.category_window_reports(_totals(spark, [("A", 2.0), ("B", 2.0), ("C", 1.0)])).collect()
    assert [(r.category, r.rank_by_sales, r.running_total) for r in rows] == [
        ("A", 1, 2.0), ("B", 1, 4.0), ("C", 3, 5.0)
    ]


def test_zero_grand_total_gives_null_shares(spark):
    rows = reports.category_window_reports(_totals(spark, [("A", 5.0), ("B", -5.0)])).collect()
    assert all(r.percentage_of_total is None for r in rows)
    feat = reports.category_feature_table(_totals(spark, [("A", 5.0), ("B", -5.0)])).collect()
    assert all(r.revenue_share_pct is None for r in feat)


def test_frame_rules_versus_sql_rules(spark):
    df = _totals(spark, [(None, 5.0), ("A", None)])
    assert [tuple(r) for r in reports.category_revenue_sum(df).collect()] == [("A", 0.0)]
    assert [tuple(r) for r in reports.category_revenue_sum_sql(df).collect()] == [(None, 5.0), ("A", None)]


def test_count_counts_rows_but_average_skips_nulls(spark):
    row = reports.category_feature_table(_totals(spark, [("A", 10.0), ("A", None)])).collect()[0]
    assert (row.order_count, row.total_revenue, row.avg_order_value) == (2, 10.0, 10.0)


def test_whole_percent_shares_have_no_binary_noise(spark):
    rows = {r.category: r.revenue_share_pct
            for r in reports.category_feature_table(_totals(spark, [("A", 57.0), ("B", 43.0)])).collect()}
    assert rows == {"A": 57.0, "B": 43.0}


def test_inclusive_threshold_and_average(spark):
    df = _totals(spark, [("A", 30.0), ("B", 30.0), ("C", 30.0)])
    assert reports.summary_at_least(df, 30.0).count() == 3
    assert all(r.above_avg == 1 for r in reports.category_window_reports(df).collect())


def test_empty_input(spark):
    df = _totals(spark, [])
    assert reports.category_window_reports(df).collect() == []
    assert reports.grand_total(df).collect()[0].total_revenue == 0.0


def test_salary_sort_puts_nulls_last(spark):
    people = spark.createDataFrame(
        [(1, "x", "Ops", 1.0, datetime.date(2020, 1, 1)), (2, "y", "Ops", None, datetime.date(2020, 1, 1)),
         (3, "z", "Ops", 2.0, datetime.date(2020, 1, 1))],
        "employee_id bigint, full_name string, department string, salary double, hired_on date",
    )
    assert [r.salary for r in staff.employees_by_salary(people).collect()] == [2.0, 1.0, None]
    ranks = {r.employee_id: r.salary_rank for r in staff.salary_rank_in_department(people).collect()}
    assert ranks == {1: 2, 2: None, 3: 1}


def test_same_month_of_two_years_gives_two_rows(spark):
    raw = spark.createDataFrame(
        [(1, "2024-01-05", 10.0), (2, "2025-01-07", 20.0)], "order_id bigint, order_date string, total_value double"
    )
    for c in ("category", "region", "customer_segment"):
        raw = raw.withColumn(c, raw.order_date.substr(1, 0))
    raw = raw.withColumn("price", raw.total_value).withColumn("quantity", raw.order_id * 0 + 1)
    rows = marts.monthly_sales(marts.build_fact(raw)).collect()
    assert sorted((r.year, r.month, r.total_revenue) for r in rows) == [(2024, 1, 10.0), (2025, 1, 20.0)]


def test_running_total_ends_at_grand_total_and_layout_does_not_matter(spark, small_dir):
    from orderlens.sources import tables

    lines = cleaning.cleaned_complete_rows(tables.sales_dirty(spark, small_dir))
    one = reports.category_window_reports(lines.repartition(1)).collect()
    many = reports.category_window_reports(lines.repartition(7, "id")).collect()
    assert [r.category for r in one] == [r.category for r in many]
    assert one[-1].running_total == pytest.approx(one[-1].overall_total, rel=1e-12)
    assert sum(r.percentage_of_total for r in one) == pytest.approx(100.0, abs=0.01 * len(one))
    for a, b in zip(one, many):
        assert a.rank_by_sales == b.rank_by_sales and a.above_avg == b.above_avg
        assert a.category_total == pytest.approx(b.category_total, rel=1e-12)
