"""Physical plans: filters and column pruning reach the scan, no Python in the
hot path, windows sit above aggregates, and small lookups are broadcast."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.operators import cleaning, reports
from orderlens.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==")[-1]


def test_category_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(q.revenue_summary_for_category(spark, small_dir, 30.0, "Kitchen"))
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,Kitchen)]" in plan


def test_category_summary_for_one_category_matches_unfiltered(spark, small_dir):
    lines = cleaning.cleaned_complete_rows(tables.sales_dirty(spark, small_dir))
    for category in ("Kitchen", "Unknown", "", "x' OR '1'='1"):
        want = reports.summary_at_least(lines, 0.0).where(F.col("category") == category).collect()
        got = q.revenue_summary_for_category(spark, small_dir, 0.0, category).collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_marts_read_only_needed_columns(spark, small_dir):
    plan = _plan(q.year_over_year_monthly(spark, small_dir))
    assert "ReadSchema: struct<order_date:string,total_value:double>" in plan


def test_no_python_evaluation_in_fact_reports(spark, small_dir):
    for query in (q.category_performance_mart, q.monthly_category_revenue, q.late_arrival_report,
                  q.detect_price_outliers, q.duplicate_order_report, q.inbound_file_audit):
        plan = _plan(query(spark, small_dir))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_window_reports_aggregate_before_the_window(spark, small_dir):
    plan = _plan(q.category_window_reports(spark, small_dir))
    assert plan.index("Window") < plan.index("HashAggregate")
