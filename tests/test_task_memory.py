"""Compressed files hold very many rows in an input split, so no task may sort one before the rows have moved."""

from orderlens.operators import quality
from orderlens.plans import order_history
from orderlens.sources import tables
from orderlens.streaming import jobs


def _before_the_move(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[-1]


def test_latest_versions_are_sorted_after_the_move_only(spark, small_dir):
    assert "Sort" not in _before_the_move(quality.latest_order_versions(tables.sales_raw(spark, small_dir)))


def test_history_is_sorted_after_the_move_only(spark, small_dir):
    assert "Sort" not in _before_the_move(order_history.order_versions(tables.sales_raw(spark, small_dir), 8))


def test_repeated_deliveries_are_sorted_after_the_move_only(spark, small_dir):
    assert "Sort" not in _before_the_move(jobs.one_per_delivery(tables.sales_raw(spark, small_dir)))
