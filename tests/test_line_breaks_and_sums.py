"""Texts with line breaks, exact money sums, large Poisson means, forecasts of part years and feeds in folders."""

import os

import pytest

from orderlens import queries as q
from orderlens.functions.dates import parse_order_date
from orderlens.functions.numbers import coerce_decimal
from orderlens.operators.reports import category_window_reports, summary_at_least, summary_at_least_sql
from orderlens.plans.upsert import upsert_fact_sales
from orderlens.sources import tables
from tests.conftest import fresh_dir
from tests.helpers import assert_rows_equal


def test_a_final_line_break_is_no_number_or_date(spark):
    rows = spark.createDataFrame([("3\n", "2025-07-04T09:15\n"), ("3", "2025-07-04T09:15")], "n string, d string")
    got = rows.select(coerce_decimal("n"), parse_order_date("d").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(None, False), (3.0, True)]


def test_categories_with_line_breaks_stay_one_row(spark, scratch):
    folder = fresh_dir(scratch, "breaks")
    spark.createDataFrame([(1, "Kit\nchen", "2", "3")], tables.SALES_DIRTY_SCHEMA).write.parquet(os.path.join(folder, "sales_dirty.parquet"))
    assert [(r.category, r.total_value) for r in q.clean_sales_file(spark, folder).collect()] == [("Kit\nchen", 6.0)]
    assert [r.category for r in q.category_feature_table(spark, folder).collect()] == ["Kit\nchen"]


def test_sums_do_not_depend_on_row_order(spark):
    for values in ([0.38, 10.37, 14.44, 4.81], [4.81, 14.44, 10.37, 0.38]):
        lines = spark.createDataFrame([("a", v) for v in values], "category string, total_value double").coalesce(1)
        assert summary_at_least(lines, 30.0).count() == summary_at_least_sql(lines, 30.0).count() == 1
    totals = [(c, 0.1) for c in "abc"] + [("d", v) for v in (0.03, 0.03, 0.04)]
    rows = category_window_reports(spark.createDataFrame(totals, "category string, total_value double")).collect()
    assert {(r.rank_by_sales, r.above_avg) for r in rows} == {(1, 1)}


@pytest.mark.parametrize("stream,batch", [("stream_fact_sales", "build_fact_sales"), ("stream_monthly_revenue", "monthly_sales_mart")])
def test_streams_read_a_table_of_several_files(spark, scratch, small_dir, stream, batch):
    folder = fresh_dir(scratch, "folder-table")
    tables.sales_raw(spark, small_dir).repartition(4).write.parquet(os.path.join(folder, "sales_raw.parquet"))
    assert_rows_equal(getattr(q, stream)(spark, folder).collect(), getattr(q, batch)(spark, folder).collect())


def test_dedup_keeps_records_that_arrive_out_of_order(spark, scratch, small_dir):
    folder = fresh_dir(scratch, "late-files")
    tables.sales_raw(spark, small_dir).repartition(4).write.parquet(os.path.join(folder, "sales_raw.parquet"))
    got = q.stream_dedup_orders(spark, folder)
    assert got.count() == tables.sales_raw(spark, small_dir).select("order_id", "ingest_ts").distinct().count()
    with pytest.raises(FileNotFoundError):
        q.stream_dedup_orders(spark, fresh_dir(scratch, "nothing"))


def test_upsert_merges_a_batch_again_when_it_has_grown(spark, scratch, small_dir):
    raw, folder = tables.sales_raw(spark, small_dir), fresh_dir(scratch, "grown")
    half = raw.where("ingest_ts < TIMESTAMP_NTZ '2025-06-15 00:00:00'")
    upsert_fact_sales(half, folder + "/fact", folder + "/state")
    got = upsert_fact_sales(raw, folder + "/fact", folder + "/state")
    assert got.count() == raw.select("order_id").distinct().count()
