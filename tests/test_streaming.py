"""Streaming jobs: files arrive in several deliveries, the job stops and restarts,
and the final result equals the batch query over the whole table."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from orderlens import queries as q
from orderlens.operators import marts, quality
from orderlens.sources import tables
from orderlens.streaming import jobs
from tests.conftest import fresh_dir
from tests.helpers import assert_rows_equal

DELIVERIES = 4


@pytest.fixture
def landing(scratch, small_dir):
    """A landing folder and a function that delivers the next chunk of the feed as a file."""
    table = pq.read_table(tables.table_path(small_dir, "sales_raw"))
    folder = fresh_dir(scratch, "landing")
    step = -(-table.num_rows // DELIVERIES)
    chunks = [table.slice(i * step, step) for i in range(DELIVERIES)]
    state = {"next": 0}

    def deliver(n: int = 1) -> None:
        for _ in range(n):
            i = state["next"]
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            pq.write_table(chunks[i], path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
            state["next"] += 1

    return folder, deliver


def _run_twice(spark, scratch, landing, job):
    folder, deliver = landing
    feed = jobs.Feed(folder, max_files_per_trigger=1)
    loc = jobs.StreamLocation(fresh_dir(scratch, "out"), fresh_dir(scratch, "chk"))
    deliver(2)
    job(spark, feed, loc)
    deliver(DELIVERIES - 2)
    return job(spark, feed, loc)


def test_stream_fact_equals_batch_fact(spark, scratch, small_dir, landing):
    out = _run_twice(spark, scratch, landing, jobs.stream_fact_sales)
    assert_rows_equal(out.collect(), marts.build_fact(tables.sales_raw(spark, small_dir)).collect())


@pytest.mark.parametrize("job,batch", [
    (jobs.stream_monthly_revenue, q.monthly_sales_mart),
    (jobs.stream_category_performance, q.category_performance_mart),
    (jobs.stream_region_segment_mart, q.region_segment_mart),
])
def test_stream_marts_equal_batch_marts(spark, scratch, small_dir, landing, job, batch):
    out = _run_twice(spark, scratch, landing, job)
    expected = batch(spark, small_dir)
    assert out.columns == expected.columns
    assert_rows_equal(out.collect(), expected.collect())


def test_stream_dedup_keeps_distinct_rows(spark, scratch, small_dir, landing):
    out = _run_twice(spark, scratch, landing, jobs.stream_dedup_orders)
    assert_rows_equal(out.collect(), tables.sales_raw(spark, small_dir).distinct().collect())


def test_stream_on_time_counts_and_late_side_table(spark, scratch, small_dir, landing):
    folder, deliver = landing
    feed = jobs.Feed(folder, max_files_per_trigger=1)
    loc = jobs.StreamLocation(fresh_dir(scratch, "out"), fresh_dir(scratch, "chk"))
    deliver(1)
    jobs.stream_on_time_daily_revenue(spark, feed, loc)
    deliver(DELIVERIES - 1)
    daily = jobs.stream_on_time_daily_revenue(spark, feed, loc)
    expected = q.stream_on_time_daily_revenue(spark, small_dir)
    assert_rows_equal(daily.collect(), expected.collect())
    late = spark.read.parquet(loc.out("late"))
    assert late.count() == sum(r.late_records for r in daily.collect())


def test_stream_validation_routes_each_record_once(spark, scratch, small_dir, landing):
    out = _run_twice(spark, scratch, landing, jobs.stream_ingest_validation)
    expected = quality.validation_result(quality.with_validation(tables.sales_raw(spark, small_dir)))
    assert_rows_equal(out.collect(), expected.collect())


def test_a_replayed_micro_batch_replaces_its_own_output(spark, scratch, small_dir):
    batch = tables.sales_raw(spark, small_dir).limit(100)
    out = fresh_dir(scratch, "routed")
    outputs = {os.path.join(out, "all"): lambda b: b, os.path.join(out, "dated"): lambda b: b.where("order_date IS NOT NULL")}
    for _ in range(2):  # the same batch id written twice, as after a failure
        jobs.write_routed_batch(batch, 7, outputs)
    jobs.write_routed_batch(batch.limit(10), 8, outputs)
    assert spark.read.parquet(os.path.join(out, "all")).count() == 110
    assert spark.read.parquet(os.path.join(out, "all")).where("batch = 7").count() == 100
