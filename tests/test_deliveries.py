"""Marts and profiles kept current delivery by delivery, over several deliveries, stops and repeats."""

from __future__ import annotations

import statistics

import duckdb
import pytest

from orderlens import queries_sql as sql
from orderlens.plans import bi_refresh, file_profiles, mart_changes, order_history
from orderlens.plans.order_history import orders_as_of
from orderlens.operators import quality
from orderlens.sources import tables
from orderlens.sources.files import write_csv
from tests.conftest import fresh_dir
from tests.helpers import assert_rows_equal


@pytest.fixture(scope="module")
def deliveries(spark, small_dir, scratch):
    """The feed in three deliveries by arrival, as CSV folders, with the rows that each adds."""
    raw, folder = tables.sales_raw(spark, small_dir), fresh_dir(scratch, "deliveries")
    parts = [raw.where("ingest_ts < '2024-09-01'"), raw.where("ingest_ts >= '2024-09-01' AND ingest_ts < '2025-06-01'"), raw.where("ingest_ts >= '2025-06-01'")]
    return [(f"d{i}", write_csv(part, f"{folder}/d{i}"), part) for i, part in enumerate(parts)]


def rebuilt(parts):
    con = duckdb.connect()
    con.register("arrived", parts.toArrow())
    con.execute("CREATE VIEW sales_raw AS SELECT * FROM arrived")
    return con.execute(sql.MARTS_OF_LATEST_VERSIONS_SQL).fetchall()


def test_marts_equal_a_rebuild_after_every_delivery(spark, deliveries, scratch, monkeypatch):
    monkeypatch.setattr(mart_changes, "IDS_PER_BLOCK", 100)
    state, seen = fresh_dir(scratch, "marts"), None
    for i, (name, path, part) in enumerate(deliveries):
        if i == 1:  # a run that stops before its record is written
            with monkeypatch.context() as m:
                m.setattr(mart_changes, "mart_differences", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    mart_changes.apply_delivery(spark, state, name, path)
        seen = part if seen is None else seen.union(part)
        for _ in range(2):  # the second time changes nothing
            mart_changes.apply_delivery(spark, state, name, path)
        assert_rows_equal(mart_changes.stored_marts(spark, state).collect(), rebuilt(seen))
    # The first delivery again under another name: its orders are known, so the marts stay.
    mart_changes.apply_delivery(spark, state, "again", deliveries[0][1])
    assert_rows_equal(mart_changes.stored_marts(spark, state).collect(), rebuilt(seen))


def test_only_touched_blocks_of_changes_are_read(spark, deliveries, scratch):
    state = fresh_dir(scratch, "blocks")
    mart_changes.apply_delivery(spark, state, "d0", deliveries[0][1])
    changes = spark.read.schema(mart_changes.CHANGES_SCHEMA).parquet(f"{state}/changes")
    late = deliveries[2][2].limit(3)
    plan = mart_changes.changed_orders(late, changes)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [block" in plan or "PartitionFilters: [isnotnull(block" in plan


def test_profile_adds_up_file_by_file(spark, small_dir, scratch):
    raw, store = tables.sales_raw(spark, small_dir), fresh_dir(scratch, "profile") + "/parts"
    early = raw.where("ingest_ts < '2025-01-01'").select("source_file").distinct()
    file_profiles.profile_files(raw.join(early, "source_file", "left_semi").select(*raw.columns), store)
    some = file_profiles.read_parts(spark, store).count()
    file_profiles.profile_files(raw, store)
    assert some < file_profiles.read_parts(spark, store).count() == len(raw.columns) * raw.select("source_file").distinct().count()
    exact = ["column_name", "non_null_count", "null_count", "min_number", "max_number", "max_length"]
    first = sorted(file_profiles.feed_profile(spark, store).collect())
    file_profiles.profile_files(raw, store, again=(raw.first().source_file,))
    again = sorted(file_profiles.feed_profile(spark, store).collect())
    assert [[r[c] for c in exact] for r in again] == [[r[c] for c in exact] for r in first]
    rows = raw.collect()
    for r in first:
        values = sorted(x[r.column_name] for x in rows if x[r.column_name] is not None)
        assert (r.non_null_count, r.null_count) == (len(values), len(rows) - len(values))
        assert abs(r.distinct_values - len(set(values))) <= max(1, 0.05 * len(set(values)))
        if isinstance(values[0], (int, float)):
            assert (r.min_number, r.max_number) == (values[0], values[-1])
            low, high = sum(v < r.median_number for v in values), sum(v <= r.median_number for v in values)
            assert low - 0.01 * len(values) <= len(values) / 2 <= high + 0.01 * len(values)
        assert r.max_length == (max(map(len, values)) if isinstance(values[0], str) else None)


def test_bad_dates_stop_a_load(spark, small_dir):
    raw = tables.sales_raw(spark, small_dir)
    bad = sum(r.records for r in bi_refresh.load_fact_checked_dates(raw, table="checked_probe").collect())
    assert bad > 0 and spark.table("checked_probe").count() == raw.count()
    bi_refresh.load_fact_checked_dates(raw.limit(100).where("false"), 0, "checked_probe")
    for limit in (0, bad - 1):
        with pytest.raises(ValueError, match=f"^{bad} order dates"):
            bi_refresh.load_fact_checked_dates(raw, limit, "checked_probe")
        assert spark.table("checked_probe").count() == 0
    bi_refresh.load_fact_checked_dates(raw, bad, "checked_probe")
    assert spark.table("checked_probe").count() == raw.count()


def test_history_reproduces_earlier_states_without_a_shuffle(spark, small_dir):
    import datetime

    raw = tables.sales_raw(spark, small_dir)
    history = order_history.store_order_history(raw, "history_probe", buckets=5)
    for day in ("2024-06-30", "2025-12-31", "2026-12-31"):
        known = quality.latest_order_versions(raw.where(f"ingest_ts <= '{day}'")).select("order_id", "quantity", "total_value")
        then = orders_as_of(history, datetime.datetime.fromisoformat(day)).select("order_id", "quantity", "total_value")
        assert_rows_equal(then.collect(), known.collect())
    deliveries = history.groupBy("order_id").count()
    joined = history.where("valid_to IS NULL").join(deliveries, "order_id")
    assert "Exchange" not in joined.hint("merge")._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")
    assert statistics.mean(r["count"] for r in deliveries.collect()) >= 1
