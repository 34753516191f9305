"""Jobs that write: CSV folders, catalog tables, month partitions and incremental merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.operators import marts, quality, reports
from orderlens.plans import bi_refresh, dirty_export, upsert
from orderlens.sources import tables
from orderlens.sources.catalog import replace_table, run_sql
from orderlens.sources.files import read_csv, write_csv
from tests.conftest import fresh_dir
from tests.helpers import assert_rows_equal


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    rows = [(1, 'comma, inside'), (2, 'say "hi"'), (3, "  outer spaces  "), (4, ""), (5, None), (6, "ünï ©ödé")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    path = os.path.join(fresh_dir(scratch, "csv"), "out")
    write_csv(df, path)
    write_csv(df, path)  # a rerun replaces the folder
    back = read_csv(spark, path, "id bigint, text string")
    # CSV has one spelling for "no value": empty text comes back as NULL.
    expected = [(i, None if t == "" else t) for i, t in rows]
    assert sorted(tuple(r) for r in back.collect()) == expected


def test_replace_table_replaces_rows_and_schema(spark):
    replace_table(spark.createDataFrame([(1, "a")], "x bigint, y string"), "replace_probe")
    t = replace_table(spark.createDataFrame([(2.5,), (3.5,)], "z double"), "replace_probe")
    assert t.columns == ["z"]
    assert sorted(r.z for r in spark.table("replace_probe").collect()) == [2.5, 3.5]


def test_bound_parameters_are_literal(spark):
    # A made-up category that looks like SQL, to show it is compared as plain text.
    replace_table(spark.createDataFrame([("x' OR '1'='1", 1.0), ("y", 2.0)], "category string, v double"),
                  "param_probe")
    rows = run_sql(spark, "SELECT category FROM param_probe WHERE category = ?", ["x' OR '1'='1"]).collect()
    assert [r.category for r in rows] == ["x' OR '1'='1"]


def test_month_partition_rebuild_touches_one_month(spark, small_dir, scratch):
    raw = tables.sales_raw(spark, small_dir)
    path = os.path.join(fresh_dir(scratch, "fact"), "fact")
    counts = {(r.year, r.month): r.rows for r in bi_refresh.write_fact_by_month(raw, path).collect()}
    assert sum(counts.values()) == raw.count()
    other_months = "NOT (year <=> 2024 AND month <=> 5)"
    before = bi_refresh.read_fact_folder(spark, path).where(other_months).collect()
    # Rebuild May 2024 from a feed that lost half of that month's rows.
    fewer = raw.where(~(F.col("order_date").startswith("2024-05") & (F.col("order_id") % 2 == 0)))
    rebuilt = bi_refresh.rebuild_fact_month(fewer, path, 2024, 5)
    expected = marts.build_fact(fewer).where("year = 2024 AND month = 5")
    assert_rows_equal(rebuilt.collect(), expected.collect())
    after = bi_refresh.read_fact_folder(spark, path).where(other_months).collect()
    assert_rows_equal(after, before)
    # A month with no rows in the feed ends empty.
    none = raw.where(~F.col("order_date").startswith("2024-06"))
    assert bi_refresh.rebuild_fact_month(none, path, 2024, 6).count() == 0
    assert bi_refresh.read_fact_folder(spark, path).where("year <=> 2024 AND month <=> 6").count() == 0


def test_stopped_month_rebuild_leaves_a_whole_month(spark, small_dir, scratch, monkeypatch):
    raw = tables.sales_raw(spark, small_dir)
    path = os.path.join(fresh_dir(scratch, "fact"), "fact")
    bi_refresh.write_fact_by_month(raw, path)
    month = "year = 2024 AND month = 5"
    versions = [raw, raw.where("order_id % 2 = 0"), raw.where("order_id % 3 = 0"), raw.where("false"), raw]
    for old, new in zip(versions, versions[1:]):
        whole = [marts.build_fact(v).where(month).collect() for v in (old, new)]
        # A task fails while the new rows are written.
        failing = new.withColumn("price", F.when(F.rand(1) < 2, F.raise_error(F.lit("stopped")).cast("double")))
        if whole[1]:
            with pytest.raises(Exception, match="stopped"):
                bi_refresh.rebuild_fact_month(failing, path, 2024, 5)
        assert_rows_equal(bi_refresh.read_fact_folder(spark, path).where(month).collect(), whole[0])
        # The job ends after writing and before publishing.
        with monkeypatch.context() as m:
            m.setattr(bi_refresh, "_publish_month", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                bi_refresh.rebuild_fact_month(new, path, 2024, 5)
        assert_rows_equal(bi_refresh.read_fact_folder(spark, path).where(month).collect(), whole[0])
        assert_rows_equal(bi_refresh.rebuild_fact_month(new, path, 2024, 5).collect(), whole[1])
    assert bi_refresh.read_fact_folder(spark, path).count() == raw.count()


def test_failed_replacement_keeps_the_table(spark):
    first = replace_table(spark.range(5).toDF("x"), "kept_probe").collect()
    for bad, accept in ((spark.range(9).select(F.raise_error(F.lit("no")).cast("bigint").alias("x")), None), (spark.range(9).toDF("x"), lambda: 1 / 0)):
        with pytest.raises(Exception, match="no|division"):
            replace_table(bad, "kept_probe", accept=accept)
        assert_rows_equal(spark.table("kept_probe").collect(), first)
    # A table may be computed from itself.
    assert replace_table(spark.table("kept_probe").where("x > 2"), "kept_probe").count() == 2


def test_bucketed_table_groups_without_a_shuffle(spark, small_dir):
    stored = replace_table(tables.sales_raw(spark, small_dir), "bucket_probe", buckets=(8, "order_id"))
    for report in (quality.latest_order_versions(stored), stored.groupBy("order_id").count()):
        assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()
    assert quality.latest_order_versions(stored).count() == tables.sales_raw(spark, small_dir).select("order_id").distinct().count()


def test_upsert_resumes_and_ignores_batch_split(spark, small_dir, scratch):
    raw = tables.sales_raw(spark, small_dir)
    expected = quality.latest_order_versions(raw).select(*upsert.UPSERT_COLUMNS[:1]).count()
    truth = upsert.latest_per_order(upsert.fact_versions(raw))

    base = fresh_dir(scratch, "upsert")
    # Stop after the first three arrival months, then resume.
    first = raw.where(F.date_format("ingest_ts", "yyyy-MM") <= "2024-03")
    upsert.upsert_fact_sales(first, f"{base}/a/fact", f"{base}/a/state", max_rows_per_merge=1)
    resumed = upsert.upsert_fact_sales(raw, f"{base}/a/fact", f"{base}/a/state", max_rows_per_merge=1)
    assert resumed.count() == expected
    assert_rows_equal(resumed.collect(), truth.collect())

    # Quarterly batches give the same final table.
    quarters = F.concat(F.year("ingest_ts").cast("string"), F.lit("-Q"), F.quarter("ingest_ts").cast("string"))
    other = upsert.upsert_fact_sales(raw, f"{base}/b/fact", f"{base}/b/state", batch_key=quarters,
                                     max_rows_per_merge=1)
    assert_rows_equal(other.collect(), truth.collect())

    # Catching up in merged groups of pending batches gives the same table too.
    grouped = upsert.upsert_fact_sales(raw, f"{base}/c/fact", f"{base}/c/state", max_rows_per_merge=1500)
    assert_rows_equal(grouped.collect(), truth.collect())


def test_dirty_export_chain_rerun_is_stable(spark, small_dir):
    first = {r.output: r.rows for r in q.dirty_export_to_reports(spark, small_dir).collect()}
    second = {r.output: r.rows for r in q.dirty_export_to_reports(spark, small_dir).collect()}
    assert first == second
    assert first["cleaned_all"] == tables.sales_dirty(spark, small_dir).count()
    assert first["cleaned_complete"] == first["sales_table"]
    assert first["window_reports"] == first["feature_table"]


def test_clean_sales_file_writes_both_outputs(spark, small_dir, scratch):
    out = fresh_dir(scratch, "clean")
    paths = dirty_export.clean_sales_file(tables.sales_dirty(spark, small_dir), out)
    everything = dirty_export.read_cleaned(spark, paths["cleaned_all"])
    complete = dirty_export.read_cleaned(spark, paths["cleaned_complete"])
    assert everything.count() == tables.sales_dirty(spark, small_dir).count()
    assert complete.count() == everything.where("price IS NOT NULL AND quantity IS NOT NULL").count()
    profile = spark.read.option("header", "true").csv(paths["clean_profile"])
    rows = {(r.measure, r.column_name): int(r.value) for r in profile.collect()}
    assert rows[("rows", "before")] == everything.count()
    assert rows[("rows", "after")] == complete.count()


def test_refresh_is_repeatable_and_reconciles(spark, small_dir):
    first = sorted(tuple(r) for r in q.refresh_bi_marts(spark, small_dir).collect())
    second = sorted(tuple(r) for r in q.refresh_bi_marts(spark, small_dir).collect())
    assert first == second
    totals = {r[0]: r for r in first}
    assert totals["sales_raw_stage"][1] == totals["fact_sales"][1]
    assert all(r.matches for r in q.mart_reconciliation(spark, small_dir).collect())


def test_ingest_splits_every_record_once(spark, small_dir):
    result = q.ingest_sales_raw(spark, small_dir)
    n = tables.sales_raw(spark, small_dir).count()
    assert result.count() == n
    assert spark.table("orders_clean").count() + spark.table("orders_quarantine").count() == n
    assert spark.table("orders_clean").count() == result.where("valid").count()


def test_upsert_reapplies_a_batch_cut_off_before_its_commit(spark, small_dir, scratch):
    raw = tables.sales_raw(spark, small_dir)
    truth = upsert.latest_per_order(upsert.fact_versions(raw))
    base = fresh_dir(scratch, "upsert-crash")
    first = raw.where(F.date_format("ingest_ts", "yyyy-MM") <= "2024-02")
    upsert.upsert_fact_sales(first, f"{base}/fact", f"{base}/state", max_rows_per_merge=1)
    # The next month's rows reach the fact folder, but the job stops before logging the batch.
    march = raw.where(F.date_format("ingest_ts", "yyyy-MM") == "2024-03")
    upsert.merge_batch(spark, upsert.fact_versions(march), f"{base}/fact", f"{base}/state/stage/crash")
    resumed = upsert.upsert_fact_sales(raw, f"{base}/fact", f"{base}/state")
    assert_rows_equal(resumed.collect(), truth.collect())


def test_csv_export_summary_from_a_csv_file(spark, scratch):
    folder = fresh_dir(scratch, "csv-export")
    src = os.path.join(folder, "lines.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("id,category,price,quantity\n1,A,10,2\n2,B,15,1\n3,A,7,5\n4,C,20,1\n5,B,12,3\n\n")
    out = dirty_export.summarize_csv_export(spark, src, os.path.join(folder, "summary"))
    assert [tuple(r) for r in out.collect()] == [("A", 55), ("B", 51), ("C", 20)]
    inferred = dirty_export.summarize_csv_export(spark, src, os.path.join(folder, "summary2"), schema=None)
    assert [tuple(r) for r in inferred.collect()] == [("A", 55.0), ("B", 51.0), ("C", 20.0)]


def test_csv_null_tokens_become_null(spark, scratch):
    from orderlens.sources.files import COMMON_NULL_TOKENS

    folder = fresh_dir(scratch, "csv-tokens")
    src = os.path.join(folder, "dirty.csv")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("id,category,price\n1,A,10\n2,NA,15\n3,,7\n4,null,\n5,None,three\n6,B,NaN\n")
    rows = read_csv(spark, src, "id bigint, category string, price string", COMMON_NULL_TOKENS).collect()
    assert [(r.id, r.category, r.price) for r in rows] == [
        (1, "A", "10"), (2, None, "15"), (3, None, "7"), (4, None, None), (5, None, "three"), (6, "B", None)
    ]


def test_upsert_restores_a_partition_lost_in_a_cut_off_swap(spark, small_dir, scratch):
    raw = tables.sales_raw(spark, small_dir)
    base = fresh_dir(scratch, "upsert-swap")
    truth = upsert.upsert_fact_sales(raw, f"{base}/whole/fact", f"{base}/whole/state")
    done = upsert.committed_batches(spark, f"{base}/whole/state/committed")
    lost = "year <=> 2024 AND month <=> 5"
    # The state after the stop: all batches but the last are logged, a month is gone, its stage is complete.
    upsert.overwrite_partitions(truth.where(f"NOT ({lost})"), f"{base}/cut/fact", upsert.PARTITIONS)
    upsert.overwrite_partitions(truth.where(lost), f"{base}/cut/stage", upsert.PARTITIONS)
    upsert._log_swap(spark, f"{base}/cut/state/swaps", f"{base}/cut/stage")
    spark.createDataFrame(sorted(done.items())[:-1], "batch string, rows bigint").write.parquet(f"{base}/cut/state/committed")
    resumed = upsert.upsert_fact_sales(raw, f"{base}/cut/fact", f"{base}/cut/state")
    assert_rows_equal(resumed.collect(), truth.collect())


def test_summary_is_a_function_of_plain_sql(spark):
    lines = [("Kitchen", 20.0), ("Kitchen", 15.0), ("Garden", 30.0), ("Toys", 29.99), ("x' OR '1'='1", 99.0)]
    replace_table(spark.createDataFrame(lines, "category string, total_value double"), "function_probe")
    reports.create_summary_function(spark, "function_probe", "probe_summary")
    assert {tuple(r) for r in spark.sql("SELECT * FROM probe_summary(30)").collect()} == {("Kitchen", 35.0), ("Garden", 30.0), ("x' OR '1'='1", 99.0)}
    assert [tuple(r) for r in spark.sql("SELECT * FROM probe_summary(1, 'Toys')").collect()] == [("Toys", 29.99)]
    replace_table(spark.createDataFrame(lines[:1], "category string, total_value double"), "function_probe")
    assert spark.sql("SELECT * FROM probe_summary(20)").count() == 1


def test_upsert_takes_few_passes_for_a_large_backlog(spark, small_dir, scratch, monkeypatch):
    months = [(f"{i:02d}", 10_000_000) for i in range(30)]
    groups = upsert._merge_groups(months, None)
    assert [k for g in groups for k in g] == [k for k, _ in months]
    assert len(groups) == 3
    monkeypatch.setattr(upsert, "ROWS_PER_MERGE", 100)
    raw, base = tables.sales_raw(spark, small_dir), fresh_dir(scratch, "upsert-backlog")
    merged = upsert.upsert_fact_sales(raw, f"{base}/fact", f"{base}/state")
    assert_rows_equal(merged.collect(), upsert.latest_per_order(upsert.fact_versions(raw)).collect())
