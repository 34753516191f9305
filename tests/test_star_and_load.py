"""The star schema, the CSV load of the order feed and the check of stored marts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens import queries as q
from orderlens.plans import bi_refresh, dirty_export, ingest
from orderlens.sources import tables
from orderlens.sources.catalog import replace_table
from orderlens.sources.files import write_csv
from tests.conftest import fresh_dir
from tests.helpers import assert_rows_equal


def test_star_schema_keeps_every_fact_row_and_one_key_per_value(spark, small_dir):
    star = q.build_star_schema(spark, small_dir)
    fact = q._fact(spark, small_dir).withColumn("order_date", F.col("order_date").cast("string"))
    assert_rows_equal(star.select(*fact.columns).collect(), fact.collect())
    for key, column in (("date_key", "order_date"), ("category_key", "category"), ("region_key", "region"), ("segment_key", "customer_segment")):
        pairs = star.select(key, column).distinct().collect()
        assert len(pairs) == len({r[0] for r in pairs}) == len({r[1] for r in pairs})
        assert all(r[0] is not None for r in pairs)


def _feed(spark, texts):
    # Made-up orders whose notes and dates hold what CSV files often break on.
    rows = [(i, day, "Toys", None, "retail", 1.5, 2, 3.0, note, f"2024-01-0{i + 1} 10:00:00.123456", "a.csv") for i, (day, note) in enumerate(texts)]
    names = [f.split()[0] for f in tables.SALES_RAW_SCHEMA.split(", ")]
    schema = tables.SALES_RAW_SCHEMA.replace("TIMESTAMP_NTZ", "STRING")
    return spark.createDataFrame(rows, schema).withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp_ntz")).select(*names)


def test_csv_load_splits_and_loses_nothing(spark, scratch):
    feed = _feed(spark, [("2024-01-01", 'two\nlines, "quoted"'), ("soon", " \\ outer "), (None, "n/a"), ("2024-02-30", "NA ")])
    path = os.path.join(fresh_dir(scratch, "feed"), "csv")
    write_csv(feed.repartition(2), path)
    loaded = ingest.load_order_csv(spark, path, "loaded_probe")
    assert loaded.dtypes == feed.dtypes
    expected = feed.withColumn("order_note", F.when(F.col("order_note") != "n/a", F.col("order_note")))
    assert_rows_equal(loaded.collect(), expected.collect())
    with pytest.raises(PySparkException, match="invalid order date"):
        ingest.load_order_csv(spark, path, "strict_probe", strict=True)


def test_a_damaged_stored_mart_does_not_match(spark, small_dir):
    assert all(r.matches for r in q.mart_reconciliation(spark, small_dir).collect())
    damaged = spark.createDataFrame(spark.table("agg_region_segment").collect()[1:], spark.table("agg_region_segment").schema)
    replace_table(damaged, "agg_region_segment")
    found = {r.mart_name: r.matches for r in bi_refresh.reconcile_stored_marts(spark).collect()}
    assert found == {"agg_sales_monthly": True, "agg_category_performance": True, "agg_region_segment": False}


def test_export_is_cleaned_from_files_with_columns_in_any_order(spark, scratch):
    # Made-up lines whose texts hold what CSV files often break on.
    texts = ['a,"b"', "two\nlines", "id,category,price,quantity", " \\ outer ", "", None, "NA", "\r\n", "Café"]
    lines = spark.createDataFrame([(i, t, " 2.5", "3" if i % 2 else "three") for i, t in enumerate(texts)] * 2,
                                  "id bigint, category string, price string, quantity string")
    landing, out = fresh_dir(scratch, "export"), fresh_dir(scratch, "cleaned")
    write_csv(lines.where("id < 4"), f"{landing}/part=1")
    write_csv(lines.where("id >= 4").select("quantity", "category", "id", "price").repartition(3), f"{landing}/part=2")
    want = dirty_export.clean_export(lines)
    for _ in range(2):
        got = dirty_export.clean_export_csv(spark, f"{landing}/*", out)
        assert_rows_equal(got.drop("complete").collect(), want.collect())
        assert {(r.id, r.complete) for r in got.collect()} == {(i, i % 2 == 1) for i in range(len(texts))}
        assert_rows_equal(dirty_export.read_cleaned(spark, f"{out}/cleaned_all").collect(), want.collect())
        assert dirty_export.read_cleaned(spark, f"{out}/cleaned_complete").count() == 8
    write_csv(lines.select("id", "category", "price", F.col("quantity").alias("units")), f"{landing}/part=3")
    with pytest.raises(ValueError, match="no header"):
        dirty_export.clean_export_csv(spark, f"{landing}/*", out)
