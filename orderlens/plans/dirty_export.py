"""The dirty-export chain: clean the text export, store the sales table, report on it.

Order of steps: clean (two CSV folders plus profiles) -> store catalog table
``sales`` -> threshold report CSV -> window reports -> feature table CSV.
Later steps read what earlier steps wrote, and every output is replaced on a
rerun, so the chain can be restarted from the top after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.cleaning import CLEANED_COLUMNS, clean_export, cleaned_columns, is_complete
from orderlens.operators.reports import (
    category_feature_table,
    category_revenue_sum,
    category_window_reports,
    summary_at_least,
)
from orderlens.sources.catalog import replace_table
from orderlens.sources.files import read_csv, read_text_csv, write_csv

CLEANED_SCHEMA = "id BIGINT, category STRING, price DOUBLE, quantity DOUBLE, total_value DOUBLE"


def clean_profile(dirty: DataFrame) -> DataFrame:
    """Null counts per column before and after repair, and rows before and after the drop.

    One aggregation pass over the export computes every count.
    Rows: (measure, column_name, value) with measure in
    nulls_before, nulls_after, rows.
    """
    raw_cols = dirty.columns
    both = dirty.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw_cols],
        *[col.alias(f"clean_{name}") for name, col in zip(CLEANED_COLUMNS, cleaned_columns())],
    )
    aggs = [F.count_if(F.col(f"raw_{c}").isNull()).alias(f"b{i}") for i, c in enumerate(raw_cols)]
    aggs += [F.count_if(F.col(f"clean_{c}").isNull()).alias(f"a{i}") for i, c in enumerate(CLEANED_COLUMNS)]
    aggs += [
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.col("clean_price").isNotNull() & F.col("clean_quantity").isNotNull()).alias("rows_after"),
    ]
    wide = both.agg(*aggs)
    entries = [f"'nulls_before', '{c}', b{i}" for i, c in enumerate(raw_cols)]
    entries += [f"'nulls_after', '{c}', a{i}" for i, c in enumerate(CLEANED_COLUMNS)]
    entries += ["'rows', 'before', rows_before", "'rows', 'after', rows_after"]
    return wide.selectExpr(f"stack({len(entries)}, {', '.join(entries)}) as (measure, column_name, value)")


def clean_sales_file(dirty: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean the export and write its outputs under ``out_dir``.

    Writes ``cleaned_all`` (every row) and ``cleaned_complete`` (rows with
    price and quantity) as headered CSV folders, the profile counts as
    ``clean_profile`` and the category summary of the complete rows as
    ``complete_summary``.  Cleaning is a narrow projection, so each output is a
    single pass over the source without caching it.
    Returns the written paths by name.
    """
    cleaned = clean_export(dirty)
    paths = {name: os.path.join(out_dir, name) for name in
             ("cleaned_all", "cleaned_complete", "clean_profile", "complete_summary")}
    write_csv(cleaned, paths["cleaned_all"])
    write_csv(cleaned.where(is_complete()), paths["cleaned_complete"])
    write_csv(clean_profile(dirty), paths["clean_profile"])
    write_csv(category_revenue_sum(cleaned.where(is_complete())), paths["complete_summary"])
    return paths


def clean_export_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Clean the export straight from its headered CSV files.

    Writes ``cleaned_all`` and ``cleaned_complete`` under ``out_dir`` as headered CSV folders,
    replacing those of an earlier run.  Returns every cleaned row with ``complete``, which
    tells whether it has a price and a quantity.  One task reads a file, because texts may
    hold line breaks; a large export should come as many files.
    """
    dirty = read_text_csv(spark, csv_path, ["id", "category", "price", "quantity"])
    cleaned = clean_export(dirty.withColumn("id", F.col("id").cast("bigint")))
    write_csv(cleaned, os.path.join(out_dir, "cleaned_all"))
    write_csv(cleaned.where(is_complete()), os.path.join(out_dir, "cleaned_complete"))
    return cleaned.withColumn("complete", is_complete())


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, CLEANED_SCHEMA, multi_line=True)


def load_sales_report(complete: DataFrame, report_path: str, min_total_value: float = 30.0,
                      table: str = "sales") -> DataFrame:
    """Store the complete rows as catalog table ``table`` and export the threshold report.

    Returns the report's rows, computed from the stored table.
    """
    stored = replace_table(complete.select(*CLEANED_COLUMNS), table)
    report = summary_at_least(stored, min_total_value)
    write_csv(report, report_path)
    return report


def write_feature_table(sales: DataFrame, path: str) -> DataFrame:
    """Write the category feature table as a headered CSV folder and return its rows."""
    features = category_feature_table(sales)
    write_csv(features, path)
    return features


def dirty_export_to_reports(dirty: DataFrame, out_dir: str, min_total_value: float = 30.0,
                            table: str = "sales") -> DataFrame:
    """Run the whole chain and return one row per output with its row count."""
    spark = dirty.sparkSession
    clean_sales_file(dirty, out_dir)
    complete = clean_export(dirty).where(is_complete())
    report = load_sales_report(complete, os.path.join(out_dir, "threshold_report"), min_total_value, table)
    sales = spark.table(table)
    windows_path = os.path.join(out_dir, "window_reports")
    windows = category_window_reports(sales)
    write_csv(windows, windows_path)
    features = write_feature_table(sales, os.path.join(out_dir, "feature_table"))
    counts = [
        ("cleaned_all", dirty),
        ("cleaned_complete", complete),
        ("sales_table", sales),
        ("threshold_report", report),
        ("window_reports", windows),
        ("feature_table", features),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
             for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LINES_CSV_SCHEMA = "id BIGINT, category STRING, price BIGINT, quantity BIGINT"


def summarize_csv_export(spark: SparkSession, csv_path: str, out_path: str,
                         schema: str | None = LINES_CSV_SCHEMA) -> DataFrame:
    """Read a headered CSV export of order lines, sum ``price × quantity`` by category
    and write the summary as a headered CSV folder; returns the summary.

    Line breaks inside quoted texts are kept.  With ``schema=None`` the column types are inferred from the file (an extra pass).
    """
    lines = read_csv(spark, csv_path, schema, multi_line=True)
    lines = lines.withColumn("total_value", F.col("price") * F.col("quantity"))
    summary = category_revenue_sum(lines)
    write_csv(summary, out_path)
    return summary
