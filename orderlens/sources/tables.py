"""Declared schemas of the sales tables and readers for them.

Reading with a declared schema skips schema inference and fails fast when a
delivered file no longer matches what the jobs expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SALES_RAW_SCHEMA = (
    "order_id BIGINT, order_date STRING, category STRING, region STRING, "
    "customer_segment STRING, price DOUBLE, quantity BIGINT, total_value DOUBLE, "
    "order_note STRING, ingest_ts TIMESTAMP_NTZ, source_file STRING"
)
SALES_DIRTY_SCHEMA = "id BIGINT, category STRING, price STRING, quantity STRING"
SALES_CLEAN_SCHEMA = "id BIGINT, category STRING, price BIGINT, quantity BIGINT"
EMPLOYEES_SCHEMA = (
    "employee_id BIGINT, full_name STRING, department STRING, salary DOUBLE, hired_on DATE"
)
PRICE_LIST_SCHEMA = "category STRING, base_price DOUBLE, valid_from DATE"

SCHEMAS = {
    "sales_raw": SALES_RAW_SCHEMA,
    "sales_dirty": SALES_DIRTY_SCHEMA,
    "sales_clean": SALES_CLEAN_SCHEMA,
    "employees": EMPLOYEES_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "price_history": PRICE_LIST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the sales tables from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_raw")


def sales_dirty(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_dirty")


def sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_clean")


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_list")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_history")
