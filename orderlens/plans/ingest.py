"""Validation of the raw order feed into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.dates import parse_order_date
from orderlens.operators.quality import (
    clean_records,
    quarantine_records,
    validation_result,
    with_validation,
)
from orderlens.sources.catalog import replace_table
from orderlens.sources.files import read_csv
from orderlens.sources.tables import SALES_RAW_SCHEMA

#: Texts that stand for a missing value in delivered files.
MISSING = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def ingest_sales_raw(raw: DataFrame, clean_table: str = "orders_clean",
                     quarantine_table: str = "orders_quarantine") -> DataFrame:
    """Validate every record; valid ones go to ``clean_table`` with a typed order date,
    the others with all raw columns and their reasons to ``quarantine_table``.

    Validation is a narrow projection, so each table is written in one pass
    over the feed without caching it.  Every record lands in exactly one table.
    Returns (order_id, ingest_ts, source_file, valid, reasons) per input record.
    """
    validated = with_validation(raw)
    replace_table(clean_records(validated), clean_table)
    replace_table(quarantine_records(validated), quarantine_table)
    return validation_result(validated)


def read_order_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files of the order feed with the feed's types.

    Quoted texts may hold commas, doubled quotes, backslashes and line breaks; because of the
    line breaks a file is read by one task, so large feeds should come as many files.  The
    texts of :data:`MISSING` become null.  A number or time that cannot be read stops the job.
    """
    fields = StructType.fromDDL(SALES_RAW_SCHEMA).fields
    texts = read_csv(spark, path, ", ".join(f"{f.name} STRING" for f in fields), null_tokens=MISSING, multi_line=True)
    return texts.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields))


def load_order_csv(spark: SparkSession, path: str, table: str = "orders_loaded", strict: bool = False) -> DataFrame:
    """Load CSV files of the order feed (see :func:`read_order_csv`) into a typed catalog table, replacing it.

    An invalid order date stops the load if ``strict``.  Returns the stored table.
    """
    rows = read_order_csv(spark, path)
    if strict:
        day = F.col("order_date")
        message = F.concat(F.lit("invalid order date: "), day)
        rows = rows.withColumn("order_date", F.when(day.isNotNull() & parse_order_date(day).isNull(), F.raise_error(message).cast("string")).otherwise(day))
    return replace_table(rows, table)
