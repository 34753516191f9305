"""Data-quality profiles returned as DataFrames.

Each profile is a single aggregation pass over the table (one partial
aggregate per task, one tiny shuffle), then a ``stack`` that turns the one
wide row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import clean_export, is_complete


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (repeats included) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``.

    Empty or blank text and words such as NA are values, not nulls.
    """
    cols = df.columns
    wide = df.agg(*[
        F.count_if(F.col(_quote(c)).isNull()).alias(f"n{i}") for i, c in enumerate(cols)
    ])
    pairs = ", ".join(f"{_sql_text(c)}, n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)")


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type name and non-null count."""
    fields = df.schema.fields
    wide = df.agg(*[F.count(F.col(_quote(f.name))).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = ", ".join(
        f"{_sql_text(f.name)}, {i + 1}, {_sql_text(f.dataType.simpleString())}, n{i}"
        for i, f in enumerate(fields)
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {rows}) as (column_name, position, data_type, non_null_count)"
    ).select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.col("non_null_count").cast("bigint"),
    )


def cleaning_audit(dirty: DataFrame) -> DataFrame:
    """One row: rows before cleaning and complete rows after dropping incomplete ones."""
    return clean_export(dirty).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(is_complete()).alias("rows_after"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows for a quick look, in no stated order (the limit is the feature)."""
    return df.limit(n)
