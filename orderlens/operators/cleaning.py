"""Cleaning of the text order-line export.

Rules: a missing category (NULL, empty or a missing marker) becomes
``Unknown``; price and quantity are parsed as plain ASCII decimals, anything
else becoming NULL; ``total_value = price × quantity`` unrounded.  A row is
*complete* when both price and quantity parsed.  All steps are narrow
projections, so cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import coerce_decimal, text_issue
from orderlens.functions.text import MISSING_MARKERS, UNKNOWN_CATEGORY, fill_missing_category

CLEANED_COLUMNS = ["id", "category", "price", "quantity", "total_value"]


def cleaned_columns(fill: str = UNKNOWN_CATEGORY) -> list[Column]:
    """The cleaning projection over the export's columns: id, category, price, quantity, total_value."""
    price = coerce_decimal("price")
    quantity = coerce_decimal("quantity")
    return [
        F.col("id").alias("id"),
        fill_missing_category("category", fill).alias("category"),
        price.alias("price"),
        quantity.alias("quantity"),
        (price * quantity).alias("total_value"),
    ]


def clean_export(dirty: DataFrame, fill: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Every input row with the category filled and price, quantity, total_value typed."""
    return dirty.select(*cleaned_columns(fill))


def raw_category_filter(category: str) -> Column:
    """A filter on the raw export that keeps every row whose cleaned category can equal ``category``.

    It is a plain comparison on the stored column, so Spark pushes it into the
    Parquet scan; the exact test on the cleaned category still follows.
    """
    raw = F.col("category")
    if category == UNKNOWN_CATEGORY:
        return raw.isNull() | (raw == F.lit("")) | raw.isin(*MISSING_MARKERS) | (raw == F.lit(category))
    return raw == F.lit(category)


def is_complete(price: str = "price", quantity: str = "quantity") -> Column:
    return F.col(price).isNotNull() & F.col(quantity).isNotNull()


def complete_rows(cleaned: DataFrame) -> DataFrame:
    """Rows whose price and quantity are both present (repeats kept)."""
    return cleaned.where(is_complete())


def cleaned_complete_rows(dirty: DataFrame) -> DataFrame:
    """The cleaned complete rows of a dirty export: the input of the category reports."""
    return complete_rows(clean_export(dirty))


def incomplete_rows_report(dirty: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with why price or quantity could not be used."""
    return (
        dirty.select(
            "id",
            F.col("price").alias("raw_price"),
            F.col("quantity").alias("raw_quantity"),
            text_issue("price").alias("price_issue"),
            text_issue("quantity").alias("quantity_issue"),
        )
        .where(F.col("price_issue").isNotNull() | F.col("quantity_issue").isNotNull())
    )
