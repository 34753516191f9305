"""Category revenue reports over a sales table.

Every report aggregates first (partial aggregate per task, then one shuffle of
at most one row per category per task) and applies windows only to the
one-row-per-category result.  Windows without a partition key gather that
result in one task; their size is the number of category labels, which does
not grow with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import EXACT_SUM_SQL, exact_sum, percent, round_half_away, safe_ratio
from orderlens.sources.catalog import run_sql


def _total(column: str) -> Column:
    """Grand total of ``column`` over an aggregated frame (one row per group).

    A window over the aggregated rows keeps the total in the same plan, so the
    source is scanned once; the window's single partition holds one row per
    group, not raw rows.
    """
    return F.sum(column).over(Window.partitionBy())


def category_revenue_sum(df: DataFrame, key: str = "category",
                         value: str = "total_value") -> DataFrame:
    """Sum by key under data-frame rules.

    Rows with a NULL key are dropped, a group whose values are all NULL sums
    to 0.0, and keys are returned in ascending binary order.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(F.sum(value), F.lit(0)).alias(value))
        .orderBy(key)
    )


def category_revenue_sum_sql(df: DataFrame, key: str = "category",
                             value: str = "total_value",
                             alias: str = "total_value_sum") -> DataFrame:
    """Sum by key under SQL rules: NULL is its own group, all-NULL sums are NULL, largest first."""
    return (
        df.groupBy(key)
        .agg(F.sum(value).alias(alias))
        .orderBy(F.col(alias).desc_nulls_last(), F.col(key).asc_nulls_last())
    )


def summary_at_least(df: DataFrame, min_total_value: float = 30.0,
                     category: str | None = None, key: str = "category",
                     value: str = "total_value",
                     alias: str = "total_value_sum") -> DataFrame:
    """Summed value per category, kept at or above ``min_total_value``.

    With ``category`` set, only rows whose key equals it exactly count (the
    filter reaches the scan); ``None`` turns the filter off while an empty text
    matches only empty categories.
    """
    if category is not None:
        df = df.where(F.col(key) == F.lit(category))
    return (
        df.groupBy(key)
        .agg(exact_sum(value).alias(alias))
        .where(F.col(alias) >= F.lit(min_total_value))
    )


# Summed line value per category kept at or above a threshold; :category, when
# bound to a value, restricts the sum to that category.  Values are bound, never
# spliced into the text.
SUMMARY_AT_LEAST_SQL = """
SELECT category, {total} AS total_value_sum
FROM {view}
GROUP BY category
HAVING {total} >= :min_total_value
"""
SUMMARY_FOR_CATEGORY_SQL = """
SELECT category, {total} AS total_value_sum
FROM {view}
WHERE category = :category
GROUP BY category
HAVING {total} >= :min_total_value
"""


def summary_at_least_sql(lines: DataFrame, min_total_value: float = 30.0,
                         category: str | None = None, view: str = "sales_lines") -> DataFrame:
    """:func:`summary_at_least` written as parameterized SQL over a temporary view of ``lines``."""
    lines.createOrReplaceTempView(view)
    params = {"min_total_value": float(min_total_value)}
    if category is None:
        return run_sql(lines.sparkSession, SUMMARY_AT_LEAST_SQL.format(view=view, total=EXACT_SUM_SQL.format("total_value")), params)
    params["category"] = category
    return run_sql(lines.sparkSession, SUMMARY_FOR_CATEGORY_SQL.format(view=view, total=EXACT_SUM_SQL.format("total_value")), params)


def create_summary_function(spark: SparkSession, table: str = "sales", name: str = "sales_summary") -> None:
    """Offer :func:`summary_at_least` over a stored table as a function of plain SQL, with parameters.

    ``SELECT * FROM sales_summary(30)`` gives the categories of at least 30 in all,
    ``sales_summary(30, 'Kitchen')`` only that one.  It reads the table as it is when called.
    """
    total = EXACT_SUM_SQL.format("total_value")
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {name}(least_total DOUBLE, only_category STRING DEFAULT NULL)
        RETURNS TABLE(category STRING, total_value_sum DOUBLE)
        COMMENT 'Summed line value per category, from a least total upwards'
        RETURN SELECT category, CAST({total} AS DOUBLE) FROM {table}
               WHERE only_category IS NULL OR category = only_category
               GROUP BY category HAVING {total} >= least_total""")


def grand_total(df: DataFrame, value: str = "total_value",
                alias: str = "total_revenue") -> DataFrame:
    """One row with the sum of non-null values; 0.0 for an empty or all-NULL input."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias(alias))


def category_window_reports(sales: DataFrame, key: str = "category",
                            value: str = "total_value") -> DataFrame:
    """Total, grand total, share, rank, running total and above-average flag per category.

    Rank follows SQL ``RANK()``: ties share a rank and leave a gap.  The
    running total accumulates row by row from the largest total, ties broken by
    category, so it ends exactly at the grand total.
    """
    totals = sales.groupBy(key).agg(exact_sum(value).alias("category_total"))
    # total >= mean, as total * count >= sum in decimals; doubles decide outside their range.
    exact = F.col("category_total").try_cast("decimal(28,10)")
    at_least_mean = exact * F.count("category_total").over(Window.partitionBy()) >= F.sum(exact).over(Window.partitionBy())
    ordered = Window.orderBy(F.col("category_total").desc(), F.col(key).asc())
    by_total = Window.orderBy(F.col("category_total").desc())
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = (
        totals.select(
            key,
            "category_total",
            F.sum("category_total").over(everything).alias("overall_total"),
            F.rank().over(by_total).cast("int").alias("rank_by_sales"),
            F.sum("category_total").over(running).alias("running_total"),
            F.avg("category_total").over(everything).alias("avg_category_total"),
            at_least_mean.alias("at_least_mean"),
        )
        .select(
            key,
            "category_total",
            "overall_total",
            percent("category_total", "overall_total").alias("percentage_of_total"),
            "rank_by_sales",
            "running_total",
            "avg_category_total",
            F.when(F.coalesce("at_least_mean", F.col("category_total") >= F.col("avg_category_total")), 1)
            .otherwise(0).cast("int").alias("above_avg"),
        )
    )
    return out.orderBy(F.col("category_total").desc(), F.col(key).asc())


def share_of_total(sales: DataFrame, key: str = "category") -> DataFrame:
    """Each category's total, the grand total and its percent share, ordered by category."""
    return category_window_reports(sales, key).select(
        key, "category_total", "overall_total", "percentage_of_total"
    ).orderBy(F.col(key).asc())


def rank_by_sales(sales: DataFrame, key: str = "category") -> DataFrame:
    """Each category's total and rank, largest first (ties share a rank)."""
    return category_window_reports(sales, key).select(key, "category_total", "rank_by_sales")


def running_total(sales: DataFrame, key: str = "category") -> DataFrame:
    """Each category's total and the running total from the largest, largest first."""
    return category_window_reports(sales, key).select(key, "category_total", "running_total")


def above_average(sales: DataFrame, key: str = "category") -> DataFrame:
    """Each category's total, the mean category total and a 0/1 at-or-above flag, largest first."""
    return category_window_reports(sales, key).select(key, "category_total", "avg_category_total", "above_avg")


def category_feature_table(sales: DataFrame, key: str = "category",
                           value: str = "total_value") -> DataFrame:
    """Order count, revenue, mean, min and max line value and whole-percent revenue share.

    The share is rounded to two decimals before scaling to percent, so it is
    always a whole number; a final rounding removes binary noise (0.57 × 100).
    """
    stats = sales.groupBy(key).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(value).cast("double").alias("total_revenue"),
        F.avg(value).cast("double").alias("avg_order_value"),
        F.min(value).cast("double").alias("min_order_value"),
        F.max(value).cast("double").alias("max_order_value"),
    )
    grand = _total("total_revenue")
    share = round_half_away(
        round_half_away(safe_ratio(F.col("total_revenue"), grand), 2) * F.lit(100.0), 0
    )
    return stats.withColumn("revenue_share_pct", share)
