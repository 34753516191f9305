"""Fact table and BI marts over the raw order feed.

The fact keeps every raw row (no filter, no dedup) and adds the calendar year
and month of the strictly parsed order date.  Marts are single hash
aggregations over the fact; their partial aggregates collapse each task's rows
to at most one row per group before the shuffle, so a hot category or month
never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

from orderlens.functions.dates import parse_order_date
from orderlens.functions.numbers import percent

FACT_COLUMNS = [
    "order_id", "order_date", "year", "month", "category", "region",
    "customer_segment", "price", "quantity", "total_value",
]


def build_fact(raw: DataFrame) -> DataFrame:
    """One fact row per raw row with ``order_date`` typed and ``year``/``month`` added."""
    d = parse_order_date("order_date")
    return raw.select(
        "order_id",
        d.alias("order_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        "category",
        "region",
        "customer_segment",
        "price",
        "quantity",
        "total_value",
    )


def _revenue(value: str = "total_value") -> Column:
    return F.sum(value).cast("double").alias("total_revenue")


def _orders() -> Column:
    return F.count(F.lit(1)).alias("orders_count")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """``agg_sales_monthly``: revenue, order count and mean order value per (year, month).

    Invalid or missing order dates form one group with NULL year and month.
    """
    return fact.groupBy("year", "month").agg(
        _revenue(), _orders(), F.avg("total_value").cast("double").alias("avg_order_value")
    )


def category_performance(fact: DataFrame) -> DataFrame:
    """``agg_category_performance``: revenue, orders, mean value and share in percent (2 dp)."""
    stats = fact.groupBy("category").agg(
        _revenue(), _orders(), F.avg("total_value").cast("double").alias("avg_order_value")
    )
    return with_revenue_share(stats)


def with_revenue_share(stats: DataFrame, column: str = "total_revenue",
                       alias: str = "revenue_share_pct") -> DataFrame:
    """Add ``100 × column / sum(column)`` rounded to 2 dp; NULL on a zero or NULL total.

    ``stats`` is an aggregate (one row per group).  The grand total is a window
    over those rows, so the source is scanned once and the window's single
    partition holds one row per group.
    """
    grand = F.sum(column).over(Window.partitionBy())
    return stats.withColumn(alias, percent(F.col(column), grand))


def region_segment(fact: DataFrame) -> DataFrame:
    """``agg_region_segment``: revenue and order count per (region, customer_segment)."""
    return fact.groupBy("region", "customer_segment").agg(_revenue(), _orders())


# Grouping keys of each mart, in the order of their output columns.
MART_KEYS = {
    "agg_sales_monthly": ["year", "month"],
    "agg_category_performance": ["category"],
    "agg_region_segment": ["region", "customer_segment"],
}


_GROUP_KEYS = ["year", "month", "category", "region", "customer_segment"]


def _grouping_id(cols: list[str]) -> int:
    """grouping_id() of a grouping set: one bit per key, set when the key is aggregated away."""
    return sum(1 << (len(_GROUP_KEYS) - 1 - i) for i, k in enumerate(_GROUP_KEYS) if k not in cols)


def mart_groups(fact: DataFrame) -> DataFrame:
    """Every mart's groups and the fact's grand total from one pass over the fact.

    A single aggregation with grouping sets computes the monthly, category and
    region-by-segment groups plus the empty set (the whole fact); each task
    combines its rows for all of them before the shuffle.  The result, a few
    rows per month, category and region pair, is checkpointed so the marts are
    cut from it without reading the fact again.
    """
    sets = [*MART_KEYS.values(), []]
    return fact.groupingSets(sets, *_GROUP_KEYS).agg(
        F.grouping_id().alias("gid"),
        F.sum("total_value").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.count("total_value").alias("valued"),
    ).transform(materialize)


def marts_from_groups(groups: DataFrame) -> dict[str, DataFrame]:
    """The three marts cut from :func:`mart_groups`."""
    out = {}
    for name, cols in MART_KEYS.items():
        rows = groups.where(F.col("gid") == F.lit(_grouping_id(cols)))
        avg = F.when(F.col("valued") > 0, F.col("total_revenue") / F.col("valued")).alias("avg_order_value")
        if name == "agg_region_segment":
            out[name] = rows.select(*cols, "total_revenue", "orders_count")
        elif name == "agg_category_performance":
            out[name] = with_revenue_share(rows.select(*cols, "total_revenue", "orders_count", avg))
        else:
            out[name] = rows.select(*cols, "total_revenue", "orders_count", avg)
    return out


def all_marts(fact: DataFrame) -> dict[str, DataFrame]:
    """The three marts from one pass over the fact (see :func:`mart_groups`)."""
    return marts_from_groups(mart_groups(fact))


def fact_totals_from_groups(groups: DataFrame) -> DataFrame:
    """One row: the fact's row count and revenue, from the empty grouping set."""
    return groups.where(F.col("gid") == F.lit(_grouping_id([]))).select(
        F.col("orders_count").alias("fact_rows"), F.col("total_revenue").alias("fact_revenue")
    )


def reconcile_marts(fact: DataFrame | None, marts: dict[str, DataFrame],
                    tolerance: float = 1e-9, fact_totals: DataFrame | None = None) -> DataFrame:
    """Compare each mart's order count and revenue with the fact's.

    Each mart contributes one tiny aggregate row.  The fact's totals are
    ``fact_totals`` when given (one row: fact_rows, fact_revenue), else one
    aggregation over ``fact``.
    """
    if fact_totals is None:
        fact_totals = fact.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("total_value").cast("double").alias("fact_revenue"),
        )
    parts = [
        m.agg(
            F.sum("orders_count").cast("bigint").alias("mart_orders"),
            F.sum("total_revenue").cast("double").alias("mart_revenue"),
        ).select(F.lit(name).alias("mart_name"), "mart_orders", "mart_revenue")
        for name, m in marts.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    fact_struct = fact_totals.select(F.struct("fact_rows", "fact_revenue")).scalar()
    fact_rows = fact_struct.getField("fact_rows")
    fact_revenue = fact_struct.getField("fact_revenue")
    revenue_ok = F.coalesce(
        F.abs(F.col("mart_revenue") - F.col("fact_revenue"))
        <= F.lit(tolerance) * F.abs(F.col("fact_revenue")),
        F.col("mart_revenue").isNull() & F.col("fact_revenue").isNull(),
    )
    return stacked.select(
        "mart_name",
        "mart_orders",
        fact_rows.alias("fact_rows"),
        "mart_revenue",
        fact_revenue.alias("fact_revenue"),
    ).withColumn(
        "matches",
        (F.col("mart_orders") == F.col("fact_rows")) & revenue_ok,
    )
