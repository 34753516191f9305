"""Time, share and distribution reports built on the fact and its marts.

All windows here run over already aggregated rows (one per month, category or
region pair), never over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import lag_bucket, parse_order_date
from orderlens.functions.numbers import percent, round_half_away, safe_ratio


def monthly_category_revenue(fact: DataFrame) -> DataFrame:
    """Revenue and order count per (year, month, category) with the revenue rank in the month.

    Ties share a rank; a NULL revenue ranks after every other category.
    """
    agg = fact.groupBy("year", "month", "category").agg(
        F.sum("total_value").cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
    )
    in_month = Window.partitionBy("year", "month").orderBy(F.col("total_revenue").desc_nulls_last())
    return agg.withColumn("rank_in_month", F.rank().over(in_month).cast("int"))


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Each month's revenue next to the same month one year earlier, with growth in percent."""
    dated = monthly.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    prior_year = (
        Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    )
    with_prev = dated.select(
        "year", "month", "total_revenue",
        F.first("total_revenue").over(prior_year).alias("prev_year_revenue"),
        F.count(F.lit(1)).over(prior_year).alias("_has_prev"),
    )
    prev = F.when(F.col("_has_prev") > 0, F.col("prev_year_revenue"))
    return with_prev.select(
        "year", "month", "total_revenue",
        prev.alias("prev_year_revenue"),
        percent(F.col("total_revenue") - prev, prev).alias("yoy_growth_pct"),
    )


def category_year_to_date(monthly_category: DataFrame) -> DataFrame:
    """Year-to-date revenue per category, month by month (NULLs skipped)."""
    rows = monthly_category.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("category").isNotNull()
    )
    ytd = (
        Window.partitionBy("category", "year").orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select(
        "year", "month", "category",
        F.col("total_revenue").alias("monthly_revenue"),
        F.sum("total_revenue").over(ytd).alias("ytd_revenue"),
    )


def region_segment_share(region_mart: DataFrame) -> DataFrame:
    """Share of each (region, segment) in the grand total and within its region."""
    everything = Window.partitionBy()
    region = Window.partitionBy("region")
    return region_mart.select(
        "region", "customer_segment", "total_revenue",
        percent(F.col("total_revenue"), F.sum("total_revenue").over(everything)).alias("share_pct"),
        percent(F.col("total_revenue"), F.sum("total_revenue").over(region)).alias("share_of_region_pct"),
    )


def category_pareto(category_mart: DataFrame, threshold_pct: float = 80.0) -> DataFrame:
    """Categories by revenue, largest first, marking the smallest top set reaching ``threshold_pct``."""
    rows = category_mart.where(F.col("total_revenue").isNotNull())
    ordered = Window.orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last())
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    base = rows.select(
        F.row_number().over(ordered).cast("int").alias("position"),
        "category",
        "total_revenue",
        F.sum("total_revenue").over(upto).alias("cumulative_revenue"),
        F.coalesce(F.sum("total_revenue").over(earlier), F.lit(0.0)).alias("_before"),
        F.sum("total_revenue").over(everything).alias("_grand"),
    )
    before = safe_ratio(F.col("_before"), F.col("_grand"))
    return base.select(
        "position", "category", "total_revenue", "cumulative_revenue",
        round_half_away(F.lit(100.0) * safe_ratio("cumulative_revenue", "_grand"), 2)
        .alias("cumulative_share_pct"),
        F.coalesce(F.lit(100.0) * before < F.lit(threshold_pct), F.lit(False)).alias("in_top_80"),
    ).orderBy("position")


# Lower bounds of the order-value bands (inclusive) and their labels.
VALUE_BANDS = [
    (0.0, "0-25"), (25.0, "25-50"), (50.0, "50-100"), (100.0, "100-250"),
    (250.0, "250-1000"), (1000.0, "1000+"),
]


def value_band(v):
    expr = F.when(v < F.lit(0.0), F.lit("below_0"))
    for (lo, label), nxt in zip(VALUE_BANDS, VALUE_BANDS[1:] + [(None, None)]):
        hi = nxt[0]
        expr = expr.when(v < F.lit(hi), F.lit(label)) if hi is not None else expr.otherwise(F.lit(label))
    return expr


def order_value_bands(raw: DataFrame) -> DataFrame:
    """Orders, revenue and share of the category's orders per (category, value band)."""
    rows = raw.where(F.col("category").isNotNull() & F.col("total_value").isNotNull())
    agg = rows.groupBy("category", value_band(F.col("total_value")).alias("band")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_value").cast("double").alias("revenue"),
    )
    per_category = Window.partitionBy("category")
    return agg.withColumn(
        "share_of_category_pct",
        round_half_away(
            F.lit(100.0) * F.col("orders") / F.sum("orders").over(per_category), 2
        ),
    )


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Records and revenue by order month and arrival-lag bucket."""
    d = parse_order_date("order_date")
    lag = F.datediff(F.to_date(F.col("ingest_ts")), d)
    keyed = raw.select(
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        lag_bucket(lag).alias("lag_bucket"),
        "total_value",
    )
    return keyed.groupBy("year", "month", "lag_bucket").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("total_value").cast("double").alias("revenue"),
    )


def correction_impact(raw: DataFrame) -> DataFrame:
    """Per order month, revenue as first delivered, revenue of the latest versions and the difference.

    Each version counts in the month of its own order date; invalid dates form a group
    with NULL year and month.  Orders are reduced to two versions inside each task first.
    """
    version = F.struct("order_date", "total_value")
    ends = raw.groupBy("order_id").agg(F.min_by(version, F.col("ingest_ts")).alias("first"),
                                       F.max_by(version, F.col("ingest_ts")).alias("latest"))
    both = ends.select(F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), "first.*"), F.struct(F.lit(False).alias("is_first"), "latest.*"))).alias("v")).select("v.*")
    day = parse_order_date("order_date")

    def revenue(chosen):
        return F.coalesce(F.sum(F.when(chosen, F.col("total_value"))), F.lit(0.0))

    sums = both.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        revenue(F.col("is_first")).alias("first_revenue"), revenue(~F.col("is_first")).alias("latest_revenue"))
    return sums.withColumn("difference", round_half_away(F.col("latest_revenue") - F.col("first_revenue")))


def revenue_change_drivers(raw: DataFrame) -> DataFrame:
    """Split each category's revenue change over the year before into a volume and a price effect.

    Uses the latest version of each order that has a valid date, category, quantity and value.
    Both effects are NULL if either year sold no units.
    """
    latest = raw.groupBy("order_id").agg(
        F.max_by(F.struct("order_date", "category", "quantity", "total_value"), F.col("ingest_ts")).alias("v")).select("v.*")
    yearly = latest.withColumn("year", F.year(parse_order_date("order_date"))).dropna(
        subset=["year", "category", "quantity", "total_value"]
    ).groupBy("category", "year").agg(F.sum("quantity").alias("units"), F.sum("total_value").alias("revenue"))
    before = Window.partitionBy("category").orderBy("year")
    compared = yearly.select(
        "*", F.lag("year").over(before).alias("prev_year"), F.lag("units").over(before).alias("prev_units"),
        F.lag("revenue").over(before).alias("prev_revenue")).where("prev_year = year - 1")
    price, prev_price = safe_ratio("revenue", "units"), safe_ratio("prev_revenue", "prev_units")
    return compared.select(
        "category", "year", "units", "prev_units", "revenue", "prev_revenue",
        round_half_away(F.when(price.isNotNull(), (F.col("units") - F.col("prev_units")) * prev_price)).alias("volume_effect"),
        round_half_away((price - prev_price) * F.col("units")).alias("price_effect"))


def monthly_revenue_as_known(raw: DataFrame) -> DataFrame:
    """Each order month's orders and revenue as known at the end of every month of arrival.

    An order counts with its latest version so far.  Every new version adds itself and takes
    back the one before it; these changes are summed per pair of months, and only those few
    sums are carried forward to the later months of arrival.  Orders without a valid date
    form a group of their own; records without an arrival time are left out.
    """
    versions = raw.where(F.col("ingest_ts").isNotNull()).groupBy("order_id", F.trunc("ingest_ts", "month").alias("since")).agg(
        F.max_by(F.struct(F.trunc(parse_order_date("order_date"), "month").alias("of"), F.col("total_value").alias("value")), F.col("ingest_ts")).alias("new"))
    old = F.lag("new").over(Window.partitionBy("order_id").orderBy("since"))
    changes = versions.select("since", "new", old.alias("old")).select("since", F.explode(F.array_compact(F.array(
        F.struct("new.*", F.lit(1).alias("n")), F.when(F.col("old").isNotNull(), F.struct("old.*", F.lit(-1).alias("n"))))))
        .alias("c")).select("since", "c.*")
    # Decimals take back exactly what they added; a group with a value outside their range keeps doubles.
    exact = F.col("value").try_cast("decimal(28,10)")
    sums = changes.groupBy("since", "of").agg(
        F.sum("n").alias("orders"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("valued"),
        F.sum(F.when(F.col("n") > 0, exact).otherwise(-exact)).alias("exact"), F.sum(F.col("value") * F.col("n")).alias("plain"),
        F.count(F.when(F.col("value").isNotNull() & exact.isNull(), 1)).alias("outside"))
    months = F.collect_set("since").over(Window.partitionBy())
    carried = sums.withColumn("months", months).withColumn("known", F.explode(F.filter("months", lambda m: m >= F.col("since"))))
    revenue = F.when(F.sum("outside") == 0, F.sum("exact").cast("double")).otherwise(F.sum("plain"))
    totals = carried.groupBy("known", "of").agg(
        F.sum("orders").alias("orders_count"), F.when(F.sum("valued") > 0, revenue).alias("total_revenue"))
    return totals.where("orders_count > 0").select(
        F.year("known").alias("known_year"), F.month("known").alias("known_month"), F.year("of").alias("year"), F.month("of").alias("month"),
        "orders_count", "total_revenue")
