"""Approximate aggregates and reproducible sampling.

Sketches (KLL-style quantile summaries, HyperLogLog++) keep a fixed-size
buffer per group that merges map-side, so their cost does not depend on how
many rows a hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.draws import uniform


def _year_month(raw: DataFrame) -> DataFrame:
    d = parse_order_date("order_date")
    return raw.withColumn("year", F.year(d).cast("int")).withColumn("month", F.month(d).cast("int"))


def approx_value_percentiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``total_value`` per category.

    Each value returned is an actual value of the group; its rank error is at
    most ``n / accuracy``.
    """
    rows = raw.where(F.col("category").isNotNull() & F.col("total_value").isNotNull())
    agg = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "category", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_orders_by_month(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record count and HyperLogLog estimate of distinct order ids per (year, month)."""
    return _year_month(raw).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("order_id", rsd).alias("distinct_orders"),
    )


COPIES_AT_ONCE = 4096  # draws held in one array, however often a record is repeated


def sample_records(raw: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each record independently with probability ``fraction``, reproducibly.

    Rows equal in ``order_id`` and ``ingest_ts`` are copies.  They are counted, inside each task
    first, and each copy gets a draw from the seed, its key and its number among the copies.
    So the sample depends on the records alone, not on files, partitions or task retries.
    """
    others = [c for c in raw.columns if c not in ("order_id", "ingest_ts")]
    records = raw.groupBy("order_id", "ingest_ts").agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_row"))
    first = F.explode(F.sequence(F.lit(1), F.col("_n"), F.lit(COPIES_AT_ONCE))).alias("_first")
    copies = F.sequence(F.col("_first"), F.least(F.col("_n"), F.col("_first") + COPIES_AT_ONCE - 1))
    kept = F.filter(copies, lambda i: uniform(seed, "sample", F.col("order_id"), F.col("ingest_ts"), i) < F.lit(float(fraction)))
    return records.select("*", first).select("order_id", "ingest_ts", "_row.*", F.explode(kept).alias("_copy")).select(raw.columns)


def sampled_revenue_estimate(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample (Horvitz-Thompson: sum / fraction)."""
    kept = _year_month(sample_records(raw.select("order_id", "ingest_ts", "order_date", "total_value"), fraction, seed))
    return kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("total_value"), F.lit(0.0)) / F.lit(float(fraction))).alias("estimated_revenue"),
    )
