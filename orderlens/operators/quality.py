"""Feed-quality checks on the raw order feed: validation, duplicates, outliers, audits.

Hot keys: a single source file, order or category may carry a large share of
the rows.  Every report here is a declarative aggregate with a map-side
partial step (counts, min/max, counts per distinct price), so a hot
key is collapsed inside each task before the shuffle rather than gathered in one task.
Whole rows are not collapsed that way: see :func:`latest_order_versions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.numbers import percent
from orderlens.operators.joins import join_small

# Rejection reasons, in the order they are listed on a record.
REASONS = [
    "bad_order_date",
    "missing_category",
    "missing_region",
    "missing_segment",
    "bad_price",
    "bad_quantity",
    "missing_total_value",
]


def rejection_reasons() -> Column:
    """Array of the reasons that apply to a raw record, in :data:`REASONS` order."""
    checks = [
        parse_order_date("order_date").isNull(),
        F.col("category").isNull(),
        F.col("region").isNull(),
        F.col("customer_segment").isNull(),
        F.col("price").isNull() | (F.col("price") <= F.lit(0.0)),
        F.col("quantity").isNull() | (F.col("quantity") < F.lit(1)),
        F.col("total_value").isNull(),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]))


def with_validation(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reasons`` (array) and ``valid`` (no reason applies)."""
    return raw.withColumn("reasons", rejection_reasons()).withColumn(
        "valid", F.size("reasons") == F.lit(0)
    )


def validation_result(validated: DataFrame) -> DataFrame:
    return validated.select("order_id", "ingest_ts", "source_file", "valid", "reasons")


def clean_records(validated: DataFrame) -> DataFrame:
    """Valid records with the order date typed (fact-ready)."""
    return validated.where("valid").select(
        "order_id",
        parse_order_date("order_date").alias("order_date"),
        "category", "region", "customer_segment", "price", "quantity", "total_value",
        "order_note", "ingest_ts", "source_file",
    )


def quarantine_records(validated: DataFrame) -> DataFrame:
    """Invalid records, all raw columns, with their reasons."""
    return validated.where(~F.col("valid")).drop("valid")


def quarantine_reason_counts(raw: DataFrame) -> DataFrame:
    """Rejected records per (source_file, reason); a record counts once under each reason."""
    return (
        raw.select("source_file", F.explode(rejection_reasons()).alias("reason"))
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def total_value_mismatches(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Records whose stated value differs from price × quantity by more than ``tolerance``."""
    expected = F.col("price") * F.col("quantity")
    return raw.where(
        F.col("price").isNotNull() & F.col("quantity").isNotNull()
        & F.col("total_value").isNotNull()
        & (F.abs(F.col("total_value") - expected) > F.lit(tolerance))
    ).select(
        "order_id", "ingest_ts", "price", "quantity", "total_value",
        expected.alias("expected_value"),
        (F.col("total_value") - expected).alias("difference"),
    )


def category_lower_median(raw: DataFrame, value: str = "price") -> DataFrame:
    """Exact lower median of the positive values per category (the ceil(m/2)-th smallest).

    Rows are counted per category and value first, so a busy category sorts its distinct
    values only, and may do so on disk.
    """
    counts = (
        raw.where(F.col("category").isNotNull() & (F.col(value) > F.lit(0.0)))
        .groupBy("category", value).agg(F.count(F.lit(1)).alias("n"))
    )
    category = Window.partitionBy("category")
    placed = counts.withColumns({"up_to": F.sum("n").over(category.orderBy(value)), "all": F.sum("n").over(category)})
    return placed.where(F.col("up_to") * 2 >= F.col("all")).groupBy("category").agg(F.min(value).alias("category_median"))


def detect_price_outliers(raw: DataFrame, factor: float = 10.0) -> DataFrame:
    """Records with a non-positive price or one more than ``factor`` times off the category median."""
    rows = raw.where(F.col("category").isNotNull() & F.col("price").isNotNull()).select(
        "order_id", "ingest_ts", "category", "price"
    )
    medians = category_lower_median(raw)
    joined = join_small(rows, medians, on="category", how="left")
    m = F.col("category_median")
    reason = (
        F.when(F.col("price") <= F.lit(0.0), F.lit("non_positive"))
        .when(F.col("price") > F.lit(factor) * m, F.lit("too_high"))
        .when(F.col("price") < m / F.lit(factor), F.lit("too_low"))
    )
    return joined.select(
        "order_id", "ingest_ts", "category", "price", "category_median", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


# Columns whose values make up one version of an order.
VERSION_COLUMNS = [
    "order_date", "category", "region", "customer_segment", "price", "quantity",
    "total_value", "order_note",
]


def duplicate_order_report(raw: DataFrame) -> DataFrame:
    """Orders delivered more than once: deliveries, distinct versions, first and last arrival.

    Versions are counted on a 64-bit hash of the version columns, computed in
    the scan; nulls hash equal to each other, so two versions that differ only
    in where their nulls are still count as two.
    """
    version = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in VERSION_COLUMNS])
    per_version = raw.groupBy("order_id", version.alias("version")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
    )
    return (
        per_version.groupBy("order_id")
        .agg(
            F.sum("n").cast("bigint").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first_ts").alias("first_ingest_ts"),
            F.max("last_ts").alias("last_ingest_ts"),
        )
        .where(F.col("deliveries") > F.lit(1))
    )


def inbound_file_audit(raw: DataFrame) -> DataFrame:
    """Per source file: records, distinct orders, arrival window, revenue and bad dates."""
    per_order = raw.groupBy("source_file", "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingest_ts").alias("first_ts"),
        F.max("ingest_ts").alias("last_ts"),
        F.sum("total_value").alias("revenue"),
        F.count("total_value").alias("valued"),
        F.count_if(parse_order_date("order_date").isNull()).alias("bad"),
    )
    return per_order.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_orders"),
        F.min("first_ts").alias("first_ingest_ts"),
        F.max("last_ts").alias("last_ingest_ts"),
        F.when(F.sum("valued") > 0, F.sum("revenue")).cast("double").alias("revenue"),
        F.sum("bad").cast("bigint").alias("bad_dates"),
    )


def latest_order_versions(raw: DataFrame) -> DataFrame:
    """One row per order id: the delivered row with the greatest ``ingest_ts``, unchanged.

    Rows go to their order's task as they are read.  Collapsing them earlier would sort each
    input split in memory, and compressed files hold very many rows in a split.  A task sorts
    its share of the orders, on disk if need be, also where one order was delivered very often.
    """
    by_arrival = Window.partitionBy("order_id").orderBy("ingest_ts")
    latest = raw.withColumn("_superseded", F.lead(F.lit(True)).over(by_arrival)).where("_superseded IS NULL")
    return latest.select("order_id", *[c for c in raw.columns if c != "order_id"])


def inbound_file_lateness(raw: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per inbound file: records that arrived after their order month was closed.

    A month is closed ``grace_days`` days after its last day; a record with a
    valid order date arriving later changes a month that monthly reports have
    already shown.  Rows: source_file, records, dated_records, late_records,
    late_revenue (sum of non-null total_value of late records, NULL if none),
    late_share_pct (late / dated records, 2 dp, NULL without dated records).
    """
    d = parse_order_date("order_date")
    closes = F.date_add(F.last_day(d), grace_days)
    late = d.isNotNull() & (F.to_date("ingest_ts") > closes)
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(d).alias("dated_records"),
        F.count_if(late).alias("late_records"),
        F.sum(F.when(late, F.col("total_value"))).cast("double").alias("late_revenue"),
    )
    return per_file.withColumn("late_share_pct", percent(F.col("late_records"), F.col("dated_records")))
