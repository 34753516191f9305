"""Keep the three BI marts current from delivered order files, by what each delivery changed.

A delivery's latest versions are compared with the versions known so far.  Every changed
order goes into a change table with its old and new values; the marts then take out the old
values and add the new ones.  Under the state folder:

* ``changes/batch=<n>/block=<k>``: the changed orders of delivery n, by blocks of order ids;
* ``marts/batch=<n>``: the marts' groups after delivery n, a few rows per month, category and region;
* ``applied``: one record per delivery, written last.

Whatever a stopped run left behind for a delivery without a record is written anew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.functions.numbers import percent
from orderlens.plans.ingest import read_order_csv
from orderlens.sources.files import path_kind

MEASURED = "year INT, month INT, category STRING, region STRING, customer_segment STRING, total_value DOUBLE, ingest_ts TIMESTAMP_NTZ"
CHANGES_SCHEMA = f"order_id BIGINT, old STRUCT<{MEASURED}>, new STRUCT<{MEASURED}>, batch INT, block BIGINT"
KEYS = ["mart", "year", "month", "category", "region", "customer_segment"]
GROUPS_SCHEMA = "mart STRING, year INT, month INT, category STRING, region STRING, customer_segment STRING, revenue DECIMAL(38,6), orders BIGINT, valued BIGINT"
MARTS = {"monthly": ("year", "month"), "category": ("category",), "region_segment": ("region", "customer_segment")}
IDS_PER_BLOCK = 1_000_000  # fixed for the life of a state folder: its folders are named by it
APPLIED_SCHEMA = "batch INT, delivery STRING"


def applied_deliveries(spark: SparkSession, state: str) -> dict[str, int]:
    """Deliveries that the stored marts contain, with their numbers."""
    if path_kind(spark, f"{state}/applied") is None:
        return {}
    return {r.delivery: r.batch for r in spark.read.schema(APPLIED_SCHEMA).parquet(f"{state}/applied").collect()}


def _latest(rows: DataFrame, version: str) -> DataFrame:
    return rows.groupBy("order_id").agg(F.max_by(version, F.col(f"{version}.ingest_ts")).alias(version))


def changed_orders(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """The delivery's orders that are new or later than known, with their ``old`` and ``new`` version.

    Of the earlier ``changes`` only the blocks that the delivery's order ids fall into are read.
    """
    day = parse_order_date("order_date")
    version = F.struct(F.year(day).alias("year"), F.month(day).alias("month"), "category", "region", "customer_segment", "total_value", "ingest_ts")
    incoming = _latest(raw.select("order_id", version.alias("new")), "new").withColumn("block", F.floor(F.col("order_id") / IDS_PER_BLOCK))
    blocks = [r.block for r in raw.select(F.floor(F.col("order_id") / IDS_PER_BLOCK).alias("block")).distinct().collect()]
    known = _latest(changes.where(F.col("block").isin(blocks)).select("order_id", F.col("new").alias("old")), "old")
    later = F.col("old").isNull() | (F.col("new.ingest_ts") > F.col("old.ingest_ts"))
    return incoming.join(known, "order_id", "left").where(later).select("order_id", "old", "new", "block")


def mart_differences(changes: DataFrame) -> DataFrame:
    """What changed orders add to each mart group: old versions count negative, new ones positive."""
    signed = changes.select(F.inline(F.array(*(F.struct(F.lit(s).alias("sign"), F.col(v).alias("v")) for s, v in ((-1, "old"), (1, "new"))))))
    fields = KEYS[1:]
    groups = F.array(*(F.struct(F.lit(mart).alias("mart"), *((F.col(f"v.{c}") if c in keys else F.lit(None).cast("int" if c in ("year", "month") else "string")).alias(c) for c in fields))
                       for mart, keys in MARTS.items()))
    value = F.col("value").cast("decimal(28,6)")
    return signed.where("v IS NOT NULL").select("sign", F.col("v.total_value").alias("value"), F.inline(groups)).groupBy(*KEYS).agg(
        F.sum(F.col("sign") * value).cast("decimal(38,6)").alias("revenue"), F.sum("sign").alias("orders"), F.sum(F.when(value.isNotNull(), F.col("sign")).otherwise(0)).alias("valued"))


def apply_delivery(spark: SparkSession, state: str, delivery: str, path: str) -> None:
    """Bring one delivery of headered CSV files into the stored marts; one that they contain changes nothing."""
    applied = applied_deliveries(spark, state)
    if delivery in applied:
        return
    last = max(applied.values(), default=0)
    none = spark.createDataFrame([], CHANGES_SCHEMA)
    earlier = spark.read.schema(CHANGES_SCHEMA).parquet(f"{state}/changes").where(F.col("batch") <= last) if last else none
    changes, marts = f"{state}/changes/batch={last + 1}", f"{state}/marts/batch={last + 1}"
    # A delivery without changes still gets its folder, so that it can be read like the others.
    changed_orders(read_order_csv(spark, path), earlier).write.mode("overwrite").partitionBy("block").parquet(changes)
    groups = mart_differences(spark.read.schema(CHANGES_SCHEMA).option("basePath", f"{state}/changes").parquet(changes))
    if last:
        groups = groups.unionByName(spark.read.schema(GROUPS_SCHEMA).parquet(f"{state}/marts/batch={last}"))
    groups = groups.groupBy(*KEYS).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,6)").alias("revenue"), F.sum("orders").alias("orders"), F.sum("valued").alias("valued"))
    groups.where("orders != 0").coalesce(1).write.mode("overwrite").parquet(marts)
    spark.createDataFrame([(last + 1, delivery)], APPLIED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/applied")


def stored_marts(spark: SparkSession, state: str) -> DataFrame:
    """The three marts after the last applied delivery, in one table; columns that a mart lacks are null."""
    last = max(applied_deliveries(spark, state).values(), default=0)
    groups = spark.read.schema(GROUPS_SCHEMA).parquet(f"{state}/marts/batch={last}") if last else spark.createDataFrame([], GROUPS_SCHEMA)
    revenue = F.when(F.col("valued") > 0, F.col("revenue").cast("double"))
    total = groups.where("mart = 'category'").agg(F.sum("revenue").cast("double")).scalar()
    return groups.select(
        *KEYS, revenue.alias("total_revenue"), F.col("orders").alias("orders_count"),
        F.when(F.col("mart") != "region_segment", revenue / F.col("valued")).alias("avg_order_value"),
        F.when(F.col("mart") == "category", percent(revenue, total)).alias("revenue_share_pct"))


def update_marts(spark: SparkSession, state: str, deliveries: Iterable[tuple[str, str]]) -> DataFrame:
    """Apply deliveries (name, folder of CSV files) that are not in the marts yet; returns the marts."""
    for delivery, path in deliveries:
        apply_delivery(spark, state, delivery, path)
    return stored_marts(spark, state)
