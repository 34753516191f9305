"""Every delivered version of each order, stored so that questions by order need no shuffle."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.quality import VERSION_COLUMNS
from orderlens.sources.catalog import replace_table


def order_versions(raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """Number each order's versions and say when each was current and what it changed.

    Rows equal in ``order_id`` and ``ingest_ts`` are copies of one delivery and count once.  Rows
    move to their order's task first and are sorted only there, for this and for the numbering.
    """
    moved = raw.repartition(buckets, "order_id") if buckets else raw.repartition("order_id")
    versions = moved.dropDuplicates(["order_id", "ingest_ts"])
    order = Window.partitionBy("order_id").orderBy("ingest_ts")
    before = F.lag(F.struct(*VERSION_COLUMNS)).over(order)
    numbered = versions.select("*", F.row_number().over(order).alias("version"), F.lead("ingest_ts").over(order).alias("valid_to"), before.alias("_before"))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in VERSION_COLUMNS)))
    return numbered.select(
        "order_id", "version", F.col("ingest_ts").alias("valid_from"), "valid_to",
        F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *VERSION_COLUMNS, "source_file")


def store_order_history(raw: DataFrame, table: str = "order_history", buckets: int | None = None) -> DataFrame:
    """Store :func:`order_versions` as a catalog table in ``buckets`` by order id, replacing it.

    All versions of an order lie in one bucket, sorted, so its latest version, its number of
    deliveries or a join by order id is found without moving the stored rows.  By default there
    are as many buckets as the session has shuffle partitions; choose so many that one fits a task.
    """
    buckets = buckets or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return replace_table(order_versions(raw, buckets), table, buckets=(buckets, "order_id"))


def orders_as_of(history: DataFrame, moment: datetime.datetime) -> DataFrame:
    """The orders as they were known at a moment."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
