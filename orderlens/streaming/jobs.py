"""Structured Streaming jobs over the order feed.

Every job reads the feed as a file stream in arrival order, keeps its progress
(and, for aggregations, its running totals) in a checkpoint under the shared
checkpoint folder, and runs with an ``availableNow`` trigger: it processes
what has arrived, in as many micro-batches as ``max_files_per_trigger``
allows, then stops.  Running it again resumes from the checkpoint without
losing or repeating records.

Sinks are exactly-once: append jobs use the Parquet file sink (its commit log
hides files of unfinished batches); aggregation jobs rewrite their small
result table from the complete aggregate state in ``foreachBatch``, which is
idempotent when a batch is replayed after a failure.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.operators.marts import build_fact, with_revenue_share
from orderlens.operators.quality import clean_records, quarantine_records, with_validation
from orderlens.session import checkpoint_path, output_path
from orderlens.sources.files import path_kind
from orderlens.sources.tables import SALES_RAW_SCHEMA

# Layout of the state and outputs these jobs keep; part of their folder names,
# so a change of layout starts from fresh checkpoints instead of old state.
STATE_LAYOUT = "4"

FACT_STREAM_SCHEMA = (
    "order_id BIGINT, order_date DATE, year INT, month INT, category STRING, region STRING, "
    "customer_segment STRING, price DOUBLE, quantity BIGINT, total_value DOUBLE"
)


@dataclass
class StreamLocation:
    """Where a streaming job keeps its outputs and checkpoints."""

    output: str
    checkpoint: str

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, feed: "Feed") -> "StreamLocation":
        """Folders keyed by job name and feed, so two feeds never share state."""
        tag = hashlib.sha1(f"{STATE_LAYOUT}:{feed.key}".encode("utf-8")).hexdigest()[:12]
        return cls(output_path(spark, "streams", job, tag), checkpoint_path(spark, "streams", job, tag))

    def out(self, name: str) -> str:
        return os.path.join(self.output, name)

    def chk(self, name: str) -> str:
        return os.path.join(self.checkpoint, name)


@dataclass
class Feed:
    """A landing folder of delivered Parquet files, optionally only those matching ``pattern``."""

    folder: str
    pattern: str | None = None
    max_files_per_trigger: int | None = None

    @property
    def key(self) -> str:
        return f"{self.folder.rstrip('/')}/{self.pattern or ''}"


def read_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """The raw order feed as a stream, files taken in arrival (modification) order."""
    reader = spark.readStream.schema(SALES_RAW_SCHEMA)
    if feed.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(feed.max_files_per_trigger))
    if feed.pattern:
        reader = reader.option("pathGlobFilter", feed.pattern)
    return reader.parquet(feed.folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Process what has arrived, then stop; pass e.g. {"processingTime": "1 minute"}
# to the start_* functions to keep a job running.
CATCH_UP = {"availableNow": True}


def start_append(df: DataFrame, path: str, checkpoint: str, name: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start appending a stream to a Parquet folder through the exactly-once file sink."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def start_complete(df: DataFrame, path: str, checkpoint: str, name: str, finish,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming aggregation in complete mode; each micro-batch rewrites
    ``path`` with ``finish`` applied to the full aggregate state (idempotent on replay)."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(path)

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .queryName(name)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def _append(df: DataFrame, path: str, checkpoint: str, name: str) -> None:
    _run(start_append(df, path, checkpoint, name))


def _complete(df: DataFrame, path: str, checkpoint: str, name: str, finish) -> None:
    _run(start_complete(df, path, checkpoint, name, finish))


def stream_fact_sales(spark: SparkSession, feed: Feed, loc: StreamLocation) -> DataFrame:
    """Append each arriving record to the fact folder as a fact row; returns the fact."""
    records = read_feed(spark, feed)
    _append(build_fact(records), loc.out("fact"), loc.chk("fact"), "stream_fact_sales")
    return spark.read.schema(FACT_STREAM_SCHEMA).parquet(loc.out("fact"))


def _stream_mart(spark, feed, loc, keys, job, with_avg=True, with_share=False) -> DataFrame:
    fact = build_fact(read_feed(spark, feed))
    running = fact.groupBy(*keys).agg(
        F.sum("total_value").alias("total_revenue"),
        F.count(F.lit(1)).alias("orders_count"),
        F.count("total_value").alias("valued"),
    )

    def finish(state: DataFrame) -> DataFrame:
        cols = [*keys, F.col("total_revenue").cast("double").alias("total_revenue"), "orders_count"]
        if with_avg:
            cols.append(
                F.when(F.col("valued") > 0, F.col("total_revenue") / F.col("valued"))
                .cast("double").alias("avg_order_value")
            )
        out = state.select(*cols)
        if with_share:
            out = with_revenue_share(out)
        return out

    _complete(running, loc.out("result"), loc.chk("result"), job, finish)
    return spark.read.parquet(loc.out("result"))


def stream_monthly_revenue(spark, feed, loc) -> DataFrame:
    """Keep the monthly revenue mart current; returns the result table."""
    return _stream_mart(spark, feed, loc, ["year", "month"], "stream_monthly_revenue")


def stream_category_performance(spark, feed, loc) -> DataFrame:
    """Keep the category mart, shares included, current; returns the result table."""
    return _stream_mart(spark, feed, loc, ["category"], "stream_category_performance",
                        with_share=True)


def stream_region_segment_mart(spark, feed, loc) -> DataFrame:
    """Keep the region-by-segment mart current; returns the result table."""
    return _stream_mart(spark, feed, loc, ["region", "customer_segment"], "stream_region_segment_mart",
                        with_avg=False)


def one_per_delivery(batch: DataFrame) -> DataFrame:
    """Drop copies of a record inside a batch.  Records move by their key first, so that no task sorts a whole input split."""
    return batch.repartition("order_id", "ingest_ts").dropDuplicates(["order_id", "ingest_ts"])


def write_first_deliveries(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store the batch's records that no earlier batch has stored, one per (order_id, ingest_ts).

    Records lie under their batch and arrival day, so only the stored records of the
    batch's own days are compared.  A replayed batch ignores and replaces its own output.
    """
    key = ["order_id", "ingest_ts"]
    fresh = one_per_delivery(batch).withColumn("arrival_day", F.to_date("ingest_ts"))
    if path_kind(batch.sparkSession, folder):
        days = [r[0] for r in batch.select(F.to_date("ingest_ts")).distinct().collect()]
        stored = batch.sparkSession.read.schema(f"{SALES_RAW_SCHEMA}, batch BIGINT, arrival_day DATE").parquet(folder)
        known = stored.where((F.col("batch") < batch_id) & F.col("arrival_day").isin(days))
        fresh = fresh.join(known.select(*key), key, "left_anti").select(fresh.columns)
    # Otherwise every task would write a small file for every day.
    fresh = fresh.hint("rebalance", "arrival_day")
    fresh.write.mode("overwrite").partitionBy("arrival_day").parquet(os.path.join(folder, f"batch={batch_id}"))


def stream_dedup_orders(spark: SparkSession, feed: Feed, loc: StreamLocation) -> DataFrame:
    """Drop exact re-deliveries (same order_id and ingest_ts) before they reach downstream tables.

    Files may arrive in any order: no record is dropped for being late.
    """
    folder = loc.out("orders")
    _run(
        read_feed(spark, feed).writeStream
        .foreachBatch(lambda batch, batch_id: write_first_deliveries(batch, batch_id, folder))
        .option("checkpointLocation", loc.chk("orders")).queryName("stream_dedup_orders").trigger(**CATCH_UP).start()
    )
    columns = [c.split()[0] for c in SALES_RAW_SCHEMA.split(", ")]
    return spark.read.schema(f"{SALES_RAW_SCHEMA}, batch BIGINT, arrival_day DATE").parquet(folder).select(columns)


def stream_on_time_daily_revenue(spark: SparkSession, feed: Feed, loc: StreamLocation,
                                 late_after_days: int = 30) -> DataFrame:
    """Daily on-time revenue by order day; records arriving later go to a side table.

    One read of each micro-batch feeds both outputs (see :func:`start_routed`):
    the late records, all columns, and the batch's per-day partial counts and
    sums.  The daily result adds the partials of all batches; a day has at most
    one partial per batch, so this stays small.
    """
    records = read_feed(spark, feed)
    d = parse_order_date("order_date")
    dated = records.withColumn("order_day", d).where(F.col("order_day").isNotNull()).withColumn(
        "is_late", F.datediff(F.to_date("ingest_ts"), F.col("order_day")) > F.lit(late_after_days)
    )

    def late_rows(batch: DataFrame) -> DataFrame:
        return batch.where("is_late").drop("order_day", "is_late")

    def daily_partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy("order_day").agg(
            F.count_if(~F.col("is_late")).alias("on_time_records"),
            F.count_if(F.col("is_late")).alias("late_records"),
            F.sum(F.when(~F.col("is_late"), F.col("total_value"))).cast("double").alias("on_time_revenue"),
        )

    _run(start_routed(
        dated, {loc.out("late"): late_rows, loc.out("daily_parts"): daily_partials},
        loc.chk("routed"), "stream_on_time_daily",
    ))
    parts = spark.read.schema(
        "order_day DATE, on_time_records BIGINT, late_records BIGINT, on_time_revenue DOUBLE"
    ).parquet(loc.out("daily_parts"))
    return parts.groupBy(F.col("order_day").alias("order_date")).agg(
        F.sum("on_time_records").cast("bigint").alias("on_time_records"),
        F.sum("late_records").cast("bigint").alias("late_records"),
        F.sum("on_time_revenue").alias("on_time_revenue"),
    )


def write_routed_batch(batch: DataFrame, batch_id: int, outputs: dict) -> None:
    """Write one micro-batch to every output folder under ``batch=<id>``, replacing it.

    Each output reads from the batch's files the columns that it needs.  Nothing is kept on the
    executors, so a large backlog does not fill their disks.
    """
    for folder, select in outputs.items():
        select(batch).write.mode("overwrite").parquet(os.path.join(folder, f"batch={batch_id}"))


def start_routed(df: DataFrame, outputs: dict, checkpoint: str, name: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a stream that writes each micro-batch to several folders.

    ``outputs`` maps a folder to a function of the batch.  Each write goes to
    ``<folder>/batch=<id>`` with overwrite, so a batch replayed after a failure
    replaces its own files and every record lands once; each folder's files
    appear only at job commit.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_routed_batch(batch, batch_id, outputs)

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


def stream_ingest_validation(spark: SparkSession, feed: Feed, loc: StreamLocation) -> DataFrame:
    """Route each arriving record to the clean or the quarantine folder.

    Every micro-batch feeds both folders (see :func:`start_routed`).
    Returns (order_id, ingest_ts, source_file, valid, reasons) for every
    record, read back from the two folders, which together hold each record once.
    """
    validated = with_validation(read_feed(spark, feed))
    _run(start_routed(
        validated,
        {loc.out("clean"): clean_records, loc.out("quarantine"): quarantine_records},
        loc.chk("routed"), "stream_ingest_validation",
    ))
    keys = "order_id BIGINT, ingest_ts TIMESTAMP_NTZ, source_file STRING"
    clean = spark.read.schema(keys).parquet(loc.out("clean")).select(
        "order_id", "ingest_ts", "source_file",
        F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"),
    )
    quarantine = spark.read.schema(f"{keys}, reasons ARRAY<STRING>").parquet(loc.out("quarantine")).select(
        "order_id", "ingest_ts", "source_file", F.lit(False).alias("valid"), "reasons",
    )
    return clean.unionByName(quarantine)
