"""Incremental maintenance of the fact table: merge delivery batches by order id.

Layout: the fact is a Parquet folder partitioned by order year and month.  A
batch (for example one arrival day) is merged as follows:

1. keep the latest row per order inside the batch;
2. find the partitions that hold those orders today (a semi join that reads
   only ``order_id`` and the partition columns) plus the partitions the new
   versions belong to;
3. rebuild only those partitions: old rows plus batch rows, latest version per
   order wins;
4. stage the result, swap the partitions in with dynamic partition overwrite,
   and append the batch key to the commit log.

A batch whose key is in the commit log is skipped on restart.  A stop between
the partition swap and the log append re-applies the batch, which is harmless
because the merge keeps the latest version and is idempotent.  A stop during the
swap can leave a partition missing, so the next run first swaps complete stages in
again (see ``finish_swaps``).  The work per
batch grows with the partitions it touches, not with the whole fact, apart
from the semi join, which reads the fact's order_id column.  Pending batches
are merged together, in arrival order.  A pass may rewrite all that was merged
before it, so it takes several times as many new rows when they are waiting: a
large backlog then costs in proportion to its rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.operators.quality import latest_order_versions
from orderlens.sources.files import overwrite_partitions

UPSERT_COLUMNS = [
    "order_id", "order_date", "year", "month", "category", "region",
    "customer_segment", "price", "quantity", "total_value", "ingest_ts",
]
UPSERT_SCHEMA = (
    "order_id BIGINT, order_date DATE, category STRING, region STRING, customer_segment STRING, "
    "price DOUBLE, quantity BIGINT, total_value DOUBLE, ingest_ts TIMESTAMP_NTZ, year INT, month INT"
)
PARTITIONS = ["year", "month"]


def fact_versions(raw: DataFrame) -> DataFrame:
    """Raw rows shaped as fact rows, keeping ingest_ts to decide which version wins."""
    d = parse_order_date("order_date")
    return raw.select(
        "order_id",
        d.alias("order_date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        "category", "region", "customer_segment", "price", "quantity", "total_value", "ingest_ts",
    )


def latest_per_order(rows: DataFrame) -> DataFrame:
    """The row with the greatest ingest_ts for each order id."""
    return latest_order_versions(rows.select(*UPSERT_COLUMNS))


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.schema(UPSERT_SCHEMA).parquet(fact_path).select(*UPSERT_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet folder."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


_LOG_SCHEMA = "batch STRING, rows BIGINT"


def committed_batches(spark: SparkSession, log_path: str) -> dict[str, int]:
    """Batches already merged, with the rows each had then."""
    if not _exists(spark, log_path):
        return {}
    log = spark.read.schema(_LOG_SCHEMA).parquet(log_path)
    return {r[0]: r[1] for r in log.groupBy("batch").agg(F.max("rows")).collect()}


def _partition_values(spark: SparkSession, path: str) -> set[tuple]:
    """(year, month) partitions present in a partitioned folder, from its file listing."""
    found = set()
    for f in spark.read.parquet(path).inputFiles():
        parts = dict(p.split("=", 1) for p in f.split("/") if "=" in p and p.split("=", 1)[0] in PARTITIONS)
        y, m = parts.get("year"), parts.get("month")
        found.add((None if y in (None, "__HIVE_DEFAULT_PARTITION__") else int(y),
                   None if m in (None, "__HIVE_DEFAULT_PARTITION__") else int(m)))
    return found


def _log_swap(spark: SparkSession, swaps_path: str | None, stage_path: str) -> None:
    """The first entry of a stage says that it is complete, the second that the fact has it."""
    if swaps_path:
        spark.createDataFrame([(stage_path,)], "stage STRING").write.mode("append").parquet(swaps_path)


def _swap_in(spark: SparkSession, stage_path: str, fact_path: str) -> DataFrame:
    staged = spark.read.schema(UPSERT_SCHEMA).parquet(stage_path).select(*UPSERT_COLUMNS)
    overwrite_partitions(staged, fact_path, PARTITIONS, sort_by=["order_id"])
    return staged


def finish_swaps(spark: SparkSession, fact_path: str, swaps_path: str) -> None:
    """Swap in a complete stage that a stopped run left, before anything reads the fact."""
    if _exists(spark, swaps_path):
        for r in spark.read.schema("stage STRING").parquet(swaps_path).groupBy("stage").count().where("count = 1").collect():
            _swap_in(spark, r.stage, fact_path)
            _log_swap(spark, swaps_path, r.stage)


def merge_batch(spark: SparkSession, batch: DataFrame, fact_path: str, stage_path: str,
                fact_exists: bool = True, swaps_path: str | None = None) -> None:
    """Merge one batch of fact versions into the partitioned fact folder.

    Only the partitions that hold the batch's orders now, or will hold their new
    versions, are read and rewritten.  The batch's latest versions are kept beside the
    stage, as three steps need them.
    """
    incoming = latest_per_order(batch)
    if not fact_exists:
        overwrite_partitions(incoming.select(*UPSERT_COLUMNS), fact_path, PARTITIONS, sort_by=["order_id"])
        return
    incoming.write.mode("overwrite").parquet(f"{stage_path}-incoming")
    incoming = read_fact(spark, f"{stage_path}-incoming")
    fact = read_fact(spark, fact_path)
    # The id range of the batch is pushed into the scan: row groups whose
    # order_id statistics fall outside it are skipped (fact files are written
    # sorted by order_id, and order ids grow with time in an order feed).
    lo, hi = incoming.agg(F.min("order_id"), F.max("order_id")).first()
    holders = (
        fact.where(F.col("order_id").between(F.lit(lo), F.lit(hi)))
        .select("order_id", *PARTITIONS)
        .join(incoming.select("order_id"), "order_id", "left_semi")
        .select(*PARTITIONS)
    )
    touched = holders.unionByName(incoming.select(*PARTITIONS)).distinct().collect()
    keys = {(r.year, r.month) for r in touched}
    in_touched = F.lit(False)
    for y, m in keys:
        in_touched = in_touched | (F.col("year").eqNullSafe(F.lit(y)) & F.col("month").eqNullSafe(F.lit(m)))
    merged = latest_per_order(fact.where(in_touched).unionByName(incoming.select(*UPSERT_COLUMNS)))
    # Stage first: the fact folder is never overwritten by a plan that reads it.
    merged.write.mode("overwrite").partitionBy(*PARTITIONS).parquet(stage_path)
    _log_swap(spark, swaps_path, stage_path)
    staged = _swap_in(spark, stage_path, fact_path)
    _log_swap(spark, swaps_path, stage_path)
    for y, m in keys - _partition_values(spark, stage_path):
        # Every order of this partition moved to another one: leave it empty.
        part = os.path.join(
            fact_path,
            f"year={'__HIVE_DEFAULT_PARTITION__' if y is None else y}",
            f"month={'__HIVE_DEFAULT_PARTITION__' if m is None else m}",
        )
        staged.drop(*PARTITIONS).limit(0).write.mode("overwrite").parquet(part)


# Feed rows merged in one pass when several batches are pending: so many, or so many times the rows merged before.
ROWS_PER_MERGE = 5_000_000
GROWTH_PER_MERGE = 10


def _merge_groups(sizes: list[tuple[str, int]], max_rows: int | None, merged: int = 0) -> list[list[str]]:
    """Consecutive pending batches grouped while their rows stay within ``max_rows``.

    Without it, groups grow with the rows ``merged`` before them, so their number grows with
    the logarithm of the backlog.
    """
    groups, current, rows = [], [], 0
    for key, n in sizes:
        if current and rows + n > (max_rows or max(ROWS_PER_MERGE, GROWTH_PER_MERGE * merged)):
            groups.append(current)
            merged += rows
            current, rows = [], 0
        current.append(key)
        rows += n
    if current:
        groups.append(current)
    return groups


def upsert_fact_sales(raw: DataFrame, fact_path: str, state_path: str,
                      batch_key=None, max_rows_per_merge: int | None = None) -> DataFrame:
    """Merge the feed into the fact folder batch by batch, in arrival order.

    ``batch_key`` is a column naming each record's batch, ordered like arrival
    (default: the arrival month of ingest_ts, ``yyyy-MM``).  Batches already
    in the commit log under ``state_path`` are skipped unless they have grown since, so calling this again
    after a stop resumes where it left off.  When several batches are pending
    (catching up after a stop, or a first load), consecutive ones are merged in
    one pass, of at most ``max_rows_per_merge`` rows if that is given; the latest version
    of an order wins whichever way batches are grouped, so the result is the same.
    Returns the final fact content.
    """
    spark = raw.sparkSession
    key = batch_key if batch_key is not None else F.date_format("ingest_ts", "yyyy-MM")
    keyed = raw.withColumn("_batch", key.cast("string"))
    sizes = [(r._batch, r["count"]) for r in keyed.groupBy("_batch").count().orderBy("_batch").collect()]
    log_path = os.path.join(state_path, "committed")
    done = committed_batches(spark, log_path)
    pending = [(k, n) for k, n in sizes if n > (done.get(k) or 0)]
    swaps_path = os.path.join(state_path, "swaps")
    finish_swaps(spark, fact_path, swaps_path)
    fact_exists = _exists(spark, fact_path)
    for group in _merge_groups(pending, max_rows_per_merge, sum(done.values())):
        batch = fact_versions(keyed.where(F.col("_batch").isin(group)))
        stage = os.path.join(state_path, "stage", uuid.uuid4().hex)
        merge_batch(spark, batch, fact_path, stage, fact_exists, swaps_path)
        fact_exists = True
        spark.createDataFrame([(k, n) for k, n in pending if k in group], _LOG_SCHEMA).write.mode("append").parquet(log_path)
    return read_fact(spark, fact_path)
