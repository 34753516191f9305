"""Fact table and BI mart refresh, and the month-partitioned fact folder.

Each catalog table is fully replaced by one write, so a refresh stopped at any
point is repaired by running it again.  The marts are computed from the
*stored* fact, not from the raw feed, so the fact is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_order_date
from orderlens.operators.marts import (
    FACT_COLUMNS,
    build_fact,
    category_performance,
    fact_totals_from_groups,
    mart_groups,
    marts_from_groups,
    monthly_sales,
    reconcile_marts,
    region_segment,
)
from orderlens.sources.catalog import replace_table
from orderlens.sources.files import overwrite_partitions, path_kind, write_partitioned

FACT_SCHEMA = (
    "order_id BIGINT, order_date DATE, category STRING, region STRING, "
    "customer_segment STRING, price DOUBLE, quantity BIGINT, total_value DOUBLE, "
    "year INT, month INT"
)
PARTITION_COLUMNS = ["year", "month"]


def build_fact_sales(raw: DataFrame, table: str = "fact_sales") -> DataFrame:
    """Store the fact rows of ``raw`` as catalog table ``table`` (rows and schema replaced)."""
    return replace_table(build_fact(raw), table)


def load_fact_checked_dates(raw: DataFrame, max_bad_dates: int | None = None, table: str = "fact_sales_checked") -> DataFrame:
    """Store the fact rows as catalog table ``table`` unless too many order dates are invalid.

    A date is bad when its text is there but names no day.  The bad ones are counted while the
    rows are written, in the same pass; with more than ``max_bad_dates`` of them (None: no
    limit) a ValueError gives their number and the earlier table stays.  Returns the bad texts
    with their ``records`` and the number of ``files`` that hold them, for the source to mend.
    """
    bad = F.col("order_date").isNotNull() & parse_order_date("order_date").isNull()
    seen = Observation()

    def accept() -> None:
        found = seen.get["bad_dates"]
        if max_bad_dates is not None and found > max_bad_dates:
            raise ValueError(f"{found} order dates are invalid; at most {max_bad_dates} are accepted, so {table} was not replaced")

    replace_table(build_fact(raw.observe(seen, F.count_if(bad).alias("bad_dates"))), table, accept=accept)
    per_file = raw.where(bad).groupBy("order_date", "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("order_date").agg(F.sum("n").alias("records"), F.count("source_file").alias("files"))


MART_TABLES = {
    "agg_sales_monthly": monthly_sales,
    "agg_category_performance": category_performance,
    "agg_region_segment": region_segment,
}


def store_marts(fact: DataFrame) -> DataFrame:
    """Replace the three mart tables from one pass over ``fact``; returns that pass's groups."""
    groups = mart_groups(fact)
    for name, mart in marts_from_groups(groups).items():
        replace_table(mart, name)
    return groups


def reconcile_stored_marts(spark: SparkSession, fact_table: str = "fact_sales") -> DataFrame:
    """Compare order count and revenue of each stored mart with the stored fact."""
    return reconcile_marts(spark.table(fact_table), {name: spark.table(name) for name in MART_TABLES})


def refresh_bi_marts(raw: DataFrame, stage_table: str = "sales_raw_stage",
                     fact_table: str = "fact_sales") -> DataFrame:
    """Stage the feed, rebuild the fact and the three marts, and report each table.

    The three marts come from one pass over the stored fact (grouping sets).

    Returns one row per written table: table_name, row_count, total_revenue
    (the sum of ``total_value`` for stage and fact, of ``total_revenue`` for
    marts).  The report reads the stored tables, so it describes what was written.
    """
    spark = raw.sparkSession
    stage = replace_table(raw, stage_table)
    fact = replace_table(build_fact(stage), fact_table)
    groups = store_marts(fact)
    # The pass that built the marts also totalled the stored fact.
    fact_totals = fact_totals_from_groups(groups).select(
        F.col("fact_rows").alias("row_count"), F.col("fact_revenue").alias("total_revenue")
    )
    return table_report(spark, [stage_table, fact_table, *MART_TABLES], {fact_table: fact_totals})


def table_report(spark: SparkSession, tables: list[str],
                 known: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row count and revenue per stored table; ``known`` supplies totals already computed
    (one row: row_count, total_revenue) so those tables are not scanned again."""
    parts = []
    for name in tables:
        if known and name in known:
            parts.append(known[name].select(F.lit(name).alias("table_name"), "row_count", "total_revenue"))
            continue
        t = spark.table(name)
        value = "total_value" if "total_value" in t.columns else "total_revenue"
        parts.append(t.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(value).cast("double").alias("total_revenue"),
        ).select(F.lit(name).alias("table_name"), "row_count", "total_revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REBUILT_SCHEMA = "number BIGINT, year INT, month INT, slot STRING, has_rows BOOLEAN"


def _rebuilt_months(spark: SparkSession, path: str) -> dict[tuple[int, int], Row]:
    """The last published rebuild of each month of a fact folder (a few rows per rebuild)."""
    log = f"{path.rstrip('/')}/_rebuilt/published"
    if path_kind(spark, log) is None:
        return {}
    rows = spark.read.schema(REBUILT_SCHEMA).parquet(log).orderBy("number").collect()
    return {(r.year, r.month): r for r in rows}


def read_fact_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned fact folder: rebuilt months as last published, the others as first written."""
    path, rebuilt = path.rstrip("/"), _rebuilt_months(spark, path)
    fact = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    for year, month in rebuilt:
        fact = fact.where(~(F.col("year").eqNullSafe(F.lit(year)) & F.col("month").eqNullSafe(F.lit(month))))
    for slot in ("a", "b"):
        folders = [partition_path(f"{path}/_rebuilt/{slot}", *k) for k, r in rebuilt.items() if r.slot == slot and r.has_rows]
        if folders:
            months = spark.read.schema(FACT_SCHEMA).option("basePath", f"{path}/_rebuilt/{slot}").parquet(*folders)
            fact = fact.unionByName(months.select(*FACT_COLUMNS))
    return fact


def write_fact_by_month(raw: DataFrame, path: str) -> DataFrame:
    """Write the fact as Parquet partitioned by year and month, fully replacing ``path``.

    Returns rows per partition, read back from the written folder.
    """
    write_partitioned(build_fact(raw), path, PARTITION_COLUMNS)
    return partition_counts(raw.sparkSession, path)


def partition_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_fact_folder(spark, path).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows")
    )


def partition_path(path: str, year: int, month: int) -> str:
    return f"{path.rstrip('/')}/year={int(year)}/month={int(month)}"


def _publish_month(spark: SparkSession, path: str, row: tuple) -> None:
    """Make a written month the current one.  One row is one file, which appears at once or not at all."""
    spark.createDataFrame([row], REBUILT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_rebuilt/published")


def replace_month(rows: DataFrame, path: str, year: int, month: int) -> None:
    """Replace the (year, month) partition of the fact folder with ``rows``, all or nothing.

    The new rows are written in full beside the current ones, which stay untouched; then one
    record in the folder's log makes them current.  So a job stopped at any point leaves the old
    month or the new one, and readers never see a part.  Each month uses two places in turn.
    """
    spark, rebuilt = rows.sparkSession, _rebuilt_months(rows.sparkSession, path)
    last = rebuilt.get((year, month))
    slot = "b" if last and last.slot == "a" else "a"
    rows = rows.select(*FACT_COLUMNS)
    has_rows = not rows.isEmpty()
    if has_rows:
        overwrite_partitions(rows, f"{path.rstrip('/')}/_rebuilt/{slot}", PARTITION_COLUMNS)
    number = max((r.number for r in rebuilt.values()), default=0) + 1
    _publish_month(spark, path, (number, year, month, slot, has_rows))


def rebuild_fact_month(raw: DataFrame, path: str, year: int, month: int) -> DataFrame:
    """Rebuild one month of the partitioned fact folder from the raw feed.

    Only the chosen month changes, all or nothing (see :func:`replace_month`).
    Returns its rows afterwards.
    """
    spark = raw.sparkSession
    # Valid order dates start with the year and month, which the Parquet scan can filter by.
    raw = raw.where(F.col("order_date").startswith(f"{int(year):04d}-{int(month):02d}-"))
    fresh = build_fact(raw).where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    replace_month(fresh, path, year, month)
    return read_fact_folder(spark, path).where(
        (F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))
    )
