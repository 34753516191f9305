"""Named queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the sales tables as ``<name>.parquet``.  Each
function reads the tables it needs with their declared schemas, runs the
operators of :mod:`orderlens.operators` (and, for jobs with outputs, the
writers of :mod:`orderlens.plans` / :mod:`orderlens.streaming`) and returns a
DataFrame.  Jobs that write put their files under the session's output folder
(see :mod:`orderlens.session`), keyed by query name and input folder, and
their catalog tables in the session's current database.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import session
from orderlens.functions.dates import order_month, order_year, parse_order_date
from orderlens.operators import (
    analytics,
    cleaning,
    marts,
    profiling,
    quality,
    reports,
    sketches,
    staff,
    variants,
)
from orderlens.plans import bi_refresh, clean_orders, dirty_export, file_profiles, ingest, order_history, star_schema, upsert
from orderlens.sources import tables
from orderlens.sources.catalog import replace_table
from orderlens.sources.files import path_kind, write_csv
from orderlens.streaming import jobs as streams

# Parameters of the parameterized queries when run by name.
DEFAULT_MIN_TOTAL_VALUE = 30.0
DEFAULT_DEPARTMENT = "Operations"
DEFAULT_REBUILD_YEAR, DEFAULT_REBUILD_MONTH = 2025, 11
DEFAULT_SAMPLE_FRACTION, DEFAULT_SAMPLE_SEED = 0.01, 42


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _out(spark: SparkSession, query: str, data_dir: str, *parts: str) -> str:
    return session.output_path(spark, "queries", query, _tag(data_dir), *parts)


def _raw(spark, data_dir) -> DataFrame:
    return tables.sales_raw(spark, data_dir)


def _fact(spark, data_dir) -> DataFrame:
    return marts.build_fact(_raw(spark, data_dir))


def _complete_lines(spark, data_dir) -> DataFrame:
    return cleaning.cleaned_complete_rows(tables.sales_dirty(spark, data_dir))


# --- fact and marts -------------------------------------------------------

def build_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table from the raw feed, stored as catalog table ``fact_sales``."""
    return bi_refresh.build_fact_sales(_raw(spark, data_dir))


def build_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per complete order, stored as catalog table ``clean_orders``."""
    return clean_orders.build_clean_orders(_raw(spark, data_dir))


def load_fact_checked_dates(spark: SparkSession, data_dir: str, max_bad_dates: int | None = None) -> DataFrame:
    """Store the fact unless more than ``max_bad_dates`` order dates are invalid; lists the invalid texts."""
    return bi_refresh.load_fact_checked_dates(_raw(spark, data_dir), max_bad_dates)


def monthly_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart, stored as ``agg_sales_monthly``."""
    return replace_table(marts.monthly_sales(_fact(spark, data_dir)), "agg_sales_monthly")


def category_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mart with revenue shares, stored as ``agg_category_performance``."""
    return replace_table(marts.category_performance(_fact(spark, data_dir)), "agg_category_performance")


def region_segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-by-segment mart, stored as ``agg_region_segment``."""
    return replace_table(marts.region_segment(_fact(spark, data_dir)), "agg_region_segment")


def refresh_bi_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of stage, fact and the three marts; one row per written table."""
    return bi_refresh.refresh_bi_marts(_raw(spark, data_dir))


def monthly_sales_mart_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mart over the latest delivered version of each order.

    Corrected re-sends replace the earlier version instead of adding to it, and
    exact re-deliveries count once, so revenue and order counts are per order.
    """
    # The columns that the mart does not use become literals, so they are neither read nor shuffled.
    raw = _raw(spark, data_dir)
    used = ("order_id", "order_date", "total_value", "ingest_ts")
    slim = raw.select(*(F.col(f.name) if f.name in used else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema.fields))
    return marts.monthly_sales(marts.build_fact(quality.latest_order_versions(slim)))


def correction_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much corrected re-sends move each reported month."""
    return analytics.correction_impact(_raw(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue change from one year to the next, split into units sold and price."""
    return analytics.revenue_change_drivers(_raw(spark, data_dir))


def category_performance_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category mart after merging label variants into their dominant spelling.

    Case, outer-space and Unicode-form variants of a category stop splitting its
    revenue; labels without variants are unchanged.
    """
    raw = _raw(spark, data_dir)
    canonical = variants.canonical_labels(variants.spelling_variants(raw))
    return marts.category_performance(marts.build_fact(variants.merge_labels(raw, canonical)))


def region_segment_mart_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-by-segment mart after merging region and segment label variants.

    Each column's variant spellings (case, outer spaces, Unicode form) are
    rewritten to the dominant spelling of their normalized label first; both
    columns' spellings are counted in one pass over the feed.
    """
    raw = _raw(spark, data_dir)
    columns = ["region", "customer_segment"]
    counts = variants.spelling_counts(raw, columns)
    merged = raw
    for column in columns:
        canonical = variants.canonical_labels(variants.variants_from_counts(counts[column]))
        merged = variants.merge_labels(merged, canonical, column)
    return marts.region_segment(marts.build_fact(merged))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and its marts, then compare each stored mart's order count and revenue with the fact's."""
    bi_refresh.store_marts(build_fact_sales(spark, data_dir))
    return bi_refresh.reconcile_stored_marts(spark)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, category, region and segment dimensions, and order facts that refer to them by key."""
    return star_schema.build_star_schema(_fact(spark, data_dir))


def write_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact written as Parquet partitioned by year and month; rows per partition."""
    return bi_refresh.write_fact_by_month(_raw(spark, data_dir), _out(spark, "write_fact_by_month", data_dir, "fact"))


def rebuild_fact_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_REBUILD_YEAR,
                       month: int = DEFAULT_REBUILD_MONTH) -> DataFrame:
    """Rebuild one month of the partitioned fact folder; returns that partition's rows."""
    raw = _raw(spark, data_dir)
    path = _out(spark, "rebuild_fact_month", data_dir, "fact")
    if not upsert._exists(spark, path):
        bi_refresh.write_fact_by_month(raw, path)
    return bi_refresh.rebuild_fact_month(raw, path, year, month)


def order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each order, when it was current and what it changed; stored in buckets by order id."""
    return order_history.store_order_history(_raw(spark, data_dir))


def upsert_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact maintained by merging arrival-month batches by order id; final content."""
    base = _out(spark, "upsert_fact_sales", data_dir)
    return upsert.upsert_fact_sales(
        _raw(spark, data_dir), f"{base}/fact", session.checkpoint_path(spark, "upsert", _tag(data_dir))
    )


# --- reports over the fact ------------------------------------------------

def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per month and category, with each category's revenue rank in its month."""
    return analytics.monthly_category_revenue(_fact(spark, data_dir))


def year_over_year_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier, with growth in percent."""
    return analytics.year_over_year(marts.monthly_sales(_fact(spark, data_dir)))


def category_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue per category, month by month."""
    return analytics.category_year_to_date(analytics.monthly_category_revenue(_fact(spark, data_dir)))


def region_segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region and segment pair's share of all revenue and of its region's revenue."""
    return analytics.region_segment_share(marts.region_segment(_fact(spark, data_dir)))


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories by revenue with the smallest top set that reaches 80 percent marked."""
    return analytics.category_pareto(marts.category_performance(_fact(spark, data_dir)))


def order_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per category and fixed order-value band, with the band's share of the category."""
    return analytics.order_value_bands(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and revenue per order month and arrival-lag bucket, to watch late deliveries."""
    return analytics.late_arrival_report(_raw(spark, data_dir))


def monthly_revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each order month's revenue developed with late arrivals and corrections."""
    return analytics.monthly_revenue_as_known(_raw(spark, data_dir))


# --- raw feed: sums, parts, lookups ---------------------------------------

def category_revenue_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per category under data-frame rules: NULL categories dropped, keys sorted."""
    return reports.category_revenue_sum(_raw(spark, data_dir))


def category_revenue_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order value per category under SQL rules: NULL is a group, largest first."""
    return reports.category_revenue_sum_sql(_raw(spark, data_dir))


def grand_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order value of the whole feed, 0.0 when nothing is valued."""
    return reports.grand_total(_raw(spark, data_dir))


def order_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year and month of each record's order date, NULL when the text is not a valid date."""
    return _raw(spark, data_dir).select(
        "order_id", "order_date",
        order_year("order_date").alias("year"), order_month("order_date").alias("month"),
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category labels that differ only in case, outer spaces or Unicode form."""
    return variants.spelling_variants(_raw(spark, data_dir))


def category_canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge map for category labels: each variant spelling and the dominant spelling it belongs to."""
    return variants.canonical_labels(variants.spelling_variants(_raw(spark, data_dir)))


# --- feed quality ---------------------------------------------------------

def ingest_sales_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every record; valid ones stored in ``orders_clean``, others in ``orders_quarantine``."""
    return ingest.ingest_sales_raw(_raw(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per inbound file and rejection reason."""
    return quality.quarantine_reason_counts(_raw(spark, data_dir))


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each order, all columns unchanged."""
    return quality.latest_order_versions(_raw(spark, data_dir))


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered more than once, with deliveries, distinct versions and arrival window."""
    return quality.duplicate_order_report(_raw(spark, data_dir))


def detect_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose price is non-positive or ten times off their category's median price."""
    return quality.detect_price_outliers(_raw(spark, data_dir))


def total_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose stated value disagrees with price times quantity."""
    return quality.total_value_mismatches(_raw(spark, data_dir))


def inbound_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbound file: records, distinct orders, arrival window, revenue and bad dates."""
    return quality.inbound_file_audit(_raw(spark, data_dir))


def inbound_file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inbound file, how many records arrived after their order month was closed."""
    return quality.inbound_file_lateness(_raw(spark, data_dir))


# --- profiles -------------------------------------------------------------

def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the feed."""
    return profiling.profile_shape(_raw(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the feed."""
    return profiling.profile_nulls(_raw(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column of the feed with its position, type and non-null count."""
    return profiling.profile_schema(_raw(spark, data_dir))


def profile_feed_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inbound files that have no stored profile yet, then add up all files' profiles."""
    store = _out(spark, "profile_feed_by_file", data_dir, "parts")
    file_profiles.profile_files(_raw(spark, data_dir), store)
    return file_profiles.feed_profile(spark, store)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five records of the feed for a quick look, in no stated order."""
    return profiling.preview(_raw(spark, data_dir), 5)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dirty export before cleaning and complete rows after."""
    return profiling.cleaning_audit(tables.sales_dirty(spark, data_dir))


def incomplete_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the dirty export that cleaning drops, with why price or quantity failed."""
    return cleaning.incomplete_rows_report(tables.sales_dirty(spark, data_dir))


# --- sketches and sampling ------------------------------------------------

def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per category."""
    return sketches.approx_value_percentiles(_raw(spark, data_dir))


def approx_distinct_orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and an approximate count of distinct orders per order month."""
    return sketches.approx_distinct_orders_by_month(_raw(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str,
                             fraction: float = DEFAULT_SAMPLE_FRACTION,
                             seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Monthly revenue estimated from a reproducible Bernoulli sample of records."""
    return sketches.sampled_revenue_estimate(_raw(spark, data_dir), fraction, seed)


# --- models ---------------------------------------------------------------


# --- employees ------------------------------------------------------------

def employees_in_department(spark: SparkSession, data_dir: str,
                            department: str | None = DEFAULT_DEPARTMENT) -> DataFrame:
    """Employees of one department (exact match)."""
    return staff.employees_in_department(tables.employees(spark, data_dir), department)


def employees_by_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """All employees by salary, highest first, NULL salaries last, ties by id."""
    return staff.employees_by_salary(tables.employees(spark, data_dir))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary statistics per department."""
    return staff.department_salary_stats(tables.employees(spark, data_dir))


def salary_rank_in_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary rank within the department, highest first."""
    return staff.salary_rank_in_department(tables.employees(spark, data_dir))


# --- the dirty-export chain -----------------------------------------------

def clean_sales_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export, write all and complete rows plus profiles; returns the complete rows."""
    out = _out(spark, "clean_sales_file", data_dir)
    dirty_export.clean_sales_file(tables.sales_dirty(spark, data_dir), out)
    return _complete_lines(spark, data_dir)


def load_sales_report(spark: SparkSession, data_dir: str,
                      min_total_value: float = DEFAULT_MIN_TOTAL_VALUE) -> DataFrame:
    """Store complete rows as table ``sales``; export categories at or above the threshold."""
    return dirty_export.load_sales_report(
        _complete_lines(spark, data_dir), _out(spark, "load_sales_report", data_dir, "threshold_report"),
        min_total_value,
    )


def revenue_summary_for_category(spark: SparkSession, data_dir: str,
                                 min_total_value: float = DEFAULT_MIN_TOTAL_VALUE,
                                 category: str | None = None) -> DataFrame:
    """Summed line value per category at or above the threshold, optionally for one category."""
    dirty = tables.sales_dirty(spark, data_dir)
    if category is not None:
        dirty = dirty.where(cleaning.raw_category_filter(category))
    return reports.summary_at_least_sql(cleaning.cleaned_complete_rows(dirty), min_total_value, category)


def category_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, share, rank, running total and above-average flag per category of the cleaned lines."""
    return reports.category_window_reports(_complete_lines(spark, data_dir))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of the grand total per category of the cleaned lines, ordered by category."""
    return reports.share_of_total(_complete_lines(spark, data_dir))


def rank_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the cleaned lines ranked by total, largest first."""
    return reports.rank_by_sales(_complete_lines(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of the cleaned lines' category totals from the largest."""
    return reports.running_total(_complete_lines(spark, data_dir))


def above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of the cleaned lines at or above the mean category total."""
    return reports.above_average(_complete_lines(spark, data_dir))


def category_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the complete rows, also written as a CSV folder."""
    return dirty_export.write_feature_table(
        _complete_lines(spark, data_dir), _out(spark, "category_feature_table", data_dir, "features")
    )


def dirty_export_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dirty-export chain, returning each written output's row count."""
    return dirty_export.dirty_export_to_reports(
        tables.sales_dirty(spark, data_dir), _out(spark, "dirty_export_to_reports", data_dir)
    )


def category_summary_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line values of the clean export summed by category and written as a CSV folder."""
    lines = tables.sales_clean(spark, data_dir).withColumn("total_value", F.col("price") * F.col("quantity"))
    summary = reports.category_revenue_sum(lines)
    write_csv(summary, _out(spark, "category_summary_csv", data_dir, "summary"))
    return summary


# --- streaming ------------------------------------------------------------

def _stream(spark, data_dir, job):
    # A table is one file or a folder of files; the stream reads either.
    path = tables.table_path(data_dir, "sales_raw")
    kind = path_kind(spark, path)
    if kind is None:
        raise FileNotFoundError(path)
    feed = streams.Feed(path) if kind == "folder" else streams.Feed(data_dir, "sales_raw.parquet")
    return feed, streams.StreamLocation.for_job(spark, job, feed)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append arriving records to the fact folder; returns the fact."""
    return streams.stream_fact_sales(spark, *_stream(spark, data_dir, "stream_fact_sales"))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly revenue mart current as records arrive; returns it."""
    return streams.stream_monthly_revenue(spark, *_stream(spark, data_dir, "stream_monthly_revenue"))


def stream_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the category mart with shares current as records arrive; returns it."""
    return streams.stream_category_performance(spark, *_stream(spark, data_dir, "stream_category_performance"))


def stream_region_segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the region-by-segment mart current as records arrive; returns it."""
    return streams.stream_region_segment_mart(spark, *_stream(spark, data_dir, "stream_region_segment_mart"))


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact re-deliveries from the arriving records; returns the kept records."""
    return streams.stream_dedup_orders(spark, *_stream(spark, data_dir, "stream_dedup_orders"))


def stream_on_time_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily on-time revenue from arriving records, late records to a side folder."""
    return streams.stream_on_time_daily_revenue(spark, *_stream(spark, data_dir, "stream_on_time_daily_revenue"))


def stream_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arriving records to clean and quarantine folders; returns each record's verdict."""
    return streams.stream_ingest_validation(spark, *_stream(spark, data_dir, "stream_ingest_validation"))
