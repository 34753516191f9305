"""Column profiles of the order feed that grow file by file.

Each inbound file leaves one partial profile per column: counts, extremes, and two sketches
that can be merged, one of the distinct values and one of the order of the numbers.  The
profile of the whole feed is the sum of the parts, so a new file is the only one read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from orderlens.sources.files import path_kind

PARTS_SCHEMA = ("run BIGINT, source_file STRING, column_name STRING, rows BIGINT, non_null BIGINT, distinct BINARY, "
                "numbers BINARY, min_number DOUBLE, max_number DOUBLE, max_length INT")
DISTINCT_BITS = 13  # 2^13 registers: a standard error of about 1.2 percent
RANK_SIZE = 800  # keeps the median's rank within about 0.4 percent


def _part(field: StructField) -> Column:
    """One column's partial profile, as a row of the stored parts."""
    c, number, text = F.col(field.name), isinstance(field.dataType, NumericType), isinstance(field.dataType, StringType)
    as_number = c.cast("double") if number else F.lit(None).cast("double")
    return F.struct(
        F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("non_null"),
        F.hll_sketch_agg(c.cast("string"), F.lit(DISTINCT_BITS)).alias("distinct"),
        (F.call_function("kll_sketch_agg_double", as_number, F.lit(RANK_SIZE)) if number else F.lit(None).cast("binary")).alias("numbers"),
        F.min(as_number).alias("min_number"), F.max(as_number).alias("max_number"),
        (F.max(F.length(c)) if text else F.lit(None).cast("int")).alias("max_length"))


def read_parts(spark: SparkSession, store: str) -> DataFrame:
    """The stored parts; of a file profiled more than once, those of the last run."""
    if path_kind(spark, store) is None:
        return spark.createDataFrame([], PARTS_SCHEMA)
    parts = spark.read.schema(PARTS_SCHEMA).parquet(store)
    last = parts.groupBy("source_file").agg(F.max("run").alias("run"))
    return parts.join(last, parts.source_file.eqNullSafe(last.source_file) & (parts.run == last.run), "left_semi")


def profile_files(raw: DataFrame, store: str, again: tuple[str, ...] = ()) -> None:
    """Profile the files of ``raw`` that ``store`` does not have yet, and those named in ``again``.

    All new files are read in one pass.  A run that is stopped leaves files without a complete
    set of columns, which the next run profiles once more.
    """
    spark = raw.sparkSession
    known = read_parts(spark, store)
    complete = known.groupBy("source_file").count().where(F.col("count") == len(raw.columns)).where(~F.col("source_file").isin(*again))
    new = raw.join(complete, raw.source_file.eqNullSafe(complete.source_file), "left_anti")
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    parts = new.groupBy("source_file").agg(F.array(*map(_part, raw.schema.fields)).alias("parts"))
    parts = parts.select(F.lit(run).cast("bigint").alias("run"), "source_file", F.inline("parts"))
    parts.write.mode("append").parquet(store)


def feed_profile(spark: SparkSession, store: str) -> DataFrame:
    """The profile of all profiled files: one row per column, from the stored parts alone."""
    merged = read_parts(spark, store).groupBy("column_name").agg(
        F.sum("non_null").alias("non_null_count"), (F.sum("rows") - F.sum("non_null")).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
        F.min("min_number").alias("min_number"), F.max("max_number").alias("max_number"),
        F.call_function("kll_merge_agg_double", F.col("numbers"), F.lit(RANK_SIZE)).alias("numbers"), F.max("max_length").alias("max_length"))
    median = F.when(F.col("min_number").isNotNull(), F.call_function("kll_sketch_get_quantile_double", F.col("numbers"), F.lit(0.5)))
    return merged.select("column_name", "non_null_count", "null_count", "distinct_values", "min_number", "max_number", median.alias("median_number"), "max_length")
