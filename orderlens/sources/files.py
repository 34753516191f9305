"""File sinks and sources: headered CSV folders and partitioned Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# CSV options used both ways so text survives a round trip: embedded quotes are
# doubled as spreadsheet tools expect, outer spaces are kept, and numbers are
# written in plain notation.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# NULL is written as an empty field and an empty text as a quoted "".  Like
# other CSV readers, the reader takes both back as NULL.  Times keep their microseconds.
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": ""}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a headered CSV folder, replacing earlier output at ``path``."""
    df.write.mode("overwrite").options(**_CSV_WRITE_OPTIONS).csv(path)
    return path


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``"folder"``, ``"file"``, or None when nothing is there, on any file system Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(where):
        return None
    return "folder" if files.getFileStatus(where).isDirectory() else "file"


# Texts that spreadsheet and data-frame tools write for "no value".
COMMON_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             null_tokens: tuple[str, ...] = (), multi_line: bool = False) -> DataFrame:
    """Read a headered CSV folder; with no schema, types are inferred (an extra pass).

    Empty fields are NULL.  Text columns whose value is exactly one of
    ``null_tokens`` (for example :data:`COMMON_NULL_TOKENS`) become NULL too;
    to parse numbers next to such tokens, declare those columns as text and
    coerce them afterwards.  ``multi_line`` keeps line breaks inside quoted texts, at
    the price of one task per file.
    """
    reader = spark.read.options(**_CSV_READ_OPTIONS, multiLine=str(multi_line).lower())
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        df = df.select(*[
            F.when(~F.col(f.name).isin(*null_tokens), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ])
    return df


def read_text_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headered CSV files as texts, each file's columns in the order that its header names.

    Quoted texts may hold commas, doubled quotes, backslashes and line breaks.  The files are
    parsed once more beforehand, to find their headers: the first record that consists of the
    column names.  No other record may, which holds when a column has numbers only.  A file
    with records but without such a header stops the job.
    """
    cells = [f"_{i}" for i in range(len(columns))]
    options = {**_CSV_READ_OPTIONS, "multiLine": "true"}
    every = (spark.read.options(**{**options, "header": "false"}).schema(", ".join(f"{c} STRING" for c in cells)).csv(path)
             .select(F.array(*cells).alias("cells"), F.col("_metadata.file_path").alias("file")))
    names = F.array_sort(F.col("cells")) == F.array(*(F.lit(c) for c in sorted(columns)))
    # One row per file, as in the list of files that Spark itself keeps for a read.
    headers = every.groupBy("file").agg(F.max(F.when(names, F.col("cells"))).alias("header")).collect()
    files: dict[tuple[str, ...], list[str]] = {}
    for r in headers:
        if r.header is None:
            raise ValueError(f"{r.file} has no header with the columns {', '.join(columns)}")
        files.setdefault(tuple(r.header), []).append(r.file)
    found = spark.createDataFrame([], ", ".join(f"{c} STRING" for c in columns))
    for header, paths in sorted(files.items()):
        rows = spark.read.options(**options).schema(", ".join(f"{c} STRING" for c in header)).csv(paths)
        found = found.unionByName(rows)
    return found


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write ``df`` as a Parquet folder partitioned by ``columns``, replacing it fully.

    Rows are clustered by the partition columns with a ``rebalance`` hint, so
    each task writes few files per partition, and adaptive execution splits a
    partition that holds a large share of the rows (a busy month) over several
    tasks instead of one.
    """
    (df.hint("rebalance", *columns)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static")
       .partitionBy(*columns)
       .parquet(path))
    return path


def overwrite_partitions(df: DataFrame, path: str, columns: list[str],
                         sort_by: list[str] | None = None) -> str:
    """Replace only the partitions present in ``df`` under ``path``.

    Spark stages the new files and swaps each partition in at job commit, so a
    stopped job leaves the old partition content in place.  ``sort_by`` sorts
    rows inside each written file, which keeps Parquet row-group statistics on
    those columns tight for later range filters.
    """
    df = df.hint("rebalance", *columns)
    if sort_by:
        df = df.sortWithinPartitions(*columns, *sort_by)
    (df
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns)
       .parquet(path))
    return path
