"""Catalog tables: full replacement and SQL over stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import output_path


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    """Location, type and other details of a table."""
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def replace_table(df: DataFrame, name: str, buckets: tuple[int, str] | None = None,
                  accept: Callable[[], None] | None = None) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing its rows and schema at once.

    The rows are first written in full beside the table's present folder; then the catalog is
    pointed to them.  A job that fails or is stopped while it writes leaves the earlier table
    as it was, and ``df`` may read the table that it replaces.  ``accept`` is called when all
    rows are written: if it raises, the earlier table stays.  Two folders are used in turn, so
    a table takes at most twice its size.  Where the columns change, the catalog needs two
    steps; a stop between them leaves the rows under ``<name>_incoming``.

    ``buckets`` (number, column) stores the rows by a hash of the column, sorted by it: later
    grouping and joining by that column then needs no shuffle.  Returns the stored table.
    """
    spark = df.sparkSession
    base = output_path(spark, "tables", spark.catalog.currentDatabase(), name)
    old = _described(spark, name) if spark.catalog.tableExists(name) else {}
    folder = f"{base}/a" if old.get("Location", "").rstrip("/").endswith(f"{name}/b") else f"{base}/b"
    incoming = f"{name}_incoming"
    spark.sql(f"DROP TABLE IF EXISTS {incoming}")
    writer = df.write.format("parquet").mode("overwrite").option("path", folder)
    if buckets:
        writer = writer.bucketBy(*buckets).sortBy(buckets[1])
    writer.saveAsTable(incoming)
    if accept:
        accept()
    new = _described(spark, incoming)
    layout = ("Type", "Provider", "Num Buckets", "Bucket Columns")
    if old and spark.table(name).schema == spark.table(incoming).schema and all(old.get(k) == new.get(k) for k in layout):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{new['Location']}'")
        spark.sql(f"DROP TABLE {incoming}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"ALTER TABLE {incoming} RENAME TO {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def run_sql(spark: SparkSession, sql: str, params: Sequence | dict | None = None) -> DataFrame:
    """Run SQL over stored tables with optional bound values (``?`` or ``:name`` markers).

    Bound values are never spliced into the text, so quotes or SQL words in a
    value are compared literally.
    """
    if params is None:
        return spark.sql(sql)
    return spark.sql(sql, args=list(params) if not isinstance(params, dict) else params)

