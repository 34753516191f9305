"""Labels (categories, regions, segments) that differ only in case, outer spaces or Unicode
form: detection, a merge map to the dominant spelling, and the merge itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import normalize_label
from orderlens.operators.joins import join_small
from orderlens.session import materialize


def spelling_counts(raw: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """Rows per stored spelling of each column, from one pass over ``raw``.

    A grouping-sets aggregation counts every column's distinct values in the
    same scan (each task combines its rows first); NULL values are left out.
    The result is materialised, since it is small and read once per column.
    """
    grouped = materialize(
        raw.groupingSets([[c] for c in columns], *columns)
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("rows"))
    )
    out = {}
    for i, c in enumerate(columns):
        gid = sum(1 << (len(columns) - 1 - j) for j in range(len(columns)) if j != i)
        out[c] = grouped.where((F.col("gid") == F.lit(gid)) & F.col(c).isNotNull()).select(
            F.col(c).alias("spelling"), "rows"
        )
    return out


def variants_from_counts(spellings: DataFrame) -> DataFrame:
    """One row per normalized label with two or more spellings, from (spelling, rows) counts.

    The Python normalization sees each distinct spelling once.  The spellings
    of one label are few, so collecting them per label is bounded.
    """
    normalized = spellings.withColumn("normalized", normalize_label(F.col("spelling")))
    grouped = normalized.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sort_array(F.collect_list("spelling")).alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        # Most rows first, ties to the smallest spelling by code point.
        F.sort_array(F.collect_list(F.struct((-F.col("rows")).alias("neg_rows"), "spelling")))
        .getItem(0).getField("spelling").alias("dominant"),
    )
    return grouped.where(F.col("n_spellings") >= 2).select("normalized", "spellings", "rows", "dominant")


def spelling_variants(raw: DataFrame, column: str = "category") -> DataFrame:
    """One row per normalized label of ``column`` that has two or more stored spellings.

    Rows are first reduced to one row per distinct spelling (map-side partial
    aggregation), so the Python normalization sees each label once.
    """
    spellings = (
        raw.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return variants_from_counts(spellings)


def canonical_labels(variants: DataFrame) -> DataFrame:
    """One row per stored spelling of a label with variants: the spelling, its
    normalized form and the dominant spelling to merge it into.

    ``variants`` is the output of :func:`spelling_variants` (one row
    per normalized label), so the explode works on a small frame.
    """
    return variants.select(
        F.explode("spellings").alias("spelling"), "normalized", F.col("dominant").alias("canonical")
    )


def merge_labels(rows: DataFrame, canonical: DataFrame, column: str = "category") -> DataFrame:
    """Rewrite ``column`` to the canonical spelling of its label; labels without variants stay.

    ``canonical`` is the small merge map of :func:`canonical_labels`;
    it is broadcast after a size check, so the rows are never shuffled for it.
    """
    mapping = canonical.select(F.col("spelling").alias("_spelling"), F.col("canonical").alias("_canonical"))
    joined = join_small(rows, mapping, on=rows[column].eqNullSafe(mapping["_spelling"]), how="left")
    return joined.withColumn(column, F.coalesce(F.col("_canonical"), F.col(column))).drop("_spelling", "_canonical")
