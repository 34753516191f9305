"""One trusted order table: latest versions, merged labels, recomputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import round_half_away
from orderlens.functions.text import MISSING_MARKERS, fill_missing_category
from orderlens.operators.cleaning import complete_rows
from orderlens.operators.marts import build_fact
from orderlens.operators.quality import latest_order_versions
from orderlens.operators.variants import canonical_labels, merge_labels, spelling_counts, variants_from_counts
from orderlens.sources.catalog import replace_table

LABELS = ["category", "region", "customer_segment"]
USED = ["order_id", "order_date", *LABELS, "price", "quantity", "total_value", "ingest_ts"]


def build_clean_orders(raw: DataFrame, table: str = "clean_orders") -> DataFrame:
    """Store one row per order that has a price and a quantity as catalog table ``table``.

    Each order counts in its latest version.  Labels that differ only in case, outer spaces or
    Unicode form become the spelling that most orders have; a category that is missing or a
    missing-marker word becomes ``Unknown``.  The order value is price × quantity, in cents.

    The latest versions need the one shuffle of the feed.  They are kept as table
    ``<table>_latest``, because labels are counted over all of them before any is rewritten.
    Returns the stored table.
    """
    latest = replace_table(latest_order_versions(raw.select(*USED)), f"{table}_latest")
    # Missing markers are no labels: they neither count as spellings nor merge with one.
    category = F.when(~F.col("category").isin("", *MISSING_MARKERS), F.col("category"))
    orders = latest.withColumn("category", category)
    counts = spelling_counts(orders, LABELS)
    orders = complete_rows(orders)
    for label in LABELS:
        orders = merge_labels(orders, canonical_labels(variants_from_counts(counts[label])), label)
    value = round_half_away(F.col("price") * F.col("quantity"))
    return replace_table(build_fact(orders.withColumns({"category": fill_missing_category("category"), "total_value": value})), table)
