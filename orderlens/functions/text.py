"""Text column expressions for category labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Texts that an export uses to mean "no category"; with NULL and empty text
# they become the fill value.  Compared exactly (case-sensitive, unpadded).
MISSING_MARKERS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

UNKNOWN_CATEGORY = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing_category(text: Column | str, fill: str = UNKNOWN_CATEGORY) -> Column:
    """Replace NULL, empty text and the exact missing markers with ``fill``."""
    t = _col(text)
    return F.when(
        t.isNull() | (t == F.lit("")) | t.isin(*MISSING_MARKERS), F.lit(fill)
    ).otherwise(t)


def _normalize_label(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@pandas_udf(StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """NFC form, outer Unicode white space removed, full Unicode lower case.

    Spark has no Unicode normalization function, so this runs in Python; call
    it on distinct labels (an aggregate), never on every row of a fact table.
    """
    return labels.map(_normalize_label)
