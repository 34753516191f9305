"""Column-level building blocks (``Column -> Column``), all built-in Spark expressions
except :func:`orderlens.functions.text.normalize_label`."""

from orderlens.functions.dates import (
    clamp_date,
    iso_date,
    lag_bucket,
    order_month,
    order_year,
    parse_order_date,
)
from orderlens.functions.numbers import (
    coerce_decimal,
    percent,
    round_half_away,
    round_half_even,
    safe_ratio,
    text_issue,
)
from orderlens.functions.text import fill_missing_category, normalize_label

__all__ = [
    "clamp_date",
    "coerce_decimal",
    "fill_missing_category",
    "iso_date",
    "lag_bucket",
    "normalize_label",
    "order_month",
    "order_year",
    "parse_order_date",
    "percent",
    "round_half_away",
    "round_half_even",
    "safe_ratio",
    "text_issue",
]
