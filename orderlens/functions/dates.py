"""Column expressions for order dates held as text.

The order feed carries its order day as ISO text.  A text is a valid order
date when it is exactly ``YYYY-MM-DD`` (ASCII digits), optionally followed by
``T`` or a space and a time of day, and the ten leading characters name a real
calendar day.  Everything else (nulls, empty text, other layouts, a leading
space, impossible days such as 2025-02-30) yields NULL and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date part: four, two and two ASCII digits separated by dashes.
DATE_HEAD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Accepted time-of-day suffix after the date: 'T' or a space, then hh:mm,
# hh:mm:ss or hh:mm:ss.fraction.
TIME_SUFFIX_PATTERN = r"^[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?\z"

# The whole accepted shape, for readers that prefer one pattern.
ORDER_DATE_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: Column | str) -> Column:
    """Strictly parse order-date text to a DATE, NULL when not a valid date.

    The first ten characters must be four, two and two ASCII digits separated
    by dashes (a simple anchored pattern) and a longer text must continue with
    a time of day (its pattern is only tried on those rows).  Those ten
    characters then go through Spark's date cast, which yields NULL for days a
    month does not have (2025-02-30) and months outside 1-12.  Year 0000 is not
    a calendar year.
    """
    t = _col(text)
    head = F.substring(t, 1, 10)
    shape_ok = head.rlike(DATE_HEAD_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))
    suffix_ok = F.when(F.length(t) == 10, F.lit(True)).otherwise(
        t.substr(F.lit(11), F.length(t)).rlike(TIME_SUFFIX_PATTERN)
    )
    return F.when(shape_ok & suffix_ok, head.try_cast("date"))


def order_year(text: Column | str) -> Column:
    """Calendar year of a valid order-date text as INT, else NULL."""
    return F.year(parse_order_date(text)).cast("int")


def order_month(text: Column | str) -> Column:
    """Calendar month of a valid order-date text as INT, else NULL."""
    return F.month(parse_order_date(text)).cast("int")


def iso_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts and format it as ``YYYY-MM-DD``."""
    return F.date_format(F.make_date(year, month, day), "yyyy-MM-dd")


def clamp_date(d: Column, lo: str, hi: str) -> Column:
    """Move a date outside ``[lo, hi]`` (ISO text bounds) to the nearer bound.

    A NULL date stays NULL (``least``/``greatest`` would turn it into a bound).
    """
    lo_d, hi_d = F.to_date(F.lit(lo)), F.to_date(F.lit(hi))
    return F.when(d < lo_d, lo_d).when(d > hi_d, hi_d).otherwise(d)


def lag_bucket(lag_days: Column) -> Column:
    """Bucket an arrival lag in days; NULL lag (invalid order date) is 'unknown'."""
    return (
        F.when(lag_days.isNull(), F.lit("unknown"))
        .when(lag_days < 0, F.lit("negative"))
        .when(lag_days <= 3, F.lit("0-3"))
        .when(lag_days <= 30, F.lit("4-30"))
        .when(lag_days <= 90, F.lit("31-90"))
        .otherwise(F.lit("91+"))
    )
