"""Numeric column expressions: text coercion, rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain ASCII decimal: optional sign, digits with an optional fractional
# part, optional exponent.  Words, NaN, inf, hexadecimal, type suffixes such
# as 1d, comma decimals, currency signs and non-ASCII digits do not match.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii_spaces(text: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only."""
    return F.btrim(_col(text), F.lit(" "))


def coerce_decimal(text: Column | str) -> Column:
    """Parse typed number text to DOUBLE; anything that is not a plain decimal is NULL."""
    t = trim_ascii_spaces(text)
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def text_issue(text: Column | str) -> Column:
    """Why a typed number could not be used: 'missing', 'unparseable' or NULL when it parses."""
    raw = _col(text)
    t = trim_ascii_spaces(raw)
    return (
        F.when(raw.isNull() | (t == F.lit("")), F.lit("missing"))
        .when(coerce_decimal(raw).isNull(), F.lit("unparseable"))
    )


# Sums of money compare exactly: doubles are added as decimals with ten places and
# the sum is returned as the nearest double, whatever the row order.  A column with a
# value outside the decimal range keeps its plain double sum.
EXACT_SUM_SQL = (
    "CASE WHEN COUNT(TRY_CAST({0} AS DECIMAL(28, 10))) = COUNT({0}) "
    "THEN COALESCE(CAST(TRY_SUM(TRY_CAST({0} AS DECIMAL(28, 10))) AS DOUBLE), SUM(CAST({0} AS DOUBLE))) "
    "ELSE SUM(CAST({0} AS DOUBLE)) END"
)


def exact_sum(column: str) -> Column:
    """Sum of a numeric column, independent of row order (see :data:`EXACT_SUM_SQL`)."""
    return F.expr(EXACT_SUM_SQL.format(f"`{column}`"))


def round_half_away(x: Column | str, scale: int = 2) -> Column:
    """Round with ties away from zero (SQL ``ROUND``)."""
    return F.round(_col(x), scale)


def round_half_even(x: Column | str, scale: int = 2) -> Column:
    """Round money by scaling, ties to even, as array libraries do (``rint(x*10^s)/10^s``)."""
    k = float(10**scale)
    return F.rint(_col(x) * F.lit(k)) / F.lit(k)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE, NULL when the denominator is 0 or NULL."""
    d = _col(den).cast("double")
    return F.when(d != F.lit(0.0), _col(num).cast("double") / d)


def percent(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``100 × num / den`` rounded half away from zero; NULL on a zero or NULL denominator."""
    return round_half_away(F.lit(100.0) * safe_ratio(num, den), scale)
