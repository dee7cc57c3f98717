"""Column expressions with the value semantics the retail jobs rely on.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is valid only when it is exactly four, two and two ASCII digits
# joined by hyphens and names a real calendar day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Money is summed exactly as two-decimal amounts and returned as double.
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat floating NaN as missing: NaN becomes null, other values stay."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def iso_date(c: str | Column) -> Column:
    """Date of an exact ``yyyy-MM-dd`` text naming a real day, else null.

    Date and timestamp columns pass through as dates.
    """
    c = col(c)
    return F.when(c.cast("string").rlike(ISO_DATE_PATTERN), F.try_to_date(c.cast("string"), "yyyy-MM-dd"))


def is_bad_date(c: str | Column) -> Column:
    """True for text that is neither null, empty nor a valid ``yyyy-MM-dd`` day."""
    c = col(c)
    return c.isNotNull() & (c != "") & iso_date(c).isNull()


def cents(amount: Column) -> Column:
    """Round a double to two places, halves to even on the scaled binary value.

    ``1.015`` gives ``1.01`` and ``0.545`` gives ``0.55``, unlike ``round``.
    """
    return F.rint(amount * 100.0) / 100.0


def money_sum(c: str | Column) -> Column:
    """Exact sum of two-decimal amounts as double; 0 when every value is null."""
    return F.coalesce(F.sum(col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def mean_money(c: str | Column) -> Column:
    """Exact money sum divided by the count of non-null values; null if none."""
    return F.try_divide(money_sum(c), F.count(col(c)).cast("double"))


def numbered(number: Column, width: int) -> Column:
    """A whole number as text with leading zeros up to ``width`` digits; longer numbers keep all theirs."""
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), F.lit("0"))


def safe_ratio(numerator: Column, denominator: Column, default: float | None = 0.0) -> Column:
    """``numerator / denominator`` as double, ``default`` when the denominator is 0."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(default))
