"""Quantity columns: parsing source text and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: digits with an optional fraction, or a bare fraction.
_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_signed_text(c: str | Column) -> Column:
    """Parse quantity text that may carry a trailing minus sign.

    ``' 12.500'`` gives 12.5, ``'3.000-'`` gives -3.0 and ``'-3'`` gives -3.0.
    Blank, ``'n/a'`` and other non-numeric text give NULL.
    """
    t = F.trim(_col(c))
    trailing = t.endswith("-")
    leading = t.startswith("-")
    core =F.when(trailing, F.regexp_replace(t, "-$", "")).when(leading, F.regexp_replace(t, "^-", "")).otherwise(t)
    value = F.when(core.rlike(_NUMBER), core.cast("double"))
    return F.when(trailing | leading, -value).otherwise(value)


def is_unparseable(c: str | Column) -> Column:
    """True when a quantity text is present but does not parse."""
    return _col(c).isNotNull() & parse_signed_text(c).isNull()


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(num, den)


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``) on a double."""
    return F.round(_col(c), scale)


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    return F.bround(_col(c), scale)
