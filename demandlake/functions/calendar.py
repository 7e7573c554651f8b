"""Calendar columns for ``yyyyMM`` month strings and dates.

Facts carry months as ``yyyyMM`` text. Month arithmetic is done on an integer
month index (``year * 12 + month - 1``), which is exact, cheap and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(yyyymm: str | Column) -> Column:
    """Integer month index of a ``yyyyMM`` string."""
    c = _col(yyyymm)
    return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int") - 1


def index_to_yyyymm(idx: str | Column) -> Column:
    """``yyyyMM`` text of an integer month index."""
    i = _col(idx)
    return F.format_string("%04d%02d", F.floor(i / 12).cast("int"), F.pmod(i, 12) + 1)


def index_to_date(idx: str | Column) -> Column:
    """First day of the month with the given index."""
    i = _col(idx)
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, 12) + 1).cast("int"), F.lit(1))


def months_diff(later: str | Column, earlier: str | Column) -> Column:
    """Signed whole months ``later - earlier`` between two ``yyyyMM`` strings."""
    return month_index(later) - month_index(earlier)


def add_months_yyyymm(yyyymm: str | Column, n: int | Column) -> Column:
    n_col = n if isinstance(n, Column) else F.lit(n)
    return index_to_yyyymm(month_index(yyyymm) + n_col)


def yyyymm(date: str | Column) -> Column:
    """``yyyyMM`` text of a date."""
    return F.date_format(_col(date), "yyyyMM")


def next_yyyymm(date: str | Column) -> Column:
    """``yyyyMM`` of the month after a date: the version a daily actual belongs to."""
    return F.date_format(F.add_months(_col(date), 1), "yyyyMM")


def month_start(yyyymm_col: str | Column) -> Column:
    """First day of a ``yyyyMM`` month as a date."""
    return F.to_date(_col(yyyymm_col), "yyyyMM")


def date_month_index(date: str | Column) -> Column:
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def week_start(date: str | Column) -> Column:
    """The Monday on or before a date."""
    d = _col(date)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7))
