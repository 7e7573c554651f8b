"""Identifier columns: padding, stripping and composite keys.

Material ids are 18 characters and customer ids 10 characters when zero-padded.
Source systems deliver them padded or unpadded and sometimes with trailing
blanks, so every join key goes through :func:`norm_id` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATERIAL_WIDTH = 18
CUSTOMER_WIDTH = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_id(c: str | Column, width: int) -> Column:
    """Trim; left-pad all-digit ids shorter than ``width`` with zeros.

    Non-digit ids stay trimmed, longer ids are never cut (``lpad`` alone would
    truncate them) and NULL stays NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) < width), F.lpad(t, width, "0")).otherwise(t)


def material_id(c: str | Column = "material") -> Column:
    return norm_id(c, MATERIAL_WIDTH)


def customer_id(c: str | Column = "customer") -> Column:
    return norm_id(c, CUSTOMER_WIDTH)


def strip_zeros(c: str | Column) -> Column:
    """Display form of a padded id: leading zeros removed, ``'0'`` if all zeros."""
    return F.regexp_replace(_col(c), "^0+(?=.)", "")


def dfu_key(*parts: str | Column, null_as: str = "NA") -> Column:
    """Series id ``a_b_c``; a NULL part is written as ``null_as``."""
    return F.concat_ws("_", *[F.coalesce(_col(p), F.lit(null_as)) for p in parts])
