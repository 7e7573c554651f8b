"""Forecast error columns.

For an actual ``act`` and a forecast ``fct``:

    e   = act - fct          ape = 100 * ae / act     epe = 100 * ae / fct
    e2  = e * e              apa = 100 - ape          epa = 100 - epe
    ae  = |e|                apb = 100 * e / act      epb = 100 * e / fct

A zero denominator gives NULL. Denominators keep their sign and nothing is
clipped, so accuracies can be negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_COLUMNS = ["e", "e2", "ae", "ape", "apa", "epe", "epa", "apb", "epb"]


def error_columns(act: str | Column = "act", fct: str | Column = "fct") -> dict[str, Column]:
    a = F.col(act) if isinstance(act, str) else act
    f = F.col(fct) if isinstance(fct, str) else fct
    e = a - f
    ae = F.abs(e)
    ape = F.try_divide(100 * ae, a)
    epe = F.try_divide(100 * ae, f)
    return {
        "e": e,
        "e2": e * e,
        "ae": ae,
        "ape": ape,
        "apa": 100 - ape,
        "epe": epe,
        "epa": 100 - epe,
        "apb": F.try_divide(100 * e, a),
        "epb": F.try_divide(100 * e, f),
    }


def with_errors(df, act: str = "act", fct: str = "fct"):
    """Add the nine error columns to a frame holding actuals and forecasts."""
    return df.withColumns(error_columns(act, fct))
