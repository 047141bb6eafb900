"""Rounding and growth arithmetic.

Spark's ``round`` rounds half up on the decimal value a double prints as, so
``round(1.005, 2)`` is ``1.01``. Division goes through ``try_divide`` so that a
zero divisor gives null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half up (away from zero) to ``places`` decimals."""
    return F.round(_col(value), places)


def pct_change(current: Column | str, previous: Column | str, places: int) -> Column:
    """``(current - previous) / previous * 100`` rounded; null for a null or zero divisor."""
    cur, prev = _col(current), _col(previous)
    return F.round(F.try_divide(cur - prev, prev) * F.lit(100), places)


def share_pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` rounded; null for a null or zero whole."""
    return F.round(F.try_divide(F.lit(100) * _col(part), _col(whole)), places)
