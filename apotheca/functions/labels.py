"""Text labels for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """Year and quarter as ``2019 Q2``."""
    return F.concat_ws(" ", _col(year).cast("string"), _col(quarter))


def two_decimal_text(value: Column | str) -> Column:
    """A number rounded half up and written with exactly two decimals (``60.50``), never in E-notation."""
    return F.round(_col(value), 2).cast("decimal(38,2)").cast("string")


def percent_label(value: Column | str, signed: bool = False) -> Column:
    """``12.3%``, null for null; the signed form adds ``+`` above zero and shows a dash for null."""
    v = _col(value)
    text = F.when(v.isNotNull(), F.format_string("%.1f%%", v))
    if not signed:
        return text
    return F.when(v.isNull(), F.lit("—")).when(v > 0, F.concat(F.lit("+"), text)).otherwise(text)


def money_label(value: Column | str, symbol: str = "₹") -> Column:
    """Currency symbol, thousands separators and two decimals (``₹1,234.50``)."""
    return F.concat(F.lit(symbol), F.format_number(_col(value), 2))
