"""Calendar parsing and labelling of the daily layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year: 3/5/2019 or 03/05/2019.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A whole number as typed in a spreadsheet cell: 3, 03, 3.0 or 3.00.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# Month abbreviations for month numbers 1 to 12.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_us_date(text: Column | str) -> Column:
    """Trimmed ``M/d/yyyy`` text to a date; anything else, or an impossible date, is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def whole_number(text: Column | str) -> Column:
    """Trimmed text holding a whole number (``3`` or ``3.0``) as an int; else null."""
    t = F.trim(_col(text))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("int"))


def quarter_label(month: Column | str) -> Column:
    """Months 1-3, 4-6 and 7-9 give Q1 to Q3; anything else, null included, gives Q4."""
    m = _col(month)
    return (
        F.when(m.between(1, 3), F.lit("Q1"))
        .when(m.between(4, 6), F.lit("Q2"))
        .when(m.between(7, 9), F.lit("Q3"))
        .otherwise(F.lit("Q4"))
    )


def us_date_text(date: Column | str) -> Column:
    """A date as ``M/d/yyyy`` without leading zeros (``3/5/2019``)."""
    d = _col(date)
    return F.concat_ws("/", F.month(d).cast("string"), F.dayofmonth(d).cast("string"), F.year(d).cast("string"))


def weekday_name(date: Column | str) -> Column:
    """The English day name with a capital first letter (``Monday``)."""
    return F.date_format(_col(date), "EEEE")


def month_label(month: Column | str) -> Column:
    """Month number 1-12 to its abbreviation; other values give null."""
    lookup = F.create_map(*[x for i, name in enumerate(MONTH_ABBREVIATIONS, 1) for x in (F.lit(i), F.lit(name))])
    return F.try_element_at(lookup, _col(month).cast("int"))
