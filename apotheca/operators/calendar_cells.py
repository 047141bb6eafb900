"""Calendar cells of uploaded files that can't be read, or contradict the day they stand beside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.functions.calendar import parse_us_date, weekday_name, whole_number

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def misread_calendar_cells(current: DataFrame) -> DataFrame:
    """Each faulty date, year, month or weekday cell of current rows, with its first fault and the rows that have it.

    ``missing``: null or blank. ``unreadable``: no date, whole number or English day name.
    ``conflict``: not the year, month or weekday of the row's date. ``spelling``: a day name
    with other capitals or outer spaces, which makes the daily job take a weekend day for a
    weekday. Equal cells are counted before they are shuffled.
    """
    date, named = parse_us_date("datum"), F.initcap(F.trim("weekday_name"))

    def cell(name: str, unreadable, conflict, misspelt=F.lit(False)):
        reason = (
            F.when(F.col(name).isNull() | (F.trim(name) == ""), "missing").when(unreadable, "unreadable").when(conflict, "conflict").when(misspelt, "spelling")
        )
        return F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell"), reason.alias("reason"))

    year, month = whole_number("year_text"), whole_number("month_text")
    cells = F.array(
        cell("datum", date.isNull(), F.lit(False)),
        cell("year_text", year.isNull(), year != F.year(date)),
        cell("month_text", month.isNull(), month != F.month(date)),
        cell("weekday_name", ~named.isin(*DAY_NAMES), named != weekday_name(date), F.col("weekday_name") != named),
    )
    faulty = F.filter(cells, lambda c: c["reason"].isNotNull())
    keys = ("outlet_id", "source_file", "datum", "column_name", "cell", "reason")
    return current.select("outlet_id", "source_file", "datum", F.inline(faulty)).groupBy(*keys).agg(F.count("*").alias("row_count"))


# Reference SQL (DuckDB): the list from ``current_daily_rows``, with ``date_sql`` reading datum as a date.
MISREAD_CALENDAR_CELLS_SELECT = """
read_rows AS (
    SELECT *, {date_sql} AS day,
           CASE WHEN regexp_matches(trim(year_text), '^[+-]?[0-9]+(\\.0*)?$') THEN TRY_CAST(regexp_extract(trim(year_text), '^[+-]?[0-9]+') AS INTEGER) END AS y,
           CASE WHEN regexp_matches(trim(month_text), '^[+-]?[0-9]+(\\.0*)?$') THEN TRY_CAST(regexp_extract(trim(month_text), '^[+-]?[0-9]+') AS INTEGER) END AS m,
           upper(left(trim(weekday_name), 1)) || lower(substr(trim(weekday_name), 2)) AS w
    FROM current_daily_rows
),
cells AS (
    SELECT outlet_id, source_file, datum, 'datum' AS column_name, datum AS cell, CASE WHEN day IS NULL THEN 'unreadable' END AS fault FROM read_rows
    UNION ALL SELECT outlet_id, source_file, datum, 'year_text', year_text, CASE WHEN y IS NULL THEN 'unreadable' WHEN y <> year(day) THEN 'conflict' END FROM read_rows
    UNION ALL SELECT outlet_id, source_file, datum, 'month_text', month_text, CASE WHEN m IS NULL THEN 'unreadable' WHEN m <> month(day) THEN 'conflict' END FROM read_rows
    UNION ALL SELECT outlet_id, source_file, datum, 'weekday_name', weekday_name,
        CASE WHEN w NOT IN ('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday') THEN 'unreadable'
             WHEN w <> dayname(day) THEN 'conflict' WHEN weekday_name <> w THEN 'spelling' END FROM read_rows
),
judged AS (SELECT * REPLACE (CASE WHEN cell IS NULL OR trim(cell) = '' THEN 'missing' ELSE fault END AS fault) FROM cells)
SELECT outlet_id, source_file, datum, column_name, cell, fault AS reason, count(*) AS row_count
FROM judged WHERE fault IS NOT NULL GROUP BY ALL"""
