"""Daily enrichment: calendar columns, therapy-group totals, dominant group, day type,
performance flag and quarter for each current daily row.

All columns are row-wise expressions in one projection, except the performance
flag, which compares each day with its outlet's mean. That mean is part of the
per-outlet check metrics (partial sums on the map side, one row per outlet
after the shuffle) joined back to the rows, so no outlet's rows are ever
gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.calendar import parse_us_date, quarter_label, whole_number
from apotheca.operators.checks import outlet_metrics
from apotheca.operators.joins import join_summary

UNDERPERFORMING = "Underperforming"
ON_TRACK = "On Track"
WEEKEND = "Weekend"
WEEKDAY = "Weekday"


def group_total_columns(config: PortfolioConfig = PHARMACY) -> dict[str, Column]:
    """Each group's daily total: the plain sum of its measures, null if any is null."""
    return {g.daily_total: reduce(add, [F.col(m) for m in g.measures]) for g in config.groups}


def row_total(config: PortfolioConfig = PHARMACY) -> Column:
    """The day's total: the group totals added left to right, null if any is null."""
    return reduce(add, [F.col(g.daily_total) for g in config.groups])


def dominant_group(config: PortfolioConfig = PHARMACY) -> Column:
    """The first group that is ``>=`` every later group, else the last group.

    A comparison with null is not true, so a null total falls through to later
    branches; an all-zero day goes to the first group. ``greatest`` would skip
    nulls and is deliberately not used.
    """
    groups = list(config.groups)
    expr = None
    for i, g in enumerate(groups[:-1]):
        cond = reduce(lambda a, b: a & b, [F.col(g.daily_total) >= F.col(o.daily_total) for o in groups[i + 1 :]])
        expr = F.when(cond, F.lit(g.label)) if expr is None else expr.when(cond, F.lit(g.label))
    last = F.lit(groups[-1].label)
    return last if expr is None else expr.otherwise(last)


def day_type(weekday: Column, config: PortfolioConfig = PHARMACY) -> Column:
    """``Weekend`` on an exact, case- and space-sensitive day name match, else ``Weekday``."""
    return F.when(weekday.isin(*config.weekend_days), F.lit(WEEKEND)).otherwise(F.lit(WEEKDAY))


def coerce_calendar(df: DataFrame) -> DataFrame:
    """Add ``sale_date`` parsed from ``datum``, and whole-number ``year`` and ``month`` from their text."""
    return df.withColumns(
        {
            "sale_date": parse_us_date("datum"),
            "year": whole_number("year_text"),
            "month": whole_number("month_text"),
        }
    )


def add_group_totals(df: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Add each therapy group's daily total."""
    return df.withColumns(group_total_columns(config))


def add_total(df: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Add ``total_daily_sales``, the group totals added left to right."""
    return df.withColumn("total_daily_sales", row_total(config))


def add_dominant_group(df: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Add ``dominant_therapy``, the row-wise leading group with ties to the earlier group."""
    return df.withColumn("dominant_therapy", dominant_group(config))


def add_day_type(df: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Add ``day_type`` from the typed-in weekday name."""
    return df.withColumn("day_type", day_type(F.col("weekday_name"), config))


def add_quarter(df: DataFrame) -> DataFrame:
    """Add the ``quarter`` label of the typed month."""
    return df.withColumn("quarter", quarter_label("month"))


def typed_daily_rows(current: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Every row-wise column of the enriched layout, computed in one projection."""
    return (
        current.transform(coerce_calendar)
        .transform(add_group_totals, config)
        .transform(add_total, config)
        .transform(add_dominant_group, config)
        .transform(add_day_type, config)
    )


def add_performance_flag(
    daily: DataFrame,
    baseline_keys: Sequence[str] = ("outlet_id",),
    config: PortfolioConfig = PHARMACY,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Flag days whose total is below ``ratio`` times the mean non-null total of their key.

    A null total, or a key with no non-null total, is ``On Track``. The mean
    comes from the per-key metrics (computed and written here unless given),
    joined to the rows; the planner broadcasts them when their size allows.
    """
    keys = list(baseline_keys)
    written = metrics is not None
    summary = metrics if written else outlet_metrics(daily, keys)
    baseline = summary.select(*keys, F.col("mean_total").alias("_baseline"))
    joined = join_summary(daily, baseline, keys, "left", written=written)
    return joined.withColumn("performance_flag", performance_flag(F.col("_baseline"), config)).drop("_baseline")


def performance_flag(baseline: Column, config: PortfolioConfig = PHARMACY, total: Column | None = None) -> Column:
    """``Underperforming`` when the day's total is strictly below ``ratio`` times ``baseline``, else ``On Track``."""
    return F.when(
        (F.col("total_daily_sales") if total is None else total) < baseline * F.lit(config.underperformance_ratio), F.lit(UNDERPERFORMING)
    ).otherwise(F.lit(ON_TRACK))


def enriched_columns(config: PortfolioConfig = PHARMACY) -> list[str]:
    """Column order of the enriched daily table."""
    return [
        "outlet_id",
        "source_file",
        "datum",
        "sale_date",
        "year",
        "month",
        *config.measures,
        "weekday_name",
        *[g.daily_total for g in config.groups],
        "total_daily_sales",
        "dominant_therapy",
        "day_type",
        "performance_flag",
        "quarter",
    ]


def enrich_daily(
    current: DataFrame,
    config: PortfolioConfig = PHARMACY,
    baseline_keys: Sequence[str] = ("outlet_id",),
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Enrich current daily rows (the 16-column upload layout) into the published daily layout.

    One output row per input row, repeats included; measures pass unchanged.
    ``baseline_keys`` sets the population the performance flag compares with:
    the outlet by default, or ``()`` to treat the whole input as one outlet.
    ``metrics`` passes per-key metrics already written from the same rows.
    """
    typed = typed_daily_rows(current, config).select(*enriched_columns(config)[:-2])
    return typed.transform(add_performance_flag, baseline_keys, config, metrics).transform(add_quarter)


def _sql_sum(cols: Sequence[str]) -> str:
    return " + ".join(cols)


def _enriched_cte(config: PortfolioConfig = PHARMACY) -> str:
    groups = list(config.groups)
    totals = ",\n           ".join(f"{_sql_sum(g.measures)} AS {g.daily_total}" for g in groups)
    branches = []
    for i, g in enumerate(groups[:-1]):
        cond = " AND ".join(f"{g.daily_total} >= {o.daily_total}" for o in groups[i + 1 :])
        branches.append(f"WHEN {cond} THEN '{g.label}'")
    dominant = "CASE " + " ".join(branches) + f" ELSE '{groups[-1].label}' END"
    weekend = ", ".join(f"'{d}'" for d in config.weekend_days)
    measures = ", ".join(config.measures)
    return f"""
typed_daily AS (
    SELECT outlet_id, source_file, datum,
           CASE WHEN regexp_matches(trim(datum), '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                THEN CAST(try_strptime(trim(datum), '%m/%d/%Y') AS DATE) END AS sale_date,
           CASE WHEN regexp_matches(trim(year_text), '^[+-]?[0-9]+(\\.0*)?$')
                THEN TRY_CAST(regexp_extract(trim(year_text), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS year,
           CASE WHEN regexp_matches(trim(month_text), '^[+-]?[0-9]+(\\.0*)?$')
                THEN TRY_CAST(regexp_extract(trim(month_text), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS month,
           {measures}, weekday_name,
           {totals}
    FROM current_daily_rows
),
totalled_daily AS (
    SELECT *, {_sql_sum([g.daily_total for g in groups])} AS total_daily_sales
    FROM typed_daily
),
daily_enriched AS (
    SELECT outlet_id, source_file, datum, sale_date, year, month, {measures}, weekday_name,
           {", ".join(g.daily_total for g in groups)}, total_daily_sales,
           {dominant} AS dominant_therapy,
           CASE WHEN weekday_name IN ({weekend}) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           CASE WHEN total_daily_sales < avg(total_daily_sales) OVER (PARTITION BY outlet_id)
                     * {config.underperformance_ratio}
                THEN 'Underperforming' ELSE 'On Track' END AS performance_flag,
           CASE WHEN month BETWEEN 1 AND 3 THEN 'Q1' WHEN month BETWEEN 4 AND 6 THEN 'Q2'
                WHEN month BETWEEN 7 AND 9 THEN 'Q3' ELSE 'Q4' END AS quarter
    FROM totalled_daily
)"""


# Reference SQL (DuckDB) for enrichment; it reads a ``current_daily_rows`` relation.
DAILY_ENRICHED_CTE = _enriched_cte()
