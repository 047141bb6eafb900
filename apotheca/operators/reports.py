"""Report panels over finished results: year selection, totals, pivots, picks and headline figures.

These run on the small finished answers (one row per year, quarter or group),
never on daily rows. The year filter acts on finished results, so growth, ranks
and baselines keep their whole-history values.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.functions.labels import money_label, percent_label, period_label
from apotheca.functions.calendar import month_label
from apotheca.functions.numeric import round_half_up
from apotheca.operators.enrich import WEEKDAY, WEEKEND


def year_filter(result: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Keep rows whose year is in ``years``; all rows for ``None``, none for an empty list.

    A result without a ``year`` column is returned unchanged.
    """
    if years is None or "year" not in result.columns:
        return result
    chosen = list(years)
    if not chosen:
        return result.where(F.lit(False))
    return result.where(F.col("year").isin(chosen))


def group_totals(revenue: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Total revenue per therapy group over the selected years, at 2 dp."""
    return (
        year_filter(revenue, years)
        .groupBy("therapy")
        .agg(round_half_up(F.sum("total_revenue"), 2).alias("total_revenue"))
    )


def quarterly_pivot(quarterly: DataFrame, years: Sequence[int]) -> DataFrame:
    """One row per quarter, one column per year (named by the year), holding quarterly sales.

    The year columns are given, so the pivot plans no extra job to discover
    them; a missing quarter of a year is null.
    """
    return (
        quarterly.where(F.col("year").isNotNull())
        .groupBy("quarter")
        .pivot("year", list(years))
        .agg(F.first("quarterly_sales"))
    )


def day_type_summary(profile: DataFrame) -> DataFrame:
    """Per day type, the unweighted mean over years of yearly mean and yearly peak sales, at 2 dp."""
    return profile.groupBy("day_type").agg(
        round_half_up(F.avg("avg_daily_sales"), 2).alias("mean_yearly_avg"),
        round_half_up(F.avg("peak_sales"), 2).alias("mean_yearly_peak"),
    )


def day_type_caption(summary: DataFrame) -> DataFrame:
    """One row: weekday and weekend mean of yearly averages, and the larger mean yearly peak."""
    is_weekday = F.col("day_type") == WEEKDAY
    is_weekend = F.col("day_type") == WEEKEND
    return summary.agg(
        F.max(F.when(is_weekday, F.col("mean_yearly_avg"))).alias("weekday_avg"),
        F.max(F.when(is_weekend, F.col("mean_yearly_avg"))).alias("weekend_avg"),
        F.max(F.when(is_weekday | is_weekend, F.col("mean_yearly_peak"))).alias("peak_sales"),
    )


def available_years(published: DataFrame) -> DataFrame:
    """Distinct non-null years, ascending."""
    return published.where(F.col("year").isNotNull()).select("year").distinct().orderBy("year")


def trend_filter(result: DataFrame, label: str = "declining", trend_col: str = "trend") -> DataFrame:
    """Keep rows whose trend label equals ``label``, ignoring case."""
    return result.where(F.lower(F.col(trend_col)) == F.lit(label.lower()))


def peak_year(yoy: DataFrame) -> DataFrame:
    """The year with the greatest annual sales; ties go to the earliest year. No row when empty."""
    return yoy.orderBy(F.col("annual_sales").desc_nulls_last(), F.col("year").asc()).limit(1).select(
        "year", "annual_sales"
    )


def best_growth(yoy: DataFrame) -> DataFrame:
    """One row: the greatest non-null year-over-year growth, null when there is none."""
    return yoy.agg(F.max("yoy_growth_pct").alias("best_growth_pct"))


def top_group(totals: DataFrame) -> DataFrame:
    """The group with the greatest total revenue; ties go to the alphabetically first."""
    return totals.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("therapy").asc()).limit(1).select(
        "therapy", "total_revenue"
    )


def worst_quarter(underperf: DataFrame) -> DataFrame:
    """The quarter with the highest underperformance rate, labelled ``2019 Q2``; ties go earliest."""
    return (
        underperf.where(F.col("year").isNotNull())
        .orderBy(F.col("pct_underperforming").desc_nulls_last(), F.col("year").asc(), F.col("quarter").asc())
        .limit(1)
        .select(period_label("year", "quarter").alias("period"), "pct_underperforming")
    )


def worst_quarters(underperf: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` quarters with the highest rates: period, bad days, total days and a rate label."""
    return (
        underperf.where(F.col("year").isNotNull())
        .orderBy(F.col("pct_underperforming").desc_nulls_last(), F.col("year").asc(), F.col("quarter").asc())
        .limit(k)
        .select(
            period_label("year", "quarter").alias("period"),
            "bad_days",
            "total_days",
            percent_label("pct_underperforming").alias("rate"),
        )
    )


def lowest_quarter(quarterly: DataFrame) -> DataFrame:
    """The quarter with the least sales; ties go to the earlier year, then quarter."""
    return (
        quarterly.where(F.col("year").isNotNull())
        .orderBy(F.col("quarterly_sales").asc_nulls_last(), F.col("year").asc(), F.col("quarter").asc())
        .limit(1)
        .select("year", "quarter", "quarterly_sales")
    )


def worst_months(declining: DataFrame, k: int = 10, label: str = "declining") -> DataFrame:
    """The ``k`` steepest monthly declines: year, month name, sales and change labels."""
    return (
        trend_filter(declining, label)
        .orderBy(F.col("mom_growth_pct").asc_nulls_last(), "year", "month")
        .limit(k)
        .select(
            F.col("year").cast("string").alias("year"),
            month_label("month").alias("month"),
            money_label("monthly_sales").alias("sales"),
            percent_label("mom_growth_pct", signed=True).alias("change"),
        )
    )


def yoy_detail(yoy: DataFrame) -> DataFrame:
    """Year-over-year table for display: year as text, sales, previous year and a signed growth label."""
    return yoy.select(
        F.col("year").cast("string").alias("year"),
        "annual_sales",
        "prev_year",
        percent_label("yoy_growth_pct", signed=True).alias("growth"),
    )


def kpi_summary(yoy: DataFrame, revenue: DataFrame, underperf: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """One row of headline figures after the year filter: peak year, best growth, top group, riskiest quarter.

    No row when any input is empty after filtering. Each part is a one-row
    result, so the cross joins multiply single rows.
    """
    chosen = None if years is None else list(years)
    yoy_f = year_filter(yoy, chosen)
    peak = peak_year(yoy_f).select(F.col("year").alias("peak_year"), F.col("annual_sales").alias("peak_sales"))
    best = best_growth(yoy_f)
    top = top_group(group_totals(revenue, chosen)).select(
        F.col("therapy").alias("top_group"), F.col("total_revenue").alias("top_group_revenue")
    )
    worst = worst_quarter(year_filter(underperf, chosen)).select(
        F.col("period").alias("worst_period"), F.col("pct_underperforming").alias("worst_pct")
    )
    return peak.crossJoin(best).crossJoin(top).crossJoin(worst)
