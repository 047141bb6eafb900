"""Forecast daily units per outlet and therapy group from the weekdays of recent weeks.

A day's forecast is the median of the same weekday over the last eight weeks known. Where
these hold no value, the outlet's mean over its whole history stands in, and 0 without any.
Levels have one row per outlet, so the daily rows are joined to them and never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.joins import join_summary

HORIZON_DAYS = 28
RECENT_DAYS = 56


def _levels(known: DataFrame, config: PortfolioConfig) -> DataFrame:
    """Per outlet: each weekday's medians before ``_from``, the first day to forecast, and overall means."""
    recent = F.col("sale_date") >= F.date_sub("_from", RECENT_DAYS)
    totals = [g.daily_total for g in config.groups]
    by_weekday = known.groupBy("outlet_id", F.dayofweek("sale_date").alias("weekday")).agg(
        *[F.median(F.when(recent, F.col(t))).alias(t) for t in totals],
        *[F.sum(t).alias(f"{t}_sum") for t in totals],
        *[F.count(t).alias(f"{t}_n") for t in totals],
    )
    return by_weekday.groupBy("outlet_id").agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct(*totals)))).alias("_weekdays"),
        F.struct(*[F.try_divide(F.sum(f"{t}_sum"), F.sum(f"{t}_n")).alias(t) for t in totals]).alias("_means"),
    )


def _expected(total: str) -> Column:
    same_weekday = F.try_element_at("_weekdays", F.dayofweek("sale_date"))
    return F.coalesce(same_weekday[total], F.col("_means")[total], F.lit(0.0))


def forecast_ahead(published: DataFrame, days: int = HORIZON_DAYS, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Forecasts for the days after each outlet's last one."""
    ends = published.groupBy("outlet_id").agg(F.date_add(F.max("sale_date"), 1).alias("_from"))
    levels = _levels(join_summary(published, ends, ["outlet_id"]), config)
    ahead = ends.select("outlet_id", F.explode(F.sequence("_from", F.date_add("_from", days - 1))).alias("sale_date"))
    rows = F.array(*[F.struct(F.lit(g.label).alias("therapy"), _expected(g.daily_total).alias("forecast")) for g in config.groups])
    return join_summary(ahead, levels, ["outlet_id"]).select("outlet_id", "sale_date", F.inline(rows))


def forecast_held_out(published: DataFrame, days: int = HORIZON_DAYS, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Each outlet's last reported days with the units sold and those expected from earlier days alone."""
    dates = F.array_sort(F.collect_set("sale_date"))  # one outlet's days, as many as the calendar has
    starts = published.groupBy("outlet_id").agg(F.coalesce(F.try_element_at(dates, F.lit(-days)), F.min("sale_date")).alias("_from"))
    dated = join_summary(published, starts, ["outlet_id"])
    levels = _levels(dated.where("sale_date < _from"), config)
    rows = F.array(*[
        F.struct(F.lit(g.label).alias("therapy"), F.col(g.daily_total).alias("actual"), _expected(g.daily_total).alias("forecast"))
        for g in config.groups
    ])
    return join_summary(dated.where("sale_date >= _from"), levels, ["outlet_id"], "left").select("outlet_id", "sale_date", F.inline(rows))
