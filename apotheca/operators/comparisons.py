"""Like-for-like growth, and what drives each monthly decline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.numeric import pct_change, round_half_up, share_pct
from apotheca.operators.joins import join_summary, materialize
from apotheca.operators.trends import rank_within


def like_for_like_growth(published: DataFrame) -> DataFrame:
    """Yearly sales over days that the same outlet also reported one calendar year earlier.

    Partial years and opened or closed outlets then change no growth figure. 29 February has
    no counterpart. Every row stands for its own day and for the same day a year later, so the
    two meet in one aggregation instead of a join of the table with itself.
    """
    day, total, none = F.col("sale_date"), F.col("total_daily_sales"), F.lit(None).cast("double")
    leap_day = (F.month(day) == 2) & (F.dayofmonth(day) == 29)
    own = F.struct(day.alias("day"), total.alias("sales"), none.alias("earlier"))
    a_year_on = F.struct(F.when(~leap_day, F.add_months(day, 12)).alias("day"), none.alias("sales"), total.alias("earlier"))
    known = published.where(total.isNotNull()).select("outlet_id", F.inline(F.array(own, a_year_on)))
    pairs = known.where("day is not null").groupBy("outlet_id", "day").agg(F.max("sales").alias("sales"), F.max("earlier").alias("earlier"))
    return (
        pairs.where("sales is not null and earlier is not null")
        .groupBy(F.year("day").alias("year"))
        .agg(F.count("*").alias("comparable_days"), F.sum("sales").alias("s"), F.sum("earlier").alias("e"))
        .select(
            "year",
            "comparable_days",
            round_half_up("s", 2).alias("comparable_sales"),
            round_half_up("e", 2).alias("prev_sales"),
            pct_change("s", "e", 1).alias("growth_pct"),
        )
    )


def decline_drivers(published: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Each declining month of the chain by outlet and therapy group, the steepest fall first in ``rank``.

    ``growth_points`` is a row's part of the chain's growth rate. The daily rows are read once,
    into one row per outlet and month; each of these counts for its own month and for the next.
    """
    sums = [F.coalesce(F.sum(g.daily_total), F.lit(0.0)).alias(g.daily_total) for g in config.groups]
    dated = published.where("year is not null and month is not null")
    outlets = materialize(dated.groupBy("outlet_id", "year", "month").agg(*sums, F.sum("total_daily_sales").alias("_total")), "outlet_months")

    in_order = Window.partitionBy().orderBy("year", "month")  # one row per month of history
    chain = outlets.groupBy("year", "month").agg(round_half_up(F.sum("_total"), 2).alias("_sales"))
    months = chain.select(
        "year",
        "month",
        "_sales",
        F.lag("_sales").over(in_order).alias("_before"),
        F.lead(F.struct("year", "month", "_sales")).over(in_order).alias("_next"),
    )

    def part(year: str, month: str, base: str, declined: str, now: bool):
        return F.when(F.expr(declined), F.struct(F.col(year).alias("year"), F.col(month).alias("month"), F.col(base).alias("base"), F.lit(now).alias("now")))

    parts = F.array_compact(F.array(
        part("year", "month", "_before", "_sales < _before", True),
        part("_next.year", "_next.month", "_sales", "_next._sales < _sales", False),
    ))
    groups = F.array(*[F.struct(F.lit(g.label).alias("therapy"), F.col(g.daily_total).alias("amount")) for g in config.groups])
    compared = join_summary(outlets, months, ["year", "month"]).select("outlet_id", groups.alias("groups"), F.inline(parts))
    amounts = compared.select("year", "month", "outlet_id", "base", "now", F.inline("groups"))
    sales = lambda now: round_half_up(F.sum(F.when(F.col("now") == now, F.col("amount")).otherwise(0.0)), 2)
    rows = (
        amounts.groupBy("year", "month", "outlet_id", "therapy")
        .agg(sales(True).alias("sales"), sales(False).alias("prev_sales"), F.max("base").alias("base"))
        .withColumn("sales_change", round_half_up(F.col("sales") - F.col("prev_sales"), 2))
        .withColumn("growth_points", share_pct("sales_change", "base", 2))
        .drop("base")
    )
    return rank_within(rows, ("year", "month"), F.col("sales_change").asc())
