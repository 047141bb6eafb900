"""Portfolio answers over published daily rows: group revenue, day-type patterns,
underperformance rates, shares and premiums.

Each function takes ``keys``: ``()`` for the chain as a whole, ``("outlet_id",)``
for per-outlet answers. All are single aggregations that combine partially on
the map side; none holds more than one row per key and period after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.numeric import pct_change, round_half_up, share_pct
from apotheca.operators.enrich import UNDERPERFORMING, WEEKDAY, WEEKEND


def revenue_by_group(published: DataFrame, keys: Sequence[str] = (), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Yearly sales of each therapy group at 2 dp: four rows per year with rows (null year its own group).

    Sums ignore nulls and are null when all are null. The wide sums come from
    one aggregation and are unpivoted, so the daily rows are read once.
    """
    wide = published.groupBy(*keys, "year").agg(
        *[round_half_up(F.sum(g.daily_total), 2).alias(g.label) for g in config.groups]
    )
    return wide.unpivot(
        [*keys, "year"], [g.label for g in config.groups], "therapy", "total_revenue"
    )


def day_type_profile(published: DataFrame) -> DataFrame:
    """Per year and day type: mean, peak and lowest daily sales at 2 dp and the day count.

    Means are over non-null totals of outlet-days; ``total_days`` counts every
    row, null totals included; zero days count.
    """
    total = F.col("total_daily_sales")
    return published.groupBy("year", "day_type").agg(
        round_half_up(F.avg(total), 2).alias("avg_daily_sales"),
        round_half_up(F.max(total), 2).alias("peak_sales"),
        round_half_up(F.min(total), 2).alias("lowest_sales"),
        F.count(F.lit(1)).alias("total_days"),
    )


def underperformance_by_quarter(published: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per year and quarter: days, underperforming days, and their share at 1 dp.

    Each day was flagged against its own outlet's mean.
    """
    return published.groupBy(*keys, "year", "quarter").agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if(F.col("performance_flag") == UNDERPERFORMING).alias("bad_days"),
    ).withColumn("pct_underperforming", share_pct("bad_days", "total_days", 1))


def group_share(revenue: DataFrame) -> DataFrame:
    """Each group's revenue over all years at 2 dp, and its share of the four groups' total at 1 dp."""
    totals = revenue.groupBy("therapy").agg(F.sum("total_revenue").alias("_sum"))
    everything = F.sum("_sum").over(Window.partitionBy())
    return totals.select(
        "therapy",
        round_half_up("_sum", 2).alias("total_revenue"),
        share_pct(F.col("_sum"), everything, 1).alias("share_pct"),
    )


def weekend_premium(published: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Day-weighted weekend and weekday mean daily sales at 2 dp, and the premium at 1 dp.

    The premium is computed from the unrounded means; null when the weekday
    mean is 0 or either mean is null.
    """
    total = F.col("total_daily_sales")
    is_weekend = F.col("day_type") == WEEKEND
    is_weekday = F.col("day_type") == WEEKDAY
    means = [
        F.avg(F.when(is_weekend, total)).alias("_weekend"),
        F.avg(F.when(is_weekday, total)).alias("_weekday"),
    ]
    agg = published.groupBy(*keys).agg(*means) if keys else published.agg(*means)
    return agg.select(
        *keys,
        round_half_up("_weekend", 2).alias("weekend_avg"),
        round_half_up("_weekday", 2).alias("weekday_avg"),
        pct_change("_weekend", "_weekday", 1).alias("premium_pct"),
    )


def quarter_rank_counts(quarterly: DataFrame) -> DataFrame:
    """How many years each quarter held each rank."""
    return quarterly.groupBy("quarter", "rank").agg(F.count(F.lit(1)).alias("years"))


def risk_quarters(
    underperf: DataFrame,
    threshold: float | None = None,
    config: PortfolioConfig = PHARMACY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Every underperformance row with ``alert`` when the rate is strictly above ``threshold`` (default 50)."""
    limit = config.risk_threshold_pct if threshold is None else threshold
    return underperf.select(
        *keys, "year", "quarter", "pct_underperforming", (F.col("pct_underperforming") > limit).alias("alert")
    )


def dominant_group_days(published: DataFrame, keys: Sequence[str] = ("outlet_id",)) -> DataFrame:
    """Days each therapy group dominated, per key and year."""
    return published.groupBy(*keys, "year", "dominant_therapy").agg(F.count(F.lit(1)).alias("days"))


def class_mix_shift(published: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Per key, year and drug class: units, share of the year's units, and the change in share.

    Units are sums of the class column ignoring nulls, at 2 dp; the share is
    100 * units / the year's units over all classes, from unrounded sums, at
    1 dp. ``prev_share_pct`` is the share in the previous year row of the same
    class (a missing year is skipped); the change is in percentage points.
    Rows with null year are left out. The share window spans the classes of
    one year and the change window the years of one class, so both stay small.
    """
    keys = list(keys)
    yearly = (
        published.where(F.col("year").isNotNull())
        .groupBy(*keys, "year")
        .agg(*[F.sum(m).alias(m.upper()) for m in config.measures])
    )
    long = yearly.unpivot([*keys, "year"], [m.upper() for m in config.measures], "class_code", "_units")
    year_total = F.sum("_units").over(Window.partitionBy(*keys, "year"))
    shares = long.withColumn("_share", F.try_divide(F.lit(100) * F.col("_units"), year_total))
    previous = F.lag("_share").over(Window.partitionBy(*keys, "class_code").orderBy("year"))
    return shares.select(
        *keys,
        "year",
        "class_code",
        round_half_up("_units", 2).alias("units"),
        round_half_up("_share", 1).alias("share_pct"),
        round_half_up(previous, 1).alias("prev_share_pct"),
        round_half_up(F.col("_share") - previous, 1).alias("share_change_pts"),
    )
