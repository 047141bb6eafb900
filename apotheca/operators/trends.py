"""Monthly, quarterly and yearly roll-ups with growth against the previous period.

Every window here runs over a roll-up with one row per period (per outlet when
``keys`` names the outlet), so a window partition holds at most one row per
month of history, however many lines or days lie below it. Windows are never
applied to daily or transaction rows.

"Previous" always means the previous row present: a missing month or year is
skipped, not filled, and partial periods count as whole ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.numeric import pct_change, round_half_up
from apotheca.operators.joins import materialize

DECLINING = "Declining"
STRONG_GROWTH = "Strong Growth"
STABLE = "Stable"
GROWING = "Growing"


def _window(keys: Sequence[str], *order: str) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*[F.col(c).asc_nulls_first() for c in order])


def trend_label(growth: Column, config: PortfolioConfig = PHARMACY) -> Column:
    """Below 0 is Declining, ``strong_growth_pct`` or more is Strong Growth, else (null too) Stable."""
    return (
        F.when(growth < 0, F.lit(DECLINING))
        .when(growth >= config.strong_growth_pct, F.lit(STRONG_GROWTH))
        .otherwise(F.lit(STABLE))
    )


def monthly_summary(
    published: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY
) -> DataFrame:
    """Per key, year and month: sales and group totals at 2 dp, and trading days.

    Groups use the typed year and month columns; a null forms its own group.
    Sums ignore nulls and are null when every value is null. ``trading_days``
    counts every row, zero and null-total days included.
    """
    sums = [round_half_up(F.sum("total_daily_sales"), 2).alias("monthly_sales")] + [
        round_half_up(F.sum(g.daily_total), 2).alias(g.monthly_total) for g in config.groups
    ]
    return published.groupBy(*keys, "year", "month", "quarter").agg(
        *sums, F.count(F.lit(1)).alias("trading_days")
    )


def mom_trends(monthly: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Add the previous month row's sales, growth at 2 dp on the rounded sums, and a trend label.

    Rows are ordered by year then month, nulls first; the first row gets nulls.
    Growth is null when either side is null or the previous month is 0.
    """
    w = _window(keys, "year", "month")
    with_prev = monthly.withColumn("prev_month_sales", F.lag("monthly_sales").over(w))
    growth = pct_change("monthly_sales", "prev_month_sales", 2)
    return with_prev.withColumn("mom_growth_pct", growth).withColumn("mom_trend", trend_label(F.col("mom_growth_pct"), config))


def chain_mom_trends(published: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Chain-wide monthly sales, outlet-days, and month-over-month growth with three trend labels."""
    monthly = published.groupBy("year", "month").agg(
        round_half_up(F.sum("total_daily_sales"), 2).alias("monthly_sales"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return mom_trends(monthly, (), config).select(
        "year", "month", "monthly_sales", "trading_days", "prev_month_sales", "mom_growth_pct", "mom_trend"
    )


def declining_months(published: DataFrame) -> DataFrame:
    """Chain-wide monthly sales against the previous month, labelled Growing or Declining.

    Rows with null year or month are left out; the first month is dropped.
    Growth is at 1 dp; a flat month is Growing. Growing months are kept.
    """
    monthly = (
        published.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(round_half_up(F.sum("total_daily_sales"), 2).alias("monthly_sales"))
    )
    w = _window((), "year", "month")
    with_prev = monthly.select(
        "year",
        "month",
        "monthly_sales",
        F.lag("monthly_sales").over(w).alias("prev_month"),
        F.row_number().over(w).alias("_position"),
    )
    trend = F.when(F.col("monthly_sales") < F.col("prev_month"), F.lit(DECLINING)).otherwise(F.lit(GROWING))
    return with_prev.where(F.col("_position") > 1).select(
        "year",
        "month",
        "monthly_sales",
        "prev_month",
        pct_change("monthly_sales", "prev_month", 1).alias("mom_growth_pct"),
        trend.alias("trend"),
    )


def yoy_growth(published: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Annual sales at 2 dp from unrounded daily values, the previous year row's sales, and growth at 1 dp.

    Rows with null year are left out. ``prev_year`` holds sales, not a year.
    The first year of each key keeps null ``prev_year`` and growth.
    """
    annual = (
        published.where(F.col("year").isNotNull())
        .groupBy(*keys, "year")
        .agg(round_half_up(F.sum("total_daily_sales"), 2).alias("annual_sales"))
    )
    w = _window(keys, "year")
    return annual.withColumn("prev_year", F.lag("annual_sales").over(w)).withColumn(
        "yoy_growth_pct", pct_change("annual_sales", "prev_year", 1)
    )


def quarterly_rank(published: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Quarterly sales at 2 dp, ranked within the year: 1 + the number of greater quarters.

    Ties share a rank and leave a gap (1, 1, 3). A null year forms its own
    group. A quarter whose sales are null has no greater quarter, so ranks 1.
    """
    quarterly = published.groupBy(*keys, "year", "quarter").agg(
        round_half_up(F.sum("total_daily_sales"), 2).alias("quarterly_sales")
    )
    w = Window.partitionBy(*keys, "year").orderBy(F.col("quarterly_sales").desc_nulls_last())
    rank = F.when(F.col("quarterly_sales").isNull(), F.lit(1)).otherwise(F.rank().over(w))
    return quarterly.withColumn("rank", rank.cast("int"))


def rank_within(rows: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Add ``rank``, 1 + the number of rows of the same keys that come earlier in ``order``.

    It is computed without gathering the rows of one key into one task:

    1. range-partition the rows by keys and order and store them with their partition id,
       so every later step sees the same partitions (equal values always land in the same
       range partition, so ties never straddle);
    2. count rows per partition and key and turn the counts into an offset, the key's rows
       in earlier partitions, on that small table;
    3. the rank is the offset plus the rank within the partition's slice of the key.
    """
    by_key = [F.col(k).asc_nulls_first() for k in keys]
    placed = materialize(rows.repartitionByRange(*by_key, order).withColumn("_part", F.spark_partition_id()), "ranks")
    counts = placed.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_o_{k}") for k in ("_part", *keys)],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    local = F.rank().over(Window.partitionBy("_part", *keys).orderBy(order))
    same_slice = F.col("_part") == F.col("_o__part")
    for k in keys:  # a null key is a key of its own
        same_slice &= F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    ranked = placed.withColumn("_local", local).join(offsets, same_slice)
    return ranked.select(*rows.columns, (F.col("_offset") + F.col("_local")).cast("int").alias("rank"))


def annual_rank(outlet_yoy: DataFrame) -> DataFrame:
    """Rank outlets by annual sales within each year; ties share a rank, null sales rank last."""
    return rank_within(outlet_yoy.select("outlet_id", "year", "annual_sales"), ("year",), F.col("annual_sales").desc_nulls_last())


MONTHLY_SUMMARY_CTE = """
monthly_summary AS (
    SELECT outlet_id, year, month, quarter,
           round(CAST(sum(total_daily_sales) AS DECIMAL(38,10)), 2)::DOUBLE AS monthly_sales,
           round(CAST(sum(anti_inflammatory_total) AS DECIMAL(38,10)), 2)::DOUBLE AS anti_inflammatory,
           round(CAST(sum(analgesics_total) AS DECIMAL(38,10)), 2)::DOUBLE AS analgesics,
           round(CAST(sum(cns_drugs_total) AS DECIMAL(38,10)), 2)::DOUBLE AS cns_drugs,
           round(CAST(sum(respiratory_total) AS DECIMAL(38,10)), 2)::DOUBLE AS respiratory,
           count(*) AS trading_days
    FROM published_daily
    GROUP BY outlet_id, year, month, quarter
),
mom_trends AS (
    SELECT *,
           round(CAST((monthly_sales - prev_month_sales) / NULLIF(prev_month_sales, 0) * 100 AS DECIMAL(38,10)), 2)::DOUBLE
               AS mom_growth_pct
    FROM (
        SELECT *, lag(monthly_sales) OVER (
                   PARTITION BY outlet_id ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS prev_month_sales
        FROM monthly_summary
    )
)"""

MOM_TREND_LABEL_SQL = """CASE WHEN mom_growth_pct < 0 THEN 'Declining'
            WHEN mom_growth_pct >= 10 THEN 'Strong Growth' ELSE 'Stable' END"""
