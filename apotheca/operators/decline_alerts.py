"""Warn of outlets whose sales of a therapy group fall well below last year's level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig

YEAR_OF_WEEKS = 364  # the same weekday a year earlier


def decline_alerts(
    published: DataFrame,
    config: PortfolioConfig = PHARMACY,
    recent_days: int = 56,
    least_days: int = 28,
    ratio: float = 0.8,
) -> DataFrame:
    """Unbroken runs of days on which recent sales are below ``ratio`` times those of a year earlier.

    Only days count that have a total of the group both then and 364 days earlier, so closed
    days and missing files cause no alert. Each counted day compares the last ``recent_days``
    days, of which ``least_days`` must count. Days that don't count don't break a run.

    ``published`` has one row per outlet and day, as the gate ensures. One shuffle by outlet and
    group serves every step, and a series is never longer than the calendar.
    """
    groups = F.array(*[F.struct(F.lit(g.label).alias("therapy"), F.col(g.daily_total).alias("sales")) for g in config.groups])
    series = published.where("sale_date is not null").select("outlet_id", "sale_date", F.unix_date("sale_date").alias("day"), F.inline(groups))
    by_day = Window.partitionBy("outlet_id", "therapy").orderBy("day")
    recent = by_day.rangeBetween(1 - recent_days, 0)
    counted = series.withColumn("earlier", F.max("sales").over(by_day.rangeBetween(-YEAR_OF_WEEKS, -YEAR_OF_WEEKS))).where(
        "sales is not null and earlier is not null"
    )
    compared = counted.select(
        "outlet_id", "therapy", "sale_date", "day",
        F.sum("sales").over(recent).alias("recent"),
        F.sum("earlier").over(recent).alias("before"),
        F.count("*").over(recent).alias("summed"),
        F.lead("day").over(by_day).isNull().alias("is_last"),
    )
    declining = (F.col("summed") >= least_days) & (F.col("before") > 0) & (F.col("recent") < F.lit(ratio) * F.col("before"))
    judged = compared.withColumn("declining", declining)
    breaks = F.count_if(~F.col("declining")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return (
        judged.withColumn("run", breaks)
        .where("declining")
        .groupBy("outlet_id", "therapy", "run")
        .agg(
            F.min("sale_date").alias("started_on"),
            F.max("sale_date").alias("ended_on"),
            F.count("*").alias("days"),
            F.min(F.try_divide("recent", "before")).alias("lowest_ratio"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("run")
    )


# Reference SQL (DuckDB) over published_daily.
DECLINE_ALERTS_SELECT = """
group_days AS (
    {group_days}
),
counted AS (
    SELECT n.outlet_id, n.therapy, n.sale_date, n.sales, p.sales AS earlier
    FROM group_days n JOIN group_days p
      ON p.outlet_id = n.outlet_id AND p.therapy = n.therapy AND p.sale_date = n.sale_date - 364
    WHERE n.sales IS NOT NULL AND p.sales IS NOT NULL
),
compared AS (
    SELECT c.outlet_id, c.therapy, c.sale_date, sum(w.sales) AS recent, sum(w.earlier) AS before, count(*) AS summed
    FROM counted c JOIN counted w
      ON w.outlet_id = c.outlet_id AND w.therapy = c.therapy AND w.sale_date BETWEEN c.sale_date - 55 AND c.sale_date
    GROUP BY ALL
),
judged AS (
    SELECT *, summed >= 28 AND before > 0 AND recent < CAST(0.8 AS DOUBLE) * before AS declining,
           max(sale_date) OVER (PARTITION BY outlet_id, therapy) AS last_day
    FROM compared
),
runs AS (
    SELECT *, count(*) FILTER (WHERE NOT declining) OVER (PARTITION BY outlet_id, therapy ORDER BY sale_date) AS run FROM judged
)
SELECT outlet_id, therapy, min(sale_date) AS started_on, max(sale_date) AS ended_on, count(*) AS days,
       min(recent / before) AS lowest_ratio, max(sale_date) = max(last_day) AS is_open
FROM runs WHERE declining GROUP BY outlet_id, therapy, run"""
