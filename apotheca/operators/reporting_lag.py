"""How long after a sale day its figures reach the chain, per feed and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apotheca.functions.numeric import share_pct
from apotheca.operators.joins import join_summary, materialize

MONTH = ["feed", "year", "month"]


def _hours_after(arrival: str) -> Column:
    """Hours from the end of ``sale_date`` to an arrival in local time, 0 if it came earlier."""
    at = F.col(arrival)
    days = F.date_diff(F.to_date(at), F.col("sale_date")) - 1
    seconds = days * 86400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.extract(F.lit("SECOND"), at)
    return F.greatest(seconds.cast("double") / 3600, F.lit(0.0))


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value``, at least 0, per key, as ``median``; without nulls.

    Counts per whole number show where the middle lies. Only values that share their whole
    number with a middle one are put in order, so no key's values gather in one task.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counted = materialize(counted.withColumn("whole", F.floor("value")), "median_counts")
    wholes = counted.groupBy(*keys, "whole").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*keys).orderBy("whole")
    total = F.sum("n").over(Window.partitionBy(*keys))
    placed = wholes.select(*keys, "whole", (F.sum("n").over(running) - F.col("n")).alias("before"), "n", total.alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")  # places of the middle values, from 1
    middle = placed.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low)).drop("n")
    near = join_summary(counted, middle, [*keys, "whole"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "whole").orderBy("value"))
    at_low, at_high = (F.min(F.when(F.col("upto") >= place, F.col("value"))) for place in (low, high))
    return near.withColumn("upto", upto).groupBy(*keys).agg(((at_low + at_high) / 2).alias("median"))


def reporting_lag(reports_by_feed: dict[str, DataFrame], prompt_hours: int = 24) -> DataFrame:
    """Per feed and month: sale days, the median hours until their first and last report, and the share complete in time.

    Each feed's reports have ``outlet_id``, ``sale_date`` and ``arrived_at``. Rows without a date are
    left out. Repeated reports change nothing, so copies needn't be removed first.
    """
    days = [
        reports.where("sale_date is not null")
        .groupBy("outlet_id", "sale_date")
        .agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
        .select(F.lit(feed).alias("feed"), F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                _hours_after("first").alias("first_hours"), _hours_after("last").alias("full_hours"))
        for feed, reports in reports_by_feed.items()
    ]
    lags = materialize(reduce(DataFrame.unionByName, days), "reporting_lags")
    prompt = F.count_if(F.col("full_hours") <= prompt_hours)
    months = lags.groupBy(*MONTH).agg(F.count("*").alias("sale_days"), prompt.alias("prompt_days"))
    for name in ("first_hours", "full_hours"):
        months = months.join(exact_medians(lags, MONTH, name).withColumnRenamed("median", f"median_{name}"), MONTH, "left")
    return months.select(*MONTH, "sale_days", "median_first_hours", "median_full_hours",
                         share_pct("prompt_days", "sale_days", 1).alias("within_day_pct"))


# Reference SQL (DuckDB) over the uploads and validated_lines.
REPORTING_LAG_SELECT = """
reports AS (
    SELECT 'daily_file' AS feed, outlet_id, {date_sql} AS sale_date, uploaded_at AS arrived_at FROM daily_uploads
    UNION ALL SELECT 'pos_feed', outlet_id, sale_date, received_at FROM validated_lines
),
lags AS (
    SELECT feed, sale_date,
           greatest(date_diff('microsecond', CAST(sale_date + 1 AS TIMESTAMP), min(arrived_at)) / 3.6e9, 0) AS first_hours,
           greatest(date_diff('microsecond', CAST(sale_date + 1 AS TIMESTAMP), max(arrived_at)) / 3.6e9, 0) AS full_hours
    FROM reports WHERE sale_date IS NOT NULL GROUP BY feed, outlet_id, sale_date
)
SELECT feed, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS sale_days,
       median(first_hours)::DOUBLE AS median_first_hours, median(full_hours)::DOUBLE AS median_full_hours,
       round(CAST(100 * count(*) FILTER (WHERE full_hours <= 24) / count(*) AS DECIMAL(38,10)), 1)::DOUBLE AS within_day_pct
FROM lags GROUP BY ALL"""
