"""Days whose performance flag differs between two published versions of the daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.checks import outlet_metrics
from apotheca.operators.enrich import performance_flag
from apotheca.operators.joins import join_summary


def flag_changes(old: DataFrame, new: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """One row per outlet and day that both versions hold with different flags, with what was enough to change it.

    ``sales``: the new total, judged by the old mean. ``baseline``: the new mean, judging the
    old total. ``either``: each alone. ``together``: only both. A published outlet has all
    its rows in the version, so their mean is the one that its days were judged by.
    """

    def judged(daily: DataFrame, prefix: str) -> DataFrame:
        means = outlet_metrics(daily).select("outlet_id", F.col("mean_total").alias(f"{prefix}_mean"))
        days = daily.select("outlet_id", "sale_date", F.col("performance_flag").alias(f"{prefix}_flag"), F.col("total_daily_sales").alias(f"{prefix}_total"))
        return join_summary(days, means, ["outlet_id"])

    both = judged(old, "old").join(judged(new, "new"), ["outlet_id", "sale_date"]).where("old_flag <> new_flag")
    by_sales = performance_flag(F.col("old_mean"), config, F.col("new_total")) == F.col("new_flag")
    by_baseline = performance_flag(F.col("new_mean"), config, F.col("old_total")) == F.col("new_flag")
    reason = F.when(by_sales & by_baseline, "either").when(by_sales, "sales").when(by_baseline, "baseline").otherwise("together")
    names = [f"{when}_{what}" for what in ("flag", "total", "mean") for when in ("old", "new")]
    return both.select("outlet_id", "sale_date", *names, reason.alias("reason"))
