"""Per-outlet check metrics and the gate rule, shared by enrichment, the report and the gate.

One two-level aggregation of the typed daily rows gives, per outlet, every
quality metric that does not depend on the performance flag, together with
the mean the flag compares against: first per (outlet, sale_date), then per
outlet. Both levels combine partially on the map side, and the second level
also yields the distinct-date count needed for duplicate detection. The result
has one row per outlet, so it is written once and then joined to the rows for
the flag and the gate in a single broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig


def outlet_metrics(daily: DataFrame, keys: Sequence[str] = ("outlet_id",)) -> DataFrame:
    """One row per key: record, null-date, negative, zero and duplicate counts, date range and mean total.

    ``duplicate_dates`` is rows minus distinct ``sale_date`` values with all
    nulls counting as one value. ``mean_total`` is over non-null totals, null
    when there are none. Null totals escape the negative and zero counts.
    """
    keys = list(keys)
    total = F.col("total_daily_sales")
    per_day = daily.groupBy(*keys, "sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(total < 0).alias("negative"),
        F.count_if(total == 0).alias("zero"),
        F.sum(total).alias("total_sum"),
        F.count(total).alias("total_count"),
    )
    return per_day.groupBy(*keys).agg(
        F.sum("rows").alias("total_records"),
        F.coalesce(F.sum(F.when(F.col("sale_date").isNull(), F.col("rows"))), F.lit(0)).alias("null_dates"),
        F.sum("negative").alias("negative_sales"),
        F.sum("zero").alias("zero_sales_days"),
        (F.sum("rows") - F.count(F.lit(1))).alias("duplicate_dates"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.try_divide(F.sum("total_sum"), F.sum("total_count")).alias("mean_total"),
    )


def failed_rule(
    null_dates: Column, negative_sales: Column, duplicate_dates: Column, total_records: Column,
    config: PortfolioConfig = PHARMACY,
) -> Column:
    """The first critical rule broken, in gate order, or null: null dates, negative totals,
    duplicate dates, then fewer than ``config.min_records`` rows."""
    return (
        F.when(null_dates > 0, F.lit("null_dates"))
        .when(negative_sales > 0, F.lit("negative_sales"))
        .when(duplicate_dates > 0, F.lit("duplicate_dates"))
        .when(total_records < config.min_records, F.lit("too_few_records"))
    )


def metrics_gate(metrics: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """The gate decided straight from the metrics: the same rule the report-based gate applies."""
    rule = failed_rule(
        F.col("null_dates"), F.col("negative_sales"), F.col("duplicate_dates"), F.col("total_records"), config
    )
    return metrics.select(*keys, rule.isNull().alias("passed"), rule.alias("failed_check"))
