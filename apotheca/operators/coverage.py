"""Reporting coverage: which days each outlet should have reported, and which it did.

An outlet should report every day from its opening to its closing (or to the
end of the data), within the span the data covers. A day counts as reported
when the outlet has a current upload row with that date or a valid point-of-sale
line sold that day. The expected days are a calendar generated per outlet, as
many rows as the outlet has open days, and they are joined to the reported days
on (outlet, day). That key spreads even the largest outlet over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reported_days(*days: DataFrame) -> DataFrame:
    """Distinct (outlet_id, sale_date) pairs with a non-null date, from any number of day sources."""
    union = None
    for d in days:
        part = d.select("outlet_id", "sale_date").where(F.col("sale_date").isNotNull())
        union = part if union is None else union.unionByName(part)
    return union.distinct()


def expected_days(outlets: DataFrame, reported: DataFrame) -> DataFrame:
    """One row per outlet and day it was open within the span of the reported days."""
    span = reported.agg(F.struct(F.min("sale_date").alias("first"), F.max("sale_date").alias("last"))).scalar()
    start = F.greatest(F.col("opened_on"), span["first"])
    end = F.least(F.coalesce(F.col("closed_on"), span["last"]), span["last"])
    days = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY")))
    return outlets.select("outlet_id", "feed", F.explode(days).alias("sale_date"))


def outlet_missing_days(outlets: DataFrame, reported: DataFrame) -> DataFrame:
    """Per outlet and month: days it was open, days it reported, and days missing."""
    flagged = reported.withColumn("_reported", F.lit(1))
    joined = expected_days(outlets, reported).join(flagged, ["outlet_id", "sale_date"], "left")
    return (
        joined.groupBy("outlet_id", "feed", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("open_days"), F.count("_reported").alias("reported_days"))
        .withColumn("missing_days", F.col("open_days") - F.col("reported_days"))
    )
