"""Explicit schemas of the chain's tables; reads never infer types."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from apotheca.config import PHARMACY


def _measures(nullable: bool = True) -> list[StructField]:
    return [StructField(m, DoubleType(), nullable) for m in PHARMACY.measures]


DRUG_CLASSES = StructType(
    [
        StructField("class_code", StringType()),
        StructField("class_name", StringType()),
        StructField("therapy_group", StringType()),
        StructField("group_rank", IntegerType()),
        StructField("class_rank", IntegerType()),
    ]
)

OUTLETS = StructType(
    [
        StructField("outlet_id", LongType()),
        StructField("outlet_code", StringType()),
        StructField("outlet_name", StringType()),
        StructField("town", StringType()),
        StructField("feed", StringType()),
        StructField("opened_on", DateType()),
        StructField("closed_on", DateType()),
    ]
)

# One row per line of an uploaded monthly CSV, plus where it came from.
DAILY_UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("source_file", StringType()),
        StructField("uploaded_at", TimestampNTZType()),
        StructField("outlet_id", LongType()),
        StructField("datum", StringType()),
        *_measures(),
        StructField("year_text", StringType()),
        StructField("month_text", StringType()),
        StructField("weekday_name", StringType()),
    ]
)

DISPENSE_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("receipt_id", LongType()),
        StructField("outlet_id", LongType()),
        StructField("sold_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("class_code", StringType()),
        StructField("quantity", DoubleType()),
    ]
)

ARRIVAL_NOTIFICATIONS = StructType(
    [
        StructField("notification_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("payload", StringType()),
    ]
)

# The part of an object-store event the jobs read.
NOTIFICATION_PAYLOAD = StructType(
    [
        StructField(
            "Records",
            ArrayType(
                StructType(
                    [
                        StructField("eventTime", StringType()),
                        StructField(
                            "s3",
                            StructType(
                                [
                                    StructField("bucket", StructType([StructField("name", StringType())])),
                                    StructField("object", StructType([StructField("key", StringType())])),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

# Rolled-up daily layout of the point-of-sale feed.
DISPENSE_DAILY = StructType(
    [
        StructField("outlet_id", LongType()),
        StructField("sale_date", DateType()),
        StructField("datum", StringType()),
        *_measures(),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("weekday_name", StringType()),
    ]
)

# Schemas of the six exported business answers.
REVENUE_BY_GROUP = StructType(
    [
        StructField("year", IntegerType()),
        StructField("therapy", StringType()),
        StructField("total_revenue", DoubleType()),
    ]
)
DAY_TYPE_PROFILE = StructType(
    [
        StructField("year", IntegerType()),
        StructField("day_type", StringType()),
        StructField("avg_daily_sales", DoubleType()),
        StructField("peak_sales", DoubleType()),
        StructField("lowest_sales", DoubleType()),
        StructField("total_days", LongType()),
    ]
)
UNDERPERFORMANCE_BY_QUARTER = StructType(
    [
        StructField("year", IntegerType()),
        StructField("quarter", StringType()),
        StructField("total_days", LongType()),
        StructField("bad_days", LongType()),
        StructField("pct_underperforming", DoubleType()),
    ]
)
DECLINING_MONTHS = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("monthly_sales", DoubleType()),
        StructField("prev_month", DoubleType()),
        StructField("mom_growth_pct", DoubleType()),
        StructField("trend", StringType()),
    ]
)
YOY_GROWTH = StructType(
    [
        StructField("year", IntegerType()),
        StructField("annual_sales", DoubleType()),
        StructField("prev_year", DoubleType()),
        StructField("yoy_growth_pct", DoubleType()),
    ]
)
QUARTERLY_RANK = StructType(
    [
        StructField("year", IntegerType()),
        StructField("quarter", StringType()),
        StructField("quarterly_sales", DoubleType()),
        StructField("rank", IntegerType()),
    ]
)

RESULT_SCHEMAS = {
    "revenue_by_group": REVENUE_BY_GROUP,
    "day_type_profile": DAY_TYPE_PROFILE,
    "underperformance_by_quarter": UNDERPERFORMANCE_BY_QUARTER,
    "declining_months": DECLINING_MONTHS,
    "yoy_growth": YOY_GROWTH,
    "quarterly_rank": QUARTERLY_RANK,
}

TABLE_SCHEMAS = {
    "drug_classes": DRUG_CLASSES,
    "outlets": OUTLETS,
    "daily_uploads": DAILY_UPLOADS,
    "dispense_lines": DISPENSE_LINES,
    "arrival_notifications": ARRIVAL_NOTIFICATIONS,
}

__all__ = [
    "ARRIVAL_NOTIFICATIONS",
    "DAILY_UPLOADS",
    "DISPENSE_DAILY",
    "DISPENSE_LINES",
    "DRUG_CLASSES",
    "NOTIFICATION_PAYLOAD",
    "OUTLETS",
    "RESULT_SCHEMAS",
    "TABLE_SCHEMAS",
]
