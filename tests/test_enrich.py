"""Enrichment semantics on hand-made rows: totals, dominance ties, nulls, day type, flag and quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from apotheca.functions.calendar import month_label, parse_us_date, quarter_label, whole_number
from apotheca.operators.enrich import enrich_daily
from tests.rows import upload_row, uploads_df

# Made-up days: the mean of the non-null totals is 10, so the flag threshold is 8.
EDGE_DAYS = [
    ("1/2/2014", "Thursday", (1, 1, 4, 6, 2, 1, 1, 0)),
    ("1/4/2014", "Saturday", (0, 0, 0, 0, 0, 0, 0, 0)),
    ("4/1/2014", "Tuesday", (1, 0, 2, 3, 4, 1, 0, 1)),
    ("7/6/2014", "Sunday", (1, 0, 1, 0, 3, 3, 6, 0)),
    ("10/1/2014", "Wednesday", (1, 0, 1, 0, 1, 0, 2, 3)),
    ("1/1/2015", "Thursday", (9, 0, 1, 0, 1, 0, None, 0)),
]


def _edge(spark):
    rows = [
        upload_row(datum=d, weekday=w, measures=m, year=d.split("/")[2], month=d.split("/")[0], upload_id=i)
        for i, (d, w, m) in enumerate(EDGE_DAYS)
    ]
    return enrich_daily(uploads_df(spark, rows)).orderBy("sale_date").collect()


def test_edge_rows(spark):
    rows = _edge(spark)
    assert [r.total_daily_sales for r in rows] == [16.0, 0.0, 12.0, 14.0, 8.0, None]
    assert [r.dominant_therapy for r in rows] == [
        "Analgesics",
        "Anti-Inflammatory",
        "Analgesics",
        "CNS Drugs",
        "Respiratory",
        "Respiratory",
    ]
    assert [r.performance_flag for r in rows] == [
        "On Track",
        "Underperforming",
        "On Track",
        "On Track",
        "On Track",
        "On Track",
    ]
    assert [r.day_type for r in rows] == ["Weekday", "Weekend", "Weekday", "Weekend", "Weekday", "Weekday"]
    assert [r.quarter for r in rows] == ["Q1", "Q1", "Q2", "Q3", "Q4", "Q1"]
    assert rows[0].sale_date == dt.date(2014, 1, 2)
    assert rows[-1].respiratory_total is None


def test_day_type_is_exact_and_quarter_defaults(spark):
    rows = [
        upload_row(weekday="saturday", month="13", upload_id=1),
        upload_row(weekday=None, month=None, upload_id=2),
        upload_row(weekday="Sunday ", month="3.0", upload_id=3),
    ]
    out = enrich_daily(uploads_df(spark, rows)).orderBy(F.col("month").asc_nulls_first()).collect()
    assert [r.day_type for r in out] == ["Weekday", "Weekday", "Weekday"]
    assert [(r.month, r.quarter) for r in out] == [(None, "Q4"), (3, "Q1"), (13, "Q4")]


def test_flag_baseline_is_per_outlet(spark):
    rows = [
        upload_row(outlet_id=1, measures=(10, 0, 0, 0, 0, 0, 0, 0), upload_id=1),
        upload_row(outlet_id=1, measures=(1, 0, 0, 0, 0, 0, 0, 0), upload_id=2),
        upload_row(outlet_id=2, measures=(100, 0, 0, 0, 0, 0, 0, 0), upload_id=3),
        upload_row(outlet_id=2, measures=(10, 0, 0, 0, 0, 0, 0, 0), upload_id=4),
    ]
    out = enrich_daily(uploads_df(spark, rows)).orderBy("outlet_id", "total_daily_sales").collect()
    assert [r.performance_flag for r in out] == ["Underperforming", "On Track", "Underperforming", "On Track"]


def test_parsers(spark):
    texts = [" 3/5/2019 ", "03/05/2019", "2/29/2019", "2/29/2020", "2019-03-05", "#VALUE!", "", None, "1/1/19"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in df.select(parse_us_date("t")).collect()]
    assert parsed == [
        dt.date(2019, 3, 5),
        dt.date(2019, 3, 5),
        None,
        dt.date(2020, 2, 29),
        None,
        None,
        None,
        None,
        None,
    ]
    numbers = [" 2018 ", "3.0", "3.5", "13", "x", None, "03", "3.00"]
    df = spark.createDataFrame([(t,) for t in numbers], "t string")
    assert [r[0] for r in df.select(whole_number("t")).collect()] == [2018, 3, None, 13, None, None, 3, 3]


def test_labels(spark):
    df = spark.createDataFrame([(m,) for m in (1, 12, 0, 13, None, 7)], "m int")
    assert [r[0] for r in df.select(month_label("m")).collect()] == ["Jan", "Dec", None, None, None, "Jul"]
    assert [r[0] for r in df.select(quarter_label("m")).collect()] == ["Q1", "Q4", "Q4", "Q4", "Q4", "Q3"]
