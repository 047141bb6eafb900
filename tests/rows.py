"""Builders of small upload and feed rows for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from apotheca.sources.schemas import ARRIVAL_NOTIFICATIONS, DAILY_UPLOADS, DISPENSE_LINES

T0 = dt.datetime(2020, 1, 1, 8, 0, 0)


def upload_row(
    outlet_id=1,
    datum="1/2/2014",
    measures=(1, 1, 1, 1, 1, 1, 1, 1),
    weekday="Thursday",
    year="2014",
    month="1",
    upload_id=10,
    source_file="raw/PH-0000001/sales_2014_01.csv",
    uploaded_at=T0,
):
    m = [None if v is None else float(v) for v in measures]
    return (upload_id, source_file, uploaded_at, outlet_id, datum, *m, year, month, weekday)


def uploads_df(spark, rows):
    return spark.createDataFrame(rows, DAILY_UPLOADS)


def line_row(line_id, outlet_id=1, code="M01AB", quantity=1.0, sold_at=T0, received_at=None, receipt_id=None):
    received = received_at if received_at is not None else sold_at + dt.timedelta(minutes=1)
    return (line_id, receipt_id if receipt_id is not None else line_id, outlet_id, sold_at, received, code, quantity)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, DISPENSE_LINES)


def notifications_df(spark, rows):
    return spark.createDataFrame(rows, ARRIVAL_NOTIFICATIONS)


def clean_month_rows(outlet_id, days, start=dt.date(2019, 1, 1), base=10.0, source_prefix="raw/x", upload_id=1):
    """``days`` consecutive clean days for one outlet, one file per calendar month."""
    rows = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        rows.append(
            upload_row(
                outlet_id=outlet_id,
                datum=f"{d.month}/{d.day}/{d.year}",
                measures=(base + (i % 7), 1, 1, 1, 1, 1, 1, 1),
                weekday=d.strftime("%A"),
                year=str(d.year),
                month=str(d.month),
                upload_id=upload_id * 1000 + d.year * 12 + d.month,
                source_file=f"{source_prefix}/{outlet_id}/{d.year}-{d.month:02d}.csv",
            )
        )
    return rows
