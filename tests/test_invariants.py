"""Reconciliations between answers: the figures of different panels must agree with each other."""

from __future__ import annotations

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apotheca.functions.calendar import parse_us_date
from apotheca.operators import portfolio, quality, trends
from apotheca.plans.daily_job import daily_frames
from apotheca.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def frames(spark):
    folder = os.path.join(data_root(), "sf0.01")
    f = daily_frames(read_table(spark, folder, "daily_uploads"))
    f.published.cache()
    yield f
    f.published.unpersist()


def test_day_counts_agree_across_panels(frames):
    days = frames.published.count()
    by_quarter = portfolio.underperformance_by_quarter(frames.published).agg(F.sum("total_days")).first()[0]
    by_type = portfolio.day_type_profile(frames.published).agg(F.sum("total_days")).first()[0]
    by_month = trends.monthly_summary(frames.published).agg(F.sum("trading_days")).first()[0]
    assert days == by_quarter == by_type == by_month


def test_flagged_days_agree_with_the_report(frames):
    bad = portfolio.underperformance_by_quarter(frames.published).agg(F.sum("bad_days")).first()[0] or 0
    passed = frames.gate.where("passed").select("outlet_id")
    reported = (
        frames.report.join(passed, "outlet_id")
        .where(F.col("check_name") == "underperforming_days")
        .agg(F.sum(F.col("result").cast("bigint")))
        .first()[0]
        or 0
    )
    assert bad == reported


def test_groups_and_quarters_add_up_to_the_year(frames):
    yearly = {r.year: r.annual_sales for r in trends.yoy_growth(frames.published).collect()}
    # A null measure nulls the day's total but not its other groups, so groups add up only over totalled days.
    totalled = frames.published.where(F.col("total_daily_sales").isNotNull())
    groups = portfolio.revenue_by_group(totalled).groupBy("year").agg(F.sum("total_revenue").alias("s"))
    quarters = trends.quarterly_rank(frames.published).groupBy("year").agg(F.sum("quarterly_sales").alias("s"))
    for table in (groups, quarters):
        for r in table.where(F.col("year").isNotNull()).collect():
            assert abs(r.s - yearly[r.year]) <= 0.01 * 4 + 1e-9


def test_growth_matches_neighbouring_rows(frames):
    rows = trends.declining_months(frames.published).orderBy("year", "month").collect()
    for prev, cur in zip(rows, rows[1:]):
        assert cur.prev_month == prev.monthly_sales
        if cur.prev_month:
            growth = (cur.monthly_sales - cur.prev_month) / cur.prev_month * 100
            assert cur.mom_growth_pct == float(Decimal(repr(growth)).quantize(Decimal("0.1"), ROUND_HALF_UP))


def test_shares_add_to_one_hundred(frames):
    shares = [r.share_pct for r in portfolio.group_share(portfolio.revenue_by_group(frames.published)).collect()]
    assert len(shares) == 4 and abs(sum(shares) - 100) <= 0.2


def test_status_counts_cover_four_checks_per_outlet(frames):
    outlets = frames.gate.count()
    counts = quality.status_counts(frames.report).first()
    assert counts.pass_count + counts.fail_count + counts.warn_count == 4 * outlets


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 13), st.integers(0, 32), st.integers(1990, 2030)), min_size=40, max_size=80))
def test_date_parser_agrees_with_the_calendar(spark, triples):
    texts = [f"{m}/{d}/{y}" for m, d, y in triples] + [f" {m:02d}/{d:02d}/{y} " for m, d, y in triples]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in df.select(parse_us_date("t")).collect()]

    def expected(m, d, y):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    assert parsed == [expected(m, d, y) for m, d, y in triples] * 2
