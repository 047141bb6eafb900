"""Decline alerts, slipped decimals, reporting lags and outlet segments on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

from pyspark.sql import functions as F

from apotheca.config import PHARMACY
from apotheca.operators.decline_alerts import decline_alerts
from apotheca.operators.reporting_lag import exact_medians, reporting_lag
from apotheca.operators.segments import outlet_segments
from apotheca.operators.slipped_decimals import slipped_decimals
from tests.rows import clean_month_rows, upload_row, uploads_df

D0 = dt.date(2020, 1, 6)
TOTALS = [g.daily_total for g in PHARMACY.groups]


def _published(spark, sales: dict[int, float | None]):
    """One outlet whose Respiratory total is given per day; its other groups have none."""
    rows = [(7, D0 + dt.timedelta(days=day), None, None, None, value) for day, value in sales.items()]
    return spark.createDataFrame(rows, "outlet_id long, sale_date date, " + ", ".join(f"{t} double" for t in TOTALS))


def test_an_alert_lasts_until_sales_recover_and_skips_days_that_do_not_count(spark):
    sales = {day: 10.0 for day in range(200)} | {364 + day: 10.0 for day in range(200)}
    sales |= {364 + day: 2.0 for day in range(60, 100)}
    sales[364 + 80] = None  # doesn't count, and doesn't break the run
    found = decline_alerts(_published(spark, sales)).collect()
    assert len(found) == 1
    alert = found[0]

    def ratio(day):
        window = [d for d in range(max(0, day - 55), day + 1) if d != 80]
        return sum(sales[364 + d] for d in window) / (10.0 * len(window)), len(window)

    low = [d for d in range(200) if d != 80 and ratio(d)[0] < 0.8 and ratio(d)[1] >= 28]
    assert (alert.therapy, alert.days, alert.is_open) == ("Respiratory", len(low), False)
    assert (alert.started_on, alert.ended_on) == tuple(D0 + dt.timedelta(days=364 + d) for d in (low[0], low[-1]))
    assert alert.lowest_ratio == min(ratio(d)[0] for d in low)


def test_an_alert_is_open_at_the_last_day_and_needs_enough_days(spark):
    short = {day: 10.0 for day in range(27)} | {364 + day: 1.0 for day in range(27)}
    assert decline_alerts(_published(spark, short)).count() == 0
    longer = {day: 10.0 for day in range(30)} | {364 + day: 1.0 for day in range(30)}
    assert [(r.days, r.is_open) for r in decline_alerts(_published(spark, longer)).collect()] == [(3, True)]
    assert decline_alerts(_published(spark, longer).limit(0)).count() == 0


def test_medians_equal_sorting(spark):
    rng = random.Random(5)
    values = {
        "one": [3.5], "two": [1.0, 8.0], "ties": [2.25] * 5 + [9.0], "far": [0.5, 0.5, 70.0, 71.5],
        "many": [rng.choice([0.0, rng.random() * 40]) for _ in range(501)],
    }
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("none", None), ("two", None)]
    found = exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r.k: r["median"] for r in found} == {k: statistics.median(vs) for k, vs in values.items()}


def test_lags_start_at_the_end_of_the_day(spark):
    day = dt.date(2021, 3, 1)
    rows = [
        (1, day, dt.datetime(2021, 3, 1, 22)), (1, day, dt.datetime(2021, 3, 3, 6, 30)),  # 0 and 30.5 hours
        (2, day, dt.datetime(2021, 3, 3, 0)), (2, day, dt.datetime(2021, 3, 3, 0)),  # 24 hours, in time
        (2, None, dt.datetime(2021, 3, 9)),
    ]
    reports = spark.createDataFrame(rows, "outlet_id long, sale_date date, arrived_at timestamp_ntz")
    assert [tuple(r) for r in reporting_lag({"feed": reports}).collect()] == [("feed", 2021, 3, 2, 12.0, 27.25, 50.0)]


def test_slipped_decimals_are_found_and_large_sales_are_not(spark):
    rows = clean_month_rows(1, 60, base=30.0) + clean_month_rows(2, 60, base=300.0)
    slipped = list(rows[20])
    slipped[5] *= 10
    rows[20] = tuple(slipped)
    rows += [rows[20], upload_row(outlet_id=3, measures=(None, -5, 0, 1, 1, 1, 1, 1)), upload_row(outlet_id=1, datum=None, measures=(300,) * 8)]
    found = slipped_decimals(uploads_df(spark, rows)).collect()
    assert [(r.outlet_id, r.class_code, r.units) for r in found] == [(1, "M01AB", slipped[5])]
    assert slipped_decimals(uploads_df(spark, [])).count() == 0


def _squares(points: list[list[float]]) -> float:
    centre = [statistics.fmean(c) for c in zip(*points)]
    return sum((a - b) ** 2 for p in points for a, b in zip(p, centre))


def test_segments_are_near_the_best_division(spark):
    rng = random.Random(3)
    units = {o: [rng.randint(0, 40) / 4 + (20 if i == o % 3 else 0) for i in range(8)] for o in range(1, 10)}
    rows = [upload_row(outlet_id=o, measures=m) for o, m in units.items()] + [upload_row(outlet_id=99, measures=(0, None) * 4)]
    found = {r.outlet_id: r for r in outlet_segments(uploads_df(spark, rows), k=3).collect()}
    assert set(found) == set(units)
    shares = {o: [x / sum(m) for x in m] for o, m in units.items()}
    divisions = (d for d in itertools.product(range(3), repeat=9) if len(set(d)) == 3)
    least = min(sum(_squares([shares[o] for o, s in zip(units, d) if s == k]) for k in range(3)) for d in divisions)
    assert sum(r.distance**2 for r in found.values()) <= 1.1 * least + 1e-12
    members = {s: sorted(o for o, r in found.items() if r.segment == s) for s in (1, 2, 3)}
    assert list(members.values()) == sorted(members.values(), key=lambda m: (-len(m), m[0]))
    shuffled = uploads_df(spark, rng.sample(rows, len(rows))).repartition(5)
    assert {r.outlet_id: r.segment for r in outlet_segments(shuffled, k=3).collect()} == {o: r.segment for o, r in found.items()}


def test_equal_profiles_share_a_segment(spark):
    rows = [upload_row(outlet_id=o, measures=(o % 2 + 1,) + (1,) * 7) for o in range(5)]
    found = outlet_segments(uploads_df(spark, rows)).orderBy("outlet_id").collect()
    assert [r.segment for r in found] == [1, 2, 1, 2, 1]
    assert max(r.distance for r in found) < 1e-9
    assert outlet_segments(uploads_df(spark, [])).count() == 0
    assert outlet_segments(uploads_df(spark, rows)).select(F.max("segment")).first()[0] == 2
