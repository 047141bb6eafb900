"""Point-of-sale feed and arrival decoding on made-up lines and notifications."""

from __future__ import annotations

import datetime as dt
import json

from apotheca.operators import dispense
from apotheca.sources.schemas import DRUG_CLASSES
from tests.rows import T0, line_row, lines_df

CLASSES = [
    ("M01AB", "a", "Anti-Inflammatory", 1, 1),
    ("M01AE", "b", "Anti-Inflammatory", 1, 2),
    ("N02BA", "c", "Analgesics", 2, 3),
    ("N02BE", "d", "Analgesics", 2, 4),
    ("N05B", "e", "CNS Drugs", 3, 5),
    ("N05C", "f", "CNS Drugs", 3, 6),
    ("R03", "g", "Respiratory", 4, 7),
    ("R06", "h", "Respiratory", 4, 8),
]


def _classes(spark):
    return spark.createDataFrame(CLASSES, DRUG_CLASSES)


def _feed(spark):
    # Made-up lines: a redelivered copy, dirty codes, a return, a late line, and rejects.
    rows = [
        line_row(1, code="M01AB", quantity=2.0),
        line_row(1, code="M01AB", quantity=2.0),
        line_row(2, code="\t n02be \n", quantity=0.5),
        line_row(3, code="R06", quantity=-1.0),
        line_row(4, code="R03", quantity=1.25, received_at=T0 + dt.timedelta(days=40)),
        line_row(5, code=None, quantity=1.0),
        line_row(6, code="   ", quantity=None),
        line_row(7, code="N02BX", quantity=None),
        line_row(8, code="M01AE", quantity=None),
        line_row(9, outlet_id=2, code="n05c", quantity=3.0, sold_at=T0 + dt.timedelta(days=1)),
    ]
    return lines_df(spark, rows)


def test_validation_and_quarantine(spark):
    feed, classes = _feed(spark), _classes(spark)
    valid = {r.line_id: (r.class_code, r.quantity) for r in dispense.validated_lines(feed, classes).collect()}
    assert valid == {1: ("M01AB", 2.0), 2: ("N02BE", 0.5), 3: ("R06", -1.0), 4: ("R03", 1.25), 9: ("N05C", 3.0)}
    reasons = {r.line_id: r.reason for r in dispense.line_quarantine(feed, classes).collect()}
    assert reasons == {5: "missing_class", 6: "missing_class", 7: "unknown_class", 8: "missing_quantity"}


def test_rollup_fills_zero_and_subtracts_returns(spark):
    feed, classes = _feed(spark), _classes(spark)
    rows = dispense.daily_rollup(dispense.validated_lines(feed, classes)).orderBy("outlet_id").collect()
    first = rows[0]
    assert (first.m01ab, first.n02be, first.r06, first.r03, first.m01ae) == (2.0, 0.5, -1.0, 1.25, 0.0)
    assert (first.datum, first.year, first.month, first.weekday_name) == ("1/1/2020", 2020, 1, "Wednesday")
    assert rows[1].n05c == 3.0


def test_class_code_audit(spark):
    audit = {r.raw_code: (r.mapped_code, r.lines, r.outlets) for r in dispense.class_code_audit(_feed(spark), _classes(spark)).collect()}
    assert audit["M01AB"] == ("M01AB", 1, 1)
    assert audit["\t n02be \n"] == ("N02BE", 1, 1)
    assert audit[None] == (None, 1, 1)
    assert audit["N02BX"] == (None, 1, 1)


def test_late_share_floors_delays(spark):
    rows = [
        line_row(1, received_at=T0 + dt.timedelta(hours=24)),
        line_row(2, received_at=T0 + dt.timedelta(hours=24, seconds=1)),
        line_row(3, received_at=T0 - dt.timedelta(hours=1)),
    ]
    out = dispense.late_line_share(lines_df(spark, rows)).collect()[0]
    assert (out.lines, out.late_lines, out.late_pct, out.max_delay_days) == (3, 1, 33.33, 1)
    neg = dispense.late_line_share(lines_df(spark, [line_row(1, received_at=T0 - dt.timedelta(hours=1))])).collect()[0]
    assert neg.max_delay_days == -1


def _event(*keys, bucket="rx-landing-zone"):
    # A made-up object-store event holding one record per key.
    return json.dumps(
        {"Records": [{"eventTime": f"t{i}", "s3": {"bucket": {"name": bucket}, "object": {"key": k}}} for i, k in enumerate(keys)]}
    )


def test_missing_days_per_outlet_and_month(spark):
    from apotheca.operators import coverage
    from apotheca.sources.schemas import OUTLETS

    d = dt.date
    # Made-up outlets: one open throughout, one closing mid-span, one opening after the data ends.
    outlets = spark.createDataFrame(
        [
            (1, "PH-1", "a", None, "daily_file", d(2010, 1, 1), None),
            (2, "PH-2", "b", None, "pos_feed", d(2010, 1, 1), d(2020, 1, 3)),
            (3, "PH-3", "c", None, "pos_feed", d(2030, 1, 1), None),
        ],
        OUTLETS,
    )
    reported = spark.createDataFrame(
        [(1, d(2020, 1, 1)), (1, d(2020, 1, 5)), (2, d(2020, 1, 2)), (2, d(2020, 1, 4)), (1, None)],
        "outlet_id bigint, sale_date date",
    )
    out = {
        r.outlet_id: (r.year, r.month, r.open_days, r.reported_days, r.missing_days)
        for r in coverage.outlet_missing_days(outlets, coverage.reported_days(reported)).collect()
    }
    assert out == {1: (2020, 1, 5, 2, 3), 2: (2020, 1, 3, 1, 2)}
