"""Quality checks, gate order and rule violations on small made-up outlets."""

from __future__ import annotations

import datetime as dt

from apotheca.operators.enrich import enrich_daily
from apotheca.operators.quality import quality_gate, quality_report, rule_violations, status_counts
from tests.rows import clean_month_rows, upload_row, uploads_df


def _report(spark, rows):
    enriched = enrich_daily(uploads_df(spark, rows))
    return {(r.outlet_id, r.check_name): (r.result, r.status) for r in quality_report(enriched).collect()}, enriched


def _zero_days(n, outlet_id):
    rows = clean_month_rows(outlet_id, 30)
    for i in range(n):
        rows[i] = rows[i][:5] + (0.0,) * 8 + rows[i][13:]
    return rows


def test_zero_days_warn_from_ten(spark):
    rep, _ = _report(spark, _zero_days(9, 1) + _zero_days(10, 2))
    assert rep[(1, "zero_sales_days")] == ("9", "PASS")
    assert rep[(2, "zero_sales_days")] == ("10", "WARN")


def test_duplicates_count_nulls_as_one_value(spark):
    # Made-up rows: one date twice and two unparseable dates.
    rows = [
        upload_row(datum="1/2/2014", upload_id=1),
        upload_row(datum="1/2/2014", upload_id=1),
        upload_row(datum=None, upload_id=1),
        upload_row(datum="junk", upload_id=1),
    ]
    rep, enriched = _report(spark, rows)
    assert rep[(1, "duplicate_dates")] == ("2", "FAIL")
    assert rep[(1, "null_dates")] == ("2", "FAIL")
    assert rep[(1, "total_records")] == ("4", "INFO")
    rules = sorted((r.datum or "", r.rule) for r in rule_violations(enriched).collect())
    assert rules == [
        ("", "null_date"),
        ("1/2/2014", "duplicate_date"),
        ("1/2/2014", "duplicate_date"),
        ("junk", "null_date"),
    ]


def test_report_formats(spark):
    rows = [
        upload_row(datum="1/2/2014", measures=(60, 0.5, 0, 0, 0, 0, 0, 0)),
        upload_row(datum="1/3/2014", measures=(-5, 0, 0, 0, 0, 0, 0, 0)),
        upload_row(datum="1/4/2014", measures=(None, 0, 0, 0, 0, 0, 0, 0)),
    ]
    rep, _ = _report(spark, rows)
    assert rep[(1, "avg_daily_sales")] == ("27.75", "INFO")
    assert rep[(1, "negative_sales")] == ("1", "FAIL")
    assert rep[(1, "date_range_start")] == ("2014-01-02", "INFO")
    assert rep[(1, "date_range_end")] == ("2014-01-04", "INFO")
    assert rep[(1, "underperforming_days")] == ("1", "INFO")


def test_mean_is_written_with_two_decimals(spark):
    rows = [upload_row(datum="1/2/2014", measures=(60.5, 0, 0, 0, 0, 0, 0, 0))]
    rep, _ = _report(spark, rows)
    assert rep[(1, "avg_daily_sales")][0] == "60.50"


def test_all_dates_null_gives_null_range(spark):
    rep, _ = _report(spark, [upload_row(datum="bad")])
    assert rep[(1, "date_range_start")] == (None, "INFO")


def test_gate_order_and_boundary(spark):
    rows = (
        clean_month_rows(1, 99)
        + clean_month_rows(2, 100)
        + [upload_row(outlet_id=3, datum=None, measures=(-1, 0, 0, 0, 0, 0, 0, 0))]
        + clean_month_rows(4, 120, start=dt.date(2018, 1, 1))
        + clean_month_rows(4, 1, start=dt.date(2018, 1, 1), source_prefix="raw/fix")
    )
    enriched = enrich_daily(uploads_df(spark, rows))
    gate = {r.outlet_id: (r.passed, r.failed_check) for r in quality_gate(quality_report(enriched)).collect()}
    assert gate == {
        1: (False, "too_few_records"),
        2: (True, None),
        3: (False, "null_dates"),
        4: (False, "duplicate_dates"),
    }


def test_status_counts(spark):
    enriched = enrich_daily(uploads_df(spark, clean_month_rows(1, 100)))
    report = quality_report(enriched)
    assert status_counts(report).collect()[0].asDict() == {"pass_count": 4, "fail_count": 0, "warn_count": 0}
    per = status_counts(report, ["outlet_id"]).collect()[0]
    assert (per.pass_count, per.fail_count, per.warn_count) == (4, 0, 0)


def test_enforce_quality_raises_on_first_failure(spark):
    import pytest

    from apotheca.operators.quality import QualityGateError, enforce_quality

    enriched = enrich_daily(uploads_df(spark, clean_month_rows(1, 99) + clean_month_rows(2, 100)))
    gate = quality_gate(quality_report(enriched))
    with pytest.raises(QualityGateError, match="too_few_records.*outlet_id=1"):
        enforce_quality(gate, ["outlet_id"])
    enforce_quality(gate.where("outlet_id = 2"), ["outlet_id"])
