"""Comparisons, corrections, baskets, forecasts and catalog tables, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from apotheca.config import PHARMACY
from apotheca.operators.baskets import class_pair_affinity
from apotheca.operators.comparisons import decline_drivers, like_for_like_growth
from apotheca.operators.enrich import performance_flag
from apotheca.operators.flag_changes import flag_changes
from apotheca.operators.forecast import forecast_ahead, forecast_held_out
from apotheca.operators.quality import find_status_column
from apotheca.operators.uploads import future_dated_rows, merge_corrections
from apotheca.plans import answers
from apotheca.plans.daily_job import performance_flag_changes, publish_daily_version, publish_to_catalog, run_daily_job, version_overview
from tests.conftest import data_root
from tests.rows import T0, clean_month_rows, line_row, lines_df, upload_row, uploads_df

TOTALS = [g.daily_total for g in PHARMACY.groups]


def _published(spark, rows):
    """Rows of (outlet, day, total), the total sold in the first therapy group."""
    days = spark.createDataFrame(rows, "outlet_id long, sale_date date, total_daily_sales double")
    groups = [F.when(F.lit(i == 0), F.col("total_daily_sales")).otherwise(0.0).alias(t) for i, t in enumerate(TOTALS)]
    return days.select("*", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), *groups)


def test_like_for_like_counts_only_days_with_a_counterpart(spark):
    d = dt.date
    rows = [(1, d(2019, 2, 28), 10.0), (1, d(2020, 2, 28), 15.0), (1, d(2020, 2, 29), 99.0), (1, d(2021, 2, 28), 30.0)]
    rows += [(2, d(2020, 2, 28), 500.0), (1, d(2019, 3, 1), None), (1, d(2020, 3, 1), 7.0)]
    found = [tuple(r) for r in like_for_like_growth(_published(spark, rows)).orderBy("year").collect()]
    assert found == [(2020, 1, 15.0, 10.0, 50.0), (2021, 1, 30.0, 15.0, 100.0)]


def test_decline_drivers_include_outlets_of_either_month(spark):
    d = dt.date
    rows = [(1, d(2020, 1, 5), 100.0), (2, d(2020, 1, 5), 100.0), (1, d(2020, 3, 5), 90.0), (3, d(2020, 3, 5), 10.0), (1, d(2020, 4, 1), 500.0)]
    found = decline_drivers(_published(spark, rows)).where(F.col("therapy") == "Anti-Inflammatory")
    found = [(r.month, r.outlet_id, r.sales, r.prev_sales, r.sales_change, r.growth_points, r["rank"]) for r in found.orderBy("rank").collect()]
    # the three other groups of each outlet didn't change: nine rows share the third place
    assert found == [(3, 2, 0.0, 100.0, -100.0, -50.0, 1), (3, 1, 90.0, 100.0, -10.0, -5.0, 2), (3, 3, 10.0, 0.0, 10.0, 5.0, 12)]


def test_pairs_ignore_returns_copies_and_padding(spark):
    classes = spark.createDataFrame([("A",), ("B",), ("C",)], "class_code string")
    lines = [line_row(1, code="A", receipt_id=1), line_row(2, code=" b ", receipt_id=1), line_row(2, code=" b ", receipt_id=1)]
    lines += [line_row(3, code="A", receipt_id=2), line_row(4, code="B", receipt_id=2, quantity=-1.0), line_row(5, code="?", receipt_id=3)]
    found = [tuple(r) for r in class_pair_affinity(lines_df(spark, lines), classes).orderBy("class_a", "class_b").collect()]
    assert found == [("A", "B", 2, 1, 1, 1.0), ("A", "C", 2, 0, 0, None), ("B", "C", 1, 0, 0, None)]


def test_corrections_replace_a_day_and_merging_again_changes_nothing(spark):
    later = T0 + dt.timedelta(days=3)
    fix = dict(upload_id=11, source_file="raw/fix.csv", uploaded_at=later, measures=(2,) * 8)
    rows = [upload_row(), upload_row(datum="1/3/2014"), upload_row(datum="junk"), upload_row(datum="junk"), upload_row(**fix), upload_row(**fix)]
    merged = merge_corrections(uploads_df(spark, rows))
    found = sorted((r.datum, r.upload_id, r.m01ab) for r in merged.collect())
    assert found == [("1/2/2014", 11, 2.0), ("1/3/2014", 10, 1.0), ("junk", 10, 1.0), ("junk", 10, 1.0)]
    again = merge_corrections(merged.drop("sale_date"))
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_dates_after_the_upload_are_listed(spark):
    rows = [upload_row(), upload_row(datum="1/1/2919"), upload_row(datum="junk")]
    assert [r.datum for r in future_dated_rows(uploads_df(spark, rows)).collect()] == ["1/1/2919"]


def test_forecast_knows_only_history_and_is_never_null(spark):
    first = dt.date(2020, 1, 1)
    rows = [(1, first + dt.timedelta(days=i), float(i % 7)) for i in range(100)] + [(2, first, None), (2, first + dt.timedelta(days=9), 4.0)]
    found = forecast_held_out(_published(spark, rows))
    assert found.where("outlet_id = 1").count() == 28 * 4
    assert found.where("forecast is null or (outlet_id = 1 and forecast <> actual)").count() == 0
    ahead = forecast_ahead(_published(spark, rows)).where("outlet_id = 1")
    assert ahead.count() == 28 * 4
    assert ahead.agg(F.min("sale_date")).first()[0] == first + dt.timedelta(days=100)


def test_forecast_beats_repeating_the_last_week(spark):
    folder = os.path.join(data_root(), "sf0.01")
    error = answers.therapy_sales_forecast(spark, folder).agg(F.avg(F.abs(F.col("actual") - F.col("forecast")))).first()[0]
    repeated, n = 0.0, 0
    days = answers.published_daily(spark, folder).select("outlet_id", "sale_date", *TOTALS).toPandas().sort_values("sale_date")
    for _, own in days.groupby("outlet_id"):
        for t in TOTALS:
            last = own[t].iloc[:-28].dropna().tolist()[-7:]
            for i, actual in enumerate(own[t].iloc[-28:]):
                if last and actual == actual:
                    repeated, n = repeated + abs(actual - last[i % len(last)]), n + 1
    assert n and error < repeated / n


def test_catalog_tables_are_seen_by_other_sessions_and_replaced(spark, tmp_path):
    rows = uploads_df(spark, clean_month_rows(1, 120))
    for _ in range(2):
        publish_to_catalog(rows, "shop_test", str(tmp_path / "shop"))
    other = spark.newSession()
    assert other.table("shop_test.daily_enriched").count() == 120
    assert other.table("shop_test.mom_trends").count() == 4


@pytest.mark.parametrize(("columns", "found"), [(["a", "STATUS_CODE", "status"], "STATUS_CODE"), (["a"], None)])
def test_status_column_is_found_by_name(spark, columns, found):
    assert find_status_column(spark.createDataFrame([("x",) * len(columns)], columns)) == found


def test_reports_are_tallied_from_their_files(spark):
    found = answers.report_files_status_tally(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert {r.report_name: r.status_column for r in found} == {"quality_report": "status", "dispense_quality_report": "check status", "chain_quality_report": "status_code"}
    assert all(r.pass_count + r.fail_count + r.warn_count > 0 for r in found)


def test_more_classes_than_bits_are_refused(spark):
    classes = spark.range(64).select(F.format_string("C%02d", "id").alias("class_code"))
    with pytest.raises(Exception, match="more than 63 drug classes"):
        class_pair_affinity(lines_df(spark, [line_row(1)]), classes)


def test_flag_changes_name_what_was_enough(spark):
    def daily(mean_day: float, **totals: float):
        # nine days at one level set the mean; the last days are compared
        days = [mean_day] * 9 + list(totals.values())
        rows = [(1, dt.date(2020, 1, 1 + k), float(t)) for k, t in enumerate(days)]
        df = spark.createDataFrame(rows, "outlet_id long, sale_date date, total_daily_sales double")
        mean = sum(days) / len(days)
        return df.withColumn("performance_flag", performance_flag(F.lit(mean))), mean

    old, old_mean = daily(100, a=90, b=70, c=79, d=60)
    new, new_mean = daily(110, a=50, b=75, c=79, d=60)
    ratio = PHARMACY.underperformance_ratio
    expected, at = {}, lambda total, mean: total < ratio * mean
    for day, (before, after) in enumerate([*[(100, 110)] * 9, (90, 50), (70, 75), (79, 79), (60, 60)], 1):
        was, now = at(before, old_mean), at(after, new_mean)
        if was != now:
            alone = (at(after, old_mean) == now, at(before, new_mean) == now)
            expected[day] = {(True, True): "either", (True, False): "sales", (False, True): "baseline", (False, False): "together"}[alone]
    found = flag_changes(old, new).collect()
    assert expected and {r.sale_date.day: r.reason for r in found} == expected
    assert all((r.old_mean, r.new_mean) == (pytest.approx(old_mean), pytest.approx(new_mean)) for r in found)


def test_daily_versions_end_in_the_batch_tables(spark, tmp_path):
    root, first = str(tmp_path), uploads_df(spark, clean_month_rows(1, 120))
    later = uploads_df(spark, clean_month_rows(1, 31, base=1.0, upload_id=2)).withColumn("uploaded_at", F.expr("uploaded_at + interval 1 year"))
    assert performance_flag_changes(spark, root).count() == 0 and version_overview(spark, root).count() == 0
    publish_daily_version(first, root)
    publish_daily_version(first.union(later), root)
    run = run_daily_job(spark, first.union(later), f"{root}/batch", register=False)
    rows = {(r.version, r.table_name): r for r in version_overview(spark, root).collect()}
    assert len(rows) == 8 and {k[0] for k, r in rows.items() if r.is_current} == {2}
    assert rows[2, "daily_enriched"].row_count == 120 and rows[2, "quality_report"].sales is None
    assert rows[2, "mom_trends"].sales == run.table("mom_trends").groupBy().sum("monthly_sales").first()[0]
    assert rows[1, "mom_trends"].last_upload_at < rows[2, "mom_trends"].last_upload_at
    changed = performance_flag_changes(spark, root).collect()
    assert changed and {r.version for r in changed} == {2} and {r.sale_date.month for r in changed if r.reason != "baseline"} <= {1}
