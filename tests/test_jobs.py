"""The gated job, file sinks, upload currency and the streaming jobs on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import functools
import json
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from apotheca.operators import dispense, uploads
from apotheca.plans.daily_job import run_daily_job
from apotheca.sources.schemas import ARRIVAL_NOTIFICATIONS, DAILY_UPLOADS, DISPENSE_LINES, YOY_GROWTH
from apotheca.sources.sinks import export_csv
from apotheca.sources.tables import first_lines, read_daily_csv, read_daily_csv_as_uploads, read_result_csv
from apotheca.sources.versions import publish_version, read_version, version_numbers
from apotheca.streaming import dispense_rollup, overdue, refresh
from tests.rows import T0, clean_month_rows, line_row, lines_df, notifications_df, upload_row, uploads_df
from tests.test_feed_and_arrivals import _classes


def _tmp():
    return tempfile.mkdtemp(prefix="apotheca-test-")


def test_latest_upload_wins_and_ties_go_to_greater_id(spark):
    rows = [
        upload_row(upload_id=1, source_file="f", uploaded_at=T0, measures=(1,) * 8),
        upload_row(upload_id=2, source_file="f", uploaded_at=T0 + dt.timedelta(days=1), measures=(2,) * 8),
        upload_row(upload_id=2, source_file="f", uploaded_at=T0 + dt.timedelta(days=1), measures=(2,) * 8),
        upload_row(upload_id=3, source_file="g", uploaded_at=T0, measures=(3,) * 8),
        upload_row(upload_id=4, source_file="g", uploaded_at=T0, measures=(4,) * 8),
        upload_row(upload_id=5, source_file="F", uploaded_at=T0, measures=(5,) * 8),
    ]
    df = uploads_df(spark, rows)
    current = sorted(r.upload_id for r in uploads.current_daily_rows(df).collect())
    assert current == [2, 2, 4, 5]
    sup = {r.upload_id: (r.replaced_by, r.row_count) for r in uploads.superseded_uploads(df).collect()}
    assert sup == {1: (2, 1), 3: (4, 1)}


def test_gated_job_publishes_passing_outlets_only(spark):
    rows = clean_month_rows(1, 120) + clean_month_rows(2, 50)
    out = _tmp()
    run = run_daily_job(spark, uploads_df(spark, rows), out)
    assert run.table("daily_enriched").select("outlet_id").distinct().collect()[0].outlet_id == 1
    assert run.table("quality_report").select("outlet_id").distinct().count() == 2
    assert spark.sql("SELECT count(*) AS n FROM mom_trends").collect()[0].n == run.table("mom_trends").count()
    first = sorted(run.table("mom_trends").collect())
    again = run_daily_job(spark, uploads_df(spark, rows), out)
    assert sorted(again.table("mom_trends").collect()) == first


def test_gated_job_on_empty_input(spark):
    run = run_daily_job(spark, spark.createDataFrame([], DAILY_UPLOADS), _tmp(), register=False)
    assert run.table("quality_report").count() == 0
    assert run.table("mom_trends").count() == 0


def test_csv_roundtrip_keeps_nulls_and_missing_folder_is_empty(spark):
    yoy = spark.createDataFrame([(2019, 10.5, None, None), (2020, 12.0, 10.5, 14.3)], YOY_GROWTH)
    path = f"{_tmp()}/yoy_growth"
    export_csv(yoy, path)
    text = spark.read.text(path).collect()
    assert any(r.value == '"year","annual_sales","prev_year","yoy_growth_pct"' for r in text)
    back = read_result_csv(spark, path, YOY_GROWTH)
    assert sorted(back.collect()) == sorted(yoy.collect())
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        empty = read_result_csv(spark, f"{_tmp()}/missing", YOY_GROWTH)
    assert empty.count() == 0 and empty.schema == YOY_GROWTH
    assert caught


def test_header_names_are_normalised(spark):
    path = f"{_tmp()}/padded"
    spark.createDataFrame([("2019", "1.5")], "` Year ` string, `ANNUAL_SALES ` string").write.option("header", True).csv(path)
    row = read_result_csv(spark, path, YOY_GROWTH).collect()[0]
    assert (row.year, row.annual_sales, row.prev_year) == (2019, 1.5, None)


def _land(spark, df, folder):
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_refresh_on_arrival_equals_batch_and_resumes(spark):
    rows = clean_month_rows(1, 150) + clean_month_rows(2, 120, start=dt.date(2019, 2, 1))
    df = uploads_df(spark, rows)
    root = _tmp()
    landing, ckpt, out = f"{root}/landing", f"{root}/ckpt", f"{root}/out"
    for k, cond in enumerate([F.col("outlet_id") == 1, F.col("outlet_id") == 2]):
        _land(spark, df.where(cond), f"{landing}/part-{k}")
        stream = spark.readStream.schema(DAILY_UPLOADS).parquet(f"{landing}/*")
        refresh.start_refresh_on_arrival(stream, out, ckpt, available_now=True).awaitTermination()
    streamed = refresh.published_table(spark, out, "mom_trends")
    batch = run_daily_job(spark, df, _tmp(), register=False).table("mom_trends")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    log = refresh.batch_log(spark, out)
    assert sorted(r.batch_id for r in log.select("batch_id").distinct().collect()) == [0, 1]
    assert log.groupBy().sum("rows").collect()[0][0] == len(rows)


def test_streaming_rollup_counts_copies_once_across_batches(spark):
    classes = _classes(spark)
    first = [line_row(1, quantity=2.0), line_row(2, code="R06", quantity=1.0)]
    # The copy of line 2 and a line sold weeks earlier arrive in the next batch.
    second = [
        line_row(2, code="R06", quantity=1.0),
        line_row(3, code="N05B", quantity=0.5, sold_at=T0 - dt.timedelta(days=20), received_at=T0 + dt.timedelta(minutes=2)),
    ]
    root = _tmp()
    landing, ckpt, out = f"{root}/landing", f"{root}/ckpt", f"{root}/out"
    for k, batch in enumerate([first, second]):
        _land(spark, lines_df(spark, batch), f"{landing}/part-{k}")
        stream = spark.readStream.schema(DISPENSE_LINES).parquet(f"{landing}/*")
        dispense_rollup.start_dispense_rollup(stream, classes, out, ckpt, available_now=True).awaitTermination()
    streamed = dispense_rollup.read_rollup(spark, out)
    expected = dispense.daily_rollup(dispense.validated_lines(lines_df(spark, first + second), classes))
    assert sorted(streamed.collect()) == sorted(expected.collect())
    assert streamed.where(F.col("sale_date") == dt.date(2020, 1, 1)).collect()[0].r06 == 1.0


@pytest.mark.parametrize("text", ["PythonUDF", "BatchEvalPython", "ArrowEvalPython"])
def test_plans_use_no_python_functions(spark, text):
    rows = clean_month_rows(1, 40)
    from apotheca.plans.daily_job import daily_frames

    frames = daily_frames(uploads_df(spark, rows))
    plan = frames.published._jdf.queryExecution().executedPlan().toString()
    assert text not in plan


def test_daily_csv_reader_with_and_without_schema(spark):
    folder = f"{_tmp()}/csv"
    rows = clean_month_rows(1, 3)
    uploads_df(spark, rows).write.option("header", True).csv(folder)
    typed = read_daily_csv(spark, folder, DAILY_UPLOADS)
    assert typed.schema == DAILY_UPLOADS and typed.count() == 3
    inferred = read_daily_csv(spark, folder)
    assert dict(inferred.dtypes)["m01ab"] == "double" and inferred.count() == 3


def test_daily_csv_files_run_through_the_gated_job(spark):
    from apotheca.sources.tables import read_daily_csv_as_uploads

    folder = f"{_tmp()}/daily_csv"
    # A made-up daily sales file in the spreadsheet layout, with an extra column that is ignored.
    header = "datum,M01AB,M01AE,N02BA,N02BE,N05B,N05C,R03,R06,Year,Month,Hour,Weekday Name"
    lines = [header]
    day = dt.date(2019, 1, 1)
    for i in range(120):
        d = day + dt.timedelta(days=i)
        lines.append(f"{d.month}/{d.day}/{d.year},{i % 5},1,1,2,1,1,1,1,{d.year},{d.month},{i % 24},{d.strftime('%A')}")
    lines.append("#VALUE!,x,1,1,1,1,1,1,1,2019,13,0,sunday")
    import os

    os.makedirs(folder)
    with open(f"{folder}/salesdaily.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    uploads_rows = read_daily_csv_as_uploads(spark, folder)
    assert uploads_rows.count() == 121
    assert uploads_rows.select("outlet_id", "weekday_name").first().weekday_name == "Tuesday"
    run = run_daily_job(spark, uploads_rows, _tmp(), register=False)
    report = {r.check_name: r.result for r in run.table("quality_report").collect()}
    assert report["total_records"] == "121" and report["null_dates"] == "1"
    assert run.table("mom_trends").count() == 0
    clean = read_daily_csv_as_uploads(spark, folder).where("datum <> '#VALUE!'")
    assert run_daily_job(spark, clean, _tmp(), register=False).table("mom_trends").count() == 4


def test_streaming_rollup_keeps_lines_far_out_of_order(spark, tmp_path):
    """A line five days behind counts, and a copy in a later batch doesn't, restarts included."""
    at = lambda day: dt.datetime(2020, 3, day, 12)
    line = lambda k, day, units: line_row(k, quantity=units, code="m01ab ", sold_at=at(day), received_at=at(day))
    landing, out, state = (str(tmp_path / n) for n in ("landing", "out", "state"))
    for batch in ([line(1, 20, 1.0)], [line(2, 15, 2.0)], [line(1, 20, 1.0), line(3, 15, 4.0)]):
        lines_df(spark, batch).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(DISPENSE_LINES).parquet(landing)
        dispense_rollup.start_dispense_rollup(stream, _classes(spark), out, state, available_now=True).awaitTermination()
    days = dispense_rollup.read_rollup(spark, out).select("sale_date", "m01ab").collect()
    assert {(r.sale_date.day, r.m01ab) for r in days} == {(20, 1.0), (15, 6.0)} and len(days) == 2


def test_daily_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("datum,M01AB,M01AE\n1/1/2020,1,8\n")
    (tmp_path / "b.csv").write_text("M01AE,datum,M01AB\n9,1/2/2020,2\n")
    inferred = read_daily_csv(spark, str(tmp_path))
    assert {(r.datum, r.M01AB, r.M01AE) for r in inferred.collect()} == {("1/1/2020", 1, 8), ("1/2/2020", 2, 9)}
    uploads = read_daily_csv_as_uploads(spark, str(tmp_path))
    assert {(r.datum, r.m01ab, r.m01ae) for r in uploads.collect()} == {("1/1/2020", 1.0, 8.0), ("1/2/2020", 2.0, 9.0)}


def test_daily_csv_files_may_have_any_name(spark, tmp_path):
    names = ["sales 2021.csv", "100% final.csv", "a+b%20c.csv", "daily [1] {x}*?.csv", "año.CSV"]
    for k, name in enumerate(names):
        order = ("datum", "M01AB") if k % 2 else ("M01AB", "datum")
        cells = {"datum": "1/1/2020", "M01AB": str(k)}
        (tmp_path / name).write_text("\n".join(",".join(line) for line in (order, [cells[c] for c in order])) + "\n")
    (tmp_path / "empty.csv").write_text("")
    found = read_daily_csv_as_uploads(spark, str(tmp_path)).collect()
    assert {(r.source_file.rsplit("/", 1)[1], r.m01ab, r.datum) for r in found} == {(n, float(k), "1/1/2020") for k, n in enumerate(names)}
    assert read_daily_csv(spark, str(tmp_path)).count() == len(names)


def test_only_first_lines_are_read_for_headers(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("datum,M01AB\n" + "1/1/2020,5\n" * 300_000)
    lines = first_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() == 2  # each task stops after one line of its file
    assert [r.line for r in lines.collect()] == ["datum,M01AB"] * 2
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") != "1"


def test_headers_of_many_small_files_are_found_in_few_tasks(spark, tmp_path):
    for k in range(300):
        (tmp_path / f"{k}.csv").write_text(f"datum,M01AB\r\n1/1/2020,{k}\r\n")
    lines = first_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() < 10
    assert [r.line for r in lines.collect()] == ["datum,M01AB"] * 300
    found = read_daily_csv_as_uploads(spark, str(tmp_path))
    (tmp_path / "later.csv").write_text("M01AB,datum\n7,1/1/2020\n")
    assert sorted(r.m01ab for r in found.collect()) == [float(k) for k in range(300)]


def test_a_batch_republishes_only_the_outlets_it_touches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "MOST_FOLDERS", 2)
    out, n = str(tmp_path), 120
    by_outlet = lambda k, **change: uploads_df(spark, clean_month_rows(k, n, **change))
    moved = by_outlet(3).withColumn("outlet_id", F.lit(4).cast("bigint")).withColumn("upload_id", F.col("upload_id") + 1)
    batches = [by_outlet(1).union(by_outlet(2)).union(by_outlet(3)), by_outlet(2, base=30.0, upload_id=2), moved, by_outlet(2, upload_id=3)]
    for k, batch in enumerate(batches):
        refresh.refresh_batch(batch, k, out)
        refresh.refresh_batch(batch, k, out)  # a replay changes nothing
    versions = [read_version(spark, out, k).parts["daily_enriched"] for k in version_numbers(spark, out)]
    group = {k: spark.range(1).select(refresh.outlet_group(F.lit(k).cast("bigint"))).first()[0] for k in (1, 2, 3, 4)}
    assert len(versions) == 4 and len({v[group[1]] for v in versions}) == 1 and len({v[group[2]] for v in versions}) == 3
    assert group[3] not in versions[2]  # its files were uploaded again by another outlet
    everything = functools.reduce(lambda a, b: a.union(b), batches)
    run = run_daily_job(spark, everything, f"{out}/batch", register=False)
    for name in ("daily_enriched", "monthly_summary", "mom_trends", "quality_report"):
        live, whole = refresh.published_table(spark, out, name), run.table(name)
        assert live.count() == whole.count() and live.exceptAll(whole.select(live.columns)).count() == 0
    assert refresh.read_received(spark, out).count() == everything.count()


def test_rollup_batches_read_and_write_only_their_months(spark, tmp_path):
    out, classes = str(tmp_path), _classes(spark)
    at = lambda month, day: dt.datetime(2020, month, day, 12)
    lines = [[line_row(10 * k + m, sold_at=at(m, 1 + k % 3), quantity=float(k + 1)) for m in months] for k, months in enumerate([(1, 2, 3), (3,), (3,), (3, 4), (1,)])]
    lines[2].append(lines[0][2])  # a copy of an earlier line
    for k, batch in enumerate(lines):
        dispense_rollup.add_lines(dispense_rollup.valid_lines(lines_df(spark, batch), classes), k, out, most_folders=2)
    versions = [read_version(spark, out, k) for k in version_numbers(spark, out)]
    for table in ("lines", "days"):
        assert versions[3].parts[table]["2020-01"] == versions[0].parts[table]["2020-01"]
        assert versions[4].parts[table]["2020-02"] == versions[0].parts[table]["2020-02"]
    assert max(len(folders) for folders in versions[-1].parts["lines"].values()) <= 2
    days = dispense_rollup.read_rollup(spark, out)
    whole = dispense.daily_rollup(dispense.validated_lines(lines_df(spark, sum(lines, [])), classes))
    assert sorted(days.collect()) == sorted(whole.collect())


def test_versions_switch_together_and_survive_failed_runs(spark, tmp_path):
    root, small = str(tmp_path), spark.range(3)
    assert read_version(spark, root).number == 0
    publish_version(spark, root, {"a": small, "b": small})
    broken = small.select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_version(spark, root, {"a": spark.range(9), "b": broken})
    assert [read_version(spark.newSession(), root).table(spark, t).count() for t in "ab"] == [3, 3]
    publish_version(spark, root, {"a": spark.range(5), "b": spark.range(0)})
    assert [read_version(spark, root).table(spark, t).count() for t in "ab"] == [5, 0]
    assert read_version(spark, root, 1).table(spark, "a").count() == 3 and version_numbers(spark, root) == [1, 2]
    with pytest.raises(LookupError):
        read_version(spark, root, 3)


def test_overdue_announcements_are_reported_while_streams_go_on(spark, tmp_path):
    hour = lambda n: T0 + dt.timedelta(hours=n)
    event = lambda key: json.dumps({"Records": [{"s3": {"bucket": {"name": "rx-landing-zone"}, "object": {"key": key}}}]})
    notes = [[(1, hour(0), event("a.csv")), (2, hour(1), event("late.csv"))], [(3, hour(40), event("a.csv")), (4, hour(60), event("b.csv"))], [(5, hour(90), event("c.csv"))]]
    files = [[(0, "a.csv"), (26, "late.csv")], [(58, "b.csv")], [(91, "d.csv")]]
    out, reported = str(tmp_path), []
    for k in range(3):
        notifications_df(spark, notes[k]).write.mode("append").parquet(f"{out}/notes")
        uploads_df(spark, [upload_row(source_file=name, uploaded_at=hour(n)) for n, name in files[k] for _ in range(2)]).write.mode("append").parquet(f"{out}/files")
        streams = [spark.readStream.schema(schema).parquet(f"{out}/{name}") for name, schema in (("notes", ARRIVAL_NOTIFICATIONS), ("files", DAILY_UPLOADS))]
        overdue.start_overdue_reports(*streams, f"{out}/overdue", f"{out}/state", available_now=True).awaitTermination()
        reported.append(sorted(r.notification_id for r in spark.read.parquet(f"{out}/overdue").collect()))
    # the first is settled, the last one still waiting; reports stay and are never repeated
    assert reported == [[2], [2], [2, 3]] or reported == [[], [2], [2, 3]]
