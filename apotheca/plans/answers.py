"""Named answers over a folder of the chain's tables.

Each function takes a session and the folder holding the tables, reads what it
needs with declared schemas, and returns a DataFrame. Answers that publish
tables or files write them below a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apotheca.config import PHARMACY
from apotheca.functions.calendar import parse_us_date
from apotheca.operators import arrivals, baskets, comparisons, coverage, dispense, forecast, portfolio, quality, reports, trends, uploads
from apotheca.operators.calendar_cells import misread_calendar_cells as misread_cells
from apotheca.operators.decline_alerts import decline_alerts as alerts_of_decline
from apotheca.operators.enrich import enrich_daily
from apotheca.operators.reporting_lag import reporting_lag as lag_of_reports
from apotheca.operators.sales_cube import sales_cube as cube_of_sales
from apotheca.operators.segments import outlet_segments as segments_of_outlets
from apotheca.operators.slipped_decimals import slipped_decimals as tenfold_cells
from apotheca.plans.daily_job import DailyFrames, daily_frames, publish_to_catalog, run_daily_job
from apotheca.session import checkpoint_root, new_run_dir
from apotheca.sources.schemas import RESULT_SCHEMAS, YOY_GROWTH
from apotheca.sources.sinks import data_dictionary, export_csv, write_table
from apotheca.sources.tables import normalize_columns, read_result_csv, read_table

OUTLET = ("outlet_id",)
# Year columns of the quarter-by-year grid: the span of the sales history.
PIVOT_YEARS = tuple(range(2017, 2024))
# Years chosen in the year-filter answer.
FILTER_YEARS = (2019, 2021)


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_uploads")


def _frames(spark: SparkSession, tables_dir: str) -> DailyFrames:
    return daily_frames(_uploads(spark, tables_dir))


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frames(spark, tables_dir).published


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(spark, purpose)
    write_table(df, path)
    return spark.read.parquet(path)


# Upload currency and the daily job's stages.


def current_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each file's latest upload, written as a table and read back."""
    return _written(spark, uploads.current_daily_rows(_uploads(spark, tables_dir)), "current_daily_rows")


def superseded_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads replaced by a later upload of the same file."""
    return uploads.superseded_uploads(_uploads(spark, tables_dir))


def daily_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current daily row with calendar, totals, dominant group, day type, flag and quarter."""
    return _frames(spark, tables_dir).enriched


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine checks per outlet, written before any gate acts."""
    return _written(spark, _frames(spark, tables_dir).report, "quality_report")


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet: may it publish, and the first critical rule it breaks."""
    return _frames(spark, tables_dir).gate


def daily_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current daily rows that break a critical rule, once per rule."""
    return quality.rule_violations(_frames(spark, tables_dir).enriched)


def published_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows of outlets that pass the gate."""
    return _published(spark, tables_dir)


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and month: published sales, group totals and trading days."""
    return trends.monthly_summary(_published(spark, tables_dir), OUTLET)


def mom_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month growth and trend per outlet."""
    return trends.mom_trends(trends.monthly_summary(_published(spark, tables_dir), OUTLET), OUTLET)


def daily_etl_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole gated job, publishing its tables; return the published trend table."""
    run = run_daily_job(spark, _uploads(spark, tables_dir), new_run_dir(spark, "daily_job"))
    return run.table("mom_trends")


def register_processed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job, register its published tables for SQL, and count each one through SQL."""
    run_daily_job(spark, _uploads(spark, tables_dir), new_run_dir(spark, "daily_job"), register=True)
    counts = [
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}")
        for name in ("daily_enriched", "monthly_summary", "mom_trends", "quality_report")
    ]
    return reduce(DataFrame.unionByName, counts)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASS, FAIL and WARN statuses over every outlet's report."""
    return quality.status_counts(_frames(spark, tables_dir).report)


def outlet_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASS, FAIL and WARN statuses per outlet."""
    return quality.status_counts(_frames(spark, tables_dir).report, OUTLET)


def gate_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets per gate outcome."""
    return quality.gate_outcomes(_frames(spark, tables_dir).gate)


# The six business answers and their companions, chain-wide.


def _revenue(published: DataFrame) -> DataFrame:
    return portfolio.revenue_by_group(published).orderBy(
        F.col("year").asc_nulls_first(), F.col("total_revenue").desc_nulls_last(), "therapy"
    )


def _profile(published: DataFrame) -> DataFrame:
    return portfolio.day_type_profile(published).orderBy(
        F.col("year").asc_nulls_first(), F.col("avg_daily_sales").desc_nulls_last(), "day_type"
    )


def _underperf(published: DataFrame) -> DataFrame:
    return portfolio.underperformance_by_quarter(published).orderBy(
        F.col("pct_underperforming").desc(), F.col("year").asc_nulls_first(), "quarter"
    )


def _declining(published: DataFrame) -> DataFrame:
    return trends.declining_months(published).orderBy("year", "month")


def _yoy(published: DataFrame) -> DataFrame:
    return trends.yoy_growth(published).orderBy("year")


def _quarterly(published: DataFrame) -> DataFrame:
    return trends.quarterly_rank(published).orderBy(F.col("year").asc_nulls_first(), "rank", "quarter")


BUSINESS_ANSWERS = {
    "revenue_by_group": _revenue,
    "day_type_profile": _profile,
    "underperformance_by_quarter": _underperf,
    "declining_months": _declining,
    "yoy_growth": _yoy,
    "quarterly_rank": _quarterly,
}


def revenue_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales of each therapy group over all published outlets."""
    return _revenue(_published(spark, tables_dir))


def day_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and weekend daily sales per year."""
    return _profile(_published(spark, tables_dir))


def underperformance_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of underperforming outlet-days per year and quarter, worst first."""
    return _underperf(_published(spark, tables_dir))


def declining_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain monthly sales against the previous month."""
    return _declining(_published(spark, tables_dir))


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain annual sales and growth."""
    return _yoy(_published(spark, tables_dir))


def quarterly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain quarterly sales ranked within each year."""
    return _quarterly(_published(spark, tables_dir))


def chain_mom_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain monthly growth with the daily job's three trend labels."""
    return trends.chain_mom_trends(_published(spark, tables_dir))


def group_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each therapy group's share of all sales."""
    return portfolio.group_share(portfolio.revenue_by_group(_published(spark, tables_dir)))


def weekend_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-weighted weekend and weekday means and the premium."""
    return portfolio.weekend_premium(_published(spark, tables_dir))


def quarter_rank_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years in which each quarter held each rank."""
    return portfolio.quarter_rank_counts(trends.quarterly_rank(_published(spark, tables_dir)))


def risk_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarters where more than half the outlet-days underperform."""
    return portfolio.risk_quarters(portfolio.underperformance_by_quarter(_published(spark, tables_dir)))


# Per-outlet answers.


def outlet_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual sales and growth per published outlet."""
    return trends.yoy_growth(_published(spark, tables_dir), OUTLET)


def outlet_quarterly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly sales per published outlet, ranked within its year."""
    return trends.quarterly_rank(_published(spark, tables_dir), OUTLET)


def outlet_underperformance_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of underperforming days per outlet, year and quarter."""
    return portfolio.underperformance_by_quarter(_published(spark, tables_dir), OUTLET)


def outlet_revenue_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly therapy-group sales per published outlet."""
    return portfolio.revenue_by_group(_published(spark, tables_dir), OUTLET)


def outlet_annual_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published outlets ranked by annual sales within each year."""
    return trends.annual_rank(trends.yoy_growth(_published(spark, tables_dir), OUTLET))


def dominant_group_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each group dominated, per outlet and year."""
    return portfolio.dominant_group_days(_published(spark, tables_dir), OUTLET)


def outlet_weekend_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend premium per published outlet."""
    return portfolio.weekend_premium(_published(spark, tables_dir), OUTLET)


# Report panels.


def year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year rows of the chosen years, values from the whole history."""
    return reports.year_filter(_yoy(_published(spark, tables_dir)), FILTER_YEARS)


def group_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per therapy group over all years."""
    return reports.group_totals(portfolio.revenue_by_group(_published(spark, tables_dir)))


def quarterly_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-by-year grid of chain quarterly sales."""
    return reports.quarterly_pivot(trends.quarterly_rank(_published(spark, tables_dir)), PIVOT_YEARS).orderBy("quarter")


def day_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over years of yearly day-type averages and peaks."""
    return reports.day_type_summary(portfolio.day_type_profile(_published(spark, tables_dir)))


def available_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years present in the published data."""
    return reports.available_years(_published(spark, tables_dir))


def peak_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with the highest chain sales."""
    return reports.peak_year(trends.yoy_growth(_published(spark, tables_dir)))


def day_type_caption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row caption of the day-type panel."""
    summary = reports.day_type_summary(portfolio.day_type_profile(_published(spark, tables_dir)))
    return reports.day_type_caption(summary)


def trend_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declining months, matched without regard to case."""
    return reports.trend_filter(_declining(_published(spark, tables_dir)), "declining")


def best_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best year-over-year growth."""
    return reports.best_growth(trends.yoy_growth(_published(spark, tables_dir)))


def top_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The therapy group with the highest sales."""
    return reports.top_group(reports.group_totals(portfolio.revenue_by_group(_published(spark, tables_dir))))


def worst_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter with the highest underperformance rate."""
    return reports.worst_quarter(portfolio.underperformance_by_quarter(_published(spark, tables_dir)))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over all years."""
    published = _written(spark, _published(spark, tables_dir), "published")  # read by all three
    return reports.kpi_summary(
        trends.yoy_growth(published),
        portfolio.revenue_by_group(published),
        portfolio.underperformance_by_quarter(published),
    )


def lowest_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter with the lowest chain sales."""
    return reports.lowest_quarter(trends.quarterly_rank(_published(spark, tables_dir)))


# Exports for the dashboard.


def export_business_answers(spark: SparkSession, published: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the six business answers as CSV folders named after them; return their paths."""
    paths = {}
    for name, build in BUSINESS_ANSWERS.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        export_csv(build(published), paths[name])
    return paths


def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the six answers as quoted CSV folders; count each folder's rows read back with its schema."""
    paths = export_business_answers(spark, _written(spark, _published(spark, tables_dir), "published"), new_run_dir(spark, "exports"))
    counts = [
        read_result_csv(spark, path, RESULT_SCHEMAS[name], missing_ok=False).agg(
            F.lit(name).alias("result_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def result_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the year-over-year answer, then load it back tolerantly with its schema."""
    out_dir = new_run_dir(spark, "exports")
    path = f"{out_dir}/yoy_growth"
    export_csv(_yoy(_published(spark, tables_dir)), path)
    return read_result_csv(spark, path, YOY_GROWTH)


# Point-of-sale feed.


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "dispense_lines"), read_table(spark, tables_dir, "drug_classes")


def _valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, classes = _lines(spark, tables_dir)
    return dispense.validated_lines(lines, classes, dispense.ROLLUP_COLUMNS)


def _outlet_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dispense.daily_rollup(_valid_lines(spark, tables_dir))


def dispense_lines_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid lines with normalised class codes, written as a table and read back."""
    lines, classes = _lines(spark, tables_dir)
    return _written(spark, dispense.validated_lines(lines, classes), "dispense_lines_validated")


def line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines unfit for the roll-up, with the reason."""
    lines, classes = _lines(spark, tables_dir)
    return dispense.line_quarantine(lines, classes)


def class_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw class code maps to a drug class."""
    lines, classes = _lines(spark, tables_dir)
    return dispense.class_code_audit(lines, classes)


def dispense_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines rolled up per outlet and day, written as a table and read back."""
    return _written(spark, _outlet_days(spark, tables_dir), "dispense_daily_rollup")


def chain_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-wide daily units per drug class."""
    return dispense.chain_daily_rollup(_valid_lines(spark, tables_dir))


def chain_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine checks over the chain-wide daily table, taken as one outlet."""
    days = _written(spark, dispense.chain_daily_rollup(_valid_lines(spark, tables_dir)), "chain_days")
    chain = dispense.as_upload_rows(days)
    enriched = enrich_daily(chain, PHARMACY, ())
    return quality.quality_report(enriched, ())


def late_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per outlet and sale month."""
    return dispense.late_line_share(read_table(spark, tables_dir, "dispense_lines"))


def dispense_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine checks per outlet over rolled-up feed days, written before the gate."""
    days = dispense.as_upload_rows(_written(spark, _outlet_days(spark, tables_dir), "outlet_days"))
    frames = daily_frames(days, current_rows=days)
    return _written(spark, frames.report, "dispense_quality_report")


def dispense_mom_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gated daily job fed from the point-of-sale roll-up; return its published trends."""
    days = dispense.as_upload_rows(_outlet_days(spark, tables_dir))
    run = run_daily_job(spark, days, new_run_dir(spark, "dispense_job"), current_is_input=True)
    return run.table("mom_trends")


# Arrival notifications.


def decode_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per announced file of each notification."""
    return arrivals.decode_arrivals(read_table(spark, tables_dir, "arrival_notifications"))


def arrival_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced files against uploaded files."""
    decoded = arrivals.decode_arrivals(read_table(spark, tables_dir, "arrival_notifications"))
    return arrivals.arrival_reconciliation(decoded, _uploads(spark, tables_dir))


# Dashboard tables beyond the headline answers.


def worst_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five quarters with the highest underperformance rates, labelled for the risk grid."""
    return reports.worst_quarters(portfolio.underperformance_by_quarter(_published(spark, tables_dir)), 5)


def worst_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten steepest month-over-month declines, labelled for the decline table."""
    return reports.worst_months(_declining(_published(spark, tables_dir)), 10)


def yoy_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year table with a signed growth label, in year order."""
    return reports.yoy_detail(_yoy(_published(spark, tables_dir)))


def outlet_risk_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published outlet, quarters in which more than half of its days underperform."""
    underperf = portfolio.underperformance_by_quarter(_published(spark, tables_dir), OUTLET)
    return portfolio.risk_quarters(underperf, keys=OUTLET)


def late_line_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and sale month, how much lines arriving after the month closed changed its units."""
    lines, classes = _lines(spark, tables_dir)
    columns = (*dispense.ROLLUP_COLUMNS, "received_at")
    return dispense.late_line_restatement(dispense.validated_lines(lines, classes, columns))


def outlet_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet and month, open days without an upload row or a feed line, to chase missing files."""
    current = uploads.current_daily_rows(_uploads(spark, tables_dir))
    upload_days = current.select("outlet_id", "uploaded_at", parse_us_date("datum").alias("sale_date"))
    upload_days = upload_days.where("uploaded_at is null or sale_date <= to_date(uploaded_at)")  # see future_dated_rows
    lines, classes = _lines(spark, tables_dir)
    feed_days = dispense.valid_line_days(lines, classes)
    reported = _written(spark, coverage.reported_days(upload_days, feed_days), "reported_days")
    return coverage.outlet_missing_days(read_table(spark, tables_dir, "outlets"), reported)


def class_mix_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published outlet and year, each drug class's share of units and its change from the year before."""
    return portfolio.class_mix_shift(_published(spark, tables_dir), OUTLET)


def future_dated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows dated after their upload, to have the outlets correct them."""
    return uploads.future_dated_rows(uploads.current_daily_rows(_uploads(spark, tables_dir)))


# Comparisons, corrections and forecasts.


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly growth over days that the same outlet reported a year earlier too."""
    return comparisons.like_for_like_growth(_published(spark, tables_dir))


def decline_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each declining month of the chain, broken down by outlet and therapy group."""
    return comparisons.decline_drivers(_published(spark, tables_dir))


def class_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two drug classes are on one receipt, against chance."""
    return baskets.class_pair_affinity(*_lines(spark, tables_dir))


def daily_corrections_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the gated job on rows with corrections merged into the months they correct; return these rows."""
    merged = uploads.merge_corrections(_uploads(spark, tables_dir))
    run = run_daily_job(spark, merged, new_run_dir(spark, "corrected_job"), current_is_input=True)
    return run.table("current_daily_rows")


def _all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = uploads.current_daily_rows(_uploads(spark, tables_dir))
    return current.unionByName(dispense.as_upload_rows(_outlet_days(spark, tables_dir)))


def _all_feeds_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _written(spark, _all_feeds(spark, tables_dir), "all_feeds_days")
    return daily_frames(days, current_rows=days).published


def all_feeds_etl_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gated job over uploaded files and the point-of-sale feed together; the chain's monthly trends."""
    days = _all_feeds(spark, tables_dir)
    run = run_daily_job(spark, days, new_run_dir(spark, "all_feeds_job"), current_is_input=True)
    return trends.mom_trends(trends.monthly_summary(run.table("daily_enriched"), ()), ())


def therapy_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write forecasts of the next four weeks; return those of the last known 28 days beside the units sold."""
    published = _written(spark, _published(spark, tables_dir), "published")
    _written(spark, forecast.forecast_ahead(published), "sales_forecast")
    return forecast.forecast_held_out(published)


def publish_catalog_tables(spark: SparkSession, tables_dir: str, database: str = "pharmacy") -> DataFrame:
    """Publish the daily job's tables in a database that other sessions can query; return their data dictionary."""
    folder = f"{checkpoint_root(spark)}/apotheca/catalog/{database}"
    return data_dictionary(publish_to_catalog(_uploads(spark, tables_dir), database, folder))


def report_files_status_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export three quality reports as CSV folders and tally their statuses from the files.

    The reports name their status column differently, as reports of different origin do.
    """
    reports_by_name = {
        "quality_report": (quality_report, "status"),
        "dispense_quality_report": (dispense_quality_report, " Check Status "),
        "chain_quality_report": (chain_quality_report, "STATUS_CODE"),
    }
    out_dir, tallies = new_run_dir(spark, "reports"), []
    for name, (build, header) in reports_by_name.items():
        export_csv(build(spark, tables_dir).withColumnRenamed("status", header), f"{out_dir}/{name}")
        report = normalize_columns(spark.read.csv(f"{out_dir}/{name}", header=True))
        found = quality.find_status_column(report)
        counts = quality.status_counts(report, (), found) if found else spark.range(1).select(*[F.lit(None).cast("long").alias(f"{s}_count") for s in ("pass", "fail", "warn")])
        known = F.lit(bool(found) and not report.isEmpty())
        tallies.append(counts.select(
            F.lit(name).alias("report_name"),
            F.when(known, F.lit(found)).alias("status_column"),
            *[F.when(known, F.col(c)).alias(c) for c in ("pass_count", "fail_count", "warn_count")],
        ))
    return reduce(DataFrame.unionByName, tallies)


def misread_calendar_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, year, month and weekday cells that the daily job can't read or reads wrongly, written before any gate acts."""
    return _written(spark, misread_cells(uploads.current_daily_rows(_uploads(spark, tables_dir))), "misread_calendar_cells")


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of the whole chain by every combination of year, quarter, town and therapy group, written as a table."""
    published = _all_feeds_published(spark, tables_dir)
    return _written(spark, cube_of_sales(published, read_table(spark, tables_dir, "outlets")), "sales_cube")


# Early warnings and planning.


def decline_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which an outlet's recent sales of a therapy group were far below last year's."""
    return alerts_of_decline(_all_feeds_published(spark, tables_dir))


def outlet_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlets of both feeds grouped by their mix of drug classes, whether or not they may publish."""
    return segments_of_outlets(_all_feeds(spark, tables_dir))


def reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long sales take to reach the chain, per feed and month, superseded uploads included."""
    sent = _uploads(spark, tables_dir).select("outlet_id", parse_us_date("datum").alias("sale_date"), F.col("uploaded_at").alias("arrived_at"))
    lines, classes = _lines(spark, tables_dir)
    sold = dispense.valid_lines(lines, classes).select("outlet_id", "sale_date", F.col("received_at").alias("arrived_at"))
    return lag_of_reports({"daily_file": sent, "pos_feed": sold})


def slipped_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of current uploads that were probably typed ten times too high, written before anything is published."""
    return _written(spark, tenfold_cells(uploads.current_daily_rows(_uploads(spark, tables_dir))), "slipped_decimals")
