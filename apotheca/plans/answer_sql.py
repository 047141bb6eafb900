"""Reference SQL (DuckDB dialect) stating what each named answer returns.

Each constant is a complete query over the chain's tables registered as views
under their names. The tests run them in DuckDB and compare with the Spark
answers. Rounding goes through ``DECIMAL`` so that DuckDB rounds the printed
value half up, as Spark's ``round`` does.
"""

from __future__ import annotations
from apotheca.operators.calendar_cells import MISREAD_CALENDAR_CELLS_SELECT
from apotheca.operators.decline_alerts import DECLINE_ALERTS_SELECT
from apotheca.operators.dispense import CODE_PADDING_SQL, DISPENSE_ROLLUP_CTE, DISTINCT_LINES_CTE
from apotheca.operators.enrich import DAILY_ENRICHED_CTE
from apotheca.operators.quality import DAILY_RULE_VIOLATIONS_SELECT, QUALITY_GATE_CTE, QUALITY_REPORT_CTE, _report_cte
from apotheca.operators.reporting_lag import REPORTING_LAG_SELECT
from apotheca.operators.sales_cube import SALES_CUBE_SELECT
from apotheca.operators.trends import MOM_TREND_LABEL_SQL, MONTHLY_SUMMARY_CTE
from apotheca.operators.uploads import CURRENT_DAILY_ROWS_CTE, CURRENT_DAILY_ROWS_SQL, SUPERSEDED_UPLOADS_SQL


def r(expr: str, places: int) -> str:
    """Round half up on the decimal value, returning a double."""
    return f"round(CAST({expr} AS DECIMAL(38,10)), {places})::DOUBLE"


PUBLISHED_CTES = ",".join([CURRENT_DAILY_ROWS_CTE, DAILY_ENRICHED_CTE, QUALITY_REPORT_CTE, QUALITY_GATE_CTE])
PUBLISHED = f"WITH {PUBLISHED_CTES}"
MONTHLY = f"WITH {PUBLISHED_CTES},{MONTHLY_SUMMARY_CTE}"

GROUPS = (
    ("Anti-Inflammatory", "anti_inflammatory_total"),
    ("Analgesics", "analgesics_total"),
    ("CNS Drugs", "cns_drugs_total"),
    ("Respiratory", "respiratory_total"),
)


def _revenue_union(keys: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    return "\n    UNION ALL ".join(
        f"SELECT {key_sel}year, '{label}' AS therapy, {r(f'sum({col})', 2)} AS total_revenue "
        f"FROM published_daily GROUP BY {key_sel}year"
        for label, col in GROUPS
    )


MOM_TRENDS_SQL = f"{MONTHLY}\nSELECT *, {MOM_TREND_LABEL_SQL} AS mom_trend FROM mom_trends"

REVENUE_BY_GROUP_CTE = f"""
revenue_by_group AS (
    {_revenue_union("")}
)"""

DAY_TYPE_PROFILE_CTE = f"""
day_type_profile AS (
    SELECT year, day_type, {r("avg(total_daily_sales)", 2)} AS avg_daily_sales,
           {r("max(total_daily_sales)", 2)} AS peak_sales, {r("min(total_daily_sales)", 2)} AS lowest_sales,
           count(*) AS total_days
    FROM published_daily GROUP BY year, day_type
)"""

UNDERPERFORMANCE_CTE = f"""
underperformance_by_quarter AS (
    SELECT year, quarter, count(*) AS total_days,
           count(*) FILTER (WHERE performance_flag = 'Underperforming') AS bad_days,
           {r("100 * count(*) FILTER (WHERE performance_flag = 'Underperforming') / count(*)", 1)} AS pct_underperforming
    FROM published_daily GROUP BY year, quarter
)"""

DECLINING_MONTHS_CTE = f"""
chain_months AS (
    SELECT year, month, {r("sum(total_daily_sales)", 2)} AS monthly_sales
    FROM published_daily WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
),
lagged_months AS (
    SELECT *, lag(monthly_sales) OVER (ORDER BY year, month) AS prev_month,
           row_number() OVER (ORDER BY year, month) AS position
    FROM chain_months
),
declining_months AS (
    SELECT year, month, monthly_sales, prev_month,
           {r("(monthly_sales - prev_month) / NULLIF(prev_month, 0) * 100", 1)} AS mom_growth_pct,
           CASE WHEN monthly_sales < prev_month THEN 'Declining' ELSE 'Growing' END AS trend
    FROM lagged_months WHERE position > 1
)"""


def _yoy_cte(keys: str, name: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys} " if keys else ""
    return f"""
{name}_annual AS (
    SELECT {key_sel}year, {r("sum(total_daily_sales)", 2)} AS annual_sales
    FROM published_daily WHERE year IS NOT NULL GROUP BY {key_sel}year
),
{name} AS (
    SELECT {key_sel}year, annual_sales, prev_year,
           {r("(annual_sales - prev_year) / NULLIF(prev_year, 0) * 100", 1)} AS yoy_growth_pct
    FROM (SELECT *, lag(annual_sales) OVER ({part}ORDER BY year) AS prev_year FROM {name}_annual)
)"""


def _quarterly_cte(keys: str, name: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    return f"""
{name}_sums AS (
    SELECT {key_sel}year, quarter, {r("sum(total_daily_sales)", 2)} AS quarterly_sales
    FROM published_daily GROUP BY {key_sel}year, quarter
),
{name} AS (
    SELECT {key_sel}year, quarter, quarterly_sales,
           CAST(CASE WHEN quarterly_sales IS NULL THEN 1 ELSE rank() OVER (
                PARTITION BY {key_sel}year ORDER BY quarterly_sales DESC NULLS LAST) END AS INTEGER) AS rank
    FROM {name}_sums
)"""


YOY_GROWTH_CTE = _yoy_cte("", "yoy_growth")
QUARTERLY_RANK_CTE = _quarterly_cte("", "quarterly_rank")
BUSINESS = f"{PUBLISHED},{REVENUE_BY_GROUP_CTE},{DAY_TYPE_PROFILE_CTE},{UNDERPERFORMANCE_CTE},{DECLINING_MONTHS_CTE},{YOY_GROWTH_CTE},{QUARTERLY_RANK_CTE}"

GROUP_TOTALS_CTE = f"""
group_totals AS (
    SELECT therapy, {r("sum(total_revenue)", 2)} AS total_revenue FROM revenue_by_group GROUP BY therapy
)"""

DAY_TYPE_SUMMARY_CTE = f"""
day_type_summary AS (
    SELECT day_type, {r("avg(avg_daily_sales)", 2)} AS mean_yearly_avg, {r("avg(peak_sales)", 2)} AS mean_yearly_peak
    FROM day_type_profile GROUP BY day_type
)"""

PEAK_YEAR_SELECT = "SELECT year, annual_sales FROM yoy_growth ORDER BY annual_sales DESC NULLS LAST, year LIMIT 1"
TOP_GROUP_SELECT = "SELECT therapy, total_revenue FROM group_totals ORDER BY total_revenue DESC NULLS LAST, therapy LIMIT 1"
WORST_QUARTER_SELECT = """SELECT CAST(year AS VARCHAR) || ' ' || quarter AS period, pct_underperforming
FROM underperformance_by_quarter WHERE year IS NOT NULL
ORDER BY pct_underperforming DESC NULLS LAST, year, quarter LIMIT 1"""

WEEKEND_MEANS = """avg(total_daily_sales) FILTER (WHERE day_type = 'Weekend') AS we,
           avg(total_daily_sales) FILTER (WHERE day_type = 'Weekday') AS wd"""


def _weekend_premium(keys: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""{PUBLISHED}
SELECT {key_sel}{r("we", 2)} AS weekend_avg, {r("wd", 2)} AS weekday_avg,
       {r("(we - wd) / NULLIF(wd, 0) * 100", 1)} AS premium_pct
FROM (SELECT {key_sel}{WEEKEND_MEANS} FROM published_daily {group})"""


def _status_counts(keys: str) -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""{PUBLISHED}
SELECT {key_sel}count(*) FILTER (WHERE status = 'PASS') AS pass_count,
       count(*) FILTER (WHERE status = 'FAIL') AS fail_count,
       count(*) FILTER (WHERE status = 'WARN') AS warn_count
FROM quality_report {group}"""


PIVOT_SELECT = "SELECT quarter, " + ", ".join(
    f'max(CASE WHEN year = {y} THEN quarterly_sales END) AS "{y}"' for y in range(2017, 2024)
) + " FROM quarterly_rank WHERE year IS NOT NULL GROUP BY quarter"

# The feed's outlet days presented as current daily rows of the daily job.
FEED_AS_CURRENT_ROWS = """
current_daily_rows AS (
    SELECT NULL::BIGINT AS upload_id, NULL::VARCHAR AS source_file, NULL::TIMESTAMP AS uploaded_at,
           outlet_id, datum, m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06,
           CAST(year AS VARCHAR) AS year_text, CAST(month AS VARCHAR) AS month_text, weekday_name
    FROM dispense_daily_rollup
)"""
CHAIN_AS_CURRENT_ROWS = """
current_daily_rows AS (
    SELECT NULL::BIGINT AS upload_id, NULL::VARCHAR AS source_file, NULL::TIMESTAMP AS uploaded_at,
           0::BIGINT AS outlet_id, datum, m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06,
           CAST(year AS VARCHAR) AS year_text, CAST(month AS VARCHAR) AS month_text, weekday_name
    FROM chain_daily_rollup
)"""
FEED = f"WITH {DISTINCT_LINES_CTE},{DISPENSE_ROLLUP_CTE}"
FEED_PUBLISHED = f"{FEED},{FEED_AS_CURRENT_ROWS},{DAILY_ENRICHED_CTE},{QUALITY_REPORT_CTE},{QUALITY_GATE_CTE}"

US_DATE_SQL = """CASE WHEN regexp_matches(trim(datum), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
    THEN CAST(try_strptime(trim(datum), '%m/%d/%Y') AS DATE) END"""
UPLOAD_COLUMNS = """upload_id, source_file, uploaded_at, outlet_id, datum,
    m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06, year_text, month_text, weekday_name"""
# The current rows of both feeds in one relation.
ALL_FEEDS = ",".join([
    f"{FEED},{CURRENT_DAILY_ROWS_CTE}".replace("current_daily_rows AS", "uploaded_rows AS"),
    FEED_AS_CURRENT_ROWS.replace("current_daily_rows AS", "feed_rows AS"),
    f"""
current_daily_rows AS (
    SELECT {UPLOAD_COLUMNS} FROM uploaded_rows UNION ALL SELECT {UPLOAD_COLUMNS} FROM feed_rows
)""",
    DAILY_ENRICHED_CTE,
    QUALITY_REPORT_CTE,
    QUALITY_GATE_CTE,
])
DRIVER_MONTHS = "\n    UNION ALL ".join(
    f"SELECT outlet_id, year, month, '{label}' AS therapy, coalesce(sum({total}), 0) AS amount "
    f"FROM published_daily WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY outlet_id, year, month"
    for label, total in GROUPS
)
GROUP_DAYS = "\n    UNION ALL ".join(
    f"SELECT outlet_id, sale_date, '{label}' AS therapy, {total} AS sales FROM published_daily" for label, total in GROUPS
)

ANSWER_SQL = {
    "current_daily_rows": CURRENT_DAILY_ROWS_SQL,
    "superseded_uploads": SUPERSEDED_UPLOADS_SQL,
    "daily_enriched": f"WITH {CURRENT_DAILY_ROWS_CTE},{DAILY_ENRICHED_CTE}\nSELECT * FROM daily_enriched",
    "quality_report": f"{PUBLISHED}\nSELECT * FROM quality_report",
    "quality_gate": f"{PUBLISHED}\nSELECT * FROM quality_gate",
    "daily_rule_violations": f"{PUBLISHED}\n{DAILY_RULE_VIOLATIONS_SELECT}",
    "published_daily": f"{PUBLISHED}\nSELECT * FROM published_daily",
    "monthly_summary": f"{MONTHLY}\nSELECT * FROM monthly_summary",
    "mom_trends": MOM_TRENDS_SQL,
    "daily_etl_gated": MOM_TRENDS_SQL,
    "register_processed_tables": f"""{MONTHLY}
SELECT 'daily_enriched' AS table_name, count(*) AS row_count FROM published_daily
UNION ALL SELECT 'monthly_summary', count(*) FROM monthly_summary
UNION ALL SELECT 'mom_trends', count(*) FROM mom_trends
UNION ALL SELECT 'quality_report', count(*) FROM quality_report""",
    "status_counts": _status_counts(""),
    "outlet_status_counts": _status_counts("outlet_id"),
    "gate_failure_summary": f"""{PUBLISHED}
SELECT CASE WHEN passed THEN 'passed' ELSE failed_check END AS outcome, count(*) AS outlets
FROM quality_gate GROUP BY 1""",
    "revenue_by_group": f"{BUSINESS}\nSELECT * FROM revenue_by_group",
    "day_type_profile": f"{BUSINESS}\nSELECT * FROM day_type_profile",
    "underperformance_by_quarter": f"{BUSINESS}\nSELECT * FROM underperformance_by_quarter",
    "declining_months": f"{BUSINESS}\nSELECT * FROM declining_months",
    "yoy_growth": f"{BUSINESS}\nSELECT * FROM yoy_growth",
    "quarterly_rank": f"{BUSINESS}\nSELECT * FROM quarterly_rank",
    "export_results_csv": f"""{BUSINESS}
SELECT 'revenue_by_group' AS result_name, count(*) AS row_count FROM revenue_by_group
UNION ALL SELECT 'day_type_profile', count(*) FROM day_type_profile
UNION ALL SELECT 'underperformance_by_quarter', count(*) FROM underperformance_by_quarter
UNION ALL SELECT 'declining_months', count(*) FROM declining_months
UNION ALL SELECT 'yoy_growth', count(*) FROM yoy_growth
UNION ALL SELECT 'quarterly_rank', count(*) FROM quarterly_rank""",
    "result_csv_roundtrip": f"{BUSINESS}\nSELECT * FROM yoy_growth",
    "chain_mom_trends": f"""{PUBLISHED},
chain_monthly AS (
    SELECT year, month, {r("sum(total_daily_sales)", 2)} AS monthly_sales, count(*) AS trading_days
    FROM published_daily GROUP BY year, month
),
chain_lagged AS (
    SELECT *, lag(monthly_sales) OVER (ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST) AS prev_month_sales
    FROM chain_monthly
),
chain_growth AS (
    SELECT *, {r("(monthly_sales - prev_month_sales) / NULLIF(prev_month_sales, 0) * 100", 2)} AS mom_growth_pct
    FROM chain_lagged
)
SELECT year, month, monthly_sales, trading_days, prev_month_sales, mom_growth_pct,
       {MOM_TREND_LABEL_SQL} AS mom_trend
FROM chain_growth""",
    "group_share": f"""{BUSINESS},
per_group AS (SELECT therapy, sum(total_revenue) AS s FROM revenue_by_group GROUP BY therapy)
SELECT therapy, {r("s", 2)} AS total_revenue, {r("100 * s / NULLIF(sum(s) OVER (), 0)", 1)} AS share_pct
FROM per_group""",
    "weekend_premium": _weekend_premium(""),
    "quarter_rank_counts": f"{BUSINESS}\nSELECT quarter, rank, count(*) AS years FROM quarterly_rank GROUP BY quarter, rank",
    "risk_quarters": f"""{BUSINESS}
SELECT year, quarter, pct_underperforming, pct_underperforming > 50 AS alert FROM underperformance_by_quarter""",
    "outlet_yoy_growth": f"{PUBLISHED},{_yoy_cte('outlet_id', 'outlet_yoy')}\nSELECT * FROM outlet_yoy",
    "outlet_quarterly_rank": f"{PUBLISHED},{_quarterly_cte('outlet_id', 'outlet_quarterly')}\nSELECT * FROM outlet_quarterly",
    "outlet_underperformance_by_quarter": f"""{PUBLISHED}
SELECT outlet_id, year, quarter, count(*) AS total_days,
       count(*) FILTER (WHERE performance_flag = 'Underperforming') AS bad_days,
       {r("100 * count(*) FILTER (WHERE performance_flag = 'Underperforming') / count(*)", 1)} AS pct_underperforming
FROM published_daily GROUP BY outlet_id, year, quarter""",
    "outlet_revenue_by_group": f"{PUBLISHED}\n{_revenue_union('outlet_id')}",
    "outlet_annual_rank": f"""{PUBLISHED},{_yoy_cte('outlet_id', 'outlet_yoy')}
SELECT outlet_id, year, annual_sales,
       CAST(rank() OVER (PARTITION BY year ORDER BY annual_sales DESC NULLS LAST) AS INTEGER) AS rank
FROM outlet_yoy""",
    "dominant_group_days": f"""{PUBLISHED}
SELECT outlet_id, year, dominant_therapy, count(*) AS days FROM published_daily GROUP BY ALL""",
    "outlet_weekend_premium": _weekend_premium("outlet_id"),
    "year_filter": f"{BUSINESS}\nSELECT * FROM yoy_growth WHERE year IN (2019, 2021)",
    "group_totals": f"{BUSINESS},{GROUP_TOTALS_CTE}\nSELECT * FROM group_totals",
    "quarterly_pivot": f"{BUSINESS}\n{PIVOT_SELECT}",
    "day_type_summary": f"{BUSINESS},{DAY_TYPE_SUMMARY_CTE}\nSELECT * FROM day_type_summary",
    "available_years": f"{PUBLISHED}\nSELECT DISTINCT year FROM published_daily WHERE year IS NOT NULL",
    "peak_year": f"{BUSINESS}\n{PEAK_YEAR_SELECT}",
    "day_type_caption": f"""{BUSINESS},{DAY_TYPE_SUMMARY_CTE}
SELECT max(mean_yearly_avg) FILTER (WHERE day_type = 'Weekday') AS weekday_avg,
       max(mean_yearly_avg) FILTER (WHERE day_type = 'Weekend') AS weekend_avg,
       max(mean_yearly_peak) FILTER (WHERE day_type IN ('Weekday', 'Weekend')) AS peak_sales
FROM day_type_summary""",
    "trend_filter": f"{BUSINESS}\nSELECT * FROM declining_months WHERE lower(trend) = 'declining'",
    "best_growth": f"{BUSINESS}\nSELECT max(yoy_growth_pct) AS best_growth_pct FROM yoy_growth",
    "top_group": f"{BUSINESS},{GROUP_TOTALS_CTE}\n{TOP_GROUP_SELECT}",
    "worst_quarter": f"{BUSINESS}\n{WORST_QUARTER_SELECT}",
    "kpi_summary": f"""{BUSINESS},{GROUP_TOTALS_CTE},
peak AS ({PEAK_YEAR_SELECT}),
best AS (SELECT max(yoy_growth_pct) AS best_growth_pct FROM yoy_growth),
top AS ({TOP_GROUP_SELECT}),
worst AS ({WORST_QUARTER_SELECT})
SELECT peak.year AS peak_year, peak.annual_sales AS peak_sales, best.best_growth_pct,
       top.therapy AS top_group, top.total_revenue AS top_group_revenue,
       worst.period AS worst_period, worst.pct_underperforming AS worst_pct
FROM peak, best, top, worst""",
    "lowest_quarter": f"""{BUSINESS}
SELECT year, quarter, quarterly_sales FROM quarterly_rank WHERE year IS NOT NULL
ORDER BY quarterly_sales ASC NULLS LAST, year, quarter LIMIT 1""",
    "dispense_lines_validated": f"{FEED}\nSELECT * FROM validated_lines",
    "line_quarantine": f"""{FEED}
SELECT line_id, receipt_id, outlet_id, sold_at, received_at, class_code, quantity, reason
FROM classified_lines WHERE reason IS NOT NULL""",
    "class_code_audit": f"""{FEED}
SELECT class_code AS raw_code,
       CASE WHEN upper(trim(class_code, {CODE_PADDING_SQL})) IN (SELECT class_code FROM drug_classes)
            THEN upper(trim(class_code, {CODE_PADDING_SQL})) END
           AS mapped_code,
       count(DISTINCT line_id) AS lines, count(DISTINCT outlet_id) AS outlets
FROM distinct_lines GROUP BY class_code""",
    "dispense_daily_rollup": f"{FEED}\nSELECT * FROM dispense_daily_rollup",
    "streaming_dispense_rollup": f"{FEED}\nSELECT * FROM dispense_daily_rollup",
    "chain_daily_rollup": f"{FEED}\nSELECT * FROM chain_daily_rollup",
    "chain_quality_report": f"""{FEED},{CHAIN_AS_CURRENT_ROWS},{DAILY_ENRICHED_CTE},{_report_cte("daily_enriched", [], "chain_report")}
SELECT * FROM chain_report""",
    "late_line_share": f"""WITH distinct_lines AS (SELECT DISTINCT ON (line_id) * FROM dispense_lines)
SELECT outlet_id, CAST(year(sold_at) AS INTEGER) AS year, CAST(month(sold_at) AS INTEGER) AS month,
       count(*) AS lines,
       count(*) FILTER (WHERE received_at > sold_at + INTERVAL 24 HOUR) AS late_lines,
       {r("100 * count(*) FILTER (WHERE received_at > sold_at + INTERVAL 24 HOUR) / count(*)", 2)} AS late_pct,
       max(CAST(floor(date_diff('microsecond', sold_at, received_at) / 86400000000) AS BIGINT)) AS max_delay_days
FROM distinct_lines GROUP BY ALL""",
    "dispense_quality_report": f"{FEED_PUBLISHED}\nSELECT * FROM quality_report",
    "dispense_mom_trends": f"""{FEED_PUBLISHED},{MONTHLY_SUMMARY_CTE}
SELECT *, {MOM_TREND_LABEL_SQL} AS mom_trend FROM mom_trends""",
    "refresh_on_arrival": MOM_TRENDS_SQL,
    "outlet_risk_quarters": f"""{PUBLISHED}
SELECT outlet_id, year, quarter, pct_underperforming, pct_underperforming > 50 AS alert
FROM (
    SELECT outlet_id, year, quarter,
           {r("100 * count(*) FILTER (WHERE performance_flag = 'Underperforming') / count(*)", 1)} AS pct_underperforming
    FROM published_daily GROUP BY outlet_id, year, quarter
)""",
    "outlet_missing_days": f"""WITH {CURRENT_DAILY_ROWS_CTE},{DISTINCT_LINES_CTE},
reported AS (
    SELECT DISTINCT outlet_id, sale_date FROM (
        SELECT outlet_id, sale_date
        FROM (SELECT *, {US_DATE_SQL} AS sale_date FROM current_daily_rows)
        WHERE uploaded_at IS NULL OR sale_date <= CAST(uploaded_at AS DATE)
        UNION ALL
        SELECT outlet_id, sale_date FROM validated_lines
    ) WHERE sale_date IS NOT NULL
),
span AS (SELECT min(sale_date) AS first_day, max(sale_date) AS last_day FROM reported),
expected AS (
    SELECT o.outlet_id, o.feed,
           CAST(unnest(generate_series(greatest(o.opened_on, s.first_day),
                                       least(coalesce(o.closed_on, s.last_day), s.last_day),
                                       INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM outlets o, span s
    WHERE greatest(o.opened_on, s.first_day) <= least(coalesce(o.closed_on, s.last_day), s.last_day)
)
SELECT e.outlet_id, e.feed, CAST(year(e.sale_date) AS INTEGER) AS year, CAST(month(e.sale_date) AS INTEGER) AS month,
       count(*) AS open_days, count(r.outlet_id) AS reported_days, count(*) - count(r.outlet_id) AS missing_days
FROM expected e LEFT JOIN reported r ON e.outlet_id = r.outlet_id AND e.sale_date = r.sale_date
GROUP BY ALL""",
    "class_mix_shift": f"""{PUBLISHED},
class_years AS (
    SELECT outlet_id, year, sum(m01ab) AS m01ab, sum(m01ae) AS m01ae, sum(n02ba) AS n02ba, sum(n02be) AS n02be, sum(n05b) AS n05b, sum(n05c) AS n05c, sum(r03) AS r03, sum(r06) AS r06
    FROM published_daily WHERE year IS NOT NULL GROUP BY outlet_id, year
),
class_long AS (
        SELECT outlet_id, year, 'M01AB' AS class_code, m01ab AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'M01AE' AS class_code, m01ae AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'N02BA' AS class_code, n02ba AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'N02BE' AS class_code, n02be AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'N05B' AS class_code, n05b AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'N05C' AS class_code, n05c AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'R03' AS class_code, r03 AS u FROM class_years
        UNION ALL SELECT outlet_id, year, 'R06' AS class_code, r06 AS u FROM class_years
),
class_shares AS (
    SELECT *, 100 * u / NULLIF(sum(u) OVER (PARTITION BY outlet_id, year), 0) AS share FROM class_long
),
class_prev AS (
    SELECT *, lag(share) OVER (PARTITION BY outlet_id, class_code ORDER BY year) AS prev FROM class_shares
)
SELECT outlet_id, year, class_code, {r("u", 2)} AS units, {r("share", 1)} AS share_pct,
       {r("prev", 1)} AS prev_share_pct, {r("share - prev", 1)} AS share_change_pts
FROM class_prev""",
    "late_line_restatement": f"""{FEED},
lines_with_close AS (
    SELECT *, received_at >= CAST(date_trunc('month', sale_date) + INTERVAL 1 MONTH AS TIMESTAMP) AS late
    FROM validated_lines
),
restated AS (
    SELECT outlet_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           sum(CASE WHEN late THEN 0 ELSE quantity END) AS units_at_close,
           sum(quantity) AS final_units,
           count(*) FILTER (WHERE late) AS late_lines
    FROM lines_with_close GROUP BY ALL
)
SELECT outlet_id, year, month, units_at_close, final_units, final_units - units_at_close AS restated_units,
       {r("100 * (final_units - units_at_close) / NULLIF(final_units, 0)", 2)} AS restated_pct, late_lines
FROM restated""",
    "worst_quarters": f"""{BUSINESS}
SELECT CAST(year AS VARCHAR) || ' ' || quarter AS period, bad_days, total_days,
       printf('%.1f%%', pct_underperforming) AS rate
FROM underperformance_by_quarter WHERE year IS NOT NULL
ORDER BY pct_underperforming DESC NULLS LAST, year, quarter LIMIT 5""",
    "future_dated_rows": f"""WITH {CURRENT_DAILY_ROWS_CTE}
SELECT outlet_id, source_file, uploaded_at, datum, sale_date
FROM (SELECT *, {US_DATE_SQL} AS sale_date FROM current_daily_rows)
WHERE sale_date > CAST(uploaded_at AS DATE)""",
    "like_for_like_growth": f"""{PUBLISHED}
SELECT CAST(year(c.sale_date) AS INTEGER) AS year, count(*) AS comparable_days,
       {r("sum(c.total_daily_sales)", 2)} AS comparable_sales, {r("sum(p.total_daily_sales)", 2)} AS prev_sales,
       {r("(sum(c.total_daily_sales) - sum(p.total_daily_sales)) / NULLIF(sum(p.total_daily_sales), 0) * 100", 1)} AS growth_pct
FROM published_daily c
JOIN published_daily p ON p.outlet_id = c.outlet_id AND year(p.sale_date) = year(c.sale_date) - 1
     AND month(p.sale_date) = month(c.sale_date) AND day(p.sale_date) = day(c.sale_date)
WHERE c.total_daily_sales IS NOT NULL AND p.total_daily_sales IS NOT NULL
GROUP BY 1""",
    "decline_drivers": f"""{BUSINESS},
outlet_months AS (
    {DRIVER_MONTHS}
),
numbered AS (
    SELECT year, month, row_number() OVER (ORDER BY year, month) AS at
    FROM (SELECT DISTINCT year, month FROM outlet_months)
),
sold AS (SELECT o.*, n.at FROM outlet_months o JOIN numbered n USING (year, month)),
declines AS (
    SELECT d.year, d.month, d.prev_month, n.at
    FROM declining_months d JOIN numbered n USING (year, month) WHERE d.trend = 'Declining'
),
compared AS (
    SELECT d.year, d.month, s.outlet_id, s.therapy, max(d.prev_month) AS base,
           {r("sum(CASE WHEN s.at = d.at THEN amount ELSE 0 END)", 2)} AS sales,
           {r("sum(CASE WHEN s.at < d.at THEN amount ELSE 0 END)", 2)} AS prev_sales
    FROM declines d JOIN sold s ON s.at IN (d.at, d.at - 1)
    GROUP BY d.year, d.month, s.outlet_id, s.therapy
)
SELECT year, month, outlet_id, therapy, sales, prev_sales, {r("sales - prev_sales", 2)} AS sales_change,
       {r("100 * (sales - prev_sales) / NULLIF(base, 0)", 2)} AS growth_points,
       CAST(rank() OVER (PARTITION BY year, month ORDER BY {r("sales - prev_sales", 2)}) AS INTEGER) AS rank
FROM compared""",
    "class_pair_affinity": f"""{FEED},
held AS (SELECT DISTINCT receipt_id, class_code FROM validated_lines WHERE quantity > 0 AND receipt_id IS NOT NULL),
codes AS (SELECT DISTINCT class_code FROM drug_classes),
per_class AS (SELECT c.class_code, count(h.receipt_id) AS n FROM codes c LEFT JOIN held h USING (class_code) GROUP BY c.class_code),
per_pair AS (
    SELECT a.class_code AS a, b.class_code AS b, count(*) AS n
    FROM held a JOIN held b ON a.receipt_id = b.receipt_id AND a.class_code < b.class_code GROUP BY 1, 2
)
SELECT a.class_code AS class_a, b.class_code AS class_b, a.n AS receipts_a, b.n AS receipts_b,
       coalesce(p.n, 0) AS receipts_both,
       coalesce(p.n, 0)::DOUBLE * (SELECT count(DISTINCT receipt_id) FROM held) / NULLIF(a.n * b.n, 0) AS lift
FROM per_class a JOIN per_class b ON a.class_code < b.class_code
LEFT JOIN per_pair p ON p.a = a.class_code AND p.b = b.class_code""",
    "daily_corrections_merged": f"""WITH {CURRENT_DAILY_ROWS_CTE},
placed AS (
    SELECT *, rank() OVER (PARTITION BY outlet_id, sale_date ORDER BY upload_time DESC, upload_id DESC, source_file DESC) AS place
    FROM (SELECT d.*, l.upload_time, {US_DATE_SQL} AS sale_date
          FROM daily_uploads d JOIN latest_uploads l USING (source_file, upload_id))
)
SELECT DISTINCT {UPLOAD_COLUMNS}, sale_date FROM placed WHERE sale_date IS NOT NULL AND place = 1
UNION ALL SELECT {UPLOAD_COLUMNS}, sale_date FROM placed WHERE sale_date IS NULL""",
    "all_feeds_etl_gated": f"""{ALL_FEEDS},
chain_months AS (
    SELECT year, month, quarter, {r("sum(total_daily_sales)", 2)} AS monthly_sales,
           {r("sum(anti_inflammatory_total)", 2)} AS anti_inflammatory, {r("sum(analgesics_total)", 2)} AS analgesics,
           {r("sum(cns_drugs_total)", 2)} AS cns_drugs, {r("sum(respiratory_total)", 2)} AS respiratory,
           count(*) AS trading_days
    FROM published_daily GROUP BY year, month, quarter
),
chain_growth AS (
    SELECT *, {r("(monthly_sales - prev_month_sales) / NULLIF(prev_month_sales, 0) * 100", 2)} AS mom_growth_pct
    FROM (SELECT *, lag(monthly_sales) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev_month_sales FROM chain_months)
)
SELECT *, {MOM_TREND_LABEL_SQL} AS mom_trend FROM chain_growth""",
    "misread_calendar_cells": f"WITH {CURRENT_DAILY_ROWS_CTE}," + MISREAD_CALENDAR_CELLS_SELECT.replace("{date_sql}", US_DATE_SQL),
    "sales_cube": f"{ALL_FEEDS},{SALES_CUBE_SELECT}",
    "decline_alerts": f"{ALL_FEEDS},{DECLINE_ALERTS_SELECT}".replace("{group_days}", GROUP_DAYS),
    "reporting_lag": f"{FEED},{REPORTING_LAG_SELECT}".replace("{date_sql}", US_DATE_SQL),
}
