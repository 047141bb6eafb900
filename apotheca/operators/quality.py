"""Data-quality checks, the publishing gate and the quarantine of rule-breaking rows.

Eight of the nine checks are the per-outlet metrics of ``checks.outlet_metrics``,
one two-level aggregation that combines on the map side; the ninth counts the
flagged days. No check gathers an outlet's rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.labels import two_decimal_text
from apotheca.operators.checks import failed_rule, outlet_metrics
from apotheca.operators.enrich import UNDERPERFORMING
from apotheca.operators.joins import join_summary

# Check names in report order.
CHECK_NAMES = (
    "total_records",
    "null_dates",
    "negative_sales",
    "zero_sales_days",
    "duplicate_dates",
    "date_range_start",
    "date_range_end",
    "avg_daily_sales",
    "underperforming_days",
)

# Critical rules in the order the gate applies them.
GATE_RULES = ("null_dates", "negative_sales", "duplicate_dates", "too_few_records")


def quality_metrics(
    enriched: DataFrame, keys: Sequence[str] = ("outlet_id",), metrics: DataFrame | None = None
) -> DataFrame:
    """One row per key with every check metric: the outlet metrics plus the count of flagged days."""
    keys = list(keys)
    base = metrics if metrics is not None else outlet_metrics(enriched, keys)
    count = F.count_if(F.col("performance_flag") == UNDERPERFORMING).alias("underperforming_days")
    if not keys:
        return base.withColumn("underperforming_days", enriched.agg(count).scalar())
    return base.join(enriched.groupBy(*keys).agg(count), keys)


def as_text(name: str) -> Column:
    return F.col(name).cast("string")


def _pass_fail(count_col: str) -> Column:
    return F.when(F.col(count_col) == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def quality_report(
    enriched: DataFrame,
    keys: Sequence[str] = ("outlet_id",),
    config: PortfolioConfig = PHARMACY,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """Nine ``(check_name, result, status)`` rows per key, all strings.

    Counts are plain integers as text, dates ``yyyy-MM-dd``, the mean rounded
    half up and written with two decimals; a result with nothing to measure is
    null. ``zero_sales_days`` warns from ``config.zero_days_warn_at`` days on.
    ``metrics`` passes outlet metrics already computed from the same rows.
    """
    keys = list(keys)
    m = quality_metrics(enriched, keys, metrics)
    info = F.lit("INFO")
    checks = [
        ("total_records", as_text("total_records"), info),
        ("null_dates", as_text("null_dates"), _pass_fail("null_dates")),
        ("negative_sales", as_text("negative_sales"), _pass_fail("negative_sales")),
        (
            "zero_sales_days",
            as_text("zero_sales_days"),
            F.when(F.col("zero_sales_days") < config.zero_days_warn_at, F.lit("PASS")).otherwise(F.lit("WARN")),
        ),
        ("duplicate_dates", as_text("duplicate_dates"), _pass_fail("duplicate_dates")),
        ("date_range_start", F.date_format("first_date", "yyyy-MM-dd"), info),
        ("date_range_end", F.date_format("last_date", "yyyy-MM-dd"), info),
        ("avg_daily_sales", two_decimal_text("mean_total"), info),
        ("underperforming_days", as_text("underperforming_days"), info),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("check_name"), result.alias("result"), status.alias("status"))
            for name, result, status in checks
        ]
    )
    return m.select(*keys, F.inline(rows))


def quality_gate(report: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """One row per key: ``passed`` and the first critical rule broken, read from the report.

    Rules in order: null dates, negative totals, duplicate dates, then fewer
    than ``config.min_records`` rows. ``WARN`` never stops a key.
    """
    keys = list(keys)

    def metric(name: str) -> Column:
        return F.max(F.when(F.col("check_name") == name, F.col("result").try_cast("bigint"))).alias(name)

    m = report.groupBy(*keys).agg(*[metric(n) for n in ("null_dates", "negative_sales", "duplicate_dates", "total_records")])
    failed = failed_rule(
        F.col("null_dates"), F.col("negative_sales"), F.col("duplicate_dates"), F.col("total_records"), config
    )
    return m.select(*keys, failed.isNull().alias("passed"), failed.alias("failed_check"))


class QualityGateError(ValueError):
    """Raised when a unit that must publish breaks a critical rule."""


def enforce_quality(gate: DataFrame, keys: Sequence[str] = ()) -> None:
    """Stop the run when any unit failed the gate, naming the first failing unit and its rule.

    For runs that publish all or nothing (the chain as one unit). Only one
    failing gate row is fetched to the driver.
    """
    failing = gate.where(~F.col("passed"))
    failed = (failing.orderBy(*keys) if keys else failing).limit(1).collect()
    if failed:
        row = failed[0].asDict()
        where = ", ".join(f"{k}={row[k]}" for k in keys)
        raise QualityGateError(f"critical check failed: {row['failed_check']}" + (f" ({where})" if where else ""))


def publishable_rows(
    enriched: DataFrame, gate: DataFrame, keys: Sequence[str] = ("outlet_id",), gate_written: bool = False
) -> DataFrame:
    """Rows of keys that passed the gate, unchanged. ``gate_written`` says the gate is a stored table already."""
    passed = gate.where(F.col("passed")).select(*keys)
    return join_summary(enriched, passed, list(keys), "left_semi", written=gate_written).select(*enriched.columns)


def rule_violations(enriched: DataFrame) -> DataFrame:
    """One row per daily row and critical rule it breaks: ``null_date``, ``negative_total``, ``duplicate_date``.

    A date is duplicated when its outlet has two or more rows with it; every
    such row is listed, identical repeats too. Duplicated (outlet, date) pairs
    are found by aggregation and joined back, so a hot outlet is never gathered.
    """
    base = enriched.select("outlet_id", "source_file", "datum", "sale_date", "total_daily_sales")
    dup_keys = (
        base.where(F.col("sale_date").isNotNull())
        .groupBy("outlet_id", "sale_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("outlet_id", "sale_date")
    )
    marked = join_summary(base, dup_keys.withColumn("_repeated", F.lit(True)), ["outlet_id", "sale_date"], "left")
    broken = F.array(
        F.when(F.col("sale_date").isNull(), F.lit("null_date")),
        F.when(F.col("total_daily_sales") < 0, F.lit("negative_total")),
        F.when(F.col("_repeated"), F.lit("duplicate_date")),
    )
    return marked.select(*base.columns, F.explode(F.array_compact(broken)).alias("rule"))


def find_status_column(report: DataFrame) -> str | None:
    """The first column whose name contains ``status`` in any letter case, or None."""
    return next((c for c in report.columns if "status" in c.lower()), None)


def status_counts(report: DataFrame, keys: Sequence[str] = (), status_col: str = "status") -> DataFrame:
    """Count ``PASS``, ``FAIL`` and ``WARN`` statuses (exact match), per key or overall; absent ones give 0."""
    s = F.col(status_col)
    aggs = [F.count_if(s == v).alias(f"{v.lower()}_count") for v in ("PASS", "FAIL", "WARN")]
    return report.groupBy(*keys).agg(*aggs) if keys else report.agg(*aggs)


def gate_outcomes(gate: DataFrame) -> DataFrame:
    """Outlets per gate outcome: the failed rule, or ``passed``."""
    outcome = F.when(F.col("passed"), F.lit("passed")).otherwise(F.col("failed_check"))
    return gate.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("outlets"))


def _report_cte(source: str, keys: Sequence[str], name: str, config: PortfolioConfig = PHARMACY) -> str:
    key_list = ", ".join(keys)
    key_sel = f"{key_list}, " if keys else ""
    group = f"GROUP BY {key_list}" if keys else ""
    checks = [
        ("total_records", "total_records::VARCHAR", "'INFO'"),
        ("null_dates", "null_dates::VARCHAR", "CASE WHEN null_dates = 0 THEN 'PASS' ELSE 'FAIL' END"),
        ("negative_sales", "negative_sales::VARCHAR", "CASE WHEN negative_sales = 0 THEN 'PASS' ELSE 'FAIL' END"),
        (
            "zero_sales_days",
            "zero_sales_days::VARCHAR",
            f"CASE WHEN zero_sales_days < {config.zero_days_warn_at} THEN 'PASS' ELSE 'WARN' END",
        ),
        ("duplicate_dates", "duplicate_dates::VARCHAR", "CASE WHEN duplicate_dates = 0 THEN 'PASS' ELSE 'FAIL' END"),
        ("date_range_start", "strftime(first_date, '%Y-%m-%d')", "'INFO'"),
        ("date_range_end", "strftime(last_date, '%Y-%m-%d')", "'INFO'"),
        (
            "avg_daily_sales",
            "CAST(round(CAST(mean_total AS DECIMAL(38,10)), 2) AS DECIMAL(38,2))::VARCHAR",
            "'INFO'",
        ),
        ("underperforming_days", "underperforming_days::VARCHAR", "'INFO'"),
    ]
    unions = "\n    UNION ALL ".join(
        f"SELECT {key_sel}'{n}' AS check_name, {r} AS result, {s} AS status FROM {name}_metrics" for n, r, s in checks
    )
    return f"""
{name}_metrics AS (
    SELECT {key_sel}
           count(*) AS total_records,
           count(*) FILTER (WHERE sale_date IS NULL) AS null_dates,
           count(*) FILTER (WHERE total_daily_sales < 0) AS negative_sales,
           count(*) FILTER (WHERE total_daily_sales = 0) AS zero_sales_days,
           count(*) - count(DISTINCT sale_date) - max(CASE WHEN sale_date IS NULL THEN 1 ELSE 0 END) AS duplicate_dates,
           min(sale_date) AS first_date,
           max(sale_date) AS last_date,
           avg(total_daily_sales) AS mean_total,
           count(*) FILTER (WHERE performance_flag = 'Underperforming') AS underperforming_days
    FROM {source}
    {group}
),
{name} AS (
    {unions}
)"""


# Reference SQL (DuckDB): report per outlet over ``daily_enriched``, then the gate and publication.
QUALITY_REPORT_CTE = _report_cte("daily_enriched", ["outlet_id"], "quality_report")

QUALITY_GATE_CTE = """
gate_metrics AS (
    SELECT outlet_id,
           max(CASE WHEN check_name = 'null_dates' THEN TRY_CAST(result AS BIGINT) END) AS null_dates,
           max(CASE WHEN check_name = 'negative_sales' THEN TRY_CAST(result AS BIGINT) END) AS negative_sales,
           max(CASE WHEN check_name = 'duplicate_dates' THEN TRY_CAST(result AS BIGINT) END) AS duplicate_dates,
           max(CASE WHEN check_name = 'total_records' THEN TRY_CAST(result AS BIGINT) END) AS total_records
    FROM quality_report
    GROUP BY outlet_id
),
quality_gate AS (
    SELECT outlet_id, failed_check IS NULL AS passed, failed_check
    FROM (
        SELECT outlet_id,
               CASE WHEN null_dates > 0 THEN 'null_dates'
                    WHEN negative_sales > 0 THEN 'negative_sales'
                    WHEN duplicate_dates > 0 THEN 'duplicate_dates'
                    WHEN total_records < 100 THEN 'too_few_records' END AS failed_check
        FROM gate_metrics
    )
),
published_daily AS (
    SELECT d.* FROM daily_enriched d
    WHERE d.outlet_id IN (SELECT outlet_id FROM quality_gate WHERE passed)
)"""

DAILY_RULE_VIOLATIONS_SELECT = """
SELECT outlet_id, source_file, datum, sale_date, total_daily_sales, 'null_date' AS rule
FROM daily_enriched WHERE sale_date IS NULL
UNION ALL
SELECT outlet_id, source_file, datum, sale_date, total_daily_sales, 'negative_total'
FROM daily_enriched WHERE total_daily_sales < 0
UNION ALL
SELECT outlet_id, source_file, datum, sale_date, total_daily_sales, 'duplicate_date'
FROM (SELECT *, count(*) OVER (PARTITION BY outlet_id, sale_date) AS n
      FROM daily_enriched WHERE sale_date IS NOT NULL)
WHERE n > 1"""
