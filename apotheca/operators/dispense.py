"""Point-of-sale feed: redelivery removal, class-code validation, quarantine and daily roll-up.

The feed is the largest input. Its plan is two shuffles at most: redelivered
copies of a line are collapsed by an aggregation on ``line_id`` that combines
copies on the map side, and the roll-up to outlet-days aggregates partially
before its shuffle, so what crosses the network is one row per distinct line
and then one row per outlet-day and partition. The drug-class table is a fixed
dimension of a handful of rows, which the planner broadcasts by its size on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.calendar import us_date_text, weekday_name
from apotheca.functions.numeric import share_pct

LINE_COLUMNS = ("line_id", "receipt_id", "outlet_id", "sold_at", "received_at", "class_code", "quantity")
MICROS_PER_DAY = 86_400_000_000


# White space a till may pad a class code with: space, tab, line feed, carriage return, form feed, vertical tab.
CODE_PADDING = " \t\n\r\f\x0b"


def normalized_code(code: Column) -> Column:
    """Class code with surrounding white space trimmed and letters upper-cased."""
    return F.upper(F.trim(code, F.lit(CODE_PADDING)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: redelivered copies are identical in every column, so any copy stands for the line.

    A full-row ``distinct`` is a hash aggregation with no buffer, which
    combines copies on the map side; de-duplicating on ``line_id`` alone would
    carry the text column through ``first`` and fall back to a sort-based
    aggregation.
    """
    return lines.distinct()


def _class_codes(drug_classes: DataFrame) -> DataFrame:
    """The known class codes, one row each (the class table holds each code once).

    The class table is a few rows on disk, so the planner broadcasts it.
    """
    return drug_classes.select(F.col("class_code").alias("_known_code"))


def classify_lines(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Distinct lines with ``_code`` (normalised class code) and ``_reason`` (null for a valid line).

    Reasons, first that applies: ``missing_class`` (null or blank code),
    ``unknown_class`` (not a drug class), ``missing_quantity``.
    """
    codes = _class_codes(drug_classes)
    unique = distinct_lines(lines).withColumn("_code", normalized_code(F.col("class_code")))
    joined = unique.join(codes, unique["_code"] == codes["_known_code"], "left")
    reason = (
        F.when(F.col("class_code").isNull() | (F.col("_code") == ""), F.lit("missing_class"))
        .when(F.col("_known_code").isNull(), F.lit("unknown_class"))
        .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
    )
    return joined.withColumn("_reason", reason).drop("_known_code")


def validated_lines(
    lines: DataFrame, drug_classes: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Valid distinct lines with the normalised class code and ``sale_date`` (calendar date of ``sold_at``).

    Returns and late lines are valid. The quantity test reaches the Parquet
    scan, and the class test is a join with the broadcast class list.
    ``columns`` narrows the line columns kept; the narrowing happens before
    de-duplication, which is exact because copies agree on every column, and
    shrinks the one shuffle that carries every distinct line.
    """
    keep = [c for c in LINE_COLUMNS if c in set(columns) | {"line_id", "class_code", "quantity", "sold_at"}]
    codes = _class_codes(drug_classes)
    unique = distinct_lines(lines.where(F.col("quantity").isNotNull()).select(*keep))
    coded = unique.withColumn("_code", normalized_code(F.col("class_code")))
    out = [F.col("_code").alias("class_code") if c == "class_code" else F.col(c) for c in keep]
    return coded.join(codes, coded["_code"] == codes["_known_code"]).select(*out, F.to_date("sold_at").alias("sale_date"))


def valid_lines(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Outlet, ``sale_date`` and arrival of each valid line, redelivered copies included."""
    codes = _class_codes(drug_classes)
    coded = (
        lines.where(F.col("quantity").isNotNull())
        .select("outlet_id", "received_at", F.to_date("sold_at").alias("sale_date"), normalized_code(F.col("class_code")).alias("_code"))
    )
    return coded.join(codes, coded["_code"] == codes["_known_code"], "left_semi").drop("_code")


def valid_line_days(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Distinct (outlet_id, sale_date) pairs with at least one valid line.

    Whether a day has a valid line does not depend on redelivered copies, so
    no line-level de-duplication is needed: the distinct on the pair combines
    on the map side to one row per outlet-day before its shuffle.
    """
    return valid_lines(lines, drug_classes).select("outlet_id", "sale_date").distinct()


# Line columns the daily roll-up needs.
ROLLUP_COLUMNS = ("line_id", "outlet_id", "sold_at", "class_code", "quantity")


def line_quarantine(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Distinct lines unfit for the roll-up, as delivered, with the reason."""
    classified = classify_lines(lines, drug_classes)
    return classified.where(F.col("_reason").isNotNull()).select(*LINE_COLUMNS, F.col("_reason").alias("reason"))


def class_code_audit(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Per raw class code (null is one value): the drug class it maps to, distinct lines and outlets."""
    codes = _class_codes(drug_classes)
    unique = distinct_lines(lines.select("line_id", "outlet_id", "class_code"))
    per_code = unique.groupBy("class_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("outlet_id").alias("outlets"),
    )
    mapped = per_code.join(codes, normalized_code(per_code["class_code"]) == codes["_known_code"], "left")
    return mapped.select(
        F.col("class_code").alias("raw_code"),
        F.col("_known_code").alias("mapped_code"),
        "lines",
        "outlets",
    )


def calendar_columns(date_col: str = "sale_date") -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "datum": us_date_text(d),
        "year": F.year(d),
        "month": F.month(d),
        "weekday_name": weekday_name(d),
    }


def daily_rollup(valid: DataFrame, keys: Sequence[str] = ("outlet_id",), config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Roll valid lines up to the daily layout: one row per key and sale day, units per drug class.

    Returns subtract; a class with no line that day is 0. Late lines count on
    their sale day. ``datum`` is ``M/d/yyyy`` text, ``year`` and ``month`` the
    calendar values and ``weekday_name`` the English day name.
    """
    sums = [
        F.sum(F.when(F.col("class_code") == F.lit(m.upper()), F.col("quantity")).otherwise(F.lit(0.0))).alias(m)
        for m in config.measures
    ]
    rolled = valid.groupBy(*keys, "sale_date").agg(*sums)
    cal = calendar_columns()
    return rolled.select(
        *keys,
        "sale_date",
        cal["datum"].alias("datum"),
        *config.measures,
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["weekday_name"].alias("weekday_name"),
    )


def chain_daily_rollup(valid: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Chain-wide daily units per drug class: the outlet days summed over outlets, one row per sale day.

    Summed straight from the valid lines, which gives the same sums as adding
    the outlet days and saves the outlet-day shuffle.
    """
    return daily_rollup(valid, (), config)


def as_upload_rows(days: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Present rolled-up days in the uploaded-file layout so the daily job can run on them.

    There is no file or upload, so those columns are null; the calendar
    columns become the text the job parses. Without an outlet column the input
    is treated as one outlet with id 0.
    """
    outlet = F.col("outlet_id") if "outlet_id" in days.columns else F.lit(0).cast("bigint")
    return days.select(
        F.lit(None).cast("bigint").alias("upload_id"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("uploaded_at"),
        outlet.alias("outlet_id"),
        "datum",
        *config.measures,
        F.col("year").cast("string").alias("year_text"),
        F.col("month").cast("string").alias("month_text"),
        "weekday_name",
    )


def late_line_share(lines: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Per outlet and sale month: distinct lines, lines arriving more than 24 hours late, their share, and the worst delay.

    The delay in whole days is rounded down, so a line received before it was
    sold has a negative delay.
    """
    unique = distinct_lines(lines.select("line_id", "outlet_id", "sold_at", "received_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("received_at"))
    late_limit = config.late_after_hours * 3_600_000_000
    day_floor = F.floor(delay / F.lit(MICROS_PER_DAY)).cast("bigint")
    return (
        unique.groupBy("outlet_id", F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(delay > F.lit(late_limit)).alias("late_lines"),
            F.max(day_floor).alias("max_delay_days"),
        )
        .select("outlet_id", "year", "month", "lines", "late_lines",
                share_pct("late_lines", "lines", 2).alias("late_pct"), "max_delay_days")
    )


def late_line_restatement(valid: DataFrame, grace_days: int = 0) -> DataFrame:
    """Per outlet and sale month: units known when the month closed, final units, and what late lines restated.

    A month closes at its end plus ``grace_days``; valid lines received after
    that change a figure already reported. ``restated_pct`` is the restated
    units as a share of the final units, null when those are 0. One
    aggregation over valid lines, combined on the map side.
    """
    month_start = F.trunc(F.col("sale_date"), "month")
    closes_at = F.date_add(F.add_months(month_start, 1), grace_days).cast("timestamp_ntz")
    late = F.col("received_at") >= closes_at
    return (
        valid.groupBy("outlet_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(
            F.sum(F.when(~late, F.col("quantity")).otherwise(F.lit(0.0))).alias("units_at_close"),
            F.sum("quantity").alias("final_units"),
            F.count_if(late).alias("late_lines"),
        )
        .withColumn("restated_units", F.col("final_units") - F.col("units_at_close"))
        .withColumn("restated_pct", share_pct("restated_units", "final_units", 2))
        .select("outlet_id", "year", "month", "units_at_close", "final_units", "restated_units", "restated_pct", "late_lines")
    )


# Reference SQL (DuckDB) for the feed operators.
CODE_PADDING_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
DISTINCT_LINES_CTE = """
distinct_lines AS (
    SELECT DISTINCT ON (line_id) * FROM dispense_lines
),
classified_lines AS (
    SELECT l.*, upper(trim(l.class_code, {padding})) AS norm_code,
           CASE WHEN l.class_code IS NULL OR trim(l.class_code, {padding}) = '' THEN 'missing_class'
                WHEN upper(trim(l.class_code, {padding})) NOT IN (SELECT class_code FROM drug_classes) THEN 'unknown_class'
                WHEN l.quantity IS NULL THEN 'missing_quantity' END AS reason
    FROM distinct_lines l
),
validated_lines AS (
    SELECT line_id, receipt_id, outlet_id, sold_at, received_at, norm_code AS class_code, quantity,
           CAST(sold_at AS DATE) AS sale_date
    FROM classified_lines WHERE reason IS NULL
)""".replace("{padding}", CODE_PADDING_SQL)


def _rollup_cte(config: PortfolioConfig = PHARMACY) -> str:
    sums = ",\n           ".join(
        f"sum(CASE WHEN class_code = '{m.upper()}' THEN quantity ELSE 0 END) AS {m}" for m in config.measures
    )
    measures = ", ".join(config.measures)
    chain_sums = ", ".join(f"sum({m}) AS {m}" for m in config.measures)
    return f"""
rolled_days AS (
    SELECT outlet_id, sale_date,
           {sums}
    FROM validated_lines
    GROUP BY outlet_id, sale_date
),
dispense_daily_rollup AS (
    SELECT outlet_id, sale_date,
           concat_ws('/', month(sale_date), day(sale_date), year(sale_date)) AS datum,
           {measures},
           CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           dayname(sale_date) AS weekday_name
    FROM rolled_days
),
chain_days AS (
    SELECT sale_date, {chain_sums} FROM dispense_daily_rollup GROUP BY sale_date
),
chain_daily_rollup AS (
    SELECT sale_date,
           concat_ws('/', month(sale_date), day(sale_date), year(sale_date)) AS datum,
           {measures},
           CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           dayname(sale_date) AS weekday_name
    FROM chain_days
)"""


DISPENSE_ROLLUP_CTE = _rollup_cte()
