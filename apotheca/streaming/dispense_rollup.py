"""Maintain the outlet-day roll-up continuously from the point-of-sale feed.

Lines come at least once, in any order and at any delay, and every line counts once. Each
micro-batch stores its valid lines by month of sale. Then the outlet-days it touched are
summed anew from all their stored lines, copies dropped, and merged into the table of days.
Only the folders of the batch's own months are read or written; the next version of the
tables (:mod:`apotheca.sources.versions`) takes over all others as they are. A month whose
lines lie in many folders is rewritten as one, without its copies.

Nothing expires, so no line can come too late, and the stream keeps no state. A batch that
fails leaves no trace, and one replayed after its version was switched on does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.dispense import calendar_columns, normalized_code
from apotheca.sources.schemas import DISPENSE_DAILY
from apotheca.sources.versions import new_folder, read_version, switch_to, write_parts

ROLLUP_KEYS = ("outlet_id", "sale_date")
#: A month's lines are rewritten as one folder once they lie in more than this.
MOST_FOLDERS = 16


def valid_lines(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Lines of a known class with a quantity and a time of sale, with their day."""
    codes = drug_classes.select(F.col("class_code").alias("_known_code"))
    return (
        lines.select("line_id", "outlet_id", "quantity", normalized_code(F.col("class_code")).alias("code"), F.to_date("sold_at").alias("sale_date"))
        .join(codes, F.col("code") == F.col("_known_code"))
        .where("quantity is not null and sale_date is not null")
        .select("line_id", "outlet_id", "quantity", "code", "sale_date")
    )


def daily_sums(valid: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Valid lines summed per outlet and sale day."""
    sums = [
        F.sum(F.when(F.col("code") == F.lit(m.upper()), F.col("quantity")).otherwise(F.lit(0.0))).alias(m)
        for m in config.measures
    ]
    return valid.groupBy(*ROLLUP_KEYS).agg(*sums)


def _daily_layout(sums: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    cal = calendar_columns()
    return sums.select(
        "outlet_id",
        "sale_date",
        cal["datum"].alias("datum"),
        *config.measures,
        cal["year"].alias("year"),
        cal["month"].alias("month"),
        cal["weekday_name"].alias("weekday_name"),
    )


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained roll-up in the daily layout."""
    return read_version(spark, out_dir).table(spark, "days")


def _month_of(day: str) -> Column:
    return F.date_format(day, "yyyy-MM").alias("sale_month")


def add_lines(lines: DataFrame, batch_id: int, out_dir: str, config: PortfolioConfig = PHARMACY, stream: str = "", most_folders: int = MOST_FOLDERS) -> None:
    """Store one batch of valid lines and bring the outlet-days it touches up to date."""
    spark, writer = lines.sparkSession, f"{stream}#{batch_id}"
    before = read_version(spark, out_dir)
    if before.writer == writer:
        return
    base = new_folder(out_dir)
    fresh = write_parts(lines.select("*", _month_of("sale_date")), f"{base}/lines", "sale_month")
    stored = {**before.parts.get("lines", {})}
    for month, folders in fresh.items():
        stored[month] = (*stored.get(month, ()), *folders)
    days = {**before.parts.get("days", {})}
    if fresh:
        read = lambda held, schema: spark.read.schema(schema).parquet(*[f for month in fresh for f in held.get(month, ())])
        touched = read(fresh, lines.schema).select(*ROLLUP_KEYS).distinct()
        again = read(stored, lines.schema).join(touched, list(ROLLUP_KEYS), "left_semi").dropDuplicates(["line_id"])
        merged = _daily_layout(daily_sums(again, config), config)
        if any(month in days for month in fresh):
            merged = merged.unionByName(read(days, DISPENSE_DAILY).join(touched, list(ROLLUP_KEYS), "left_anti"))
        days |= write_parts(merged.select("*", _month_of("sale_date")), f"{base}/days", "sale_month")
    crowded = {month: stored[month] for month in fresh if len(stored[month]) > most_folders}
    if crowded:
        kept = spark.read.schema(lines.schema).parquet(*[f for folders in crowded.values() for f in folders]).dropDuplicates(["line_id"])
        stored |= write_parts(kept.select("*", _month_of("sale_date")), f"{base}/all_lines", "sale_month")
    switch_to(spark, out_dir, before, {"lines": stored, "days": days}, {"lines": lines.schema, "days": DISPENSE_DAILY}, writer)


def start_dispense_rollup(
    lines_stream: DataFrame,
    drug_classes: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    config: PortfolioConfig = PHARMACY,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the streaming roll-up over a streaming DataFrame of dispense lines."""
    writer = (
        valid_lines(lines_stream, drug_classes)
        .writeStream.foreachBatch(lambda df, bid: add_lines(df, bid, out_dir, config, checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
