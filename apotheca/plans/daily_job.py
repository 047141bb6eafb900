"""The gated daily job: keep current files, enrich, check and gate each outlet, publish.

``daily_frames`` composes the stages lazily for ad hoc answers. ``run_daily_job``
is the production run: it writes each stage as a Parquet table and reads it
back, which cuts the lineage at every stage boundary, lets a lost executor
recompute only the current stage, and reads the input in two passes (a narrow
one for upload times, then the rows).

Order of effects, kept on purpose: the quality report covers every outlet and
is written before the gate acts; a failing outlet then has no rows in any
published table, while the others are published. Every table is replaced
whole, so a rerun on the same input gives the same tables.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.checks import failed_rule, outlet_metrics
from apotheca.operators.enrich import add_quarter, enrich_daily, enriched_columns, performance_flag, typed_daily_rows
from apotheca.operators.flag_changes import flag_changes
from apotheca.operators.joins import join_summary, materialize
from apotheca.operators.quality import publishable_rows, quality_gate, quality_report
from apotheca.operators.trends import mom_trends, monthly_summary
from apotheca.operators.uploads import current_daily_rows
from apotheca.sources.sinks import publish_table, register_tables, write_table
from apotheca.sources.versions import WHOLE, Version, new_folder, read_version, switch_to, version_numbers

PUBLISHED_TABLES = ("daily_enriched", "monthly_summary", "mom_trends", "quality_report")


@dataclass
class DailyFrames:
    """The stages of the daily job as lazy frames."""

    current: DataFrame
    enriched: DataFrame
    report: DataFrame
    gate: DataFrame
    published: DataFrame


def daily_frames(
    uploads: DataFrame,
    config: PortfolioConfig = PHARMACY,
    keys: Sequence[str] = ("outlet_id",),
    current_rows: DataFrame | None = None,
) -> DailyFrames:
    """Compose current rows, enrichment, report, gate and published rows.

    ``keys`` names the unit that is checked and gated (the outlet); ``()``
    treats the whole input as one unit. ``current_rows`` skips the upload
    currency step for inputs that are current already (rolled-up feeds).

    The per-unit metrics are written once and joined to the rows once: that
    join brings both the flag's baseline and the gate decision, so published
    rows come from one pass over the current rows. The gate frame is still
    derived from the report, as the job publishes it; both apply the same rule
    to the same metrics.
    """
    keys = list(keys)
    current = current_rows if current_rows is not None else current_daily_rows(uploads)
    typed = typed_daily_rows(current, config).select(*enriched_columns(config)[:-2])
    metrics = materialize(outlet_metrics(typed, keys), "outlet_metrics")
    passed = failed_rule(
        F.col("null_dates"), F.col("negative_sales"), F.col("duplicate_dates"), F.col("total_records"), config
    ).isNull()
    summary = metrics.select(*keys, F.col("mean_total").alias("_baseline"), passed.alias("_passed"))
    joined = join_summary(typed, summary, keys, "left", written=True)
    joined = joined.withColumn("performance_flag", performance_flag(F.col("_baseline"), config)).transform(add_quarter)
    enriched = joined.select(*enriched_columns(config))
    published = joined.where(F.col("_passed")).select(*enriched_columns(config))
    report = quality_report(enriched, keys, config, metrics)
    gate = quality_gate(report, keys, config)
    return DailyFrames(current, enriched, report, gate, published)


@dataclass
class DailyJobRun:
    """Where one run of the daily job wrote its tables."""

    spark: SparkSession
    out_dir: str
    paths: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read one written table back."""
        return self.spark.read.parquet(self.paths[name])


def run_daily_job(
    spark: SparkSession,
    uploads: DataFrame,
    out_dir: str,
    config: PortfolioConfig = PHARMACY,
    register: bool = True,
    current_is_input: bool = False,
) -> DailyJobRun:
    """Run the gated daily job over ``uploads`` and publish under ``out_dir``.

    Writes, in order: ``current_daily_rows``, a staging table of the outlet
    metrics, ``quality_report`` (before the gate), ``quality_gate``,
    then ``daily_enriched`` (published rows only), ``monthly_summary`` and
    ``mom_trends``. With ``register`` the published tables become temporary
    views under those names. ``current_is_input`` takes the input as current
    rows already (one row per outlet and day from a rolled-up feed).
    """
    run = DailyJobRun(spark, out_dir.rstrip("/"))
    staging = ("outlet_metrics",)
    names = ("current_daily_rows", *staging, "quality_report", "quality_gate", *PUBLISHED_TABLES[:3])
    run.paths = {n: f"{run.out_dir}/{'_staging/' if n in staging else ''}{n}" for n in names}
    keys = ("outlet_id",)

    current = uploads if current_is_input else current_daily_rows(uploads)
    write_table(current, run.paths["current_daily_rows"])

    typed = typed_daily_rows(run.table("current_daily_rows"), config)
    write_table(outlet_metrics(typed, keys), run.paths["outlet_metrics"])
    metrics = run.table("outlet_metrics")

    # Enrichment is row-wise once the metrics are known: computing it twice is cheaper than storing every row again.
    enriched = enrich_daily(run.table("current_daily_rows"), config, keys, metrics)

    write_table(quality_report(enriched, keys, config, metrics), run.paths["quality_report"])
    write_table(quality_gate(run.table("quality_report"), ("outlet_id",), config), run.paths["quality_gate"])

    by_period = ("outlet_id", "year", "month")
    write_table(
        publishable_rows(enriched, run.table("quality_gate"), gate_written=True),
        run.paths["daily_enriched"],
        sort_by=("outlet_id", "sale_date"),
    )
    write_table(monthly_summary(run.table("daily_enriched"), keys, config), run.paths["monthly_summary"], sort_by=by_period)
    write_table(mom_trends(run.table("monthly_summary"), keys, config), run.paths["mom_trends"], sort_by=by_period)

    if register:
        register_tables(spark, {n: run.paths[n] for n in PUBLISHED_TABLES})
    return run


def publish_to_catalog(uploads: DataFrame, database: str, folder: str, config: PortfolioConfig = PHARMACY) -> dict[str, DataFrame]:
    """Run the gated daily job into lasting tables of one database, stored below ``folder``.

    The report is published before the gated rows. A rerun with the same folder replaces the
    tables. Sessions that share the catalog query them as ``database.table``.
    """
    frames = daily_frames(uploads, config)
    report = publish_table(frames.report, database, "quality_report", folder)
    daily = publish_table(frames.published, database, "daily_enriched", folder)
    monthly = publish_table(monthly_summary(daily, config=config), database, "monthly_summary", folder)
    trends = publish_table(mom_trends(monthly, config=config), database, "mom_trends", folder)
    return dict(zip(PUBLISHED_TABLES, (daily, monthly, trends, report)))


def publish_daily_version(uploads: DataFrame, root: str, config: PortfolioConfig = PHARMACY) -> Version:
    """Run the gated daily job and publish its four tables together, as the next version below ``root``.

    The table ``run`` says up to which upload the run saw. Readers of the last version are
    never disturbed, and a run that fails changes nothing (:mod:`apotheca.sources.versions`).
    """
    spark, before, base = uploads.sparkSession, read_version(uploads.sparkSession, root), new_folder(root)
    written: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        written[name] = spark.read.schema(df.schema).parquet(f"{base}/{name}")
        return written[name]

    write("run", uploads.agg(F.max("uploaded_at").alias("last_upload_at")))
    frames = daily_frames(uploads, config)
    write("quality_report", frames.report)
    daily = write("daily_enriched", frames.published)
    monthly = write("monthly_summary", monthly_summary(daily, config=config))
    write("mom_trends", mom_trends(monthly, config=config))
    return switch_to(spark, root, before, {n: {WHOLE: (f"{base}/{n}",)} for n in written}, {n: df.schema for n, df in written.items()})


def version_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows and sales of every published table in every version, and which version is current."""
    numbers, parts = version_numbers(spark, root), []
    for number in numbers:
        version = read_version(spark, root, number)
        seen = version.table(spark, "run").select("last_upload_at").scalar()
        for name in PUBLISHED_TABLES:
            table = version.table(spark, name)
            sales = next((F.round(F.sum(c), 2) for c in ("total_daily_sales", "monthly_sales") if c in table.columns), F.lit(None).cast("double"))
            counted = table.agg(F.count("*").alias("row_count"), sales.alias("sales"))
            parts.append(counted.select(F.lit(number).cast("int").alias("version"), F.lit(name).alias("table_name"), seen.alias("last_upload_at"), "row_count", "sales", F.lit(number == numbers[-1]).alias("is_current")))
    schema = "version int, table_name string, last_upload_at timestamp_ntz, row_count long, sales double, is_current boolean"
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def performance_flag_changes(spark: SparkSession, root: str, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Days whose flag changed from one version to the next, with the later version's number and the reason."""
    daily = {n: read_version(spark, root, n).table(spark, "daily_enriched") for n in version_numbers(spark, root)}
    changes = [flag_changes(daily[a], daily[b], config).select(F.lit(b).cast("int").alias("version"), "*") for a, b in itertools.pairwise(daily)]
    if not changes:
        flags = "old_flag string, new_flag string, old_total double, new_total double, old_mean double, new_mean double"
        return spark.createDataFrame([], f"version int, outlet_id long, sale_date date, {flags}, reason string")
    return functools.reduce(DataFrame.unionByName, changes)
