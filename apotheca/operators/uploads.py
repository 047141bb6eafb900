"""Upload currency: which uploaded monthly files are in force, and which were replaced.

A monthly file can be uploaded again under the same object key with corrected
values; the latest upload of a key replaces every earlier one. Both operators
reduce the rows to one summary row per upload before any shuffle of detail
rows, so a file or outlet holding a large share of the rows costs no more than
its summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apotheca.functions.calendar import parse_us_date
from apotheca.operators.joins import join_summary


def upload_times(uploads: DataFrame) -> DataFrame:
    """One row per (source_file, upload_id): the upload time (latest ``uploaded_at``), outlet and row count."""
    return uploads.groupBy("source_file", "upload_id").agg(
        F.max("uploaded_at").alias("upload_time"),
        F.max("outlet_id").alias("outlet_id"),
        F.count(F.lit(1)).alias("row_count"),
    )


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """One row per source_file: the upload in force, by greatest time, then greatest upload_id."""
    latest = F.max(F.struct("upload_time", "upload_id"))
    return (
        upload_times(uploads)
        .groupBy("source_file")
        .agg(latest.alias("latest"))
        .select(
            "source_file",
            F.col("latest.upload_id").alias("upload_id"),
            F.col("latest.upload_time").alias("upload_time"),
        )
    )


def current_daily_rows(uploads: DataFrame) -> DataFrame:
    """Keep every row of each file's latest upload, unchanged; drop rows of earlier uploads.

    Files are compared by exact ``source_file`` text. Repeated lines inside the
    latest upload stay repeated, and two files holding the same outlet and day
    both stay: nothing else is cleaned here.
    """
    keep = latest_uploads(uploads).select("source_file", "upload_id")
    return join_summary(uploads, keep, ["source_file", "upload_id"], "left_semi").select(*uploads.columns)


def superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads replaced by a later upload of the same file, with what replaced them.

    One row per superseded upload: its outlet (greatest among its rows), its
    upload time, the ``upload_id`` and time of the file's latest upload, and its
    row count with repeats. Files uploaded once give no rows. Works on the
    per-upload summary only, never on detail rows.
    """
    times = upload_times(uploads)
    latest = latest_uploads(uploads).select(
        "source_file",
        F.col("upload_id").alias("replaced_by"),
        F.col("upload_time").alias("replaced_at"),
    )
    return (
        times.join(latest, "source_file")
        .where(F.col("upload_id") != F.col("replaced_by"))
        .select(
            "upload_id",
            "source_file",
            "outlet_id",
            F.col("upload_time").alias("uploaded_at"),
            "replaced_by",
            "replaced_at",
            "row_count",
        )
    )


def merge_corrections(uploads: DataFrame) -> DataFrame:
    """Current rows with ``sale_date``, each outlet's day taken from the latest upload that reports it.

    Equal rows of that upload become one; rows that differ all stay, for the gate to stop.
    Rows without a date stay as they are, repeats included. They are spread by their content,
    so an outlet with many of them isn't gathered in one task.
    """
    latest = latest_uploads(uploads).withColumnRenamed("upload_time", "_time")
    rows = join_summary(uploads, latest, ["source_file", "upload_id"]).withColumn("sale_date", parse_us_date("datum"))
    rows = rows.withColumn("_spread", F.when(F.col("sale_date").isNull(), F.xxhash64(*uploads.columns)))
    newest = Window.partitionBy("outlet_id", "sale_date", "_spread").orderBy(F.desc("_time"), F.desc("upload_id"), F.desc("source_file"))
    kept = rows.withColumn("_place", F.rank().over(newest)).where("sale_date is null or _place = 1")
    columns = [*uploads.columns, "sale_date"]
    counted = kept.groupBy(*columns, "_spread").agg(F.count("*").alias("_rows"))
    return counted.select(*columns, F.expr("explode(sequence(1, if(sale_date is null, _rows, 1)))").alias("_row")).drop("_row")


def future_dated_rows(current: DataFrame) -> DataFrame:
    """Current rows dated later than the day they were uploaded, which can't have been sold yet."""
    dated = current.select("outlet_id", "source_file", "uploaded_at", "datum", parse_us_date("datum").alias("sale_date"))
    return dated.where(F.col("sale_date") > F.to_date("uploaded_at"))


# Reference SQL (DuckDB) for the current rows: the CTE is reused by later stages.
CURRENT_DAILY_ROWS_CTE = """
upload_times AS (
    SELECT source_file, upload_id, max(uploaded_at) AS upload_time,
           max(outlet_id) AS outlet_id, count(*) AS row_count
    FROM daily_uploads
    GROUP BY source_file, upload_id
),
latest_uploads AS (
    SELECT source_file, upload_id, upload_time
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY source_file ORDER BY upload_time DESC, upload_id DESC) AS pick
        FROM upload_times
    )
    WHERE pick = 1
),
current_daily_rows AS (
    SELECT d.*
    FROM daily_uploads d
    JOIN latest_uploads l USING (source_file, upload_id)
)"""

CURRENT_DAILY_ROWS_SQL = f"WITH {CURRENT_DAILY_ROWS_CTE}\nSELECT * FROM current_daily_rows"

SUPERSEDED_UPLOADS_SQL = f"""WITH {CURRENT_DAILY_ROWS_CTE}
SELECT t.upload_id, t.source_file, t.outlet_id, t.upload_time AS uploaded_at,
       l.upload_id AS replaced_by, l.upload_time AS replaced_at, t.row_count
FROM upload_times t
JOIN latest_uploads l USING (source_file)
WHERE t.upload_id <> l.upload_id"""
