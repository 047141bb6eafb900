"""Keep the published tables current as uploaded files land.

A day's performance flag depends on its outlet's whole history, and so does the gate. One
new file can therefore change any row of its outlet, but no row of another one. Outlets are
dealt into groups, and each micro-batch recomputes only the groups it touches: those of its
own outlets, and those where an earlier upload of one of its files lies. The new folders of
these groups replace the old ones in the next version of the published tables
(:mod:`apotheca.sources.versions`); the other groups are taken over as they are.

The version also lists the upload rows received so far, so a batch that fails leaves no
trace, and one that is replayed after its version was switched on does nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.joins import join_summary
from apotheca.operators.trends import mom_trends, monthly_summary
from apotheca.plans.daily_job import daily_frames
from apotheca.sources.schemas import DAILY_UPLOADS
from apotheca.sources.versions import WHOLE, new_folder, read_version, switch_to, write_parts

OUTLET_GROUPS = 64
#: A group's received rows are rewritten as one folder once they lie in more than this.
MOST_FOLDERS = 16
_UPLOADS = "source_file string, upload_id long, outlet_group string, upload_time timestamp_ntz"


def outlet_group(outlet_id: Column, groups: int = OUTLET_GROUPS) -> Column:
    return F.pmod(F.xxhash64(outlet_id), F.lit(groups)).cast("string")


def batch_log_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/batch_log"


def published_table(spark: SparkSession, out_dir: str, name: str, version: int | None = None) -> DataFrame:
    """A published table after the last batch, or as it was in an earlier version."""
    return read_version(spark, out_dir, version).table(spark, name)


def read_received(spark: SparkSession, out_dir: str) -> DataFrame:
    """All upload rows received so far, in the upload layout."""
    return read_version(spark, out_dir).table(spark, "received")


def refresh_batch(batch: DataFrame, batch_id: int, out_dir: str, config: PortfolioConfig = PHARMACY, stream: str = "", groups: int = OUTLET_GROUPS) -> None:
    """Add one micro-batch of upload rows and republish the groups of outlets that it touches."""
    spark, writer, keys = batch.sparkSession, f"{stream}#{batch_id}", ("outlet_id",)
    before = read_version(spark, out_dir)
    if before.writer == writer:
        return
    base, group = new_folder(out_dir), outlet_group(F.col("outlet_id"), groups).alias("outlet_group")

    fresh = write_parts(batch.select(*DAILY_UPLOADS.fieldNames(), group), f"{base}/received", "outlet_group")
    stored = spark.read.schema(DAILY_UPLOADS).parquet(*[f for folders in fresh.values() for f in folders]) if fresh else spark.createDataFrame([], DAILY_UPLOADS)
    stored.groupBy("source_file", "upload_id", group).agg(F.max("uploaded_at").alias("upload_time")).write.parquet(f"{base}/uploads")
    log = stored.groupBy("source_file").agg(F.count("*").alias("rows"))
    log.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "source_file", "rows").write.mode("overwrite").parquet(f"{batch_log_path(out_dir)}/batch_id={batch_id}")

    # One narrow row per upload ever received tells which upload of a file counts, whichever outlet sent it.
    folders = [*before.parts.get("uploads", {}).get(WHOLE, ()), f"{base}/uploads"]
    uploads = spark.read.schema(_UPLOADS).parquet(*folders)
    touched = sorted(r[0] for r in uploads.join(stored.select("source_file").distinct(), "source_file", "left_semi").select("outlet_group").distinct().collect())
    latest = uploads.groupBy("source_file").agg(F.max_by("upload_id", F.struct("upload_time", "upload_id")).alias("upload_id"))
    if len(folders) > MOST_FOLDERS:
        uploads.write.parquet(f"{base}/all_uploads")
        folders = [f"{base}/all_uploads"]

    received = {**before.parts.get("received", {})}
    for name, own in fresh.items():
        received[name] = (*received.get(name, ()), *own)
    rows = spark.read.schema(DAILY_UPLOADS).parquet(*[f for name in touched for f in received[name]]) if touched else stored
    crowded = [name for name in touched if len(received[name]) > MOST_FOLDERS]
    if crowded:
        received |= write_parts(rows.select("*", group).where(F.col("outlet_group").isin(crowded)), f"{base}/all_received", "outlet_group")

    current = join_summary(rows, latest, ["source_file", "upload_id"], "left_semi").select(*DAILY_UPLOADS.fieldNames())
    frames = daily_frames(current, config, keys, current_rows=current)
    parts = {"received": received, "uploads": {WHOLE: folders}}
    schemas = {"received": DAILY_UPLOADS, "uploads": uploads.schema}

    def publish(name: str, df: DataFrame) -> DataFrame:
        """Replace the touched groups of one table; return their rows read back."""
        schemas[name] = df.schema
        new = write_parts(df.select("*", group), f"{base}/{name}", "outlet_group")
        parts[name] = {g: f for g, f in before.parts.get(name, {}).items() if g not in touched} | new
        return spark.read.schema(df.schema).parquet(*[f for own in new.values() for f in own]) if new else spark.createDataFrame([], df.schema)

    publish("quality_report", frames.report)
    daily = publish("daily_enriched", frames.published)
    monthly = publish("monthly_summary", monthly_summary(daily, keys, config))
    publish("mom_trends", mom_trends(monthly, keys, config))
    switch_to(spark, out_dir, before, parts, schemas, writer)


def start_refresh_on_arrival(
    uploads_stream: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    config: PortfolioConfig = PHARMACY,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the refresh stream over a streaming DataFrame of upload rows.

    ``uploads_stream`` is any stream in the upload layout, read with an explicit schema
    (files landing in a folder, a message bus). :func:`published_table` reads the tables,
    and ``batch_log/`` holds each batch's id with the files it held.
    """
    writer = (
        uploads_stream.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, out_dir, config, checkpoint_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def batch_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per processed micro-batch and file it held, with the file's row count in the batch."""
    return spark.read.parquet(batch_log_path(out_dir)).select("batch_id", "source_file", "rows")
