"""Report announced files whose upload doesn't follow in time.

Announcements and uploads are two streams, joined by file name within a span of time. An
announcement without a partner leaves the outer join once both streams have passed the end
of its span, so a report never has to be taken back. Both sides' state is dropped at the
same time: nothing is kept longer than twice the allowed delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.operators.arrivals import DECODED_ARRIVALS_CTE, decode_arrivals


def _instant(wall_clock: str) -> Column:
    """A time without zone as a timestamp that no change of clocks shifts; watermarks need one."""
    return F.concat(F.col(wall_clock).cast("string"), F.lit("Z")).cast("timestamp")


def overdue_uploads(notifications: DataFrame, uploads: DataFrame, hours: int = 24, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Announcements without an upload of that file within ``hours`` before or after them.

    Both inputs are streams in time order. The result grows while they go on; a row appears
    once both have passed its ``overdue_at``.
    """
    span = F.expr(f"interval {hours} hours")
    announced = (
        decode_arrivals(notifications)
        .where((F.col("bucket") == config.main_bucket) & F.col("object_key").isNotNull())
        .select("notification_id", "record_index", F.col("object_key").alias("source_file"), "received_at", _instant("received_at").alias("announced"))
        .withWatermark("announced", "0 seconds")
    )
    # an upload's rows share its file and time, and one of them is enough
    arrived = uploads.select(F.col("source_file").alias("uploaded_file"), _instant("uploaded_at").alias("uploaded")).withWatermark("uploaded", "0 seconds")
    arrived = arrived.dropDuplicates(["uploaded_file", "uploaded"])
    near = (F.col("uploaded") >= F.col("announced") - span) & (F.col("uploaded") <= F.col("announced") + span)
    joined = announced.join(arrived, (F.col("source_file") == F.col("uploaded_file")) & near, "left_outer")
    overdue = joined.where("uploaded_file is null")
    return overdue.select("notification_id", "record_index", "source_file", "received_at", (F.col("received_at") + span).alias("overdue_at"))


def start_overdue_reports(notifications: DataFrame, uploads: DataFrame, path: str, checkpoint_dir: str, available_now: bool = False, **options) -> StreamingQuery:
    """Append overdue announcements to the Parquet table at ``path``, each once, restarts included."""
    writer = overdue_uploads(notifications, uploads, **options).writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# Reference SQL (DuckDB) over both tables as they are after the streams, from ``decoded_arrivals``.
OVERDUE_UPLOADS_SQL = f"""WITH {DECODED_ARRIVALS_CTE}
SELECT notification_id, record_index, object_key AS source_file, received_at, received_at + INTERVAL 24 HOUR AS overdue_at
FROM decoded_arrivals a
WHERE bucket = 'rx-landing-zone' AND object_key IS NOT NULL
  AND received_at + INTERVAL 24 HOUR < least((SELECT max(received_at) FROM arrival_notifications), (SELECT max(uploaded_at) FROM daily_uploads))
  AND NOT EXISTS (SELECT 1 FROM daily_uploads u WHERE u.source_file = a.object_key
                  AND u.uploaded_at BETWEEN a.received_at - INTERVAL 24 HOUR AND a.received_at + INTERVAL 24 HOUR)"""
