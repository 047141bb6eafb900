"""Joins of detail rows against per-key summaries (one row per outlet, file, day or class).

A summary is written to the shared checkpoint folder and read back before the
join. The read-back relation carries its size on disk, so the planner's own
size check decides the strategy: under ``spark.sql.autoBroadcastJoinThreshold``
the summary is broadcast and the detail rows stream through a hash join
without any shuffle; above it the planner uses a shuffle join, where adaptive
execution splits skewed keys. The write also cuts the summary's lineage, so the
aggregation behind it runs once, and survives the loss of executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.session import new_run_dir


def materialize(summary: DataFrame, purpose: str = "summary") -> DataFrame:
    """Write ``summary`` under the shared checkpoint folder and return it read back."""
    spark = summary.sparkSession
    path = new_run_dir(spark, purpose)
    summary.write.parquet(path)
    return spark.read.parquet(path)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    written: bool = False,
) -> DataFrame:
    """Join detail rows to a per-key summary, materialised first unless ``written`` says it is a table already.

    With no keys the summary must be a single row: its columns are attached to
    every row as a scalar subquery, which fails if it ever holds more rows.
    """
    small = summary if written else materialize(summary)
    if not on:
        packed = small.select(F.struct(*small.columns).alias("_row")).scalar()
        return rows.withColumns({c: packed[c] for c in small.columns})
    return rows.join(small, list(on), how)
