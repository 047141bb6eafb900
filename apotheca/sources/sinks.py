"""Sinks: Parquet tables replaced whole, CSV exports, and SQL registration."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> None:
    """Replace the whole Parquet table at ``path``.

    The write is an overwrite, so a rerun on the same input leaves the same
    table. ``partition_by`` lays the table out for partition pruning.
    ``sort_by`` sorts rows within each write task (no shuffle), so the Parquet
    min/max statistics of those columns let readers skip row groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        # A static overwrite replaces every partition, even under dynamic mode.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header and every value quoted; null is an empty field."""
    (
        df.write.mode("overwrite")
        .options(header=True, quoteAll=True, nullValue="", emptyValue='""')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def register_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Expose Parquet tables as temporary views named after them, for ad hoc SQL."""
    frames = {}
    for name, path in paths.items():
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames


def publish_table(df: DataFrame, database: str, name: str, folder: str) -> DataFrame:
    """Replace a lasting catalog table, stored below ``folder``, and return it as any session reads it."""
    spark = df.sparkSession
    path, table = f"{folder.rstrip('/')}/{name}", f"`{database}`.`{name}`"
    write_table(df, path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")  # an existing table may lie in another folder
    spark.catalog.refreshTable(table)
    return spark.table(table)


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: its position from 1, its type, and how many rows hold a value."""
    described = []
    for name, df in tables.items():
        columns = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(at).alias("position"),
                F.lit(field.dataType.simpleString()).alias("column_type"),
                F.count(F.col(f"`{field.name}`")).alias("non_null_rows"),
            )
            for at, field in enumerate(df.schema, 1)
        ]
        described.append(df.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return functools.reduce(DataFrame.unionByName, described)
