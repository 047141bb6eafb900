"""Tables published together, one version after another.

A version is a list of folders: for each table, and each part of it, the folders that hold
its rows. The data is written first, into new folders that no reader knows. Then the list is
written as one small file, whose appearance is the switch: readers see all of a version or
nothing of it. A run that fails before leaves the last version as it is. Nothing is ever
overwritten, so every earlier version stays readable by its number.

A version may take over folders of the one before. Jobs that change a few parts of a table
write these parts alone.

One writer at a time is assumed, as with any job that replaces a table. Old folders stay
until a retention policy on the storage clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WHOLE = ""
_LIST = "version long, writer string, table_name string, part string, folder string, schema string"


@dataclass(frozen=True)
class Version:
    """What one version consists of: folders by table and part. Version 0 is empty."""

    number: int = 0
    writer: str = ""
    parts: Mapping[str, Mapping[str, tuple[str, ...]]] = field(default_factory=dict)
    schemas: Mapping[str, str] = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """One of the version's tables, or only the given parts of it."""
        held = self.parts[name]
        folders = [f for part in (held if parts is None else parts) for f in held.get(part, ())]
        schema = StructType.fromDDL(self.schemas[name])
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def new_folder(root: str) -> str:
    """A folder for rows of the next version. No reader sees it before its version is switched on."""
    return f"{root.rstrip('/')}/data/{uuid.uuid4().hex}"


def _lists(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LIST).parquet(f"{root.rstrip('/')}/versions")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], _LIST)


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """The finished versions, oldest first."""
    return [r.version for r in _lists(spark, root).select("version").distinct().orderBy("version").collect()]


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """The newest finished version, or the one of that number."""
    lists = _lists(spark, root)
    wanted = F.lit(number) if number is not None else lists.agg(F.max("version").alias("version")).scalar()
    rows = lists.where(F.col("version") == wanted).orderBy("table_name", "part", "folder").collect()
    if not rows:
        if number is not None:
            raise LookupError(f"no version {number} in {root}")
        return Version()
    parts: dict[str, dict[str, tuple[str, ...]]] = {}
    for r in rows:
        held = parts.setdefault(r.table_name, {})
        if r.folder is not None:
            held[r.part] = (*held.get(r.part, ()), r.folder)
    return Version(rows[0].version, rows[0].writer, parts, {r.table_name: r.schema for r in rows})


def switch_to(
    spark: SparkSession, root: str, before: Version, parts: Mapping[str, Mapping[str, Iterable[str]]], schemas: Mapping[str, StructType], writer: str = ""
) -> Version:
    """Make these folders the version after ``before``. Their rows must have been written."""
    number = before.number + 1
    rows = [
        (number, writer, name, part, folder, schemas[name].toDDL())
        for name, held in parts.items()
        for part, folders in (held or {WHOLE: ()}).items()
        for folder in (tuple(folders) or (None,))
    ]
    # one file: it is there as a whole, or not at all
    spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/versions")
    return read_version(spark, root, number)


def write_parts(df: DataFrame, folder: str, part: str) -> dict[str, tuple[str, ...]]:
    """Write one folder per value of the text column ``part``, which isn't stored; return the folders by value.

    Rows of one value share few files, and a value with many rows is split over several tasks.
    """
    df.hint("rebalance", part).write.partitionBy(part).parquet(folder)
    # the folders' names tell the values: no data is read
    values = df.sparkSession.read.schema(df.schema).parquet(folder).select(part).distinct().collect()
    return {r[0]: (f"{folder}/{part}={r[0]}",) for r in values}


def publish_version(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], writer: str = "") -> Version:
    """Write whole tables in the given order, then switch to them together."""
    before, base = read_version(spark, root), new_folder(root)
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}")
    return switch_to(spark, root, before, {n: {WHOLE: (f"{base}/{n}",)} for n in tables}, {n: df.schema for n, df in tables.items()}, writer)
