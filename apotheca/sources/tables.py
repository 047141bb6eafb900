"""Readers for the chain's tables and for exported results."""

from __future__ import annotations

import functools
import itertools
import re
import warnings
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from apotheca.sources.schemas import DAILY_UPLOADS, TABLE_SCHEMAS


#: CSV files of up to so many bytes are read whole to find their header.
SMALL_FILE = 1_000_000
#: Spark lists up to 10,000 folders in a task each, which takes longer than the listing itself.
LISTING = "sources.parallelPartitionDiscovery.parallelism"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the chain's Parquet tables with its declared schema.

    The schema is given rather than inferred, so the read plans no extra job
    and later column pruning and filters reach the Parquet scan.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _as_path(encoded: str) -> str:
    """A file as the readers take it: its metadata path decoded once, with characters that would match other names escaped."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(encoded))


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file below ``path``: ``file`` (its encoded path), ``modified`` (in ms) and ``line``.

    Small files are read whole, thousands in a task. For the others, a session of its own
    deals one file to each task and hands over single lines, so a task stops after the first:
    no large file is read beyond its start.
    """

    def read(options: dict[str, str], of_size: Column, **how: bool) -> DataFrame:
        probe = spark.newSession()
        for key, value in {"files.minPartitionNum": "1", "execution.arrow.maxRecordsPerBatch": "1", LISTING: "100", **options}.items():
            probe.conf.set(f"spark.sql.{key}", value)
        files = probe.read.text(path, recursiveFileLookup=True, **how).where(of_size)
        modified = F.unix_millis("_metadata.file_modification_time").alias("modified")
        return files.select(F.col("_metadata.file_path").alias("file"), modified, F.col("value").alias("line"))

    size = F.col("_metadata.file_size")
    whole = read({"files.openCostInBytes": "64k", "files.maxPartitionBytes": "128m"}, size.between(1, SMALL_FILE), wholetext=True)
    small = whole.withColumn("line", F.regexp_extract("line", "^\\uFEFF?([^\r\n]*)", 1))
    single = {"files.openCostInBytes": "1t", "files.maxPartitionBytes": "1t"}
    lines = read(single, size > SMALL_FILE)
    return small.union(lines.mapInArrow(lambda batches: itertools.islice((b for b in batches if b.num_rows), 1), lines.schema))


def files_by_header(spark: SparkSession, path: str, **options: bool) -> list[DataFrame]:
    """The CSV files below a path, read apart by their header line.

    Spark takes the first file's header for all files of one read, so files that order
    their columns differently can't be read together. If all have one header, the folder is
    read as it is, without files that came since; else the driver gets the files' names.
    """
    found = first_lines(spark, path).groupBy("line")
    headers = found.agg(F.min("file").alias("file"), F.max("modified").alias("modified")).collect()
    if len(headers) == 1 and not options:
        columns = spark.read.csv(_as_path(headers[0].file), header=True).schema
        tasks = spark.conf.get(f"spark.sql.{LISTING}")
        spark.conf.set(f"spark.sql.{LISTING}", "100")
        try:
            files = spark.read.schema(columns).csv(path, header=True, recursiveFileLookup=True)
        finally:
            spark.conf.set(f"spark.sql.{LISTING}", tasks)
        return [files.where(F.unix_millis("_metadata.file_modification_time") <= headers[0].modified)]
    grouped = found.agg(F.collect_list("file").alias("files")).orderBy("line").collect() if headers else []
    return [spark.read.csv(sorted(map(_as_path, row.files)), header=True, **options) for row in grouped]


def read_daily_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read daily sales CSV files with a header, matching columns by name; extra columns are kept.

    Without a schema the types are inferred, which costs a pass over the files;
    production runs should pass one. A column that a file lacks is null there.
    """
    parts = []
    for raw in files_by_header(spark, path, **({"inferSchema": True} if schema is None else {})):
        if schema is None:
            parts.append(raw)
            continue
        there = {c.lower() for c in raw.columns}
        parts.append(raw.select(*[(F.col(f"`{f.name}`") if f.name.lower() in there else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema]))
    if not parts:
        return spark.createDataFrame([], schema or StructType())
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name (`` Year `` becomes ``year``)."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_result_csv(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = True) -> DataFrame:
    """Load an exported result folder tolerantly.

    Header names are trimmed and lower-cased, then matched by name to
    ``schema`` and cast to its types; an empty field is null. A missing folder
    gives an empty table of that schema and a warning, unless ``missing_ok`` is
    false.
    """
    try:
        raw = spark.read.options(header=True, inferSchema=False).csv(path)
    except Exception as exc:  # the reader raises an AnalysisException for a missing path
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            warnings.warn(f"result not found, returning an empty table: {path}", stacklevel=2)
            return spark.createDataFrame([], schema)
        raise
    raw = normalize_columns(raw)
    present = set(raw.columns)
    return raw.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def header_key(name: str) -> str:
    """A header as a column key: trimmed, lower-cased, inner spaces as underscores (``Weekday Name``)."""
    return "_".join(name.strip().lower().split())


def read_daily_csv_as_uploads(spark: SparkSession, path: str, outlet_id: int = 0) -> DataFrame:
    """Read daily sales CSV files (one row per day, one column per drug class) into the upload layout.

    Headers are matched by name after :func:`header_key`, so ``Weekday Name``
    feeds ``weekday_name`` and extra columns are ignored. Every cell is read as
    text and the measures are cast, so a bad cell becomes null instead of
    failing the read. Each file is one upload: ``source_file`` is its path as stored,
    ``uploaded_at`` its modification time and ``upload_id`` a hash of both, so
    a file replaced under the same name becomes a later upload of that file.
    Files without an ``outlet_id`` column belong to ``outlet_id``.
    """
    parts = [_as_uploads(raw, outlet_id) for raw in files_by_header(spark, path)]
    return functools.reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], DAILY_UPLOADS)


def _as_uploads(raw: DataFrame, outlet_id: int) -> DataFrame:
    """Rows of files with one header in the upload layout."""
    keyed = raw.select(*[F.col(f"`{c}`").alias(header_key(c)) for c in raw.columns], "_metadata")
    present = set(keyed.columns)

    def text(name: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast("string")

    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    measures = [f.name for f in DAILY_UPLOADS.fields if f.dataType.typeName() == "double"]
    return keyed.select(
        F.xxhash64(F.col("_metadata.file_path"), modified).alias("upload_id"),
        F.try_url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("source_file"),
        modified.alias("uploaded_at"),
        (F.col("outlet_id").try_cast("bigint") if "outlet_id" in present else F.lit(outlet_id).cast("bigint")).alias(
            "outlet_id"
        ),
        text("datum").alias("datum"),
        *[text(m).try_cast("double").alias(m) for m in measures],
        text("year").alias("year_text"),
        text("month").alias("month_text"),
        text("weekday_name").alias("weekday_name"),
    )
