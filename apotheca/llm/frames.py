"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from apotheca.session import new_run_dir


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't use yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def longs(*names: str) -> StructType:
    """A struct of 64-bit integers. Built without a session, so workers can import it."""
    kind = StructType()
    for name in names:
        kind.add(name, LongType())
    return kind


def column(df: DataFrame, name: str) -> Column:
    """The column called exactly ``name``, dots and spaces included."""
    return df["`" + name.replace("`", "``") + "`"]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the cluster's shared folder and read it back.

    Later steps then start from files that outlive a lost executor, and don't repeat the
    work that led to the table.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few of them.

    Beyond that the table stays as it is, and joins shuffle both sides.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table


def text_of(df: DataFrame, name: str) -> Column:
    """A text column with nulls as empty texts."""
    return F.coalesce(column(df, name).cast("string"), F.lit(""))


def _bits(hashes: DataFrame, name: str, bits: int) -> DataFrame:
    """The words of such a bitmap as :func:`bitmap_of` returns that aren't zero: ``word`` and ``bits``."""
    bit = F.expr(f"{name} & {(1 << bits) - 1}")
    words = hashes.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast({name} & 63 as int))").alias("bit"))
    return words.groupBy("word").agg(F.bit_or("bit").alias("bits"))


def bitmap_of(hashes: DataFrame, name: str, bits: int) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits with one set for the low bits of each hash; its size never depends on the data."""
    found = _bits(hashes, name, bits).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def join_few(rows: DataFrame, few: DataFrame, key: str, bits: int = 23) -> DataFrame:
    """Join wide rows with a table that names few of them, however long that table is.

    Every task first drops rows by a bitmap of ``2 ** bits`` bits, so only those that ``few``
    names, and some that share a bit with them, are shuffled.
    """
    wanted = _bits(few.select(F.xxhash64(key).alias("h")), "h", bits)
    hashed = F.xxhash64(rows[key])
    word = F.shiftright(hashed.bitwiseAND((1 << bits) - 1), 6)
    there = F.getbit("bits", hashed.bitwiseAND(63).cast("int")) == 1
    near = rows.join(F.broadcast(wanted), (word == F.col("word")) & there, "left_semi")
    return near.join(few.hint("merge"), key)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may be one of those that the bitmap was made of."""
    bit = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
