"""Mix sources to target weights by Poisson replication.

Each document of a source is repeated a Poisson-distributed number of times, whose mean is
the source's target share of the output over its share of the input. The number is the
inverse of the distribution at a hash of the document and a seed, so a lost task draws
the same numbers again. The copies are then spread over all partitions in random order.

Sources without a weight get none of the output. A null source is a source of its own.
Rows that repeat in every column draw the same number.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from apotheca.llm.frames import column, free_name, stored


@functools.lru_cache(1024)
def _cumulative(mean: float) -> np.ndarray:
    """P(count <= k) for k from the first count that matters, and that count in front."""
    low = max(0, int(mean - 12 * math.sqrt(mean) - 12))
    high = int(mean + 12 * math.sqrt(mean) + 24)
    terms = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(low, high)]
    return np.append(float(low), np.cumsum(terms))


def invert_poisson(mean: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The least count whose cumulative probability reaches ``chance``, for each pair."""
    counts = np.zeros(len(mean), np.int64)
    for value in np.unique(mean[mean > 0]):
        rows = mean == value
        low, *steps = _cumulative(float(value))
        counts[rows] = int(low) + np.searchsorted(steps, chance[rows], "left")
    return counts


@F.arrow_udf(LongType())
def _copies(mean: pa.Array, chance: pa.Array) -> pa.Array:
    return pa.array(invert_poisson(mean.fill_null(0.0).to_numpy(False), chance.to_numpy(False)))


def _chance(seed: int, *parts: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def tempered_weights(docs: DataFrame, by: str = "source", power: float = 0.5) -> DataFrame:
    """Weights (``source``, ``weight``) that flatten the mix: shares of the rows to a power under 1."""
    rows = docs.groupBy(column(docs, by).alias("source")).agg(F.count("*").alias("rows"))
    return rows.select("source", F.pow(F.col("rows").cast("double"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, by: str = "source", size: float = 1.0, seed: int = 17, copy: str | None = None) -> DataFrame:
    """Repeat documents so that sources have their target shares, in global random order.

    ``weights`` has a row (source, weight) for each source; weights need not add up to 1.
    The output has about ``size`` times the rows of the input. ``copy`` names an optional
    column that numbers the copies of a document from 1.
    """
    there = docs.groupBy(column(docs, by).alias("source")).agg(F.count("*").alias("rows"))
    rates = there.join(weights.withColumnsRenamed({"source": "of"}), F.col("source").eqNullSafe(F.col("of")))
    total = rates.agg(F.sum("rows").alias("all_rows"), F.sum("weight").alias("all_weight"))
    mean = F.lit(size) * F.col("weight") / F.col("all_weight") * F.col("all_rows") / F.col("rows")
    of, rate, number, place = (free_name(docs, n) for n in ("_of", "_rate", "_copy", "_place"))
    rates = stored(rates.crossJoin(total).select(F.col("source").alias(of), mean.alias(rate)), "mixing-rates")

    key = [column(docs, c) for c, kind in docs.dtypes if not kind.startswith(("map", "variant"))]
    drawn = docs.withColumn(place, F.xxhash64(*key)).join(rates, column(docs, by).eqNullSafe(F.col(of)))
    times = _copies(F.col(rate), _chance(seed, F.col(place))).cast("int")
    spread = (
        drawn.withColumn(number, times)
        .where(F.col(number) > 0)
        .withColumn(number, F.explode(F.sequence(F.lit(1), F.col(number))))
        .withColumn(place, F.xxhash64(F.lit(seed + 1), F.col(place), F.col(number)))
    )
    shuffled = spread.repartition(F.col(place)).sortWithinPartitions(place)
    kept = [column(shuffled, c) for c in docs.columns if c != copy]
    return shuffled.select(*kept, *([F.col(number).alias(copy)] if copy else []))
