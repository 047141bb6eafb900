"""Draw the documents whose wording is closest to a target collection.

Runs of one to three words are hashed into a fixed number of buckets. How much more often
the target uses a bucket than the corpus does is that bucket's gain, and a document's
weight is the sum over its runs. Random keys of the Gumbel distribution are added, so the
highest scores are a draw without replacement in proportion to the weights' exponentials.

The draw needs no global sort: scores are written once, the lowest score that still gets in
is found by bisection with exact counts, and only the drawn rows are sorted, by ranges.

Null text counts as empty. Documents with few words, repeated rows and null ids are scored
like any other; ids must be whole numbers, and a null id ranks after all others.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from apotheca.llm.frames import column, longs, stored, text_of

BUCKETS = 10_000
LONGEST_RUN = 3
PIECE_BYTES = 1 << 20
#: Limits whose rows one job counts: 15 of them take the place of four bisection steps.
LIMITS = 15

#: A-Z become a-z; all ASCII characters but letters and digits become spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: str, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """The text's word count and the bucket of every run, repeats included, a bounded piece at a time.

    A checksum of ``a b`` is that of ``a`` carried on over `` b``, so every word is read once per run length.
    """
    raw = text.encode("utf-8", "replace").translate(_WORD_BYTES)
    at, before = 0, []
    while at < len(raw):
        end = len(raw) if at + PIECE_BYTES >= len(raw) else raw.find(b" ", at + PIECE_BYTES)
        end = len(raw) if end < 0 else end
        fresh = raw[at:end].split()
        found, old, at = [*before, *fresh], len(before), end
        sums = list(map(zlib.crc32, found))
        parts, spaced = [sums[old:]], [b" " + w for w in found]
        for length in range(2, LONGEST_RUN + 1):
            sums = list(map(zlib.crc32, spaced[length - 1 :], sums))
            parts.append(sums[max(0, old - length + 1) :])
        before = found[-(LONGEST_RUN - 1) :]
        many = sum(map(len, parts))
        yield len(fresh), np.fromiter(itertools.chain(*parts), np.int64, many) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs over all texts. One row per bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, found in feature_buckets(value.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int64()), pa.array(total[there], pa.int64())], ["bucket", "n"])

    counted = docs.select(text_of(docs, text).alias("text")).mapInArrow(count, longs("bucket", "n"))
    result = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target, size = float(corpus.sum()), float(target.sum()), len(corpus)
    ratio = lambda s, t: (t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def random_key(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


def score_documents(docs: DataFrame, gains: np.ndarray, text: str = "text", doc_id: str = "doc_id", seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight and score."""
    names = ("n_words", "n_features", "weight")

    @F.arrow_udf(longs(*names))
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, value in zip(rows, texts):
            for words, found in feature_buckets(value.as_py(), len(gains)):
                row += (words, len(found), gains[found].sum())
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in rows.T], list(names))

    weighed = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), weigh(text_of(docs, text)).alias("w"))
    return weighed.select("doc_id", "w.*", (F.col("w.weight") + random_key(F.col("doc_id"), seed)).alias("score"))


def _highest_with(rows: DataFrame, value: Column, needed: int) -> tuple[int, int]:
    """The highest limit that at least ``needed`` of the rows reach, and how many lie above it."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low < high:
        limits = sorted({low + 1 + (high - low - 1) * k // (LIMITS - 1) for k in range(LIMITS)})
        reached = rows.agg(*[F.count_if(value >= limit) for limit in limits]).first()
        for limit, count in zip(limits, reached):
            if count < needed:
                high, above = limit - 1, count
                break
            low = limit
    return low, above


def rank_highest(scored: DataFrame, count: int, eligible: Column) -> DataFrame:
    """Add ``rank``, from 1, to the ``count`` eligible rows of the highest score, and null to all others.

    Ties go to smaller doc_id. ``scored`` must be a stored table, as it is read several times.
    The cutoff is found by counting alone. The rows above it are dealt by ranges of their
    order, and each range is numbered from the sizes of those before it.
    """
    able = scored.where(eligible)
    if count <= 0 or (there := able.count()) == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    score, early = F.col("score"), F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63)))
    least, above = _highest_with(able, score, min(count, there))
    tied = able.where(score == least)
    least_early, _ = _highest_with(tied, early, min(count - above, tied.count()))
    drawn = F.coalesce(eligible, F.lit(False)) & ((score > least) | ((score == least) & (early >= least_early)))

    order = (score.desc(), early.desc())
    dealt = scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn("place", F.monotonically_increasing_id()), "drawn")  # range in the upper bits, row in the lower 33
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(before), "part").select(*scored.columns, rank.alias("rank"))
    # equal rows at the cutoff can't be told apart by counting: only as many as are wanted keep their rank
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= count, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, text: str = "text", doc_id: str = "doc_id", seed: int = 42
) -> DataFrame:
    """Score every document against the texts of ``target`` and rank the drawn ones.

    ``percent`` of the documents with at least ``least_words`` words are drawn. Returns one
    narrow row per document: doc_id, n_words, n_features, weight, score and rank.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = stored(score_documents(docs, gains, text, doc_id, seed), "scores")
    able = F.col("n_words") >= least_words
    return rank_highest(scored, percent * scored.where(able).count() // 100, able)
