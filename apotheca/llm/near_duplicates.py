"""Find near-duplicate documents with bottom-k sketches, and check every link on full sets.

A document is the set of its five-word shingles. One hash function orders all shingles, and
a document's sketch is its k least ones.

1. Documents with equal sets become one entry.
2. Inverted lists of the rarest retained values join entries into families. Linked entries
   always share such a value, so no link crosses families.
3. Within a family, shared values count the overlap of two sketches, the sketch of their
   union estimates similarity, and the full sets decide. Large families are split into
   blocks, and every pair of blocks is a piece of work of its own. Each piece returns just
   the links that connect its documents.
4. Components of these links are the groups of near duplicates.

Null and empty texts have no shingles and are linked with nothing. Rows with a null id are
left alone. Rows that repeat an id belong to one document and get the same group.

Tables that grow with the documents are joined by shuffles (hint ``merge``) at any size. Spark
would broadcast those of a few million documents, and its driver would hold many at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from apotheca.llm import textscan
from apotheca.llm.components import connected_components
from apotheca.llm.frames import broadcast_if_small, column, free_name, join_few, stored, text_of

SHINGLE = 5
SKETCH = 32
#: Sketches of linked documents share fewer values than :func:`least_shared` in one pair of so many.
MISSED = 10_000_000

#: The longer sketches that are compared within a family, and how far below its mean their
#: overlap may lie: six standard deviations.
FINE_SKETCH, SLACK = 128, 24
BLOCK_DOCS = 1000

_SKETCHED = StructType().add("size", LongType()).add("set_a", LongType()).add("set_b", LongType()).add("sketch", ArrayType(LongType()))


def shingle_sets(block: textscan.Block) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in order; all its words as one if there are fewer than five."""
    found = textscan.words(block, fold=True)
    counts = found.counts(len(block))
    first_of = np.cumsum(counts) - counts
    starts, runs = textscan.windows(found, SHINGLE)
    bounds = np.searchsorted(found.text[starts], np.arange(len(block) + 1))
    sets = []
    for k in range(len(block)):
        own = runs[bounds[k] : bounds[k + 1]]
        if 0 < counts[k] < SHINGLE:
            total = np.zeros(1, np.uint64)
            for h in found.hash[first_of[k] : first_of[k] + counts[k]]:
                total = textscan.mix(total + h)
            own = total
        sets.append(np.unique(own))
    return sets


@F.arrow_udf(_SKETCHED)
def _sketch(texts: pa.Array) -> pa.Array:
    sizes, a, b, sketches = [], [], [], []
    for block in textscan.blocks(texts):
        for own in shingle_sets(block):
            sizes.append(len(own))
            a.append(own.sum(dtype=np.uint64).astype(np.int64))
            b.append(textscan.mix(own + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))
            sketches.append(own[:SKETCH].view(np.int64))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip((sizes, a, b, sketches), kinds)], _SKETCHED.names)


def least_shared(share: int) -> int:
    """How many values two sketches share at least if ``share`` percent of their sets' union is shared.

    Each value of the union's own sketch is shared with that chance. Below some 45 percent,
    linked sketches may share nothing, and candidates can't be found by them.
    """
    p, below = share / 100, 0.0
    for least in range(SKETCH + 1):
        below += math.comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)
        if below * MISSED > 1:
            break
    if not least:
        raise ValueError(f"sketches of {SKETCH} values can't find links of {share} percent")
    return min(least, 12)


def _families(entries: DataFrame, share: int) -> DataFrame:
    """Entries (``rep``) that share a rare retained value with others, and their ``family``.

    If linked sketches of s values share t at least, they share one of the s - t + 1 rarest.
    """
    values = stored(entries.select("rep", "size", F.explode("sketch").alias("value")), "sketch-values")
    shared = values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    kept = F.least("size", F.lit(SKETCH))
    # up to this size a linked partner's sketch is its whole set too
    whole = F.col("size") * 100 <= SKETCH * share
    least = F.when(whole, F.ceil(F.col("size") * share / 100)).otherwise(least_shared(share))
    ranked = values.join(shared.hint("merge"), "value").groupBy("rep", "size").agg(F.array_sort(F.collect_list(F.struct("n", "value"))).alias("rare"))
    alone = kept - F.size("rare")
    prefix = F.slice("rare", 1, F.greatest(kept - least + 1 - alone, F.lit(0)).cast("int"))
    lists = stored(ranked.select("rep", F.explode(prefix).alias("r")).select("rep", "r.value"), "sketch-lists")
    first = lists.groupBy("value").agg(F.min("rep").alias("first"))
    ties = lists.join(first.hint("merge"), "value").select(F.col("rep").alias("a"), F.col("first").alias("b")).distinct()
    others = connected_components(ties)
    return others.select(F.col("a").alias("rep"), F.col("b").alias("family")).union(others.select("b", "b").distinct())


def _work(families: DataFrame) -> DataFrame:
    """Each entry once for every pair of blocks it is compared in: ``low``, ``high`` and its own ``block``."""
    large = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks")).where("blocks > 1")
    sized = families.join(F.broadcast(large), "family", "left").fillna(1, "blocks")
    placed = sized.withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return spread.select("rep", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def _similar(a: np.ndarray, b: np.ndarray, share: int) -> bool:
    """Whether two sets are linked: first by the sketch of their union, then by the full sets."""
    if 100 * min(len(a), len(b)) < share * max(len(a), len(b)):
        return False
    if len(a) > 4 * FINE_SKETCH:
        x, y = a[:FINE_SKETCH], b[:FINE_SKETCH]
        union = np.union1d(x, y)[:FINE_SKETCH]
        both = np.intersect1d(x, y, assume_unique=True)
        if np.isin(union, both, assume_unique=True).sum() * 100 < share * FINE_SKETCH - 100 * SLACK:
            return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= share * (len(a) + len(b) - common)


def connecting_links(sets: list[np.ndarray], blocks: list[int], share: int) -> list[tuple[int, int]]:
    """Links between the sets, as many as it takes to connect all that are linked.

    With two blocks, only sets of different blocks are compared.
    """
    root = np.arange(len(sets))
    sketches = [s[:FINE_SKETCH] for s in sets]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
    _, ids = np.unique(np.concatenate(sketches), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    starts = np.concatenate(([0], np.cumsum(np.bincount(ids))))
    lists, bounds = owner[order], np.concatenate(([0], np.cumsum([len(s) for s in sketches])))
    sizes, block = np.array([len(s) for s in sets]), np.array(blocks)
    mixed, links = len(set(blocks)) > 1, []
    for a in range(len(sets) - 1):
        values = ids[bounds[a] : bounds[a + 1]]
        overlap = np.bincount(np.concatenate([lists[starts[v] : starts[v + 1]] for v in values]), minlength=len(sets))
        small, large = np.minimum(sizes, sizes[a]), np.maximum(sizes, sizes[a])
        least = share * np.minimum(small, FINE_SKETCH) / 100 - np.where(large > FINE_SKETCH, SLACK, 0)
        near = (overlap >= np.maximum(least, 1)) & (root != root[a]) & (100 * small >= share * large)
        near[: a + 1] = False
        if mixed:
            near &= block != block[a]
        found = np.flatnonzero(near)
        for b in found[np.argsort(-overlap[found], kind="stable")].tolist():
            if root[a] != root[b] and _similar(sets[a], sets[b], share):
                links.append((a, b))
                root[root == root[b]] = root[a]
    return links


def _links(work: DataFrame, share: int) -> DataFrame:
    """Verified links ``a``, ``b`` from rows of one (family, low, high) after another."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        piece, reps, blocks, sets = None, [], [], []

        def linked() -> pa.RecordBatch:
            pairs = connecting_links(sets, blocks, share) if len(sets) > 1 else []
            return pa.RecordBatch.from_pylist([{"a": reps[a], "b": reps[b]} for a, b in pairs], schema)

        for batch in batches:
            family, low, high, rep, block = (batch.column(k).to_pylist() for k in range(5))
            texts = (own for part in textscan.blocks(batch.column(5)) for own in shingle_sets(part))
            for key, r, b, own in zip(zip(family, low, high), rep, block, texts):
                if key != piece:
                    yield linked()
                    piece, reps, blocks, sets = key, [], [], []
                reps.append(r)
                blocks.append(b)
                sets.append(own)
        yield linked()

    keys = ("family", "low", "high")
    ordered = work.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.select(*keys, "rep", "block", "text").mapInArrow(read, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """Each document's ``n_shingles``, its group's least id as ``component_id``, and ``kept``.

    ``kept`` marks the one document of each group that stays. ``similarity`` is the least
    Jaccard similarity of a link, in whole percents.
    """
    share = round(100 * similarity)
    own: Column = column(docs, doc_id).cast("long").alias("doc_id")
    sketched = stored(docs.select(own, _sketch(column(docs, text)).alias("s")).select("doc_id", "s.*"), "sketches")
    known = sketched.where("size > 0 and doc_id is not null")
    entries = stored(known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.max("size").alias("size"), F.max("sketch").alias("sketch")), "shingle-sets")
    work = stored(_work(_families(entries, share)), "near-duplicate-work")
    texts = docs.select(column(docs, doc_id).cast("long").alias("rep"), text_of(docs, text).alias("text"))
    groups = connected_components(_links(join_few(texts, work, "rep"), share))
    named = entries.join(groups.withColumnRenamed("a", "rep").hint("merge"), "rep", "left").select("set_a", "set_b", F.coalesce("b", "rep").alias("group"))
    found = sketched.join(named.hint("merge"), ["set_a", "set_b"], "left")
    component = F.when(F.col("size") > 0, F.col("group")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of near duplicates, with its columns as they were."""
    gone = free_name(docs, "_gone")
    dropped = near_duplicates(docs, doc_id, **options).where(~F.col("kept")).select(F.col("doc_id").alias(gone)).distinct()
    dropped = broadcast_if_small(stored(dropped, "near-duplicates"))
    return docs.join(dropped, column(docs, doc_id).cast("long") == F.col(gone), "left_anti")
