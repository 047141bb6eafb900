"""Remove every passage of 100 bytes or more that occurred earlier in the corpus.

Equal passages must meet in one shard, wherever they are. Every 100-byte string has an
anchor, the 24 bytes in it with the least hash, and strings that follow each other mostly
share theirs. Each run of strings with one anchor is a piece, and the anchor's hash names
its shard. Anchors that occur once in the corpus are left out by a bitmap of fixed size;
where it is crowded, more pieces travel and the result is the same.

A phrase that stands amid ever different text would bring all its pieces to one shard. The
strings of such a crowded anchor are dealt out one by one, by a hash of the whole string.
Crowded anchors are known by a bitmap too; one taken for crowded by chance loses no match.

A shard keeps the earliest of equal pieces. It sorts the suffixes of the rest by induced
sorting; permuted common prefixes of 100 bytes show which strings are equal, and all but
the earliest are removed.

Texts are UTF-8 bytes; null and empty texts lose nothing. Rows that repeat an id belong to
one document, and rows with a null id are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from apotheca.llm import textscan
from apotheca.llm.frames import bitmap_of, column, in_bitmap, stored, text_of
from apotheca.llm.suffix_array import permuted_common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 24
FILTER_BITS = 27
CROWD_BITS = 24
SHARD_BYTES = 1 << 20
CROWD = 8192  # different pieces of one anchor that are too many for a shard
SAMPLED = 8  # one document in so many shows whether an anchor's pieces differ
_PLACE = np.uint64((1 << 24) - 1)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on, built from ever longer parts."""
    h = textscan._BYTE_VALUES[data]
    for step in (1, 2, 4):
        h = textscan.mix(h[:-step] * np.uint64(2 * step + 1) + h[step:])
    return textscan.mix(h[:-16] * np.uint64(31) + textscan.mix(h[8:-8] * np.uint64(37) + h[16:]))


def pieces(block: textscan.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor hash of each piece; pieces of one text overlap by 99 bytes."""
    n = len(block.data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    hashes = _anchor_hashes(block.data)
    least = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    for step in (1, 2, 4, 8, 16, 32, LENGTH - ANCHOR + 1 - 64):
        least = np.minimum(least[:-step], least[step:])
    edges = np.zeros(n + 1, np.int64)  # strings that reach into the next text don't count
    for text_end in block.offsets[1:-1]:
        edges[min(n, max(0, text_end - LENGTH + 1))] += 1
        edges[min(n, text_end)] -= 1
    inside = np.cumsum(edges[:n]) == 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:n] != least[: n - 1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    start, end = np.flatnonzero(new), np.flatnonzero(last) + LENGTH
    anchor = start + ((least[start] - start.astype(np.uint64)) & _PLACE).astype(np.int64)
    return start, end, hashes[anchor]


def _earliest(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the earliest row of each key, and of rows that stand later than it."""
    order = np.lexsort((start, doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earliest, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earliest[order] = new
    later[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return earliest, later


def repeated_strings(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans (document, start, end) of 100-byte strings in the pieces that have an earlier copy there."""
    sizes = np.array([len(t) for t in texts])
    joined = b"\0".join(texts)
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.append(np.frombuffer(joined, np.uint8).astype(np.int64) + 1, 0)
    order = suffix_array(symbols)[1:]
    shared = permuted_common_prefixes(joined, order)
    group = np.cumsum(shared[order] < LENGTH)
    piece = np.searchsorted(begins, order, "right") - 1
    whole = order + LENGTH <= begins[piece] + sizes[piece]
    at, group, piece = order[whole], group[whole], piece[whole]
    _, later = _earliest([group], doc[piece], start[piece] + at - begins[piece])
    gone = np.sort(at[later])
    for run in np.split(gone, np.flatnonzero(np.diff(gone) != 1) + 1) if len(gone) else []:
        k = int(np.searchsorted(begins, run[0], "right") - 1)
        offset = int(start[k] - begins[k])
        yield int(doc[k]), int(run[0]) + offset, int(run[-1]) + offset + LENGTH


_PIECE = pa.schema([("shard", pa.int64()), ("print", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("piece", pa.binary())])
_SPAN = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _repeated_anchors(texts: DataFrame, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the anchors that occur at least twice, and of the crowded ones."""

    @F.arrow_udf(ArrayType(LongType()))
    def anchors(column: pa.Array) -> pa.Array:
        found = []
        for block in textscan.blocks(column):
            start, _, hashes = pieces(block)
            found += np.split(hashes.view(np.int64), np.searchsorted(start, block.offsets[1:-1]))
        return pa.array(found, pa.list_(pa.int64()))

    counted = texts.select(F.explode(anchors("text")).alias("h")).groupBy("h").agg(F.count("*").alias("n")).where("n > 1")
    twice = stored(counted, "repeated-anchors")
    frequent = bitmap_of(twice.where(F.col("n") > crowd), "h", CROWD_BITS)
    return bitmap_of(twice, "h", FILTER_BITS), _crowded(texts, frequent, crowd) if frequent.any() else frequent


def _crowded(texts: DataFrame, frequent: np.ndarray, crowd: int) -> np.ndarray:
    """Those of the frequent anchors whose pieces differ; copies of one piece take no room in a shard."""
    wanted = texts.sparkSession.sparkContext.broadcast(frequent)

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textscan.blocks(batch.column(0)):
                start, end, hashes = pieces(block)
                there = in_bitmap(wanted.value, hashes)
                prints = textscan._hashes(block.data, start[there], end[there])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[there].view(np.int64)), pa.array(prints.view(np.int64))], ["h", "print"])

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    kinds = sample.mapInArrow(differing, "h long, print long").distinct().groupBy("h").agg(F.count("*").alias("n"))
    return bitmap_of(kinds.where(F.col("n") > crowd // SAMPLED), "h", CROWD_BITS)


def _single_strings(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every 100-byte string of some pieces: which piece it is of, and where it starts."""
    sizes = end - start - LENGTH + 1
    piece = np.repeat(np.arange(len(start)), sizes)
    return piece, start[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _cut_pieces(texts: DataFrame, crowd: int) -> DataFrame:
    """Pieces with repeated anchors. Later copies within a block need no bytes: they are removed whole."""
    repeated = texts.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, crowd))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowded = repeated.value
        for batch in batches:
            row = 0
            for block in textscan.blocks(batch.column(1)):
                ids = batch.column(0).slice(row, len(block)).to_numpy(False)
                row += len(block)
                start, end, hashes = pieces(block)
                there = in_bitmap(bitmap, hashes)
                start, end, hashes = start[there], end[there], hashes[there]
                if not len(start):
                    continue
                alone = in_bitmap(crowded, hashes)
                if alone.any():
                    piece, at = _single_strings(start[alone], end[alone])
                    anchors = hashes[alone][piece]
                    start, end = np.append(start[~alone], at), np.append(end[~alone], at + LENGTH)
                    hashes = np.append(hashes[~alone], textscan.mix(anchors + textscan._hashes(block.data, at, at + LENGTH)))
                alone = np.arange(len(start)) >= np.count_nonzero(~alone)
                text = np.searchsorted(block.offsets, start, "right") - 1
                doc, own = ids[text], start - block.offsets[text]
                prints = textscan._hashes(block.data, start, end)
                earliest, later = _earliest([prints, hashes], doc, own)
                raw = block.data.tobytes()
                end_of = np.where(alone, start, end)  # a single string is told by its hashes and needs no bytes
                bytes_of = [raw[a:b] if e else None for a, b, e in zip(start.tolist(), end_of.tolist(), earliest.tolist())]
                shard = np.where(later, doc, hashes.view(np.int64))
                kept = np.flatnonzero(earliest | later)
                columns = [shard, prints.view(np.int64), doc, own, own + end - start]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[kept], pa.int64()) for c in columns), pa.array([bytes_of[k] for k in kept], pa.binary())], schema=_PIECE)

    return texts.mapInArrow(cut, "shard long, print long, doc_id long, start long, end long, piece binary")


def _compare_shards(cut: DataFrame) -> DataFrame:
    """Spans to remove, from the pieces of one shard after another."""

    def distinct(table: pa.Table) -> tuple[pa.RecordBatch, pa.Table]:
        """Spans of all copies but the earliest of each piece, and the pieces left."""
        known = table.column("piece").is_null().to_numpy()
        shard, prints, doc, start, end = (table.column(k).to_numpy() for k in range(5))
        earliest, later = _earliest([known, prints, shard], doc, start)
        gone = known | later
        spans = pa.RecordBatch.from_arrays([pa.array(c[gone]) for c in (doc, start, end)], schema=_SPAN)
        return spans, table.take(pa.array(np.flatnonzero(earliest & ~known)))

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        spans, left = distinct(table)
        yield spans
        # a piece alone in its shard has nothing to be compared with
        left = left.filter(pa.array(textscan.repeated(left.column("shard").to_numpy()), pa.bool_())) if len(left) else left
        if len(left):
            found = list(repeated_strings(left.column("piece").to_pylist(), left.column("doc_id").to_numpy(), left.column("start").to_numpy()))
            more = np.array(found, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([pa.array(more[:, k]) for k in range(3)], schema=_SPAN)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, limit = 0, SHARD_BYTES
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < limit:
                continue
            table = pa.Table.from_batches(held)
            shards = table.column("shard").to_numpy()
            whole = int(np.searchsorted(shards, shards[-1]))  # the last shard may go on
            if whole:
                yield from settle(table.slice(0, whole))
            spans, left = distinct(table.slice(whole))
            yield spans
            held, size = left.to_batches(), left.nbytes
            limit = max(SHARD_BYTES, 2 * size)
        if held:
            yield from settle(pa.Table.from_batches(held))

    return cut.repartition("shard").sortWithinPartitions("shard").mapInArrow(compare, "doc_id long, start long, end long")


_KEPT = StructType().add("n_bytes", LongType()).add("n_removed", LongType()).add("n_spans", LongType()).add("kept", BinaryType())


def _without(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    kept, at, runs, end = [], 0, 0, -1
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > end:
            kept.append(text[at : span["start"]])
            runs += 1
        end = at = max(at, span["end"])
    rest = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(rest), runs, rest


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", crowd: int = CROWD) -> DataFrame:
    """Per document: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the ``kept`` bytes.

    An anchor with over ``crowd`` different pieces has its strings compared one by one.
    """
    texts = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), text_of(docs, text).alias("text"))
    spans = _compare_shards(_cut_pieces(texts.where("doc_id is not null"), crowd))
    by_doc = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")

    @F.arrow_udf(_KEPT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_without(t.as_py().encode(), s.as_py() or []) for t, s in zip(texts, spans)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)], _KEPT.names)

    return texts.join(by_doc, "doc_id", "left").select("doc_id", cut("text", "spans").alias("r")).select("doc_id", "r.*")
