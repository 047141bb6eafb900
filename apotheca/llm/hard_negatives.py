"""Mine hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

The vectors are packed into an R-tree in sort-tile-recursive order. Spark deals them into
tiles by two coordinates; each tile is cut further, along the coordinates that vary most,
into leaves with a minimum bounding box. A box bounds the inner product of an anchor with
everything in it, coordinate by coordinate. Leaves are searched best first, and those whose
bounds lie outside the wanted scores, or below the best ones found so far, are passed over.

Anchors are packed into blocks, and every block meets every tile once. A task keeps the best
few per anchor while tiles stream past it, and returns no more than these.

Components are scaled and rounded down to whole numbers first, so scores are exact while they
stay below 2 ** 53. Rows with a null id, label or vector, with a null or non-finite component,
or with another number of components than most rows take no part. Rows that repeat an id
count each on its own, but never as a partner of that id.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apotheca.llm.frames import column, stored

LEAF_ROWS = 128
NODE_ROWS = 4096
BLOCK_ROWS = 2048
TILE_ROWS = 1 << 18
LEAST_TILES = 16
#: With more tiles than this, one in so many is searched first, to tell what the others must beat.
FIRST_LOOK = 32

NODE = "tile long, ids array<long>, labels array<long>, vectors array<double>, low array<double>, high array<double>, lengths array<long>"
BLOCK = "anchor_ids array<long>, keys array<long>, own_labels array<long>, anchors array<double>, least array<double>, most array<double>"
FOUND = "anchor_id long, key long, found_id long, score long"


def usable_vectors(rows: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that take part."""
    named = rows.select(column(rows, vec_id).cast("long").alias("vec_id"), column(rows, label).cast("long").alias("label"), column(rows, vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = named.where("vec_id is not null and label is not null and size(vector) > 0").where(finite)
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return sound.where(F.size("vector") == (usual.n if usual else 0)).withColumn("vector", whole)


def leaves_of(vectors: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Row numbers of each leaf: slices along the widest coordinate, each cut along its own widest one."""
    leaves, waiting = [], [np.arange(len(vectors))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= leaf:
            leaves.append(rows)
            continue
        rows = rows[np.argsort(vectors[rows, np.argmax(np.ptp(vectors[rows], axis=0))], kind="stable")]
        slices = max(2, math.isqrt(math.ceil(len(rows) / leaf)))
        waiting += np.array_split(rows, slices)
    return leaves


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[dict[str, np.ndarray]]:
    """Columns of up to ``rows`` rows at a time; the column ``vector`` as a matrix."""
    for batch in batches:
        for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
            flat = {name: part.column(name) for name in part.schema.names}
            yield {name: flat[name].flatten().to_numpy().reshape(part.num_rows, -1) if name == "vector" else flat[name].to_numpy() for name in flat}


def _one_row(**arrays) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a]) for a in arrays.values()], list(arrays))


def pack_tiles(rows: DataFrame, tile_rows: int, leaf: int, node: int) -> DataFrame:
    """The stored index: one row per ``node`` vectors in the order of their leaves, with the leaves' boxes."""
    tiles = max(LEAST_TILES, math.ceil(rows.count() / tile_rows))
    # ids split equal coordinates, so copies of one vector spread over tiles
    sliced = rows.repartitionByRange(math.ceil(math.sqrt(tiles)), F.get("vector", F.lit(0)), "vec_id").withColumn("slice", F.spark_partition_id())
    dealt = sliced.repartitionByRange(tiles, "slice", F.get("vector", F.lit(1)), "vec_id").withColumn("tile", F.spark_partition_id().cast("long"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, node):
            leaves = leaves_of(part["vector"], leaf)
            order = np.concatenate(leaves)
            low, high = (np.concatenate([edge(part["vector"][rows], axis=0) for rows in leaves]) for edge in (np.min, np.max))
            yield _one_row(
                tile=int(part["tile"][0]),
                ids=part["vec_id"][order],
                labels=part["label"][order],
                vectors=part["vector"][order].ravel(),
                low=low,
                high=high,
                lengths=np.array([len(rows) for rows in leaves]),
            )

    return stored(dealt.select("vec_id", "label", "vector", "tile").mapInArrow(pack, NODE), "vector-tiles")


def pack_targets(targets: DataFrame, block: int) -> DataFrame:
    """Stored blocks of what is searched for: anchor_id, key, label, vector, and the least and most score wanted."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, block):
            names = dict(zip(("anchor_ids", "keys", "own_labels", "anchors", "least", "most"), ("anchor_id", "key", "label", "vector", "least", "most")))
            yield _one_row(**{into: part[name].ravel() for into, name in names.items()})

    parts = max(1, math.ceil(targets.count() / block))
    ordered = targets.repartition(parts, "anchor_id").sortWithinPartitions("anchor_id", "key")
    return stored(ordered.select("anchor_id", "key", "label", "vector", "least", "most").mapInArrow(pack, BLOCK), "anchor-blocks")


class BlockSearch:
    """The best ``k`` partners found so far for every target of one block."""

    def __init__(self, block: dict[str, np.ndarray], k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.keys, self.labels, self.most = (block[c] for c in ("anchor_ids", "keys", "own_labels", "most"))
        # several targets of one anchor share its products
        _, first, self.anchor = np.unique(self.ids, return_index=True, return_inverse=True)
        self.vectors = block["anchors"].reshape(len(self.ids), -1)[first]
        self.least, self.last_id = block["least"].copy(), np.full(len(self.ids), np.iinfo(np.int64).max)
        self.found = [np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)]  # target, score, id
        self.fresh, self.n_fresh = [], 0

    def settle(self) -> None:
        """Keep the best of all found, and raise what later ones must reach."""
        target, score, found = (np.concatenate(c) for c in zip(self.found, *self.fresh))
        order = np.lexsort((found, -score, target))
        target, score, found = target[order], score[order], found[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        kept = place < self.k
        self.found, self.fresh, self.n_fresh = [target[kept], score[kept], found[kept]], [], 0
        full = place == self.k - 1
        self.least[target[full]], self.last_id[target[full]] = score[full], found[full]

    def visit(self, node: dict[str, np.ndarray]) -> None:
        """Search one node of the tree, leaf by leaf, the most promising first."""
        size = self.vectors.shape[1]
        low, high, vectors = (node[c].reshape(-1, size) for c in ("low", "high", "vectors"))
        ends = np.cumsum(node["lengths"])
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        greatest, smallest = up @ high.T + down @ low.T, up @ low.T + down @ high.T  # anchor x leaf
        queue = [(-bound, leaf) for leaf, bound in enumerate(greatest.max(axis=0))]
        heapq.heapify(queue)
        while queue:
            _, leaf = heapq.heappop(queue)
            open_to = (greatest[self.anchor, leaf] >= self.least) & (smallest[self.anchor, leaf] <= self.most)
            targets = np.flatnonzero(open_to)
            if not len(targets):
                continue
            rows = slice(ends[leaf] - node["lengths"][leaf], ends[leaf])
            ids, labels = node["ids"][rows], node["labels"][rows]
            used, which = np.unique(self.anchor[targets], return_inverse=True)
            scores = (self.vectors[used] @ vectors[rows].T)[which]
            wanted = (scores >= self.least[targets, None]) & (scores <= self.most[targets, None])
            wanted &= (labels == self.labels[targets, None]) == self.same_label
            t, r = np.nonzero(wanted)
            target, score, found = targets[t], scores[t, r], ids[r]
            fits = (found != self.ids[target]) & ((score > self.least[target]) | (found <= self.last_id[target]))
            self.fresh.append([target[fits], score[fits], found[fits]])
            self.n_fresh += int(fits.sum())
            if self.n_fresh > max(4096, self.k * len(self.ids)):
                self.settle()

    def result(self) -> pa.RecordBatch:
        self.settle()
        target, score, found = self.found
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.ids[target], self.keys[target], found, score.astype(np.int64))], ["anchor_id", "key", "found_id", "score"])


def _meet(blocks: DataFrame, nodes: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` partners of every target among the given nodes, ties to smaller ids, with their ``rank``."""
    held = BLOCK.replace(" array<long>", "").replace(" array<double>", "").split(", ")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                first = (row["anchor_ids"].values[0], row["keys"].values[0])
                if now is None or now[0] != first:
                    if now is not None:
                        yield now[1].result()
                    now = first, BlockSearch({name: row[name].values.to_numpy() for name in held}, k, same_label)
                now[1].visit({name: row[name].values.to_numpy() for name in ("ids", "labels", "vectors", "low", "high", "lengths")})
        if now is not None:
            yield now[1].result()

    # Each task pairs some blocks with some nodes and goes through all its nodes block by block.
    pairs = blocks.hint("shuffle_replicate_nl").crossJoin(nodes.drop("tile"))
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id")
    return pairs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_tree(targets: DataFrame, nodes: DataFrame, k: int, same_label: bool, block: int = BLOCK_ROWS, first_look: int = FIRST_LOOK) -> DataFrame:
    """The best ``k`` partners of every target over the whole tree.

    In a large tree, some of the tiles are searched first. Their k-th best score is a lower
    limit for the rest, so the other tasks return few rows however many tiles there are.
    """
    if (nodes.agg(F.max("tile")).first()[0] or 0) >= first_look:
        early = _meet(pack_targets(targets, block), nodes.where(F.col("tile") % first_look == 0), k, same_label)
        limits = early.where(F.col("rank") == k).select("anchor_id", "key", F.col("score").cast("double").alias("reached"))
        targets = targets.join(stored(limits, "score-limits"), ["anchor_id", "key"], "left").withColumn("least", F.greatest("least", "reached"))
    return _meet(pack_targets(targets, block), nodes, k, same_label)


def mine_hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    tile_rows: int = TILE_ROWS,
    leaf: int = LEAF_ROWS,
    node: int = NODE_ROWS,
    **search,
) -> DataFrame:
    """For every anchor and each of its closest positives, the closest negatives in the score window.

    ``anchors`` is a condition on ``vec_id``. Positives are the closest other rows of the
    anchor's label. Negatives have another label and between ``window[0]`` and ``window[1]``
    percent of the positive's score. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    usable = stored(usable_vectors(rows, vec_id, vector, label, scale), "vectors")
    nodes = pack_tiles(usable, tile_rows, leaf, node)
    asked = stored(usable.where(anchors).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "anchor_id"), "anchors")
    anything = asked.select("*", F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most"))
    close = stored(search_tree(anything, nodes, positives, True, **search), "positives").withColumnsRenamed({"found_id": "positive_id", "score": "positive_score"})
    least, most = (F.col("positive_score") * percent / 100 for percent in window)
    wanted = close.select("anchor_id", F.col("positive_id").alias("key"), F.ceil(least).cast("double").alias("least"), F.floor(most).cast("double").alias("most"))
    wanted = wanted.where("least <= most").join(asked, "anchor_id")
    far = search_tree(wanted, nodes, negatives, False, **search).withColumnRenamed("key", "positive_id")
    scores = close.select("anchor_id", "positive_id", "positive_score")
    return far.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
