"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.llm.frames import stored

#: Graphs of up to so many edges are broadcast. Every round joins four times, and Spark's driver
#: holds the tables of several rounds at once, so larger ones are shuffled.
BROADCAST_EDGES = 50_000


def _towards_least(edges: DataFrame, join: str) -> DataFrame:
    """Connect the far end of every edge (a, b) to the least of a and a's neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least.hint(join), "a")


def _state(edges: DataFrame) -> tuple:
    mixed: Column = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node ``a`` that isn't its component's least node, with that node as ``b``.

    ``edges`` has two long columns, ``a`` and ``b``. Neighbours are moved to ever smaller
    nodes, larger and smaller ones in turn, until nothing changes. The number of rounds
    grows with the logarithm of the graph's size, and no node's neighbours are gathered.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (state := _state(now)) != before:
        before = state
        join = "broadcast" if state[0] <= BROADCAST_EDGES else "merge"
        both = now.union(now.select("b", "a"))
        larger = _towards_least(both, join).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _towards_least(larger, join)
        smaller = near.select(F.col("b").alias("a"), F.col("m").alias("b")).union(near.select("a", "m")).where("a <> b").distinct()
        now = stored(smaller, "components")
    return now
