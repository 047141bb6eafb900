"""Hard negatives from the tree of boxes against a full scan, on small rows made for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from apotheca.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, Rank int"


def _rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5))
    rows = [(int(i), int(rng.integers(4)), [float(np.float32(x)) for x in centres[i % 6] + rng.normal(size=5) * 0.3], 1) for i in range(900)]
    rows += [(900 + i, i % 3, rows[10][2], 1) for i in range(300)]  # one very common vector
    odd = [(None, 1, rows[0][2], 1), (2001, None, rows[0][2], 1), (2002, 1, None, 1), (2003, 1, [], 1), (2004, 1, [1.0, 2.0], 1)]
    odd += [(2000, 1, [float("nan")] * 5, 1), (2005, 1, [float("inf")] * 5, 1), (2006, 1, [None, 1.0, 1.0, 1.0, 1.0], 1)]
    return [*rows, *odd]


def _expected(rows: list[tuple]) -> set[tuple]:
    sound = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v, _ in rows if None not in (i, l, v) and len(v) == 5 and None not in v and all(map(math.isfinite, v))]
    found = set()
    for a, label, vector in (r for r in sound if r[0] % 100 == 0):
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in sound if i != a)
        for minus, positive, _ in [s for s in scores if s[2] == label][:5]:
            within = [s for s in scores if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            found |= {(a, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(within[:10], 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"tile_rows": 30, "leaf": 8, "node": 50, "block": 7, "first_look": 4}])
def test_negatives_equal_a_full_scan(spark, sizes):
    rows = spark.createDataFrame(_rows(), SCHEMA)
    mined = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0, **sizes)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in mined.collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(_rows())


def test_empty_and_single_rows(spark):
    for rows in ([], [(100, 1, [1.0, 2.0], 0)]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 100 == 0).count() == 0


def test_leaves_part_distant_groups():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(256, 3)) + 20, rng.normal(size=(256, 3)) - 20]).round()
    leaves = hard_negatives.leaves_of(vectors, 64)
    assert sorted(np.concatenate(leaves)) == list(range(512)) and max(map(len, leaves)) <= 64
    assert all(len(np.unique(vectors[rows] > 0)) == 1 for rows in leaves)
