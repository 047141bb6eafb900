"""Resampling towards a target collection, against plain Python on small rows made for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from apotheca.llm import importance

SCHEMA = "doc_id long, text string"


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _features(text: str | None) -> list[int]:
    words = _words(text)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéZ9", k=rng.randint(1, 6))) for _ in range(200)]
    rows = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]
    return [*enumerate([*rows, None, "", " -- ", "One", rows[0], "Two\x00words\tÉ", "😀 a-b_c"])]


def test_every_column_equals_plain_python(spark, monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 64)  # longer texts are read in pieces
    texts, asked = _texts(), [(1, _texts()[5][1]), (2, None), (3, _texts()[9][1])]
    s, t = Counter(f for _, x in texts for f in _features(x)), Counter(f for _, x in asked for f in _features(x))
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    expected = {}
    for doc_id, x in texts:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, _features(x)))
        expected[doc_id] = (len(_features(x)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = [d for d, x in texts if len(_words(x)) >= 20]
    order = sorted(able, key=lambda d: (-expected[d][2], d))[: 20 * len(able) // 100]

    docs = spark.createDataFrame(texts, SCHEMA).withColumn("Score", F.lit("clashes"))
    found = {r.doc_id: r for r in importance.resample(docs, spark.createDataFrame(asked, SCHEMA), percent=20).collect()}
    assert {d: (r.n_features, r.weight, r.score) for d, r in found.items()} == expected
    assert [d for _, d in sorted((r.rank, d) for d, r in found.items() if r.rank)] == order
    assert sorted(r.rank for r in found.values() if r.rank) == list(range(1, len(order) + 1))


def test_ties_repeated_rows_and_empty_tables(spark):
    rows = [(k % 40 if k % 7 else None, 50, k % 3) for k in range(200)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long").repartition(5)
    for count in (0, 1, 60, 133, 199, 200, 500):
        ranked = importance.rank_highest(scored, count, F.col("n_words") >= 20).where("rank is not null").orderBy("rank").collect()
        key = lambda d, s: (-s, d is None, d or 0)
        assert [(r.doc_id, r.score) for r in ranked] == sorted(((d, s) for d, _, s in rows), key=lambda x: key(*x))[:count]
        assert [r.rank for r in ranked] == list(range(1, min(count, 200) + 1))
    none = spark.createDataFrame([], SCHEMA)
    assert importance.resample(none, none).count() == 0
    assert importance.resample(spark.createDataFrame([(1, "a b")], SCHEMA), none).first().rank is None
