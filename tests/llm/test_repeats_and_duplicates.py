"""Passages that occurred earlier, near duplicates and the suffix arrays behind them, against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from apotheca.llm import exact_repeats
from apotheca.llm.components import connected_components
from apotheca.llm.exact_repeats import remove_repeats
from apotheca.llm.frames import join_few
from apotheca.llm.near_duplicates import connecting_links, drop_near_duplicates, least_shared, near_duplicates
from apotheca.llm.suffix_array import permuted_common_prefixes, suffix_array

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random words with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(60)
    rows = [prose(rng.randint(1, 120)) for _ in range(40)]
    rows += [f"{prose(10)} {shared} {prose(10)}" for _ in range(20)]
    for origin in [*rows[:10]] * 4:
        changed = origin.split()
        changed[rng.randrange(len(changed))] = rng.choice(words)
        rows.append(" ".join(changed))
    rows += [rows[3], rows[3].upper(), "a" * 350, "ab" * 200, None, "", " \n ", "two words", "Two  Words"]
    return [*enumerate(rows), (3, rows[3]), (None, rows[4])]


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(200):
        text = np.array([*rng.choices(range(1, rng.choice([2, 3, 5, 90])), k=rng.randint(0, 50)), 0])
        symbols = text.tolist()
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
        raw, shared = bytes(symbols), permuted_common_prefixes(bytes(symbols), order)
        for a, b in itertools.pairwise(order.tolist()):
            n = next((k for k in range(len(raw)) if raw[a : a + k + 1] != raw[b : b + k + 1]), 0)
            assert shared[b] == n


@pytest.mark.parametrize("crowd", [exact_repeats.CROWD, 8])
def test_repeats_match_brute_force(spark, texts, crowd):
    found = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(texts, SCHEMA), crowd=crowd).collect()}
    seen: set[bytes] = set()
    for doc_id, text in dict((t for t in texts if t[0] is not None)).items():
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        kept = bytes(b for k, b in enumerate(raw) if k not in gone)
        runs = sum(k - 1 not in gone for k in gone)
        row = found[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(raw), len(gone), runs, kept)
    assert found[None].n_removed == 0


def test_a_phrase_amid_other_text_does_not_fill_one_shard(spark):
    rng = random.Random(3)
    other = lambda: "".join(rng.choices("abcdefgh ", k=120))
    rows = [(k, f"{other()} This page is published under the terms named in the site's footer {other()}") for k in range(400)]
    cut = exact_repeats._cut_pieces(spark.createDataFrame(rows, SCHEMA), 80)
    assert max((r["count"] for r in cut.groupBy("shard").count().collect()), default=0) < 80


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("É", "é").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_match_brute_force(spark, texts):
    rows = [(i, t.replace("é", "e").replace("É", "E") if t else t) for i, t in texts]
    sets = {i: _shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), similarity=0.85).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_blocks_of_a_large_family_are_compared_with_each_other():
    base = np.arange(200, dtype=np.uint64)
    sets = [base, base + np.uint64(1000), np.append(base, np.uint64(500))]
    assert connecting_links(sets, [0, 0, 1], 80) == [(0, 2)]
    assert connecting_links(sets, [0, 0, 0], 80) == [(0, 2)]


def test_dropping_near_duplicates_keeps_other_columns(spark):
    rows = [(1, "one two three four five six", "x"), (2, "one two three four five six", "y"), (3, None, None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _gone string"))
    assert sorted(tuple(r) for r in left.collect()) == [rows[0], rows[2]]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {*((k, 0) for k in range(1, 41)), (101, 100)}


def test_least_overlap_follows_the_similarity():
    assert [least_shared(s) for s in (90, 85, 80)] == [12, 12, 12] and 0 < least_shared(60) < least_shared(70) < 12
    with pytest.raises(ValueError, match="30 percent"):
        least_shared(30)


@pytest.fixture
def small_broadcasts(spark):
    """Queries fail if they broadcast a table of more than 4 MB."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_large_graphs_are_not_broadcast(spark, small_broadcasts):
    pairs = spark.range(150_000).selectExpr("2 * id + 1 as a", "2 * id as b")
    found = connected_components(pairs)
    assert found.count() == 150_000 and found.where("b <> a - 1").isEmpty()


def test_many_near_duplicates_are_not_broadcast(spark, small_broadcasts):
    # made-up texts: pairs with equal words but for the last one
    words = ", ' ', ".join(f"hex(xxhash64(id div 2, {k}))" for k in range(13))
    docs = spark.range(60_000).selectExpr("id as doc_id", f"concat({words}, ' ', id) as text")
    found = near_duplicates(docs, similarity=0.8)
    assert found.count() == 60_000 and found.where("component_id <> doc_id - doc_id % 2 or kept <> (doc_id % 2 = 0)").isEmpty()


def test_joining_few_rows_finds_them_all(spark):
    rows = spark.range(5000).selectExpr("nullif(id % 4000, 7) as id", "id as n")
    few = spark.range(0, 6000, 3).selectExpr("nullif(id, 9) as id", "id * 2 as m")
    expected = sorted((n % 4000, n, n % 4000 * 2) for n in range(5000) if n % 4000 % 3 == 0 and n % 4000 != 9)
    for bits in (6, 23):  # with 64 bits, all rows come through the bitmap
        assert sorted(map(tuple, join_few(rows, few, "id", bits).collect())) == expected
