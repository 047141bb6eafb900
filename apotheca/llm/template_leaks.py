"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, units and names turn into typed placeholders. Windows of
eight template words are hashed, and of every thirteen words in a row at least one window
is picked by its hash alone, so equal passages pick equal windows. A hash join finds the
documents and questions that share one. Each such pair is then read in full: its matching
windows are aligned, and the values that fill a question's slots must map to the
document's one to one.

Questions of up to thirteen words match as a whole, wherever a document holds them. They are
looked up among all the runs of their length, none left out; a bitmap of fixed size
keeps runs that no question has from travelling. A question's first word counts as it is
written, since its capital doesn't tell whether it is a name. So does every word of a
short question that consists of slots alone, which would match almost any text otherwise.
So do windows of slots alone, as in tables of numbers, which are picked only where no other
window is near.

Null and empty texts match nothing. Repeated documents or questions under one id give one row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from apotheca.llm import textscan
from apotheca.llm.frames import bitmap_of, broadcast_if_small, column, free_name, in_bitmap, stored, text_of

WINDOW = 8
PICKED_FROM = 6  # windows in a row of which one is picked
LEAST_RUN = 13  # words in a row, or the whole question if it is shorter
FILTER_BITS = 24
UNITS = "mm cm m km inch inches foot feet yard yards mile miles g kg mg lb lbs pounds ounces l ml litre litres liters gallons s sec seconds minutes hours days weeks months years percent usd eur gbp dollars euros cents"

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 13, 17))
_unit_hashes = textscan.words(next(textscan.blocks(pa.array([UNITS]))), textscan.ALPHANUMERIC).hash
_DIGIT = textscan.byte_class(b"0123456789")
_CAPITAL = textscan.byte_class(bytes(range(65, 91)))
_SENTENCE_END = textscan.byte_class(b".!?:\n")


def templates(block: textscan.Block) -> tuple[textscan.Spans, np.ndarray]:
    """Words whose hashes stand for placeholders where they are slots, and their own hashes.

    A name is a capitalised word inside a sentence.
    """
    found = textscan.words(block, textscan.ALPHANUMERIC, fold=True)
    own = found.hash.copy()
    if len(own):
        ends = np.concatenate(([0], np.cumsum(_SENTENCE_END[block.data], dtype=np.int64)))
        before = np.concatenate(([0], found.end[:-1]))
        inside = (ends[found.start] == ends[before]) & np.append(False, found.text[1:] == found.text[:-1])
        found.hash[_CAPITAL[block.data[found.start]] & inside] = _NAME
        found.hash[np.isin(own, _unit_hashes)] = _UNIT
        found.hash[_DIGIT[block.data[found.start]]] = _NUMBER
    return found, own


def _picked(found: textscan.Spans, own: np.ndarray, texts: int) -> list[np.ndarray]:
    """Hashes of the picked windows of each text: the least of every few in a row.

    Windows of slots alone, as in tables of numbers, would match each other everywhere. They
    come last, and count by their words as written.
    """
    starts, runs = textscan.windows(found, WINDOW)
    slots = np.append(0, np.cumsum(found.hash <= _UNIT))
    bare = slots[starts + WINDOW] - slots[starts] == WINDOW
    runs = runs >> np.uint64(1)
    if bare.any():
        written = textscan.windows(replace(found, hash=own), WINDOW)[1]
        runs[bare] = written[bare] | np.uint64(1 << 63)
    bounds = np.searchsorted(found.text[starts], np.arange(texts + 1))
    picked = []
    for k in range(texts):
        own = runs[bounds[k] : bounds[k + 1]]
        if len(own) > PICKED_FROM:
            own = np.lib.stride_tricks.sliding_window_view(own, PICKED_FROM).min(axis=1)
        picked.append(np.unique(own))
    return picked


def _short_runs(found: textscan.Spans, own: np.ndarray, written: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to thirteen words, its kind, the first word of every such run, and the runs' hashes.

    Words count as they are ``written``, or as templates but for a name that comes first.
    Kinds of written runs are negative.
    """
    following = own if written else found.hash
    total = np.where(following == _NAME, own, following)
    for size in range(1, min(LEAST_RUN, len(own)) + 1):
        if size > 1:
            total = total[:-1] * textscan._BASE + following[size - 1 :]
        first = np.flatnonzero(found.text[: len(total)] == found.text[size - 1 :])
        kind = -size if written else size
        yield kind, first, textscan.mix(total[first] + np.uint64(LEAST_RUN + kind))


_ASKED = ArrayType(StructType().add("kind", LongType()).add("picked", LongType()))


@F.arrow_udf(_ASKED)
def _question_prints(texts: pa.Array) -> pa.Array:
    """What to look for: picked windows as kind 0, or the whole question if it is short."""
    rows = []
    for block in textscan.blocks(texts):
        found, own = templates(block)
        counts = found.counts(len(block))
        first_of = np.cumsum(counts) - counts
        slots = np.bincount(found.text[found.hash <= _UNIT], minlength=len(block))
        whole: dict[int, dict] = {}
        for written in (False, True):
            for kind, first, runs in _short_runs(found, own, written):
                fits = (counts == abs(kind)) & ((slots == counts) == written)
                for k in np.flatnonzero(fits).tolist():
                    whole[k] = {"kind": kind, "picked": int(runs[np.searchsorted(first, first_of[k])].view(np.int64))}
        plain = _picked(found, own, len(block))
        opening = first_of[counts > 0]
        opening = opening[_CAPITAL[block.data[found.start[opening]]] & (found.hash[opening] > _UNIT)]
        found.hash[opening] = _NAME  # as it looks inside a document's sentence
        for k, both in enumerate(zip(plain, _picked(found, own, len(block)))):
            long = np.union1d(*both).view(np.int64).tolist() if counts[k] > LEAST_RUN else []
            rows.append([whole[k]] if k in whole else [{"kind": 0, "picked": h} for h in long])
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.int64()), ("picked", pa.int64())])))


def _document_windows(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """Picked windows of each text, and all of its short runs that may be a whole question."""
    short = asked.where("kind != 0")
    kinds = {r.kind for r in short.select("kind").distinct().collect()}
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap_of(short, "picked", FILTER_BITS))

    @F.arrow_udf(ArrayType(LongType()))
    def prints(texts: pa.Array) -> pa.Array:
        rows = []
        for block in textscan.blocks(texts):
            found, own = templates(block)
            picked = _picked(found, own, len(block))
            for written in {k < 0 for k in kinds}:
                for kind, first, runs in _short_runs(found, own, written):
                    if kind not in kinds:
                        continue
                    hit = np.flatnonzero(in_bitmap(wanted.value, runs))
                    text = found.text[first[hit]]
                    for k in np.unique(text).tolist():
                        picked[k] = np.union1d(picked[k], runs[hit[text == k]])
            rows += [p.view(np.int64) for p in picked]
        return pa.array(rows, pa.list_(pa.int64()))

    return texts.select("doc_id", F.explode(prints("text")).alias("picked"))


def _aligned(question: str, text: str) -> tuple[int, int]:
    """Words of the longest passage that both share as templates, and how many of its slots changed.

    Slots whose values don't map one to one end the passage.
    """
    both = [templates(next(textscan.blocks(pa.array([t])))) for t in (question, text)]
    if len(both[0][1]) <= LEAST_RUN and (both[0][0].hash <= _UNIT).all():
        for found, own in both:
            found.hash = own
    (a, a_own), (b, b_own) = ((found.hash, own) for found, own in both)
    if not len(a):
        return 0, 0
    size = min(WINDOW, len(a))
    at = defaultdict(list)
    for i, h in enumerate(textscan.windows(both[0][0], size)[1].tolist()):
        at[h].append(i)
    inside = replace(both[0][0], hash=np.append(_NAME, a[1:]))  # the first word may be taken for a name in the text
    at[int(textscan.windows(inside, size)[1][0])].append(0)
    best, changed, done = 0, 0, {}
    shared = textscan.windows(both[1][0], size)[1]
    for j in np.flatnonzero(np.isin(shared, np.fromiter(at, np.uint64, len(at)))).tolist():
        for i in at[int(shared[j])]:
            if done.get(j - i, -1) > j:
                continue
            there: dict[int, int] = {}
            back: dict[int, int] = {}
            n = 0
            while i + n < len(a) and j + n < len(b) and (a[i + n] == b[j + n] or (i + n == 0 and a[0] == b_own[j])):
                x, y = int(a_own[i + n]), int(b_own[j + n])
                if a[i + n] <= _UNIT and (there.setdefault(x, y) != y or back.setdefault(y, x) != x):
                    break
                n += 1
            done[j - i] = j + max(n - size + 1, 1)
            if n > best:
                best, changed = n, sum(x != y for x, y in there.items())
    return best, changed


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) with the words they share in a row and the slots that changed.

    A pair counts from thirteen words in a row, or from the whole question if it is shorter.
    """
    texts = docs.select(column(docs, doc_id).alias("doc_id"), text_of(docs, text).alias("text"))
    items = benchmark.select(column(benchmark, item_id).alias("item_id"), text_of(benchmark, text).alias("question"))
    asked = stored(items.select("item_id", F.inline(_question_prints("question"))).distinct(), "benchmark-windows")
    near = stored(_document_windows(texts, asked).join(asked, "picked").select(F.col("doc_id").alias("of"), "item_id").distinct(), "benchmark-pairs")
    questions = items.withColumnRenamed("item_id", "asked")
    found = texts.join(broadcast_if_small(near), F.col("doc_id").eqNullSafe(F.col("of")))
    pairs = found.join(questions, F.col("item_id").eqNullSafe(F.col("asked"))).select("doc_id", "text", "item_id", "question")

    names = ["doc_id", "item_id", "n_words", "n_changed", "n_asked"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, whole, item, question in zip(*(c.to_pylist() for c in batch.columns)):
                rows.append((doc, item, *_aligned(question, whole), _length(question)))
            types = [batch.schema.types[0], batch.schema.types[2], pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kinds = dict(pairs.dtypes)
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, n_words long, n_changed long, n_asked long"
    leaked = pairs.mapInArrow(read, schema).where(F.col("n_words") >= F.least(F.lit(LEAST_RUN), F.col("n_asked")))
    return leaked.groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.min("n_changed").alias("n_changed"))


def _length(question: str) -> int:
    return len(textscan.words(next(textscan.blocks(pa.array([question]))), textscan.ALPHANUMERIC).hash)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_words: int = 8) -> DataFrame:
    """The documents that share no passage with the benchmark, with their columns as they were.

    A passage of fewer than ``least_words`` words proves nothing: a question such as "Why?"
    would remove every text with that word. :func:`find_leaks` lists such matches too.
    Documents are told apart by their text, so ids may repeat or be null.
    """
    key = free_name(docs, "_text_key")
    keyed = docs.withColumn(key, F.md5(text_of(docs, text)))
    found = find_leaks(keyed, benchmark, doc_id=key, text=text).where(F.col("n_words") >= least_words)
    leaked = stored(found.select(F.col("doc_id").alias(key)).distinct(), "leaked-texts")
    return keyed.join(broadcast_if_small(leaked), key, "left_anti").select(*[column(keyed, c) for c in docs.columns])
