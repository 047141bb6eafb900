"""Score toxicity by how much better a text compresses with a toxic than an ordinary dictionary.

Two zstandard dictionaries are trained, one on ordinary text and one on toxic text. The
toxic one holds the ordinary one, preceded by the words that clearly more of the toxic
documents use. The ordinary one leaves these out, everyday words among them, so the two
differ on nothing else. Short windows of a text are compressed with both; the
bytes that the toxic dictionary saves, over a text, are turned into a probability by a
logistic curve fitted on labelled documents that the dictionaries weren't trained on.

Null text counts as empty. Empty texts get the score of a text without any saving. Repeated
rows are scored each on its own; among labels, repeats of a row count once, and a document
with both labels is learned from in both classes.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from apotheca.llm.frames import column, text_of

WINDOW_WORDS = 12
ORDINARY_BYTES = 48 << 10
TOXIC_BYTES = 8 << 10
LEVEL = 12
LEAST_LEANING = 5.0  # standard errors between a word's shares in toxic and in ordinary texts; fewer let chance finds in
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


@functools.lru_cache(8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=loaded, write_content_size=False, write_dict_id=False)


def _windows(text: str) -> list[bytes]:
    """Lower-case letters of the whole text, some words at a time."""
    found = _WORD.findall(text.lower())
    return [" ".join(found[i : i + WINDOW_WORDS]).encode() for i in range(0, len(found), WINDOW_WORDS)]


def _leaning(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> set[bytes]:
    """Words that a clearly larger share of the toxic texts has; both are given as windows."""
    often, seldom = (Counter(word for windows in texts for word in {w for window in windows for w in window.split()}) for texts in (toxic, ordinary))
    n, m = max(1, len(toxic)), max(1, len(ordinary))

    def errors(word: bytes) -> float:
        share = (often[word] + seldom[word] + 1) / (n + m + 2)
        return (often[word] / n - seldom[word] / m) / math.sqrt(share * (1 - share) * (1 / n + 1 / m))

    return {word for word in often if errors(word) >= LEAST_LEANING}


def savings(text: str, ordinary: bytes, toxic: bytes) -> tuple[float, float, float]:
    """Bytes saved by the toxic dictionary: the most in one window, in all, and per window."""
    plain, marked = _compressor(ordinary).compress, _compressor(toxic).compress
    saved = [max(0, len(plain(w)) - len(marked(w))) for w in _windows(text)]
    total = float(sum(saved))
    return float(max(saved, default=0)), math.log1p(total), total / max(1, len(saved))


def _fit_curve(features: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton's method with a little shrinkage.

    Both classes weigh the same, however rare one is, so a score of 0.5 parts them evenly.
    """
    x = np.column_stack((np.ones(len(features)), features))
    w = np.zeros(x.shape[1])
    weight = len(labels) / 2 / np.maximum(1, np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - 0.1 * w
        w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return tuple(map(float, w))


def _trained(size: int, samples: list[bytes]) -> bytes:
    """Content that zstandard selects from the samples, or all of it where they are few."""
    if sum(map(len, samples)) <= size:
        return b" ".join(samples)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to select from
        return b" ".join(samples)[:size]


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and the curve on the rest."""
    learn = lambda texts: [t for i, t in enumerate(texts) if i % 3]
    held = lambda texts: [t for i, t in enumerate(texts) if i % 3 == 0]
    marked, usual = ([_windows(t) for t in learn(texts)] for texts in (toxic, ordinary))
    leaning = _leaning(marked, usual)
    base = _trained(ORDINARY_BYTES, [b" ".join(w for w in window.split() if w not in leaning) for windows in usual for window in windows])
    own = [[word for window in windows for word in window.split() if word in leaning] for windows in marked]
    particular = _trained(TOXIC_BYTES, [b" ".join(words) for words in own if words])
    both = particular + b" " + base
    rows = [savings(t, base, both) for t in [*held(toxic), *held(ordinary)]]
    labels = np.repeat([1.0, 0.0], [len(held(toxic)), len(held(ordinary))])
    weights = _fit_curve(np.array(rows), labels) if rows else (0.0,) * 4
    return ToxicityModel(base, both, weights)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, text: str = "text", max_bytes: int = 32_768) -> tuple[list[str], list[str]]:
    """Whole texts of at most ``rows`` toxic and ``rows`` ordinary documents, drawn by a hash of the id.

    The ids are drawn first, so only their texts move. What reaches the driver stays under
    twice ``rows`` times ``max_bytes``; longer texts aren't learned from.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    draw = lambda label: marked.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", text_of(docs, text).alias("sampled")).where(F.octet_length("sampled").between(1, max_bytes))
    found = sorted(tuple(r) for r in texts.join(F.broadcast(draw(0).union(draw(1))), "doc_id").select(F.xxhash64("doc_id"), "sampled", "toxic").collect())
    return [t for _, t, toxic in found if toxic], [t for _, t, toxic in found if not toxic]


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> ToxicityModel:
    """Fit a model on at most ``rows`` labelled documents of each class."""
    return fit_toxicity(*labelled_sample(docs, labels, rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, the probability that the whole text is toxic. All columns are kept."""
    ordinary, toxic, (bias, *slopes) = model.ordinary, model.toxic, model.weights

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        found = (savings(t.as_py() or "", ordinary, toxic) for t in texts)
        return pa.array([1 / (1 + math.exp(-max(-30.0, min(30.0, bias + sum(a * b for a, b in zip(slopes, f)))))) for f in found], pa.float64())

    return docs.select(*[column(docs, c) for c in docs.columns if c != into], score(text_of(docs, text)).alias(into))
