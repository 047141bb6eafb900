"""Token counts of whole texts with a public tokenizer.

Arrow functions return lengths only. Texts are split at spaces and newlines, which the
tokenizer drops and never joins words across, so the counts of the pieces add up to the
text's. Pieces wait until a batch of some megabytes is full; then each distinct one that
isn't known yet is encoded once.

Null text counts as empty: no bytes and no tokens. Every row gets its own count.
"""

from __future__ import annotations

import functools
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from apotheca.llm.frames import column, text_of

BATCH_BYTES = 4 << 20
#: Distinct pieces whose counts a worker remembers before it starts afresh, and the longest of them.
#: Longer pieces, such as paragraphs of languages written without spaces, seldom come again.
KNOWN_PIECES, KNOWN_CHARS = 1 << 19, 40


@functools.cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
    return Tokenizer.from_file(path)


@functools.cache
def _known(path: str) -> dict[str, int]:
    return {"": 0}


def _count(texts: pa.Array, path: str) -> pa.Array:
    encode, known = _tokenizer(path).encode_batch_fast, _known(path)
    counts: list[int] = []
    waiting: list[list[str]] = []
    held = 0

    def flush() -> None:
        if len(known) > KNOWN_PIECES:
            known.clear()
            known[""] = 0
        fresh = list({piece for pieces in waiting for piece in pieces if piece not in known})
        known.update(zip(fresh, map(len, encode(fresh, add_special_tokens=False))))
        counts.extend(sum(map(known.__getitem__, pieces)) for pieces in waiting)
        waiting.clear()
        for piece in fresh:
            if len(piece) > KNOWN_CHARS:
                del known[piece]

    for text in texts:
        whole = text.as_py() or ""
        waiting.append(whole.replace("\n", " ").split(" "))
        held += len(whole.encode())
        if held >= BATCH_BYTES:
            flush()
            held = 0
    flush()
    return pa.array(counts, pa.int64())


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add ``into``, the number of tokens of each whole text without any added special tokens.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can read. Its
    pre-tokenizer must drop white space.
    """

    @F.arrow_udf(LongType())
    def lengths(texts: pa.Array) -> pa.Array:
        return _count(texts, tokenizer)

    return docs.select(*[column(docs, c) for c in docs.columns if c != into], lengths(text_of(docs, text)).alias(into))
