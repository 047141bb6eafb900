"""Vectorised scanning of text columns inside Arrow functions.

Texts are handled as UTF-8 bytes in blocks of about a quarter megabyte, since each byte takes some
fifty while it is scanned. Memory then stays bounded however many rows a batch holds. Words
are maximal runs of bytes of one class, and each gets a 64-bit hash that depends on its
bytes alone. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes that are not white space; non-ASCII characters always belong to words.
NON_SPACE = ~byte_class(b" \t\n\v\f\r")
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


@dataclass
class Block:
    """Some consecutive texts: their bytes end to end, and where each begins and ends."""

    data: np.ndarray
    offsets: np.ndarray  # one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string array into blocks of whole texts; a longer text is a block of its own.

    Afterwards Arrow's unused memory goes back to the system. It would stay with the worker
    process, which outlives the task and may wait idle while others run.
    """
    if not len(texts):
        return
    if not (pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type)):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int32 if pa.types.is_string(texts.type) else np.int64
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield Block(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end
    pa.default_memory_pool().release_unused()


@dataclass
class Spans:
    """Byte ranges within a block, in order: the text each lies in, and a hash of its bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self, texts: int) -> np.ndarray:
        return np.bincount(self.text, minlength=texts)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", len(data) + 1)[start] + (end - start).astype(np.uint64))


def words(block: Block, members: np.ndarray = NON_SPACE, fold: bool = False) -> Spans:
    """The words of each text; ``fold`` hashes A-Z as a-z."""
    data = LOWER[block.data] if fold else block.data
    inside = members[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = block.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Spans(np.searchsorted(block.offsets, start, "right") - 1, start, end, _hashes(data, start, end))


def lines(block: Block) -> Spans:
    """The parts of each text between newlines, empty ones included."""
    breaks = np.flatnonzero(block.data == 10)
    start = np.concatenate((block.offsets[:-1], breaks + 1))
    text = np.concatenate((np.arange(len(block)), np.searchsorted(block.offsets, breaks, "right") - 1))
    order = np.lexsort((start, text))
    start, text = start[order], text[order]
    end = np.append(start[1:] - 1, len(block.data))
    last = np.append(text[1:] != text[:-1], True)
    end[last] = block.offsets[text[last] + 1]
    return Spans(text, start, end, _hashes(block.data, start, end))


def windows(found: Spans, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words within one text: index of each first word, and a hash of the run."""
    n = len(found.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(found.text[:n] == found.text[size - 1 :])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * _BASE + found.hash[first + k]
    return first, mix(total)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for every key that occurs at least twice."""
    if not len(keys):
        return np.zeros(0, bool)
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which] > 1
