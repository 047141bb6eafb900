"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: list[int]) -> np.ndarray:
    """Order all suffixes from the order of those that begin a rise: first those that fall, then the rest."""
    n, ends = len(text), np.cumsum(np.bincount(text))
    before = np.append(0, text[:-1]).tolist()
    # what stands before a suffix; the entry at the end answers for places not filled yet
    falls = [False, *(~smaller[:-1]).tolist(), False]
    rises = [False, *smaller[:-1].tolist(), False]
    order = [-1] * n
    tails = ends.tolist()
    for at, symbol in zip(reversed(seeds), text[seeds[::-1]].tolist()):
        tails[symbol] -= 1
        order[tails[symbol]] = at
    heads = (ends - np.bincount(text)).tolist()
    for at in order:  # filled ahead of the loop
        if falls[at]:
            symbol = before[at]
            order[heads[symbol]] = at - 1
            heads[symbol] += 1
    tails = ends.tolist()
    for at in reversed(order):
        if rises[at]:
            symbol = before[at]
            tails[symbol] -= 1
            order[tails[symbol]] = at - 1
    return np.array(order)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in order. The last symbol must be 0 and occur nowhere else.

    Suffixes are smaller or larger than the one after them. Those that are smaller after a
    larger one split the text. The pieces between are sorted and named, the shorter text of
    names is sorted in the same way, and its order induces that of all suffixes.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    turn = differs[np.searchsorted(differs, np.arange(n))]  # where the run of equal symbols ends
    smaller = np.append(text[1:] > text[:-1], True)[turn]
    splits = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    # A piece ends with the first symbol of the next, on a rise. That sorts after a piece which
    # has the same symbol there and then falls, hence the high end mark.
    raw, at = text.astype(">u4").tobytes(), (4 * splits).tolist()
    pieces = [raw[a : b + 4] + b"\xff" for a, b in zip(at, [*at[1:], at[-1]])]
    names = {piece: k for k, piece in enumerate(sorted(set(pieces[:-1])), 1)}
    named = np.array([*(names[piece] for piece in pieces[:-1]), 0])
    order = np.argsort(named) if len(names) == len(named) - 1 else suffix_array(named)
    return _induce(text, smaller, splits[order].tolist())


def _common_prefixes(text: bytes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """What the suffixes at ``a`` and ``b`` share, eight symbols at a time; 0 where ``b`` is negative."""
    n = len(text)
    eights = np.ndarray(n + 1, "<u8", text + bytes(8), strides=(1,)).copy()
    most = np.where(b < 0, 0, n - np.maximum(a, b))
    shared, left = np.zeros(len(a), np.int64), np.flatnonzero(most)
    while len(left):
        differ = eights[a[left] + shared[left]] ^ eights[b[left] + shared[left]]
        lowest = differ & (~differ + np.uint64(1))
        shared[left] += np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
        left = left[(differ == 0) & (shared[left] < most[left])]
    return np.minimum(shared, most)


def permuted_common_prefixes(text: bytes, order: np.ndarray) -> np.ndarray:
    """For each position, what its suffix shares with the one before it in order, in symbols.

    Where both suffixes follow the same symbol, they share one symbol less than the two that
    start there, so only the other positions are compared.
    """
    n = len(text)
    symbols = np.frombuffer(text, np.uint8)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compared = np.ones(n, bool)
    compared[1:] = (before[1:] < 1) | (symbols[:-1] != symbols[before[1:] - 1])
    at = np.flatnonzero(compared)
    nearest = np.cumsum(compared) - 1
    return _common_prefixes(text, at, before[at])[nearest] - (np.arange(n) - at[nearest])
