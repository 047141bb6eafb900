"""Find licence notices with a suffix automaton over the words of licence templates.

One automaton holds every run of words of every template. Streaming a text through it
gives, at each word, the longest run ending there that some template has. Long runs that
follow each other in a template's order are chained into spans, and the share of the
template they cover is its score. Words that no template has end every run at once, so
only stretches of known words are walked.

Null text counts as empty. Each row is read whole and judged on its own.
"""

from __future__ import annotations

import bisect
import functools
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from apotheca.llm import textscan
from apotheca.llm.frames import column, text_of

#: Phrases that name a licence wherever their words stand one after another.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices by label, as their publishers word them.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("gpl-2", "This work is licensed under the GNU General Public License, version 2"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc0", "Creative Commons CC0 1.0 Universal"),
]
for _label, _name in (("lgpl", "Lesser"), ("agpl", "Affero")):
    TEMPLATES += [
        (_label, f"This work is licensed under the GNU {_name} General Public License, version 3"),
        (_label, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} General Public License"),
        (_label, f"This library is free software; you can redistribute it and/or modify it under the terms of the GNU {_name} General Public License"),
    ]
for _label, _name in (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
):
    TEMPLATES += [
        (_label, f"This work is licensed under a Creative Commons {_name} 4.0 International License"),
        (_label, f"Creative Commons {_name} 4.0 International License"),
        (_label, f"Licensed under {_label} 4.0"),
    ]
    for _version, _kind in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported")):
        TEMPLATES += [(_label, f"Creative Commons {_name} {_version} {_kind} License"), (_label, f"Licensed under {_label} {_version}")]
# Licences named in short. A version of its own for each label, since the fullest match decides.
for _label, _name in (("gpl", "GNU General Public License"), ("lgpl", "GNU Lesser General Public License"), ("agpl", "GNU Affero General Public License")):
    TEMPLATES.append((_label, _name))
    for _version in ("2", "2.1", "3") if _label == "lgpl" else ("1", "2", "3"):
        TEMPLATES += [(f"{_label}-{_version}" if _label == "gpl" else _label, f"{_name} {_word}{_version}") for _word in ("v", "version ")]
for _version in ("1.0", "1.1", "2.0"):
    TEMPLATES.append((f"mpl-{_version.removesuffix('.0')}", f"Mozilla Public License Version {_version}"))
    TEMPLATES.append((f"apache-{_version.removesuffix('.0')}", f"Licensed under the Apache License, Version {_version}"))
TEMPLATES += [("bsd", f"BSD {_clauses}-Clause License") for _clauses in (2, 3, 4)]
TEMPLATES = list(dict.fromkeys(TEMPLATES))
LEAST_RUN = 3  # words of a template in a row that count
MOST_GAP = 4  # words between two chained runs
LEAST_COVER = 0.7  # share of a template that a span must cover


def split_words(text: str) -> list[str]:
    """Lower-case words: letters, digits and any non-ASCII character."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


@dataclass
class _State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)  # template: where in it a run of this state first ends
    phrases: list[tuple[int, int]] = field(default_factory=list)  # (words, phrase) that every long enough run ends with


class Automaton:
    """All runs of words of some sequences; a state stands for runs that end at the same places."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [_State(0)]
        for k, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self._mark(last, k, at + 1)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            return self._split(last, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        at = last
        while at >= 0 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        states[new].link = 0 if at < 0 else self._split(at, word)
        return new

    def _split(self, at: int, word: int) -> int:
        """The state of the longest run of ``at`` followed by ``word``, made from a longer one's if need be."""
        states, to = self.states, self.states[at].next[word]
        if states[to].length == states[at].length + 1:
            return to
        copy = len(states)
        states.append(_State(states[at].length + 1, states[to].link, dict(states[to].next), dict(states[to].ends)))
        states[to].link = copy
        while at >= 0 and states[at].next.get(word) == to:
            states[at].next[word] = copy
            at = states[at].link
        return copy

    def _mark(self, state: int, sequence: int, end: int) -> None:
        while state > 0:
            self.states[state].ends.setdefault(sequence, end)
            state = self.states[state].link

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest run after one more word."""
        states = self.states
        while state > 0 and word not in states[state].next:
            state = states[state].link
            length = states[state].length
        to = states[state].next.get(word)
        return (0, 0) if to is None else (to, length + 1)


class LicenseIndex:
    """The automaton of the templates and phrases, with the hashes of their words."""

    def __init__(self, templates: list[tuple[str, str]], phrases: dict[str, str]):
        texts = [split_words(t) for _, t in templates] + [split_words(p) for p in phrases]
        self.labels = [label for label, _ in templates] + list(phrases.values())
        self.sizes = [len(t) for t in texts]
        names = sorted({w for t in texts for w in t})
        joined = textscan.blocks(pa.array([" ".join(names)]))
        hashes = textscan.words(next(joined), textscan.ALPHANUMERIC, fold=True).hash
        self.word_ids = dict(zip(hashes.tolist(), range(len(names))))
        self.known = np.sort(hashes)
        ids = {w: k for k, w in enumerate(names)}
        self.automaton = Automaton([[ids[w] for w in t] for t in texts])
        for k in range(len(templates), len(texts)):
            end, length = 0, 0
            for word in texts[k]:
                end, length = self.automaton.step(end, length, ids[word])
            for s in range(len(self.automaton.states)):
                at = s
                while at > 0 and at != end:
                    at = self.automaton.states[at].link
                if at == end:
                    self.automaton.states[s].phrases.append((length, k))

    def read(self, words: list[int], first: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, dict[int, int]]]]:
        """Phrases as (start, phrase) and longest runs as (start, end, places in templates)."""
        places, runs = [], []
        state = length = 0
        for at, word in enumerate(words, first):
            before, held = state, length
            state, length = self.automaton.step(state, length, word)
            if held >= LEAST_RUN and length <= held:
                runs.append((at - held, at, self.automaton.states[before].ends))
            places += [(at + 1 - size, k) for size, k in self.automaton.states[state].phrases if length >= size]
        if length >= LEAST_RUN:
            runs.append((first + len(words) - length, first + len(words), self.automaton.states[state].ends))
        return places, runs

    def spans(self, runs: list[tuple[int, int, dict[int, int]]]) -> list[tuple[float, str, int, int]]:
        """Chains of runs that cover enough of a template, as (share, label, first word, end).

        Licences may differ by one word, so of chains that overlap only the one that covers most words stays.
        """
        found = []
        for k in {k for *_, ends in runs for k in ends}:
            chain = None  # (start, end, end in the template, words covered)
            for start, end, ends in [*((s, e, p) for s, e, p in runs if k in p), (1 << 60, 1 << 60, {k: 0})]:
                to, size = ends[k], end - start
                if chain and start - chain[1] <= MOST_GAP and to > chain[2]:
                    chain = (chain[0], end, to, chain[3] + min(size, to - chain[2], end - chain[1]))
                    continue
                if chain and chain[3] >= LEAST_COVER * self.sizes[k]:
                    found.append((chain[3], min(1.0, chain[3] / self.sizes[k]), self.labels[k], chain[0], chain[1]))
                chain = (start, end, to, size)
        best: list[tuple[float, str, int, int]] = []  # by place, none overlapping
        for _, *span in sorted(found, key=lambda s: (-s[0], -s[1], s[3], s[2])):
            at = bisect.bisect_left(best, span[2], key=lambda s: s[2])
            if (at == 0 or best[at - 1][3] <= span[2]) and (at == len(best) or span[3] <= best[at][2]):
                best.insert(at, tuple(span))
        return best


@functools.cache
def default_index() -> LicenseIndex:
    return LicenseIndex(TEMPLATES, PHRASES)


_SPAN = StructType().add("label", StringType()).add("start", LongType()).add("end", LongType()).add("share", DoubleType())
_PLACE = StructType().add("label", StringType()).add("start", LongType())
_FOUND = StructType().add("n_words", LongType()).add("places", ArrayType(_PLACE)).add("spans", ArrayType(_SPAN))
_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))),
    ]
)


def _scan_block(block: textscan.Block, index: LicenseIndex) -> list[dict]:
    found = textscan.words(block, textscan.ALPHANUMERIC, fold=True)
    counts = found.counts(len(block))
    first_of = np.cumsum(counts) - counts
    rows = [{"n_words": int(n), "places": [], "spans": []} for n in counts]
    known = np.flatnonzero(np.isin(found.hash, index.known))
    cuts = np.flatnonzero((np.diff(known) != 1) | (np.diff(found.text[known]) != 0)) + 1
    runs_of: dict[int, list] = {}
    for stretch in np.split(known, cuts):
        if len(stretch) < LEAST_RUN:
            continue
        text = int(found.text[stretch[0]])
        places, runs = index.read([index.word_ids[h] for h in found.hash[stretch].tolist()], int(stretch[0] - first_of[text]))
        rows[text]["places"] += [{"label": index.labels[k], "start": start} for start, k in places]
        runs_of.setdefault(text, []).extend(runs)
    for text, runs in runs_of.items():
        rows[text]["spans"] = [{"label": b, "start": s, "end": e, "share": share} for share, b, s, e in index.spans(runs)]
    return rows


@F.arrow_udf(_FOUND)
def _scan(texts: pa.Array) -> pa.Array:
    return pa.array([row for block in textscan.blocks(texts) for row in _scan_block(block, default_index())], _ARROW)


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """Add a struct ``into``: ``n_words``, ``places`` of phrases, and template ``spans`` with their share.

    Starts and ends count words from 0. All columns are kept.
    """
    return docs.select(*[column(docs, c) for c in docs.columns if c != into], _scan(text_of(docs, text)).alias(into))
