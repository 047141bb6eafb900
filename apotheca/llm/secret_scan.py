"""Find credentials in texts with DataFrame functions only.

Three patterns name the usual forms: a value assigned to a word such as ``password``, an
access key id, and a long hexadecimal string. A second search takes every other long
string and slides a window over it. The window's Shannon entropy is kept up to date from
the counts of the character that leaves and the one that enters, with a limit for each
character class. An allow-list suppresses strings that look random and are no secrets.

Null text counts as empty and gives no spans. Each row is scanned on its own, whole.
Positions are code points from 0, ends exclusive.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apotheca.llm.frames import column, free_name, text_of

ASSIGNED = (
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
)
ACCESS_KEY = r"(AKIA[A-Z0-9]{12,}+)"
HEX = r"(?<![0-9a-f])([0-9a-f]{32,}+)"
RANDOM_LOOKING = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,}+)"

#: Every secret holds one of these, and most texts hold none: such texts get no further search.
TRACES = r"[0-9:=]|AKIA|[a-f]{32}"

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 24
#: Characters of a string: (pattern that all of it matches, least bits per character in a full window).
#: Strings in one letter case hold a long run without separators, as names joined by hyphens don't.
CLASSES = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F-]+$", 3.2),
    "base64": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+$", 3.9),
    "lower": (r"^[^A-Z]*(?<![a-z0-9])(?=[a-z]*[0-9])(?=[0-9]*[a-z])[a-z0-9]{20,}+[^A-Z]*$", 3.7),
    "upper": (r"^[^a-z]*(?<![A-Z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{20,}+[^a-z]*$", 3.7),
}
#: Strings that are random by design and open to anyone: UUIDs, and values made up for documentation.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)(example|sample|dummy|placeholder|x{6,}|0{8,}|1234567890)",
)


def _places(text: Column, pattern: str, needs: tuple[str, ...] = ()) -> Column:
    """Every match as a struct of start, end and value (group 1), in order.

    A match starts after all the text between and within the matches before it, so the
    pieces around the matches give the positions. A match holds one of ``needs``: texts
    without any are passed over quickly.
    """
    there = functools.reduce(Column.__or__, (F.contains(text, F.lit(n)) for n in needs)) if needs else F.lit(True)
    rows = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["before"])
        end = begin + F.length(row["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), row["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    matches = F.filter(rows, lambda row: row["found"].isNotNull())
    return F.when(there & F.regexp_like(text, F.lit(pattern)), F.aggregate(matches, start, step, lambda s: s["spans"])).otherwise(start["spans"])


def _plogp(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _piece_entropy(piece: Column, window: int) -> Column:
    """The largest entropy of any window within a short piece.

    With n(c) the count of c in the window of w characters, the entropy is
    log2(w) - sum(n(c) log2 n(c)) / w. A step of the window changes two of the counts, so
    the sum is corrected by their terms alone.
    """
    count = lambda part, char: (F.length(part) - F.length(F.replace(part, char, F.lit("")))).cast("double")
    first = F.substring(piece, 1, window)
    begin = F.aggregate(
        F.array_distinct(F.split(first, "")), F.lit(0.0), lambda total, c: total + F.when(c == "", 0.0).otherwise(_plogp(count(first, c)))
    )

    def step(state: Column, at: Column) -> Column:
        shared = F.substr(piece, at + 1, F.lit(window - 1))  # what both windows hold
        leaves, enters = F.substr(piece, at, F.lit(1)), F.substr(piece, at + window, F.lit(1))
        gone, come = count(shared, leaves), count(shared, enters)
        total = state["total"] - _plogp(gone + 1) + _plogp(gone) - _plogp(come) + _plogp(come + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(piece) > window, F.sequence(F.lit(1), F.length(piece) - window)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(begin.alias("total"), begin.alias("least")), step, lambda s: s["least"])
    size = F.least(F.length(piece), F.lit(window)).cast("double")
    return F.log2(size) - least / size


def highest_window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The string is first cut into pieces of as many windows as the window has characters, so
    the time it takes grows with its length alone. Of a shorter string, all characters count.
    """
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{{window},{2 * window - 1}}})).{{1,{window}}}"), F.lit(1))
    whole = F.when(F.length(value) < window, F.array(value)).otherwise(pieces)
    return F.aggregate(whole, F.lit(0.0), lambda most, piece: F.greatest(most, _piece_entropy(piece, window)))


def _looks_random(value: Column, allowed: tuple[str, ...]) -> Column:
    # a string shorter than the window can't reach as many bits
    bits = highest_window_entropy(value) * F.log2(F.lit(float(WINDOW))) / F.log2(F.least(F.length(value), F.lit(WINDOW)).cast("double"))
    random = F.lit(False)
    for members, least in CLASSES.values():
        random |= F.when(F.regexp_like(value, F.lit(members)), bits >= least).otherwise(False)
    for pattern in allowed:
        random &= ~F.regexp_like(value, F.lit(pattern))
    return random


def _of_kind(kind: str, spans: Column) -> Column:
    rank = KINDS.index(kind)
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add an array column ``into`` of structs (start, rank, kind, end), sorted by start and kind.

    Entropy spans that overlap a span of another kind are left out. All columns are kept.
    """
    whole = text_of(docs, text)
    named = F.concat(
        _of_kind("assign", F.filter(_places(whole, ASSIGNED, ("=", ":")), lambda s: F.length(s["value"]) >= 8)),
        _of_kind("access", _places(whole, ACCESS_KEY, ("AKIA",))),
        _of_kind("hex", _places(whole, HEX)),
    )
    random = _of_kind("entropy", F.filter(_places(whole, RANDOM_LOOKING), lambda s: _looks_random(s["value"], allowed)))
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    searched = F.when(F.regexp_like(whole, F.lit(TRACES)), F.struct(named.alias("named"), random.alias("random"))).otherwise(
        F.struct(nothing.alias("named"), nothing.alias("random"))
    )
    found = docs.select(*[column(docs, c) for c in docs.columns if c.lower() != into.lower()], searched.alias(into))
    both = column(found, into)
    fresh = F.filter(both["random"], lambda r: ~F.exists(both["named"], lambda n: (n["start"] < r["end"]) & (r["start"] < n["end"])))
    return found.withColumn(into, F.array_sort(F.concat(both["named"], fresh)))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """The documents with every secret in their text replaced; nothing else changes.

    Overlapping spans become one mask. A null text stays null.
    """
    spans = free_name(docs, "_secrets")
    found = find_secrets(docs, text, spans, **options)
    whole = text_of(found, text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(whole, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.when(span["start"] >= state["at"], F.concat(between, F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["kept"], fresh).alias("kept"))

    masked = F.aggregate(column(found, spans), start, step, lambda s: F.concat(s["kept"], F.substr(whole, s["at"] + 1)))
    changed = F.when(F.size(column(found, spans)) > 0, masked).otherwise(column(found, text))
    return found.select(*[changed.alias(c) if c == text else column(found, c) for c in docs.columns])
