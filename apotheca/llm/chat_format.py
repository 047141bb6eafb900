"""Render conversations as training text that can be read back exactly.

A template marks where turns begin and end. Each rendered turn is read again by a strict
parser; when the result differs from the source, because a text holds the template's own
control strings, these are escaped and the turn is rendered and compared again. Turns are
rendered one by one, so a conversation of any length is spread over tasks.

Null text and null role count as empty. Turns with the same number are ordered by role and
text, and repeated rows are turns of their own. A null conversation id is an id like others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from apotheca.llm.frames import column, text_of

CONTROL = re.compile(r"\[/?INST\]|\[/?ROLE\]|\[END\]|</?s>")
_ESCAPABLE = re.compile(r"(\[)(\\*(?:/?INST|/?ROLE|END)\])|(<)(\\*/?s>)")
_ESCAPED = re.compile(r"(\[)\\(\\*(?:/?INST|/?ROLE|END)\])|(<)\\(\\*/?s>)")


def escape(text: str) -> str:
    """Put one backslash more into every control string, escaped ones included."""
    return _ESCAPABLE.sub(lambda m: f"{m[1] or m[3]}\\{m[2] or m[4]}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"{m[1] or m[3]}{m[2] or m[4]}", text)


def parse_turn(rendered: str) -> tuple[str, str] | None:
    """Role and text of one rendered turn, or None if it isn't exactly one turn.

    Control strings are told apart first; between them stands text only.
    """
    marks, parts = CONTROL.findall(rendered), CONTROL.split(rendered)
    if parts[0] or parts[-1]:
        return None
    if marks == ["<s>", "</s>"]:
        return "assistant", unescape(parts[1])
    if marks == ["[INST]", "[/INST]"] and len(parts[1]) > 1 and parts[1][0] == parts[1][-1] == " ":
        return "user", unescape(parts[1][1:-1])
    if marks == ["[ROLE]", "[/ROLE]", "[END]"]:
        return unescape(parts[1]), unescape(parts[2])
    return None


def _fill(role: str, text: str, name: str) -> tuple[str, int]:
    """The template around a text, and where the text starts."""
    begin, end = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>")}.get(role, (f"[ROLE]{name}[/ROLE]", "[END]"))
    return begin + text + end, len(begin)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The rendered turn, and the start and end of the text within it."""
    rendered, start = _fill(role, text, role)
    inside = text
    if parse_turn(rendered) != (role, text):
        inside = escape(text)
        rendered, start = _fill(role, inside, escape(role))
        if parse_turn(rendered) != (role, text):
            raise ValueError(f"a turn can't be read back from its rendering: {rendered[:200]!r}")
    return rendered, start, start + len(inside)


_RENDERED = StructType().add("rendered", StringType()).add("loss_start", IntegerType()).add("loss_end", IntegerType())


@F.arrow_udf(_RENDERED)
def _render(roles: pa.Array, texts: pa.Array) -> pa.Array:
    rows = []
    for role, text in zip(roles.to_pylist(), texts.to_pylist()):
        rendered, start, end = render_turn(role, text)
        learned = role == "assistant"
        rows.append({"rendered": rendered, "loss_start": start if learned else None, "loss_end": end if learned else None})
    return pa.array(rows, pa.struct([("rendered", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())]))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``place`` (its rank key) and ``rendered`` text with its loss span.

    A conversation's training text is its rendered turns by ``place``, end to end. The loss
    span, in code points of the turn, covers what an assistant says and is null elsewhere.
    """
    role_of, said = text_of(turns, role), text_of(turns, text)
    place = F.struct(column(turns, turn).alias("turn"), role_of.alias("role"), said.alias("text"))
    rows = turns.select(column(turns, conversation).alias("conv_id"), place.alias("place"), _render(role_of, said).alias("r"))
    return rows.select("conv_id", "place", "r.*")


class _Digest:
    """What is read back from one conversation so far."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.chars, self.loss = conversation, 0, 0, 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, start: int | None, end: int | None) -> None:
        role, text = parse_turn(rendered)
        self.turns += 1
        self.chars += len(rendered)
        self.said.update(f"{role}\n{text}\n".encode())
        if start is not None:
            learned = unescape(rendered[start:end])
            self.loss += len(learned)
            self.learned.update(learned.encode())

    def row(self) -> dict:
        return dict(zip(DIGEST_NAMES, (self.conversation, self.turns, self.said.hexdigest(), self.loss, self.learned.hexdigest(), self.chars)))


DIGEST_NAMES = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, lengths and digests of all text and of the loss text.

    Turns stream by in order and only running digests are held, however long a conversation is.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in DIGEST_NAMES])
        current: _Digest | None = None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current.conversation != conversation:
                    if current:
                        done.append(current.row())
                    current = _Digest(conversation)
                current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kinds = ", ".join(f"{n} {'string' if 'sha' in n else 'long'}" for n in DIGEST_NAMES)
    return ordered.select(F.col("conv_id").cast("long"), "rendered", "loss_start", "loss_end").mapInArrow(read, kinds)
