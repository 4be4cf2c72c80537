"""Chat formatting: conversations as text segments with loss flags.

A template states declaratively how turns are marked, which roles may follow
each other and which roles' texts a model learns from. A finite-state machine
over the roles checks the order of turns while the segments are written. Control
strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a conversation is written.

    ``follows`` maps each state (the last role, or "start") to the roles that may
    come next. A conversation is well-formed if every step is allowed and it ends
    in a role of ``ends``.
    """

    open: str = "<|im_start|>"
    close: str = "<|im_end|>"
    after_role: str = "\n"
    after_turn: str = "\n"
    escape: str = "\\"
    learned: frozenset[str] = frozenset({"assistant"})
    ends: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "start": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def escaped(self, text: str) -> str:
        """Put the escape sign after the first character of each control string, and double the sign itself."""
        text = text.replace(self.escape, self.escape * 2)
        for mark in (self.open, self.close):
            text = text.replace(mark, mark[0] + self.escape + mark[1:])
        return text

    def unescaped(self, text: str) -> str:
        sign = re.escape(self.escape)
        return re.sub(f"{sign}({sign}?)", r"\1", text)


SEGMENTS = "conv_id long, segment long, text string, loss boolean, valid boolean"
SUMMARY = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


def _batch(rows: list[tuple], *types: pa.DataType, names: str) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names.split())


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write ``turns(conv_id, turn, role, text)`` as segments.

    Returns ``conv_id, segment, text, loss, valid``. A turn gives three segments:
    its opening mark and role, its text, and its closing mark. Joined in order they are
    the formatted conversation; ``loss`` marks the text a model learns from. ``valid``
    says whether the order of roles was allowed so far. Malformed conversations are
    formatted all the same.

    Turns are taken in order of ``turn`` (null first), then role and text, and
    repeated rows are written each time. Null roles and texts count as empty. Turns
    with a null ``conv_id`` form one conversation. Segments of a conversation come
    in order within one partition. A conversation of any length passes through as a
    stream and is never held whole.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, valid, number = object(), "start", True, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != conv:
                    conv, state, valid, number = conv_id, "start", True, 0
                valid, state = valid and role in template.follows.get(state, ()), role
                head = template.open + template.escaped(role) + template.after_role
                for part, loss in ((head, False), (template.escaped(text), role in template.learned),
                                   (template.close + template.after_turn, False)):
                    rows.append((conv_id, number, part, loss, valid))
                    number += 1
            yield _batch(rows, pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_(),
                         names="conv_id segment text loss valid")

    return (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(write, SEGMENTS))


def summarize(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back and describe each in one row.

    Takes the result of `format_conversations` as it is, with every conversation's
    segments in order. Returns ``conv_id, n_turns``, the digest of all turns (role and text,
    each ended by a line feed), length and digest of the unescaped text under the
    loss mask, the formatted length, and ``valid``: roles in an allowed order that
    ends in a closing role. Lengths are in code points.
    """

    def read_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, row = None, None

        def done() -> tuple:
            n, turns, chars, loss, length, valid, role = row
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), length, valid and role in template.ends

        for batch in batches:
            rows = []
            for conv_id, number, text, loss, valid in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number == 0:
                    if row:
                        rows.append(done())
                    conv, row = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, ""]
                row[4] += len(text)
                row[5] = valid
                if number % 3 == 0:
                    row[0] += 1
                    row[6] = template.unescaped(text[len(template.open):len(text) - len(template.after_role)])
                    row[1].update(f"{row[6]}\n".encode())
                elif number % 3 == 1:
                    plain = template.unescaped(text)
                    row[1].update(f"{plain}\n".encode())
                    if loss:
                        row[2] += len(plain)
                        row[3].update(plain.encode())
            yield _summary(rows)
        if row:
            yield _summary([done()])

    def _summary(rows: list[tuple]) -> pa.RecordBatch:
        return _batch(rows, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(),
                      names="conv_id n_turns turns_sha256 loss_chars loss_sha256 formatted_chars valid")

    return segments.select("conv_id", "segment", "text", "loss", "valid").mapInArrow(read_turns, SUMMARY)
