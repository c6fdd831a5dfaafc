r"""Chat formatting with a finite-state machine over roles.

A template says which role may follow which, how a turn is marked, and which
roles' texts a model should learn.  Turns are read in order by a state machine
that flags those out of order and emits text segments with a loss flag each;
the segments of a conversation, put together, are its formatted text.

Texts may themselves hold the template's control strings.  A backslash goes
before each backslash and inside each control string, so that taking every
escaping backslash away gives the text back, character for character.

A turn looks like this::

    ### assistant: Hello.</turn>
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "position long, text string, loss boolean, in_order boolean"
DIGESTS = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
)


@dataclass(frozen=True)
class ChatTemplate:
    """What marks a turn, what may follow what, and what carries loss."""

    opening: str = "### "
    after_role: str = ": "
    closing: str = "</turn>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "start": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """The next state, and whether the turn was allowed."""
        return role, role in self.follows.get(state, ())


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("###", "#\\#\\#").replace("</turn>", "<\\/turn>")


def escape_role(role: str) -> str:
    return escape(role).replace(":", "\\:")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Text segments of every conversation: conv_id and the columns of SEGMENTS.

    ``turns`` has conv_id, turn, role and text; further columns are ignored.
    Rows go by turn, equal turns by role and text, null first; none is dropped,
    repeated rows are turns of their own.  A null text or role is empty.  Each
    conversation's segments lie together, in order, in one partition.  They
    pass through row by row, so a conversation may be of any length.
    """
    template = template or ChatTemplate()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, position = object(), template.start, 0
        for batch in batches:
            ids, positions, texts, losses, allowed = [], [], [], [], []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv_id != current:
                    current, state, position = conv_id, template.start, 0
                state, in_order = template.step(state, role)
                parts = (template.opening + escape_role(role) + template.after_role, escape(text), template.closing)
                for k, part in enumerate(parts):
                    ids.append(conv_id)
                    positions.append(position)
                    texts.append(part)
                    losses.append(k == 1 and role in template.learned)
                    allowed.append(in_order)
                    position += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.column(0).type), pa.array(positions, pa.int64()), pa.array(texts, pa.string()), pa.array(losses, pa.bool_()), pa.array(allowed, pa.bool_())],
                ["conv_id", "position", "text", "loss", "in_order"],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    filled = ordered.select("conv_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.mapInArrow(emit, f"conv_id {kind}, {SEGMENTS}")


class _Digest:
    """Reads one conversation's formatted text back, turn by turn."""

    def __init__(self, conv_id: int | None, template: ChatTemplate):
        self.conv_id, self.template = conv_id, template
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order, self.open = True, ""

    def add(self, text: str, loss: bool, in_order: bool) -> None:
        self.formatted_chars += len(text)
        self.in_order &= in_order
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.loss.update(plain.encode())
        self.open += text
        if text == self.template.closing:
            turn = self.open.removeprefix(self.template.opening).removesuffix(self.template.closing)
            role, text = re.fullmatch(rf"((?:[^\\:]|\\.)*){re.escape(self.template.after_role)}(.*)", turn, re.S).groups()
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            self.n_turns += 1
            self.open = ""

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars, self.in_order)


def read_back(segments: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Per conversation, what its formatted text says: conv_id and the columns of DIGESTS.

    Takes the segments as ``format_chats`` returns them.  turns_sha256 covers
    role, newline, text, newline of every turn, loss_sha256 all text under the
    loss flags.  A digest needs its conversation's text in sequence, so one
    task reads each conversation, in constant memory.
    """
    template = template or ChatTemplate()
    names = ["conv_id", *(part.split()[0] for part in DIGESTS.split(", "))]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id, template)
                current.add(text, loss, in_order)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(names, current.row(), strict=True))], schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "bigint": pa.int64(), "int": pa.int32()}
    kind = segments.schema["conv_id"].dataType.simpleString()
    parts = [part.split() for part in f"conv_id {kind}, {DIGESTS}".split(", ")]
    schema = pa.schema([(name, kinds[type_]) for name, type_ in parts])
    return segments.select("conv_id", "text", "loss", "in_order").mapInArrow(digest, f"conv_id {kind}, {DIGESTS}")
