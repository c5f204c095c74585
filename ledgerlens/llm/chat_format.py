"""Conversations as training text, formatted by a template, with the spans that a model learns to write.

Every conversation passes one task in order, message by message.  Its text is
written in parts of bounded size, so that neither a very long conversation nor a
lost task needs more memory than others.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.chat_template import compile_template, unescape

#: Marks the start of each message, the end of its role and its own end; an assistant's text is learned.
TURNS = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape }}<|im_sep|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)

#: Characters of a formatted conversation after which a new part begins.
PART = 4_000_000

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def format_conversations(messages: DataFrame, template: str = TURNS, part: int = PART) -> DataFrame:
    """``conv_id, part, text, learned``: conversations written by ``template``.

    ``messages`` has ``conv_id, turn, role, text``; further columns are ignored.
    The template gets them as ``messages`` (each with ``turn``, ``role`` and ``text``, null ones of the last two
    empty), ordered by turn (null first), role and text; repeated rows stay.  ``learned`` holds the spans of ``text``, in
    characters, inside the template's generation tags.  A conversation is one row with part 0, unless it has over
    ``part`` characters; rows without ``conv_id`` form one conversation.

    The parts of a conversation follow one another as long as nothing shuffles them.
    """
    compile_template(template)  # a faulty template fails here, not in a task

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        rows = (row for batch in steps(batches, "text") for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        done, size = [], 0
        for conv, own in groupby(rows, key=lambda row: row[0]):
            shown = ({"turn": turn, "role": role or "", "text": text or ""} for _, turn, role, text in own)
            for row in _parts(conv, render({"messages": shown}), part):
                done.append(row)
                size += len(row[2])
                if size > PART:
                    yield _batch(done)
                    done, size = [], 0
        if done:
            yield _batch(done)

    columns = ["conv_id", "turn", "role", "text"]
    ordered = messages.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)
    kind = messages.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(write, f"conv_id {kind}, part int, text string, learned array<struct<start:long,end:long>>")


def _parts(conv, pieces: Iterator[tuple[str, bool]], most: int) -> Iterator[tuple]:
    texts, spans, at, number = [], [], 0, 0
    for text, learned in pieces:
        if at > most:
            yield conv, number, "".join(texts), spans
            texts, spans, at, number = [], [], 0, number + 1
        texts.append(text)
        if learned and text:
            spans.append({"start": at, "end": at + len(text)})
        at += len(text)
    yield conv, number, "".join(texts), spans


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    conv, part, text, learned = zip(*rows, strict=True)
    columns = [pa.array(conv), pa.array(part, pa.int32()), pa.array(text, pa.string()), pa.array(learned, _SPANS)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "part", "text", "learned"])


class _ReadBack:
    """Checksums of one conversation, taken from its formatted text."""

    def __init__(self, conv):
        self.conv, self.rest = conv, ""
        self.turns = self.learned_chars = self.chars = 0
        self.text, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, spans: list[dict]) -> None:
        self.chars += len(text)
        for span in spans:
            own = unescape(text[span["start"] : span["end"]])
            self.learned_chars += len(own)
            self.learned.update(own.encode())
        text, end = self.rest + text, 0
        for turn in _TURN.finditer(text):
            role, own = map(unescape, turn.groups())
            self.turns += 1
            self.text.update(f"{role}\n{own}\n".encode())
            end = turn.end()
        self.rest = text[end:]

    def row(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.conv} does not end after a message")
        return self.conv, self.turns, self.text.hexdigest(), self.learned_chars, self.learned.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the texts that ``format_conversations`` wrote with its own template.

    ``n_turns`` messages have the checksum ``turns_sha256`` over role, line break,
    text, line break; the learned texts have ``loss_chars`` characters and the checksum ``loss_sha256``, both
    without escapes.  ``formatted_chars`` counts the characters written.  A text that is cut short is an error.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for conv, part, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not part:
                    done += [own.row()] if own else []
                    own = _ReadBack(conv)
                own.add(text, spans)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if own:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in own.row()], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(read, schema)
