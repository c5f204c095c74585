"""Repair of damaged conversations: faults, cheapest edits, and the repaired messages.

Spark finds the faults of all messages.  A conversation then passes one task
twice in order, first as marks of a few bytes and then with its texts.  The parser
needs only the marks, so that texts are never held back, however long a
conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.arrow_text import steps
from ledgerlens.llm.role_grammar import DELETE, INSERT, REROLE, TRUNCATED, Repair

_SPACE = " \t\n\x0b\f\r"
_NAMES = {"u": "user", "a": "assistant"}

_EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("fault", pa.string()),
        ("edit", pa.string()),
        ("new_role", pa.string()),
        ("text", pa.string()),
    ]
)
_EDITS_SQL = "conv_id long, turn long, role string, fault string, edit string, new_role string, text string"


def _marks(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each message's role initial and first fault, without its text.

    Copies are numbered per conversation, role and checksum of the text, so a large conversation is spread.
    """
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("nth") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE)), F.lit(1))
    marks = rows.select("conv_id", *order, last.alias("last")).withColumn("nth", seen)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return marks.select("conv_id", *order, "nth", role.alias("initial"), fault.alias("fault"))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation most cheaply, one row each, in order.

    ``messages`` has ``conv_id, turn, role, text``; further columns are ignored.
    Messages follow each other by turn (null first); those of one turn by role, the
    first 100 characters of the text, and its checksum.  ``fault`` is the first that
    applies: ``blank``, ``duplicate`` (an earlier message has this role and text),
    ``truncated`` (it does not end in ``.``, ``!`` or ``?``), or empty.  ``edit`` is
    K (keep), R (other role), D (delete) or I (insert an empty message); blank and
    duplicate messages are always deleted.  ``new_role`` is null for a deleted
    message, ``role`` and ``turn`` are null for an inserted one.  Of equally cheap
    repairs, the one with the first edits in the alphabet is taken.  A null text is blank; a
    null role has to be replaced.  Rows without ``conv_id`` form one conversation.

    The rows of a conversation follow one another as long as nothing shuffles them.
    """
    order = ["turn", "role", "lead", "digest"]
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    rows = rows.withColumns({"lead": F.substring("text", 1, 100), "digest": F.md5("text")})
    none = F.lit(None).cast("string")
    marks = _marks(rows, order).withColumns({"pass": F.lit(1), "text": none})
    texts = rows.withColumns({"pass": F.lit(2), "initial": none, "fault": none, "nth": F.lit(0)})
    both = marks.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", "pass", *order, "nth")
    columns = ["conv_id", "pass", "turn", "role", "initial", "fault", "text"]
    return both.select(*columns).mapInArrow(_edited, _EDITS_SQL)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parser, faults, edits, last = None, [], iter(()), ""
    for batch in steps(batches, "text"):
        out = []
        for conv, nth, turn, role, initial, fault, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if nth == 1:
                if parser is None:
                    parser, faults = Repair(), []
                parser.add(initial, fault)
                faults.append(fault)
                continue
            if parser:  # the first text after the marks of a conversation
                edits, own_faults, last, parser = iter(parser.edits()), iter(faults), "", None
                todo = next(edits)
            else:
                todo = ""
            for edit in todo + next(edits):
                new, fault = role, None
                if edit in "RI":
                    new = _NAMES["a" if last == "u" else "u"]
                if edit == "I":
                    out.append((conv, None, None, None, edit, new, ""))
                else:
                    new = None if edit == "D" else new
                    out.append((conv, turn, role, next(own_faults), edit, new, text))
                last = new[0] if new else last
        if out:
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDITS, strict=True)], schema=_EDITS)


class _Report:
    """What was wrong with one conversation, added up from its edits."""

    def __init__(self, conv):
        self.conv, self.faults, self.audit = conv, {"blank": 0, "duplicate": 0, "truncated": 0}, []
        self.first = self.turn = None
        self.turns = self.illegal = self.cost = 0
        self.before, self.text = None, hashlib.sha256()
        self.empty = True

    def add(self, turn, role, fault, edit, new_role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{new_role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of ``repair_conversations``, taken as it is.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbours whose roles may not follow each other; ``blank``, ``duplicate``
    and ``truncated`` count faults.  ``cost`` and ``audit`` describe the repair;
    ``repaired_sha256`` is the checksum of the repaired messages as lines ``role:text``.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def rows(reports: list[_Report]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*(r.row() for r in reports), strict=True)], names)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own is None or conv != own.conv:
                    done += [own] if own else []
                    own = _Report(conv)
                own.add(*edit)
            if done:
                yield rows(done)
        if own:
            yield rows([own])

    kinds = [f"{n} long" for n in names[:-2]] + [f"{n} string" for n in names[-2:]]
    return edits.mapInArrow(report, ", ".join(kinds))
