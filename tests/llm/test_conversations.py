from __future__ import annotations

import hashlib
import itertools
import random
import re

from ledgerlens.llm.conversation_repair import repair_conversations, repair_reports
from ledgerlens.llm.role_grammar import Repair

MESSAGES = "conv_id long, turn long, role string, text string, cost string"
AFTER = ["", "u", "a", "ua", "au", "uau"]


def cheapest(marks):
    """Least (cost, audit, roles) over all edits, with at most three inserts in a row."""
    best = None
    options = [("", 0, "", "")]
    for role, fault in marks:
        extra = fault == "truncated"
        own = [("D", 3, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", extra, role), ("R", 2 + extra, "u"), ("R", 2 + extra, "a")]
        options.append(own)
    for added in itertools.product(AFTER, repeat=len(marks) + 1):
        if sum(map(len, added)) > 3:
            continue
        for edits in itertools.product(*options[1:]):
            roles = added[0] + "".join(e[2] + x for e, x in zip(edits, added[1:], strict=True))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(added[0]) + "".join(e[0] + "I" * len(x) for e, x in zip(edits, added[1:], strict=True))
                found = (sum(e[1] for e in edits) + 2 * sum(map(len, added)), audit, roles)
                best = min(best or found, found)
    return best


def test_parser_finds_the_cheapest_edits():
    rng = random.Random(8)
    for _ in range(150):
        marks = [(rng.choice("suua-a"), rng.choice(["", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        parser = Repair()
        for mark in marks:
            parser.add(*mark)
        assert "".join(parser.edits()) == cheapest(marks)[1], marks


def test_long_conversations_repair_in_few_steps():
    parser = Repair()
    for _ in range(20000):
        parser.add("a", "")
    assert "".join(parser.edits()) == "RK" * 10000


def test_reports_equal_a_plain_repair(spark):
    rng = random.Random(5)
    # Chat turns made up for the test, many of them damaged on purpose.
    texts = ["Hello.", "What now?", "It stops here", "", " \n", None, "Fine! \t", "é…", "Fine! \t"]
    rows = []
    for conv in range(60):
        for _ in range(rng.randint(1, 4)):
            turn = rng.choice([0, 1, 2, 3, 5, None])
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "user", "system", None]), rng.choice(texts), "x"))
    rows += [(None, 1, "user", "No id.", None), (None, 2, "assistant", "None.", None)]
    edits = repair_conversations(spark.createDataFrame(rows, MESSAGES).repartition(4))
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(edits).collect()}
    conversations = {}
    for conv, turn, role, text, _ in rows:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    for conv, own in conversations.items():
        own.sort()
        marks, seen = [], set()
        for _, _, role, text in own:
            shown = re.sub("[\x20\x09-\x0d]", "", text)
            fault = "" if shown[-1:] in ".!?" else "truncated"
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else fault
            seen.add((role, text))
            marks.append((role[:1] or "-", fault))
        cost, audit, roles = cheapest(marks)
        left = iter(own)
        kept, names = [], iter(roles)
        for edit in audit:
            text = next(left)[3] if edit != "I" else ""
            if edit != "D":
                kept.append({"s": "system", "u": "user", "a": "assistant"}[next(names)] + ":" + text)
        turns = {t for known, t, _, _ in own if known}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(own))
        count = [sum(f == kind for _, f in marks) for kind in ("blank", "duplicate", "truncated")]
        expected = (gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
        assert got.pop(conv) == expected, own
    assert not got
    assert repair_reports(repair_conversations(spark.createDataFrame([], MESSAGES))).count() == 0
