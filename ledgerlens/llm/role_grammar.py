"""Cheapest edits that turn a sequence of chat messages into a well-formed conversation.

A well-formed conversation is empty, or an optional system message followed by
pairs of a user and an assistant message.  A generalised LR parser follows all
edits at once: each message is kept, deleted or given another role, and messages
are inserted anywhere.  The stacks that this leads to form a graph; of those with
equal tops only the one with the smallest (cost, audit) can matter, since
whatever may follow depends on the top alone.

What a message does to the live stacks depends only on their tops, the costs
between them and the order of their audits.  These are few, so every step is
worked out once and remembered.
"""

from __future__ import annotations

import os.path
from functools import lru_cache

#: Costs of the edits.  A truncated message that stays costs one more.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# LR table of the grammar  Talk = [s] Turns | nothing;  Turns = Turns Pair | Pair;  Pair = u a.
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (4, "u"): 2, (2, "a"): 5}
_REDUCE = {5: (2, "Pair"), 6: (1, "Turns"), 7: (2, "Turns")}
_GOTO = {(0, "Pair"): 6, (1, "Pair"): 6, (3, "Pair"): 7, (4, "Pair"): 7, (0, "Turns"): 3, (1, "Turns"): 4}
_ACCEPT = (0, 3, 4)


def _push(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a message of this role, None if the grammar has no place for it."""
    state = _SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in _REDUCE:
        taken, formed = _REDUCE[stack[-1]]
        stack = stack[:-taken]
        stack += (_GOTO[stack[-1], formed],)
    return stack


def _shorten(audits: list[str]) -> list[str]:
    """Shorter strings that compare like ``audits``, whatever follows each of them."""
    same = len(os.path.commonprefix(audits))
    audits = [a[same:] for a in audits]
    if "" in audits:  # one goes on, by a few inserts, where another ends
        return audits
    short = {}
    for letter in {a[0] for a in audits}:
        group = [a for a in audits if a[0] == letter]
        short.update(zip(group, [letter + x for x in _shorten([a[1:] for a in group])], strict=True))
    return [short[a] for a in audits]


@lru_cache(maxsize=1 << 16)
def _step(tops: tuple, role: str, fault: str) -> tuple[tuple, tuple]:
    """The live stacks after one more message, and for each the one it came from and its edits.

    A live stack is ``(stack, cost, audit)``, the latter two relative to the others.
    Without a role there is no message, only inserts.
    """
    found: dict[int, tuple] = {}

    def offer(stack, cost, audit, origin, edits):
        if stack and (cost, audit + edits) < found.get(stack[-1], (cost + 1,))[:2]:
            found[stack[-1]] = (cost, audit + edits, stack, origin, edits, audit)
            return True
        return False

    for i, (stack, cost, audit) in enumerate(tops):
        if not role:
            offer(stack, cost, audit, i, "")
            continue
        offer(stack, cost + DELETE, audit, i, "D")
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            offer(_push(stack, role), cost + KEEP + extra, audit, i, "K")
            for other in "ua":
                offer(_push(stack, other), cost + REROLE + extra, audit, i, "R")
    waiting = list(found)
    while waiting:
        cost, _, stack, origin, edits, audit = found[waiting.pop()]
        for role_in in "ua":
            longer = _push(stack, role_in)
            if offer(longer, cost + INSERT, audit, origin, edits + "I"):
                waiting.append(longer[-1])
    least = min(x[0] for x in found.values())
    # The cheapest stack can do what any other can after an insert and a deletion at most.
    ranked = [x for x in found.values() if x[0] <= least + INSERT + DELETE]
    order = _shorten([x[1] for x in ranked])
    live = tuple((x[2], x[0] - least, short) for x, short in zip(ranked, order, strict=True))
    return live, tuple((x[3], x[4]) for x in ranked)


class Repair:
    """Parses one conversation, message by message; keeps a reference for each of them."""

    def __init__(self):
        self._tops, links = _step((((0,), 0, ""),), "", "")
        self._links = [links]

    def add(self, role: str, fault: str) -> None:
        """Take in a message: ``role`` is ``s``, ``u``, ``a`` or ``-`` for any other."""
        self._tops, links = _step(self._tops, role, fault)
        self._links.append(links)

    def edits(self) -> list[str]:
        """The inserts before the first message, then for each message its edit and the inserts after it."""
        ends = [(cost, audit, i) for i, (stack, cost, audit) in enumerate(self._tops) if stack[-1] in _ACCEPT]
        at = min(ends)[2]
        out = []
        for links in reversed(self._links):
            at, edits = links[at]
            out.append(edits)
        return out[::-1]
