"""Cheapest edits that make the roles of a conversation alternate, found row by row.

A valid conversation may start with a system turn, and goes on with pairs of
a user and an assistant turn; none at all is valid too. An edit sequence is
written as its audit, a string of initials: K keeps a row, R gives it the
role that is due, D deletes it and I inserts an empty turn with that role.

For each role that may come next, the search keeps the cheapest audit so
far, and among equally cheap ones the first in ASCII order. Audits share
their beginnings: each is a node that points to the one before its last
edit. Nodes know their ancestors 1, 2, 4, ... edits back and a rolling hash
of their audit, so two audits are compared by searching for the end of
their longest common beginning.
"""

from __future__ import annotations

from collections.abc import Iterable

#: What stands last so far: nothing, a system turn, a user turn or an assistant turn.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: States in which a conversation may end.
COMPLETE = (NOTHING, AFTER_ASSISTANT)
#: State after inserting or re-assigning a turn: a user turn follows anything but a user turn.
NEXT = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
#: State after keeping a turn, by its role's initial and the state before.
KEPT = {"s": {NOTHING: AFTER_SYSTEM}, "u": {NOTHING: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER}, "a": {AFTER_USER: AFTER_ASSISTANT}}
REROLE_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 3, 3, 4, 3
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Audit:
    """An edit sequence as a linked node; ``ancestors[k]`` is the sequence without its last ``2**k`` edits."""

    __slots__ = ("edit", "length", "hash", "ancestors")

    def __init__(self, before: Audit | None = None, edit: str = ""):
        self.edit, self.length, self.hash, self.ancestors = edit, 0, 0, []
        if before is not None:
            self.length, self.hash = before.length + 1, (before.hash * BASE + ord(edit)) % MODULUS
            step = before
            while True:
                self.ancestors.append(step)
                k = len(self.ancestors) - 1
                if len(step.ancestors) <= k:
                    break
                step = step.ancestors[k]

    def beginning(self, length: int) -> Audit:
        """The first ``length`` edits."""
        node, back = self, self.length - length
        while back:
            k = back.bit_length() - 1
            node, back = node.ancestors[k], back - (1 << k)
        return node

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))


def _equal(a: Audit, b: Audit) -> bool:
    """Whether two audits of one length and hash are the same text; shared nodes end the comparison early."""
    while a is not b and a.length:
        if a.edit != b.edit:
            return False
        a, b = a.ancestors[0], b.ancestors[0]
    return True


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether the text of ``a`` stands before that of ``b`` in ASCII order."""
    short = min(a.length, b.length)
    x, y = a.beginning(short), b.beginning(short)
    if x.hash == y.hash:
        return a.length < b.length if _equal(x, y) else str(a) < str(b)
    k = len(x.ancestors) - 1
    while k >= 0:  # go back as far as the texts still differ; their parents are then the longest common beginning
        if k < len(x.ancestors) and x.ancestors[k].hash != y.ancestors[k].hash:
            x, y = x.ancestors[k], y.ancestors[k]
        else:
            k -= 1
    return x.edit < y.edit if _equal(x.ancestors[0], y.ancestors[0]) else str(a) < str(b)


Best = dict[int, tuple[int, Audit]]


def _offer(best: Best, state: int, cost: int, before: Audit, edit: str) -> bool:
    """Take an audit for ``state`` if it is cheaper than the one there, or as cheap and first in order."""
    held = best.get(state)
    if held is not None and held[0] < cost:
        return False
    audit = Audit(before, edit)
    if held is not None and held[0] == cost and not comes_first(audit, held[1]):
        return False
    best[state] = cost, audit
    return True


def _with_inserts(best: Best) -> Best:
    """Also reach states by inserting turns here."""
    waiting = list(best)
    while waiting:
        state = waiting.pop()
        cost, audit = best[state]
        if _offer(best, NEXT[state], cost + INSERT_COST, audit, "I"):
            waiting.append(NEXT[state])
    return best


def cheapest_audits(rows: Iterable[tuple[str, bool, bool]], start: int = NOTHING) -> dict[int, tuple[int, str]]:
    """Cost and audit of the best edits from ``start`` to every state that can be reached.

    ``rows`` are tuples of a role's initial, whether the row must be deleted
    and whether it is truncated. Since equally cheap edits of the same rows
    are never a beginning of one another, results of consecutive stretches
    can be joined, and the best of the joined ones is the best overall.
    """
    best = _with_inserts({start: (0, Audit())})
    for initial, must_go, truncated in rows:
        found: Best = {}
        kept, extra = KEPT.get(initial, {}), TRUNCATED_COST if truncated else 0
        for state, (cost, audit) in best.items():
            _offer(found, state, cost + DELETE_COST, audit, "D")
            if must_go:
                continue
            if state in kept:
                _offer(found, kept[state], cost + extra, audit, "K")
            _offer(found, NEXT[state], cost + extra + REROLE_COST, audit, "R")
        best = _with_inserts(found)
    return {state: (cost, str(audit)) for state, (cost, audit) in best.items()}
