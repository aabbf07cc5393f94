"""Conversation repair against a search over all edit sequences. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

from pedalytics.llm import audit_search, conversation_repair

SOUND = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def every_edit(rows):
    """Cheapest audit, first in ASCII order, by trying all edits in order of cost."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, i, out = heapq.heappop(heap)
        if i == len(rows) and SOUND.fullmatch(out):
            return cost, audit
        steps = [(3, "I", i, out + c) for c in "ua"]
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            steps.append((4, "D", i + 1, out))
            if not must_go:
                steps += [(3 * truncated, "K", i + 1, out + initial), *((3 + 3 * truncated, "R", i + 1, out + c) for c in "ua")]
        for more, edit, at, result in steps:
            if BEGINNING.fullmatch(result):
                heapq.heappush(heap, (cost + more, audit + edit, at, result))


def cheapest(rows):
    found = audit_search.cheapest_audits(rows)
    return min(found[state] for state in audit_search.COMPLETE if state in found)


def test_search_finds_the_cheapest_and_first_audit():
    random.seed(1)
    for _ in range(600):
        rows = [(random.choice("suuaaat"), random.random() < 0.15, random.random() < 0.2) for _ in range(random.randint(0, 5))]
        assert cheapest(rows) == every_edit(rows)


def test_comparison_survives_equal_hashes(monkeypatch):
    monkeypatch.setattr(audit_search, "MODULUS", 2)  # nearly all audits collide
    random.seed(2)
    for _ in range(500):
        texts = ["".join(random.choices("DIKR", k=random.randint(1, 9))) for _ in range(2)]
        nodes = []
        for text in texts:
            node = audit_search.Audit()
            for edit in text:
                node = audit_search.Audit(node, edit)
            nodes.append(node)
        assert audit_search.comes_first(*nodes) == (texts[0] < texts[1])


def expected(conversation):
    """Faults, edits and result for ``(turn, role, text)`` rows in order."""
    rows, seen, counts, last = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0), None
    for turn, role, text in conversation:
        ink = text.strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        rows.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {turn for turn, *_ in conversation if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = cheapest(rows)
    lines, source = [], iter(conversation)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(source)[1:]
        if edit != "D":
            due = "assistant" if lines and lines[-1].startswith("u") else "user"
            lines.append(f"{role if edit == 'K' else due}:{text}")
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_match_a_row_by_row_repair(spark):
    random.seed(5)
    conversations = {0: [], 1: [(None, "user", " "), (None, "user", "Hi.")], 2: [(4, "", "x."), (4, "user", "A.")], 3: [(1, "user", "Same.")] * 4}
    for i in range(4, 60):
        turns = sorted(random.sample(range(12), random.randint(1, 9)))
        conversations[i] = [(t, random.choice(["system", "user", "user", "assistant", "assistant", "tool"]), random.choice(["Yes.", "No", " \t", "", "Well?\n", f"Turn {t}!", "é "])) for t in turns]
    long = [(t, random.choice(["user", "assistant"]), f"{t}{random.choice('..!?,')}") for t in range(20_000)]
    conversations[60] = long
    rows = [(i, *turn, "x") for i, own in conversations.items() for turn in own] + [(None, 1, "user", "No id.", "x")]
    turns = spark.createDataFrame(random.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(i,) for i in [*conversations, 3, None]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in conversation_repair.audit_conversations(turns, ids).collect()}
    assert found == {i: expected(own) for i, own in conversations.items()}


def test_null_roles_and_texts_count_as_a_blank(spark):
    turns = spark.createDataFrame([(1, 0, None, "Who?"), (1, 1, "assistant", None), (1, 2, "assistant", "Me.")], "conv_id long, turn long, role string, text string")
    (row,) = conversation_repair.audit_conversations(turns, turns.select("conv_id")).collect()
    assert (row.blank, row.illegal, row.cost, row.audit) == (1, 2, 7, "RDK")
    assert conversation_repair.audit_conversations(turns.limit(0), turns.limit(0)).count() == 0
