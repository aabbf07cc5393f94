"""Repair conversations whose turns are missing, repeated, empty, cut off or out of order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.audit_search import COMPLETE, NOTHING, cheapest_audits
from pedalytics.operators.lineage import checkpointed

#: A character that is not white space, and a text whose last such character ends a sentence.
INK = r"[^ \t-\r]"
ENDED = r"[.!?][ \t-\r]*\z"
#: Identifies a turn; equal turns differ in ``copy`` only.
TURN = ("conv_id", "turn", "role", "digest")
#: Turns are searched in stretches of at most 2 to this power.
STRETCH_BITS = 13
#: Neighbouring initials of a sound conversation.
LEGAL = {"su", "ua", "au"}


def _with_digest(turns: DataFrame) -> DataFrame:
    """Turns with nulls as blanks and a checksum of the text."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    text = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role").alias("role"), blank("text").alias("text"))
    return text.withColumn("digest", F.unhex(F.md5("text")))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns without their texts, in order, each with its ``fault`` if it has one.

    Turns are ordered by ``conv_id`` and ``turn``, nulls first. Those with
    equal numbers come by role and then by the checksum of their text.
    ``place`` numbers them in this order, with gaps. A turn is ``blank``, a
    ``duplicate`` of an earlier one in role and text, or ``truncated``;
    the first that holds counts.
    """
    shape = F.when(~F.col("text").rlike(INK), "blank").when(~F.col("text").rlike(ENDED), "truncated")
    counted = _with_digest(turns).select(*TURN, shape.alias("shape")).groupBy(*TURN, "shape").agg(F.count("*").alias("copies"))
    counted = checkpointed(counted, "distinct_turns")
    at = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    told = counted.groupBy("conv_id", "role", "digest").agg(F.min(at).alias("first"), F.count("*").alias("turns")).where("turns > 1").drop("turns")
    known = counted.join(told, ["conv_id", "role", "digest"], "left")
    copies = known.select("*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    again = (F.col("copy") > 1) | F.coalesce(at > F.col("first"), F.lit(False))
    fault = F.when(F.col("shape") == "blank", "blank").when(again, "duplicate").otherwise(F.col("shape"))
    order = [F.col(c).asc_nulls_first() for c in (*TURN, "copy")]
    rows = copies.select(*TURN, "copy", fault.alias("fault")).repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(rows.withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def _groups(batches: Iterator[pd.DataFrame], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Rows with equal values in their first ``keys`` columns, from batches that are sorted by them."""
    rows = (row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[:keys]):
        yield key, [row[keys:] for row in own]


def _batched(rows: Iterator[dict], size: int = 2_000) -> Iterator[pd.DataFrame]:
    while held := list(islice(rows, size)):
        yield pd.DataFrame(held)


def _search_stretch(conversation: int, rows: list[tuple[int, str, str | None]]) -> dict:
    """The best edits of a stretch, for each state in which it may start and end."""
    place, initials = rows[0][0], [initial for _, initial, _ in rows]
    turns = [(initial, fault in ("blank", "duplicate"), fault == "truncated") for _, initial, fault in rows]
    inside = place % (1 << STRETCH_BITS)  # a conversation that begins within a stretch has nothing before it
    ways = [
        {"start": start, "end": end, "cost": cost, "audit": audit}
        for start in ([NOTHING] if inside else range(4)) for end, (cost, audit) in cheapest_audits(turns, start).items()
    ]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return {"conv_id": conversation, "place": place, "first": initials[0], "last": initials[-1], "illegal": illegal, "ways": ways}


def _join_stretches(conversation: int, stretches: list[tuple[int, str, str, int, list]]) -> dict:
    """The best edits of a whole conversation from those of its stretches."""
    best: dict[int, tuple[int, str, tuple]] = {NOTHING: (0, "", ())}
    illegal, before = 0, None
    for place, first, last, inner, ways in stretches:
        found: dict[int, tuple[int, str, tuple]] = {}
        for way in ways:
            if way["start"] not in best:
                continue
            cost, audit, pieces = best[way["start"]]
            joined = cost + way["cost"], audit + way["audit"], (pieces, place, way["audit"])
            if way["end"] not in found or joined[:2] < found[way["end"]][:2]:
                found[way["end"]] = joined
        best = found
        illegal += inner + (before is not None and before + first not in LEGAL)
        before = last
    cost, audit, linked = min((best[state] for state in COMPLETE if state in best), key=lambda way: way[:2])
    pieces, after = [], len(audit) - audit.count("D")
    while linked:
        linked, place, piece = linked
        after -= len(piece) - piece.count("D")
        pieces.append({"place": place, "audit": piece, "kept_before": after})
    return {"conv_id": conversation, "illegal": illegal, "cost": cost, "audit": audit, "pieces": pieces[::-1]}


def find_edits(ordered: DataFrame) -> DataFrame:
    """Cheapest edits of every conversation of :func:`ordered_turns`.

    Returns ``conv_id, illegal`` (neighbouring turns whose roles should not
    meet), ``cost, audit`` and ``pieces``, the audit by stretch. Long
    conversations are searched in stretches, each in a task of its own, and
    only the best edits between its possible ends are joined.
    """
    rows = ordered.select("conv_id", F.shiftright("place", STRETCH_BITS).alias("stretch"), "place", F.substring("role", 1, 1).alias("initial"), "fault")
    search = lambda batches: _batched(_search_stretch(key[0], own) for key, own in _groups(batches, 2))
    way = "array<struct<start: int, end: int, cost: long, audit: string>>"
    stretches = rows.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "place").mapInPandas(
        search, f"conv_id long, place long, first string, last string, illegal long, ways {way}"
    )
    join = lambda batches: _batched(_join_stretches(*key, own) for key, own in _groups(batches, 1))
    piece = "array<struct<place: long, audit: string, kept_before: long>>"
    return stretches.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(
        join, f"conv_id long, illegal long, cost long, audit string, pieces {piece}"
    )


def _place_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per turn that the edits of a stretch leave: its position, and the row it comes from or the role it gets."""
    for batch in batches:
        found = []
        for conversation, place, position, total, audit in batch.itertuples(index=False):
            with_system = total % 2
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else "assistant" if (position - with_system) % 2 else "user"
                    found.append((conversation, position, None if edit == "I" else place, role))
                    position += 1
                place += edit != "I"
        yield pd.DataFrame(found, columns=["conv_id", "position", "place", "new_role"]).astype({"place": "Int64"})


def repaired_turns(turns: DataFrame, ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, position`` (from 0), ``role, text``."""
    total = F.length(F.replace("audit", F.lit("D"), F.lit("")))
    pieces = edits.select("conv_id", total.alias("total"), F.explode("pieces").alias("piece"))
    pieces = pieces.select("conv_id", "piece.place", "piece.kept_before", "total", "piece.audit")
    left = checkpointed(pieces.mapInPandas(_place_edits, "conv_id long, position long, place long, new_role string"), "placed_edits")
    kept = left.where("place is not null").join(ordered.select("place", "turn", "role", "digest"), "place")
    texts = _with_digest(turns).groupBy(*TURN).agg(F.first("text").alias("text"))
    same = F.expr("k.conv_id = t.conv_id and k.turn <=> t.turn and k.role = t.role and k.digest = t.digest")
    kept = kept.alias("k").join(texts.alias("t"), same).select("k.conv_id", "position", F.coalesce("new_role", "k.role").alias("role"), "text")
    return kept.unionByName(left.where("place is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text")))


def _transcript_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines ``role:text``, taken in turn by turn."""
    held, sha = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conversation, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
            if conversation != held:
                if held is not None:
                    done.append((held, sha.hexdigest()))
                held, sha = conversation, hashlib.sha256(f"{role}:{text}".encode())
            else:
                sha.update(f"\n{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
    if held is not None:
        yield pd.DataFrame([(held, sha.hexdigest())], columns=["conv_id", "repaired_sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of repaired turns.

    A checksum has to read its conversation in order, so one task reads all
    of it, but holds one batch at a time.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return ordered.mapInPandas(_transcript_digests, "conv_id long, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Find the faults of every conversation and the cheapest repair, and checksum the result.

    ``turns`` has ``conv_id, turn, role, text``, and ``conversations`` has
    ``conv_id``, with repeats allowed. Returns one row per conversation of
    the second table: ``conv_id``; ``gaps``, the turn numbers missing
    between its first and last; ``blank``, ``duplicate`` and ``truncated``,
    the turns with each fault; ``illegal``, the neighbours whose roles
    should not meet; the ``cost`` and ``audit`` of the repair; and
    ``repaired_sha256`` of its lines ``role:text``. A conversation without
    turns has zeros and an empty audit. Null roles and texts count as one
    blank. Rows without a ``conv_id`` are left out, and other columns are
    ignored.
    """
    ordered = ordered_turns(turns)
    edits = checkpointed(find_edits(ordered), "conversation_edits")
    digests = transcript_digests(repaired_turns(turns, ordered, edits))
    numbers = ordered.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    faults = ordered.groupBy("conv_id").agg(*(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")))
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    for part in (gaps, faults, edits.drop("pieces"), digests):
        rows = rows.join(part, "conv_id", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return rows.select(
        "conv_id", *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
