"""Pack documents into token sequences of a fixed length with little padding."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pedalytics.llm.batches import in_small_batches
from pedalytics.llm.encoding import END_ID, encoder, tokenizer_path
from pedalytics.operators.lineage import checkpointed

#: Texts encoded at a time within a task.
TEXTS_AT_ONCE = 1000


def pieces(docs: DataFrame, capacity: int, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Encode documents, end each with the end token and cut those longer than ``capacity``.

    All pieces of a cut document are full but the first. ``part`` and
    ``rank`` number the pieces of equal length within each task.
    """
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, rank long" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc, ids in zip(some.column(0).to_pylist(), encoder(tokenizer).encode(some.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    first = (n - 1) % capacity + 1
                    cuts = [0, *range(first, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc, k, a, b - a, zlib.crc32(own), part, seen[b - a], own)[: 7 + with_ids])
                        seen[b - a] += 1
                yield pa.RecordBatch.from_pydict({name: list(column) for name, column in zip(out.names, zip(*rows))}, schema=out)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    out = pa.schema([(f.split()[0], t) for f, t in zip(schema.split(", "), types)])
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns slots ``(length, rank, n, sequence, offset)``: the pieces of
    ``length`` ranked ``rank`` to ``rank + n - 1`` go to the sequences from
    ``sequence`` on, one each, at ``offset``. Sequences that look alike are
    planned as one group, so the work depends on ``capacity`` and not on the
    number of pieces.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {capacity: []}  # by room left: (first sequence, how many)
    used = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = min((r for r, groups in free.items() if r >= length and groups), default=capacity)
            fit = room // length
            first, many = free[room].pop() if free.get(room) else (used, -(-left // fit))
            take = min(many, max(left // fit, 1))
            each = min(fit, left)  # fewer than fit only in the last sequence
            if first == used:
                used += take
            elif take < many:
                free[room].append((first + take, many - take))
            for k in range(each):
                slots.append((length, rank, take, first, capacity - room + k * length))
                rank += take
            left -= each * take
            free.setdefault(room - each * length, []).append((first, take))
    return slots


def pack(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens, using as few as best fit finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and the token ids as little-endian unsigned
    32-bit bytes in ``ids`` if ``with_ids``. Only documents longer than a
    sequence are cut. A null or empty text is a document of one end token;
    repeated rows are packed once each; an empty table gives no rows. Other
    columns are ignored.

    The plan is made from the number of pieces of each length, which is at
    most ``capacity`` numbers. Every piece then takes the slot that matches
    its rank among the pieces of its length. Ranks come from a running count
    in each encoding task plus the counts of the tasks before it, so a very
    common length never gathers in one task.
    """
    found = checkpointed(pieces(docs, capacity, tokenizer_path(tokenizer), with_ids), "pieces")
    per_part = checkpointed(found.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths_by_task")
    counts = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    slot_type = T.StructType([T.StructField(c, T.LongType()) for c in ("slot_length", "first_rank", "n", "sequence", "offset")])
    slots = found.sparkSession.createDataFrame(plan_slots(counts, capacity), slot_type)
    ranked = found.join(bases, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base"))
    # the plan has at most a few slots for each pair of a length and a room left, whatever the size of the table
    placed = ranked.join(F.broadcast(slots), F.expr("length = slot_length and rank >= first_rank and rank < first_rank + n"))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
        (F.col("sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset", *["ids"] * with_ids,
    )
