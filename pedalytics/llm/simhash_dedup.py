"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.llm.batches import in_small_batches
from pedalytics.llm.buckets import Forest, bucket_blocks, grouped_blocks, whole_groups
from pedalytics.llm.components import connected_components
from pedalytics.operators.lineage import checkpointed

#: Hash seed of the shingles.
SEED = 42
#: Low bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the lower-cased word shingles of a UTF-8 text, repeats included; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _grid_cells(max_bits: int) -> list[int]:
    """Masks over the 32 two-bit segments: every choice of two out of ``max_bits + 2`` groups of segments."""
    groups = np.array_split(np.arange(32), max_bits + 2)
    masks = [sum(3 << (2 * int(s)) for s in g) for g in groups]
    return [a | b for a, b in combinations(masks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block_rows: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints within ``max_bits`` bits into trees.

    ``prints`` has ``fingerprint`` (distinct) and ``id``. A fingerprint is
    mapped to the bit counts of its 32 two-bit segments. The Manhattan
    distance of two such vectors never exceeds the number of differing
    bits, so fingerprints within ``max_bits`` bits differ in the counts of
    at most ``max_bits`` segments. With the segments in ``max_bits + 2``
    groups, at least two groups then have equal counts, and the counts of
    each pair of groups serve as cells of one grid. Within a cell, rows are
    sorted by their total bit count and compared while the totals are
    ``max_bits`` or less apart, and the exact distance decides. Only links
    that join two groups of a block are returned, never all pairs.
    """
    long = lambda value: F.lit(_signed(value)).cast("long")
    value = F.col("fingerprint")
    shifted = F.shiftrightunsigned(value, 1)
    both = value.bitwiseAND(shifted).bitwiseAND(long(LOW_BITS))
    one = value.bitwiseXOR(shifted).bitwiseAND(long(LOW_BITS))
    rows = prints.select("id", "fingerprint", F.bit_count(value).cast("int").alias("total"), F.shiftleft(both, 1).bitwiseOR(one).alias("counts"))
    cells = F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(long(m))) for i, m in enumerate(_grid_cells(max_bits))))
    rows = rows.select("id", "fingerprint", "total", F.explode(cells).alias("bucket"))
    placed = grouped_blocks(bucket_blocks(rows, "fingerprint", block_rows), "total")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, group in whole_groups(batches):
            value, total = frame["fingerprint"].to_numpy(np.int64).view(np.uint64), frame["total"].to_numpy()
            block, within = frame["block"].to_numpy(), (frame["low"] == frame["high"]).to_numpy()
            forest, found, step, left = Forest(len(frame)), [], 1, np.arange(len(frame) - 1)
            while len(left):
                right = left + step
                near = (group[left] == group[right]) & (total[right] - total[left] <= max_bits)
                left, right = left[near], right[near]
                hit = np.bitwise_count(value[left] ^ value[right]) <= max_bits
                hit &= within[left] | (block[left] != block[right])
                found += forest.join(left[hit], right[hit])
                step += 1
                left = left[left + step < len(frame)]
            if found:
                ids = frame["id"].to_numpy()
                pairs = np.array(found)
                yield pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return placed.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by ``max_bits`` or fewer differing bits.

    Returns ``(doc_id, fingerprint, component_id)``, one row per input row:
    the fingerprint as 16 hex digits and the smallest ``doc_id`` reachable
    over links, itself included. Texts that are null or hold no word have
    fingerprint zero and link like any other. Equal fingerprints collapse
    into one before any comparison, so a large group of copies costs one
    row. Rows without a ``doc_id`` belong to the group of their fingerprint
    but never name it. Extra columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle_words), "fingerprints")
    distinct = checkpointed(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    links = checkpointed(fingerprint_links(distinct, max_bits), "fingerprint_links")
    groups = connected_components(links)
    named = distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Columns and their order stay as they are, whatever their names. Rows
    that repeat a kept ``doc_id`` are copies of it, and one of them stays.
    Rows without a ``doc_id`` can't name a group and all stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    once = rows.join(kept, rows["id"] == kept["doc_id"], "left_semi").dropDuplicates(["id"])
    return once.union(rows.where("id is null")).select("row.*")
