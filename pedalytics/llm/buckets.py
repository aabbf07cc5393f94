"""Compare rows that share a bucket, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.lineage import checkpointed


def bucket_blocks(rows: DataFrame, row_hash: str, block_rows: int) -> DataFrame:
    """Place rows so that all pairs within a bucket can be compared in bounded pieces.

    ``rows`` has a long column ``bucket``; buckets with one row are left
    out. A bucket with more than ``block_rows`` rows is cut into blocks by
    the long column ``row_hash``, and each row goes to every pair of blocks
    that includes its own, so no task holds more than about two blocks of a
    bucket however large the bucket is. Added columns: ``low`` and ``high``
    (the pair) and ``block`` (the row's own). Compare two rows of a pair of
    blocks if ``low = high`` or their own blocks differ, and each pair of
    rows is met exactly once per bucket.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("bucket_rows")).where("bucket_rows > 1")
    sizes = checkpointed(sizes, "bucket_sizes")
    blocks = F.ceil(F.col("bucket_rows") / block_rows).cast("int")
    return (
        rows.join(sizes, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(row_hash), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("bucket_rows", "blocks", "other")
    )


def grouped_blocks(placed: DataFrame, *order: str) -> DataFrame:
    """Bring the rows of each pair of blocks together, sorted by ``order``."""
    return placed.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", *order)


def whole_groups(batches: Iterator[pd.DataFrame], at_least: int = 20_000) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Re-cut sorted batches so that no block pair is split; also give each row's group number."""
    held: list[pd.DataFrame] = []
    rows = 0

    def numbered(frame: pd.DataFrame) -> np.ndarray:
        keys = frame[["bucket", "low", "high"]].to_numpy(np.int64)
        return np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))]) if len(frame) else np.zeros(0, np.int64)

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < at_least:
            continue
        frame = pd.concat(held, ignore_index=True)
        group = numbered(frame)
        cut = int(np.searchsorted(group, group[-1]))
        if cut:
            yield frame.iloc[:cut], group[:cut]
        held = [frame.iloc[cut:]]
        rows = len(frame) - cut
    frame = pd.concat(held, ignore_index=True) if held else pd.DataFrame()
    if len(frame):
        yield frame, numbered(frame)


class Forest:
    """Union-find over row numbers that reports which links joined two trees."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def join(self, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
        """Links between rows ``left[k]`` and ``right[k]``; returns those that merged two trees."""
        apart = self.root[left] != self.root[right]
        merged = []
        for i, j in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = self._find(i), self._find(j)
            if a != b:
                self.root[max(a, b)] = min(a, b)
                merged.append((i, j))
        if merged:
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]
        return merged
