"""Mine hard negatives: vectors of another label that score a little lower than an anchor's closest vectors of its own."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pedalytics.operators.lineage import checkpointed

#: Vectors in a block, blocks whose bounds are checked together, and searches that meet a block together.
BLOCK_ROWS, BOUNDS_TOGETHER, SEARCHES_TOGETHER = 1024, 256, 2048
#: Slices of the searches that meet a block together; each slice is checked against bounds on its own.
SLICES = 16
#: Bits of every component in a position on the Hilbert curve.
CURVE_BITS = 4
LONG = np.iinfo(np.int64)
SEARCH = "anchor_id long, positive_id long, positive_score long, label int, vector binary, size int, home long, least long, most long, part int"


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Position of grid cells on a Hilbert curve through all their dimensions, as bytes that sort in its order.

    ``cells`` has one row of integers below ``2**bits`` per cell. Works from
    the coarsest bit down: each level reflects or swaps axes so that the
    finer curve inside a cell starts where the cell before it ended.
    """
    axes = cells.astype(np.uint32).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for axis in axes:
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(upper, finer, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> bit & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turned
    levels = [(axes >> bit & 1).astype(np.uint8).T for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(levels, axis=1), axis=1)]


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers stored as doubles; those beyond the range of a long become its ends."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if largest < 1 << 53:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, LONG.min, LONG.max).astype(np.int64)


def _stacked(vectors, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(-1, size)


def curve_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors that lie close together, one row each.

    Vectors are ordered along a Hilbert curve and cut into blocks of
    ``BLOCK_ROWS``. ``low`` and ``high`` hold the least and greatest value
    of every dimension in the block, ``low_label`` and ``high_label`` those
    of its labels. ``vectors`` has ``vec_id, label, embedding``.
    """
    largest = vectors.agg(F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x))))).first()[0] or 1.0

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            sizes = frame["embedding"].map(len)
            for size, own in frame.groupby(sizes):
                values = np.stack(own["embedding"].to_list()).astype(np.float64)
                cells = np.clip((values / largest + 1) * (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
                rows = np.floor(256 * values).astype("<f8")
                yield pd.DataFrame({"vec_id": own["vec_id"], "label": own["label"], "size": size, "vector": [r.tobytes() for r in rows], "curve": hilbert_keys(cells)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = TaskContext.get().partitionId() << 32, pd.DataFrame()

        def blocks(frame: pd.DataFrame, last: bool) -> Iterator[pd.DataFrame]:
            nonlocal number, held
            held = frame.iloc[:0]
            for size, own in frame.groupby("size"):
                for at in range(0, len(own), BLOCK_ROWS):
                    some = own.iloc[at : at + BLOCK_ROWS]
                    if not last and some.index[-1] == frame.index[-1] and len(some) < BLOCK_ROWS:
                        held = some
                        continue
                    values = _stacked(some["vector"], size)
                    yield pd.DataFrame([{
                        "block": number, "size": size, "ids": some["vec_id"].to_numpy(), "labels": some["label"].to_numpy(), "vectors": values.tobytes(),
                        "low": values.min(axis=0), "high": values.max(axis=0), "low_label": some["label"].min(), "high_label": some["label"].max(),
                    }])
                    number += 1

        for batch in batches:
            yield from blocks(pd.concat([held, batch], ignore_index=True), last=False)
        if len(held):
            yield from blocks(held.reset_index(drop=True), last=True)

    keyed = vectors.mapInPandas(key, "vec_id long, label int, size int, vector binary, curve binary")
    ordered = keyed.repartitionByRange("size", "curve", "vec_id").sortWithinPartitions("size", "curve", "vec_id")
    shape = "block long, size int, ids array<long>, labels array<int>, vectors binary, low array<double>, high array<double>, low_label int, high_label int"
    return checkpointed(ordered.mapInPandas(cut, shape), "curve_blocks")


def _anchors(blocks: DataFrame, every: int) -> DataFrame:
    """The vectors whose id is divisible by ``every``, as searches without limits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in frame.itertuples(index=False):
                chosen = np.flatnonzero(np.asarray(row.ids) % every == 0)
                values = _stacked([row.vectors], row.size)[chosen]
                yield pd.DataFrame({
                    "anchor_id": np.asarray(row.ids)[chosen], "positive_id": -1, "positive_score": 0, "label": np.asarray(row.labels)[chosen],
                    "vector": [v.tobytes() for v in values], "size": row.size, "home": row.block, "least": LONG.min, "most": LONG.max, "part": 0,
                })

    return blocks.select("block", "size", "ids", "labels", "vectors").mapInPandas(run, SEARCH)


def _needed_blocks(searches: DataFrame, blocks: DataFrame, same_label: bool) -> DataFrame:
    """Searches with the ``blocks`` that may hold a result of them.

    The bounds of a block give an interval that holds the score of all its
    vectors. A block is needed if the interval meets that of the search.
    Slices of the searches and groups of blocks meet, both of bounded size,
    and a search comes once for each group that has a block for it.
    """
    groups = -(-blocks.count() // BOUNDS_TOGETHER)
    bounds = blocks.select("block", "size", "low", "high", "low_label", "high_label", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("bounds"))
    asking = searches.withColumn("slice", F.pmod(F.xxhash64("positive_id", "anchor_id"), F.lit(SLICES)).cast("int"))
    slices = asking.select("part", "slice", "size").distinct()
    asking = asking.withColumn("bounds", F.explode(F.sequence(F.lit(0), F.lit(max(groups - 1, 0)))))
    asked = bounds.join(slices, "size").toDF("size_", "block", "low", "high", "low_label", "high_label", "bounds_", "part_", "slice_")

    def run(search: pd.DataFrame, zone: pd.DataFrame) -> pd.DataFrame:
        search = search.drop(columns=["slice", "bounds"])
        if not len(search) or not len(zone):
            return search.iloc[:0].assign(blocks=[])
        values = _stacked(search["vector"], int(search["size"].iloc[0]))
        low, high = np.stack(zone["low"].to_list()), np.stack(zone["high"].to_list())
        above, below = np.maximum(values, 0), np.minimum(values, 0)
        rounding = 1e-12 * (np.abs(values) @ np.maximum(np.abs(low), np.abs(high)).T)
        greatest, smallest = above @ high.T + below @ low.T + rounding, above @ low.T + below @ high.T - rounding
        label = search["label"].to_numpy()[:, None]
        low_label, high_label = zone["low_label"].to_numpy(), zone["high_label"].to_numpy()
        fits = (low_label <= label) & (label <= high_label) if same_label else (low_label != label) | (high_label != label)
        fits &= (greatest >= search["least"].to_numpy()[:, None]) & (smallest <= search["most"].to_numpy()[:, None])
        needed = fits.any(axis=1)
        return search[needed].assign(blocks=[zone["block"].to_numpy()[own] for own in fits[needed]])

    keys = "size", "part", "slice", "bounds"
    return asking.groupBy(*keys).cogroup(asked.groupBy(*(f"{k}_" for k in keys))).applyInPandas(run, SEARCH + ", blocks array<long>")


def _read_blocks(asking: DataFrame, blocks: DataFrame, same_label: bool, best: int) -> DataFrame:
    """The ``best`` results of every search over the blocks it asks for, best first, ranked from 1."""
    wanted = asking.select("block", "part").distinct().join(blocks.select("block", "ids", "labels", "vectors"), "block").toDF("block_", "part_", "ids", "labels", "vectors")

    def run(search: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = {c: [] for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")}
        if len(search) and len(block):
            size, row = int(search["size"].iloc[0]), block.iloc[0]
            ids, labels = np.asarray(row["ids"]), np.asarray(row["labels"])
            values = _stacked([row["vectors"]], size)
            by_id = ids.argsort(kind="stable")
            ids, labels, values = ids[by_id], labels[by_id], values[by_id]
            scores = exact_scores(_stacked(search["vector"], size), values)
            for one, own in zip(search.itertuples(index=False), scores):
                fits = (own >= one.least) & (own <= one.most) & ((labels == one.label) == same_label) & (ids != one.anchor_id)
                places = np.flatnonzero(fits)
                places = places[np.argsort(~own[places], kind="stable")[:best]]  # ~x orders like -x and can't overflow
                for name, value in (("anchor_id", one.anchor_id), ("positive_id", one.positive_id), ("positive_score", one.positive_score)):
                    found[name] += [value] * len(places)
                found["vec_id"] += ids[places].tolist()
                found["score"] += own[places].tolist()
        return pd.DataFrame(found)

    keys = "block", "part"
    results = asking.groupBy(*keys).cogroup(wanted.groupBy(*(f"{k}_" for k in keys))).applyInPandas(
        run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search(searches: DataFrame, blocks: DataFrame, same_label: bool, best: int, name: str) -> DataFrame:
    """The ``best`` vectors for every search, highest scores first and equal ones by id.

    Each search first reads the block that its anchor lies in. If that holds
    enough results, the last of them is a score that all others must reach,
    which spares it most of the other blocks.
    """
    total = searches.count()
    parts = F.lit(-(-total // SEARCHES_TOGETHER) or 1)
    searches = searches.withColumn("part", F.pmod(F.xxhash64("anchor_id", "positive_id"), parts).cast("int"))
    near = _read_blocks(searches.withColumn("block", F.col("home")), blocks, same_label, best)
    reached = near.where(F.col("rank") == best).select("anchor_id", "positive_id", F.col("score").alias("reached"))
    searches = searches.join(reached, ["anchor_id", "positive_id"], "left").withColumn("least", F.greatest("least", "reached"))
    searches = checkpointed(searches.select(*(f.split()[0] for f in SEARCH.split(", "))), f"{name}_searches")
    needed = checkpointed(_needed_blocks(searches, blocks, same_label), f"{name}_needed")
    return checkpointed(_read_blocks(needed.withColumn("block", F.explode("blocks")).drop("blocks"), blocks, same_label, best), name)


def mine_hard_negatives(
    vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Hard negatives for the closest positives of every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Rows with a null
    in one of them take no part, nor do those with a null or non-finite
    component. Of rows that repeat a ``vec_id``, the one with the smallest
    label and vector counts. Vectors of different lengths never meet, and
    other columns are ignored.

    Every component becomes ``floor(256 * x)``, and the score of two vectors
    is their inner product, exact within the range of a long. Anchors are
    the rows whose id is divisible by ``anchor_every``. The positives of an
    anchor are the ``positives`` rows of its label with the highest scores.
    The negatives for a positive are the ``negatives`` rows of other labels
    with the highest scores from ``least_percent`` to ``most_percent``
    percent of the positive's. Equal scores come by smaller id.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(~odd)
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    blocks = curve_blocks(rows)
    anchors = checkpointed(_anchors(blocks, anchor_every), "anchors")
    closest = _search(anchors, blocks, True, positives, "positives").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # score * 100 within the limits, in decimals so that no product overflows
    share = lambda percent: F.col("positive_score").cast("decimal(20,0)") * percent / 100
    windows = anchors.drop("positive_id", "positive_score", "least", "most").join(closest, "anchor_id")
    windows = windows.withColumn("least", F.ceil(share(least_percent)).cast("long")).withColumn("most", F.floor(share(most_percent)).cast("long")).where("least <= most")
    found = _search(windows.select(*anchors.columns), blocks, False, negatives, "negatives")
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
