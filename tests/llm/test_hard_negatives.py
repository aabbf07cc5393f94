"""Hard-negative mining against a comparison of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalytics.llm import hard_negatives


def every_pair(rows, every, positives=5, negatives=10):
    usable = {}
    for i, label, vector in rows:
        if i is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    found = []
    for a, (label, vector) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in whole.items() if i != a and len(v) == len(vector))
        for score, p in [(s, i) for s, i in scores if whole[i][0] == label][:positives]:
            fits = [(s, i) for s, i in scores if whole[i][0] != label and -30 * score <= -100 * s <= -90 * score][:negatives]
            found += [(a, p, k + 1, i, -score, -s) for k, (s, i) in enumerate(fits)]
    return sorted(found)


def test_neighbours_on_the_curve_touch():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("kind", ["float", "double"])
def test_results_match_all_pairs(spark, kind):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    near = centres[draw.integers(0, 6, 2600)] + 0.3 * draw.normal(size=(2600, 8))
    rows = [(i, int(draw.integers(0, 4)), v.astype("f4").tolist()) for i, v in enumerate(near)]
    rows += [(3000 + i, 1, rows[i][2]) for i in range(30)]  # ties
    odd = [(4000, None, [1.0] * 8), (4020, 1, None), (4040, 1, [None] * 8), (4060, 1, [float("inf")] * 8), (4080, 2, []), (4100, 2, [0.0] * 8), (None, 1, [1.0] * 8), (4120, 9, [0.5] * 8), (4140, 1, [1.0, 2.0]), (4141, 1, [1.0, 2.0]), (4142, 3, [1.0, 0.5]), (0, 9, [0.1] * 8), rows[20]]
    rows += odd
    random.seed(0)
    vectors = spark.createDataFrame([(*r, 0) for r in random.sample(rows, len(rows))], f"vec_id long, label int, embedding array<{kind}>, size int")
    found = hard_negatives.mine_hard_negatives(vectors, anchor_every=20).collect()
    assert sorted(map(tuple, found)) == every_pair(rows, 20)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0)).count() == 0


def test_tasks_share_the_check_of_bounds(spark):
    vectors = spark.createDataFrame([(i, 0, [1.0, 0.5]) for i in range(400)], "vec_id long, label int, embedding array<double>")
    blocks = hard_negatives.curve_blocks(vectors)
    searches = hard_negatives._anchors(blocks, 1).withColumn("part", F.lit(0))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        needed = hard_negatives._needed_blocks(searches, blocks, True).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(coalesce)
    assert sum(r["count"] for r in needed) == 400 and max(r["count"] for r in needed) < 300


def test_scores_beyond_doubles_are_exact():
    left, right = np.array([[2.0**40, 3.0]]), np.array([[2.0**20 + 1, 7.0], [2.0**70, 0.0]])
    assert hard_negatives.exact_scores(left, right).tolist() == [[2**60 + 2**40 + 21, 2**63 - 1]]
