"""Connected components of an edge table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalytics.operators.lineage import checkpointed


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node around it.

    ``upward`` looks at all neighbours and moves the larger ones (large
    star); otherwise only smaller neighbours count and the node moves along
    with them (small star). Edges are rows ``src > dst``.
    """
    if upward:
        around = edges.union(edges.select("dst", "src")).toDF("node", "other")
    else:
        around = edges.toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if upward:
        moved = moved.where("other > node").select(F.col("other").alias("src"), F.col("least").alias("dst"))
    else:
        moved = moved.select("other", "least").union(least.select("node", "least")).toDF("src", "dst")
    return moved.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that an edge touches, as rows ``(id, component_id)``.

    ``edges`` has two columns of long ids in any order; repeated edges,
    loops and rows with a null end are allowed and add nothing.
    ``component_id`` is the smallest id reachable. Large-star and small-star
    steps alternate until the edges stop changing, which takes a number of
    rounds that grows with the logarithm of the component size. Each round
    writes its edges to the shared checkpoint folder, so a lost executor
    costs one round at most. Per-node minima are combined before each
    shuffle, and joins on a busy node are split by adaptive execution.
    """
    edges = edges.toDF("a", "b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"), "a", "b")
    edges = edges.where("a is not null and b is not null and src > dst").select("src", "dst").distinct()
    seen = None
    while True:
        edges = checkpointed(edges, "component_edges")
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = _stars(_stars(edges, upward=True), upward=False)
    roots = edges.select("dst").distinct()
    return edges.toDF("id", "component_id").union(roots.select("dst", "dst"))
