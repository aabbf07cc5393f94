"""Randomized checks: applying order revisions in any batches and order equals a brute-force recomputation."""

import os
import tempfile
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from pedalytics.operators.versions import merge_latest_orders, stored_current_orders
from tests.test_revisions import _orders, _state, _sums

# (order id, revision, customer, status, total) with copies of a version identical
versions = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(1, 3), st.sampled_from([1, 5, 6, None]),
              st.sampled_from(["10", "2.5", None])),
    min_size=1, max_size=14,
)


def _consistent(rows):
    """Make rows sharing (order, revision) identical, as in the extracts."""
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1]), r)
    return [first[(r[0], r[1])] for r in rows]


def _latest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[1] > best[r[0]][1]:
            best[r[0]] = r
    return best


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions, cuts=st.lists(st.integers(0, 14), max_size=2), seed=st.randoms())
def test_batches_in_any_order_match_brute_force(spark, rows, cuts, seed):
    rows = _consistent(rows)
    seed.shuffle(rows)
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    root = tempfile.mkdtemp(prefix="run-prop-")
    result, current = _sums(root), os.path.join(root, "current")

    def kept(orders):
        return orders.filter(F.col("status").isNull() | ~F.col("status").isin(4, 6)).select(
            "sales_order_id", "customer_id", "total_due"
        )

    for batch_id, batch in enumerate(batches):
        result.apply(_orders(spark, batch), batch_id, kept)
        merge_latest_orders(_orders(spark, batch), current)

    latest = _latest(rows)
    expected_current = sorted((o, r[1]) for o, r in latest.items())
    got = stored_current_orders(spark, current).select("sales_order_id", "revision_number").collect()
    assert sorted(map(tuple, got)) == expected_current

    groups = {}
    for o, r in latest.items():
        if r[3] in (4, 6):
            continue
        n, total, values = groups.get(r[2], (0, D(0), 0))
        groups[r[2]] = (n + 1, total + (D(r[4]) if r[4] else 0), values + (1 if r[4] else 0))
    expected = sorted((c, n, total if values else None) for c, (n, total, values) in groups.items())
    assert _state(spark, result) == expected
