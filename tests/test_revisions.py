import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F, types as T

from pedalytics.sources.schemas import ORDER_HEADER
from pedalytics.streaming import revisions


def _sums(root):
    return revisions.RevisedSums(root, [T.StructField("customer_id", T.LongType())], ["total_due"])


def _orders(spark, rows):
    full = []
    for order_id, rev, customer, status, due in rows:
        r = {f.name: None for f in ORDER_HEADER.fields}
        r.update(sales_order_id=order_id, revision_number=rev, customer_id=customer, status=status,
                 total_due=None if due is None else D(due), order_date=dt.datetime(2013, 1, 1))
        full.append(tuple(r[f.name] for f in ORDER_HEADER.fields))
    return spark.createDataFrame(full, ORDER_HEADER)


def _kept(orders):
    return orders.filter(~F.col("status").isin(4, 6)).select("sales_order_id", "customer_id", "total_due")


def _state(spark, result):
    return sorted(tuple(r) for r in result.read(spark).collect())


def test_revisions_retract_and_replays_do_not_double_count(spark, monkeypatch):
    result = _sums(tempfile.mkdtemp(prefix="run-revisions-"))

    def apply(rows, batch_id):
        result.apply(_orders(spark, rows), batch_id, _kept)

    apply([(1, 1, 10, 5, "100"), (2, 1, 10, 5, "50"), (3, 1, 20, 5, None), (3, 1, 20, 5, None)], 0)
    assert _state(spark, result) == [(10, 2, D("150")), (20, 1, None)]

    # order 1 cancelled, order 2 moves to customer 20, an older revision of order 3 arrives late
    batch = [(1, 2, 10, 6, "100"), (2, 2, 20, 5, "70"), (3, 0, 20, 5, "999")]
    apply(batch, 1)
    expected = [(20, 2, D("70"))]
    assert _state(spark, result) == expected

    apply(batch, 1)  # plain replay of a committed batch
    assert _state(spark, result) == expected

    # a batch that fails between its two writes, or after both, and is replayed
    batch = [(4, 1, 30, 5, "5"), (2, 3, 30, 5, "80")]
    expected = [(20, 1, None), (30, 2, D("85"))]
    append, calls = revisions.append_new, []

    def fail_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("made-up failure for the test")
        append(*args)

    monkeypatch.setattr(revisions, "append_new", fail_second)
    with pytest.raises(RuntimeError):
        apply(batch, 2)
    for _ in range(2):
        apply(batch, 2)
        assert _state(spark, result) == expected


def test_a_partly_written_batch_is_completed(spark):
    """Rows that an interrupted write left behind stay, and a replay adds only the others."""
    result = _sums(tempfile.mkdtemp(prefix="run-revisions-"))
    result.record_contributions(_orders(spark, [(1, 1, 10, 5, "100")]), 0, _kept)
    for _ in range(2):
        result.apply(_orders(spark, [(1, 1, 10, 5, "100"), (2, 1, 10, 5, "50")]), 0, _kept)
        assert _state(spark, result) == [(10, 2, D("150"))]


def test_retraction_uses_the_recorded_group(spark):
    """An order re-counted after its customer moved groups leaves no trace in the old group."""
    result = _sums(tempfile.mkdtemp(prefix="run-revisions-"))
    moved = {"to": None}

    def contribution_of(orders):
        group = F.col("customer_id") if moved["to"] is None else F.lit(moved["to"]).cast("long")
        return orders.select("sales_order_id", group.alias("customer_id"), "total_due")

    def apply(rows, batch_id):
        result.apply(_orders(spark, rows), batch_id, contribution_of)

    apply([(1, 1, 10, 5, "100")], 0)
    moved["to"] = 99  # the customer now maps to another group
    apply([(1, 2, 10, 5, "120")], 1)
    assert _state(spark, result) == [(99, 1, D("120"))]
