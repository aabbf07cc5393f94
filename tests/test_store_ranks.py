"""Hand-worked store ranks, with the stores of one territory spread over several tasks."""

import datetime as dt
from decimal import Decimal

import pytest

from pedalytics.plans import stores
from pedalytics.sources.schemas import ORDER_HEADER
from pedalytics.sources.tables import Tables

#: In-store sales in 2013 by store: (territory, sales).
SALES = {1: (4, 50), 2: (4, 70), 3: (4, 50), 4: (4, 10), 5: (4, 90), 6: (4, 50), 7: (None, 5), 8: (None, 8), 9: (2, 1)}
RANKS = {5: 1, 2: 2, 1: 3, 3: 3, 6: 3, 4: 6, 8: 1, 7: 2, 9: 1}


@pytest.fixture
def many_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_ties_share_a_rank_and_ranges_add_up(spark, many_tasks):
    values = {"revision_number": 1, "order_date": dt.datetime(2013, 5, 1), "online_order_flag": False, "status": 5}
    orders = [values | {"sales_order_id": s, "customer_id": s, "territory_id": t, "total_due": Decimal(due)} for s, (t, due) in SALES.items()]
    tables = Tables.from_frames(
        spark,
        order_header=spark.createDataFrame([tuple(o.get(c) for c in ORDER_HEADER.fieldNames()) for o in orders], ORDER_HEADER),
        sales_customer=spark.createDataFrame([(s, s) for s in SALES], "customer_id long, store_id long"),
        retail_store=spark.createDataFrame([(s, "Store") for s in SALES], "business_entity_id long, name string"),
    )
    found = stores.store_rank_in_territory(tables).collect()
    assert {r.store_id: r.rank for r in found} == RANKS
    assert {r.store_id: (r.territory_id, int(r.sales)) for r in found} == SALES
