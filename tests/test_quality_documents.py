import math

import pandas as pd
import pytest

from pedalytics.plans import delivery, documents, history, quality, sketches
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (documents.document_product_bridge, documents.DOCUMENT_PRODUCT_BRIDGE_SQL),
    (documents.documented_products_by_owner_name, documents.DOCUMENTED_PRODUCTS_BY_OWNER_NAME_SQL),
    (documents.documented_products_by_employee, documents.DOCUMENTED_PRODUCTS_BY_EMPLOYEE_SQL),
    (documents.document_subtree_products, documents.DOCUMENT_SUBTREE_PRODUCTS_SQL),
    (documents.document_ancestry, documents.DOCUMENT_ANCESTRY_SQL),
    (sketches.heavy_hitter_products, sketches.HEAVY_HITTER_PRODUCTS_SQL),
    (quality.clean_order_lines, quality.CLEAN_ORDER_LINES_SQL),
    (quality.quarantine_order_lines, quality.QUARANTINE_ORDER_LINES_SQL),
    (quality.validated_work_orders, quality.VALIDATED_WORK_ORDERS_SQL),
    (quality.clean_routing_steps, quality.CLEAN_ROUTING_STEPS_SQL),
    (quality.order_line_reconciliation, quality.ORDER_LINE_RECONCILIATION_SQL),
    (quality.orders_without_lines, quality.ORDERS_WITHOUT_LINES_SQL),
    (delivery.delivery_zone_labels, delivery.DELIVERY_ZONE_LABELS_SQL),
    (delivery.delivery_zone_labels_corrected, delivery.DELIVERY_ZONE_LABELS_CORRECTED_SQL),
    (delivery.delivery_zone_sales, delivery.DELIVERY_ZONE_SALES_SQL),
    (history.current_orders, history.CURRENT_ORDERS_SQL),
    (history.order_revision_history, history.ORDER_REVISION_HISTORY_SQL),
    (history.order_status_funnel, history.ORDER_STATUS_FUNNEL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, sql):
    actual = spark_rows(fn(spark, sf001))
    assert_same_rows(actual, duck_rows(duck001, sql))

@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck_rows(duck_odd, sql))



def test_clean_and_quarantine_partition_lines(spark, sf001, duck001):
    clean = {r[0] for r in spark_rows(quality.clean_order_lines(spark, sf001).select("sales_order_detail_id"))}
    bad = {r[0] for r in spark_rows(quality.quarantine_order_lines(spark, sf001).select("sales_order_detail_id"))}
    every = {r[0] for r in duck001.execute("SELECT DISTINCT sales_order_detail_id FROM order_detail").fetchall()}
    assert not (clean & bad)
    assert clean | bad == every


def _brute_ancestry(nodes):
    present = set(nodes)
    out = {}
    for node in nodes:
        steps = [s for s in node.strip("/").split("/") if s] if node != "/" else []
        paths = ["/"] + ["/" + "/".join(steps[:i]) + "/" for i in range(1, len(steps))]
        if node == "/":
            out[node] = (None, [], 0, True)
            continue
        parent = paths[-1]
        chain = []
        reached = True
        for p in reversed(paths):
            if p in present:
                chain.insert(0, p)
            else:
                reached = False
                break
        out[node] = (parent if parent in present else None, chain, len(steps), reached)
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_document_ancestry_matches_walk(spark, which):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], which)
    nodes = pd.read_parquet(os.path.join(base, "document.parquet"))["document_node"].tolist()
    expected = _brute_ancestry(sorted(set(nodes)))
    got = {r[0]: (r[1], list(r[2]), r[3], r[4]) for r in documents.document_ancestry(spark, base).collect()}
    assert got == expected


def test_document_ancestry_hand_built(spark):
    from pedalytics.sources import Tables
    from pedalytics.sources.schemas import DOCUMENT

    rows = [("/",), ("/1/",), ("/1/2/",), ("/1/2/3/",), ("/5/6/",), ("/7/",), ("/7/8/9/",)]
    df = spark.createDataFrame([r + (None,) * (len(DOCUMENT.fields) - 1) for r in rows], DOCUMENT)
    got = {r[0]: (r[1], list(r[2]), r[3], r[4]) for r in documents.document_ancestry(Tables.from_frames(spark, document=df)).collect()}
    assert got["/1/2/3/"] == ("/1/2/", ["/", "/1/", "/1/2/"], 3, True)
    assert got["/5/6/"] == (None, [], 2, False)
    assert got["/7/8/9/"] == (None, [], 3, False)
    assert got["/"] == (None, [], 0, True)


def test_potential_duplicates_match_python(spark, odd_dir):
    import os

    people = pd.read_parquet(os.path.join(odd_dir, "person.parquet"))
    groups = {}
    for _, r in people.iterrows():
        last, first = quality.normalize_name(r["last_name"]), quality.normalize_name(r["first_name"])
        if not last or not first:
            continue
        groups.setdefault((last, first), set()).add(int(r["business_entity_id"]))
    expected = sorted((k[0], k[1], len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2)
    got = sorted((r[0], r[1], r[2], list(r[3])) for r in quality.potential_duplicate_persons(spark, odd_dir).collect())
    assert got == expected


def test_normalize_name_rules():
    # Made-up names: composed and decomposed accents, case and spacing differ.
    assert quality.normalize_name("  Renée   Dupont ") == quality.normalize_name("RENÉE dupont")
    assert quality.normalize_name("Straße") == "strasse"


def test_approximate_distinct_customers_within_tolerance(spark, sf001, duck001):
    exact = {
        (r[0], r[1], r[2]): (r[3], r[4])
        for r in duck001.execute(
            f"WITH {history.CURRENT_ORDERS_CTE} SELECT territory_id, year(order_date), quarter(order_date), count(*), "
            "count(DISTINCT customer_id) FROM cur GROUP BY 1, 2, 3"
        ).fetchall()
    }
    got = spark_rows(sketches.approx_customers_by_territory_quarter(spark, sf001))
    assert len(got) == len(exact)
    for t, y, q, orders, customers in got:
        e_orders, e_customers = exact[(t, y, q)]
        assert orders == e_orders
        assert abs(customers - e_customers) <= 0.05 * e_customers
        assert customers <= orders * 1.05


def test_quantiles_within_rank_bounds(spark, sf001, duck001):
    values = {}
    for t, v in duck001.execute(
        f"WITH {history.CURRENT_ORDERS_CTE} SELECT territory_id, total_due FROM cur WHERE total_due IS NOT NULL"
    ).fetchall():
        values.setdefault(t, []).append(v)
    for t, n, *qs in spark_rows(sketches.order_value_quantiles(spark, sf001)):
        vals = sorted(values[t])
        assert n == len(vals)
        for q, v in zip((0.5, 0.9, 0.99), qs):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_exact(spark, sf001, duck001):
    rows = duck001.execute(
        "WITH l AS (SELECT DISTINCT * FROM order_detail WHERE order_qty > 0) "
        "SELECT product_id, sum(order_qty) AS q, sum(order_qty) / (SELECT sum(order_qty) FROM l) AS s FROM l GROUP BY 1 "
        "HAVING sum(order_qty) >= 0.01 * (SELECT sum(order_qty) FROM l)"
    ).fetchall()
    got = spark_rows(sketches.heavy_hitter_products(spark, sf001))
    assert_same_rows(got, [(p, float(q), float(s)) for p, q, s in rows])


def test_globe_section_cases(spark):
    from pedalytics.functions.geo import globe_section, globe_section_legacy

    pts = [(0.0, 10.0), (0.0, -210.0), (923.0, 10.0), (50.59, 110.0), (-30.0, -178.0), (45.54, -70.0),
           (-60.0, 50.0), (0.75, 10.0), (90.0, 10.0), (90.75, 10.0), (10.0, 0.0), (10.0, 180.0),
           (10.0, -180.0), (None, 10.0), (10.0, None), (0.0, None)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = df.select(globe_section_legacy(spark, "lat", "lon"), globe_section("lat", "lon")).collect()
    legacy = [r[0] for r in got]
    stated = [r[1] for r in got]
    assert legacy == ["Equator", "Error", "Error", "NorthEast", "South West", "NorthWest", "South East", "Equator",
                      "South East", "South East", "NorthEast", "NorthEast", None, "South East", None, "Equator"]
    assert stated == ["Equator", "Error", "Error", "NE", "SW", "NW", "SE", "NE", "NE", "Error", "NW", "NE", "NW",
                      None, None, None]
    assert spark.sql("SELECT globe_section_legacy(45, -70)").first()[0] == "NorthWest"
