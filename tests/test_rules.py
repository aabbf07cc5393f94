"""Hand-built inputs (all rows made up for the tests) checking rule-based reports against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pedalytics.plans import customers, discounts, production, quality, sales
from tests.test_edge_cases import header, line, tables

T0 = dt.datetime(2013, 5, 1)


def test_work_order_rules_in_order(spark):
    wo = [
        dict(work_order_id=1, product_id=1, order_qty=10, stocked_qty=10, scrapped_qty=0, start_date=T0, end_date=T0),
        dict(work_order_id=2, product_id=9, order_qty=10, stocked_qty=7, scrapped_qty=11, start_date=T0,
             end_date=T0 - dt.timedelta(days=1)),
        dict(work_order_id=3, product_id=2, order_qty=10, stocked_qty=0, scrapped_qty=0, scrap_reason_id=4, start_date=T0),
        dict(work_order_id=4, product_id=1, order_qty=10, stocked_qty=8, scrapped_qty=1, start_date=T0, end_date=T0),
    ]
    products = [dict(product_id=1, make_flag=True), dict(product_id=2, make_flag=False)]
    got = {r[0]: (r[1], list(r[2])) for r in quality.validated_work_orders(tables(spark, work_order=wo, product=products)).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["unknown_product", "bad_scrap", "missing_reason", "bad_dates", "bad_stock"]),
        3: (False, ["unknown_product", "stray_reason"]),
        4: (False, ["missing_reason", "bad_stock"]),
    }


def test_line_quarantine_reasons(spark):
    t = tables(
        spark,
        order_header=[header(1)],
        product=[dict(product_id=7)],
        order_detail=[
            line(1, 1, 7, 2, "1.800000", unit_price=D("1"), unit_price_discount=D("0.1")),   # 1 * 0.9 * 2 = 1.8: clean
            line(2, 2, 8, 0, "0", unit_price=D("1")),  # missing order, unknown product, bad quantity; total 1 * 1 * 0 = 0 is consistent
            line(3, 1, 7, 3, "0.999999", unit_price=D("0.3333"), unit_price_discount=D("0")),  # 0.9999 expected
            line(3, 1, 7, 3, "0.999999", unit_price=D("0.3333"), unit_price_discount=D("0")),
            line(4, None, 7, 1, "1", unit_price=None),
        ],
    )
    clean = sorted(r[0] for r in quality.clean_order_lines(t).collect())
    bad = sorted((r[0], r[2]) for r in quality.quarantine_order_lines(t).collect())
    assert clean == [1]
    assert bad == [(2, "bad_quantity"), (2, "missing_order"), (2, "unknown_product"),
                   (3, "bad_line_total"), (4, "bad_line_total"), (4, "missing_order")]


def test_offer_window_violation_reasons(spark):
    t = tables(
        spark,
        order_header=[header(1, order_date=dt.datetime(2013, 6, 1))],
        order_detail=[
            line(1, 1, 5, 1, "9", special_offer_id=2, unit_price=D("10"), unit_price_discount=D("0.1")),
            line(2, 1, 6, 50, "450", special_offer_id=2, unit_price=D("10"), unit_price_discount=D("0.1")),
            line(3, 1, 5, 3, "30", special_offer_id=1),
        ],
        special_offer=[dict(special_offer_id=2, start_date=dt.datetime(2013, 7, 1), end_date=dt.datetime(2013, 8, 1),
                            min_qty=2, max_qty=40, product_ids=[5]),
                       dict(special_offer_id=1, start_date=dt.datetime(2010, 1, 1), end_date=dt.datetime(2010, 1, 2),
                            min_qty=0, product_ids=[])],
    )
    got = sorted((r[0], r[2], r[3]) for r in discounts.offer_window_violations(t).collect())
    assert got == [
        (1, "below_min_qty", D("1.00000000")), (1, "outside_window", D("1.00000000")),
        (2, "above_max_qty", D("50.00000000")), (2, "outside_window", D("50.00000000")),
        (2, "product_not_listed", D("50.00000000")),
    ]


def test_tier_transitions_with_inactive_and_unknown(spark):
    def online(i, customer, when, amount):
        return header(i, customer_id=customer, online_order_flag=True, order_date=when, sub_total=amount)

    q1, q2, q3 = dt.datetime(2013, 1, 5), dt.datetime(2013, 4, 5), dt.datetime(2013, 7, 5)
    t = tables(
        spark,
        order_header=[online(1, 1, q1, D("500")), online(2, 1, q3, D("2500")), online(3, 2, q2, None),
                      online(4, 3, q1, D("1500")), online(5, 3, q2, D("1600"))],
        sales_customer=[dict(customer_id=c, person_id=c) for c in (1, 2, 3)],
        person=[dict(business_entity_id=c, first_name="A", last_name="B") for c in (1, 2, 3)],
    )
    got = sorted(tuple(r) for r in customers.tier_transitions(t).collect())
    assert got == [
        (2013, 1, "Inactive", "Unknown", 1),
        (2013, 1, "Low importance customer", "Low importance customer", 1),
        (2013, 1, "Unimportant customer", "Inactive", 1),
        (2013, 2, "Inactive", "Very important customer", 1),
        (2013, 2, "Low importance customer", "Inactive", 1),
        (2013, 2, "Unknown", "Inactive", 1),
    ]


def test_new_vs_returning_keeps_null_status(spark):
    q1, q2 = dt.datetime(2013, 2, 1), dt.datetime(2013, 5, 1)
    t = tables(spark, order_header=[
        header(1, customer_id=1, order_date=q1, status=None, sub_total=D("10")),
        header(2, customer_id=1, order_date=q2, sub_total=D("20")),
        header(3, customer_id=2, order_date=q1, status=6, sub_total=D("30")),
        header(4, customer_id=2, order_date=q2, sub_total=D("40")),
    ])
    got = sorted(tuple(r) for r in customers.new_vs_returning_customers(t).collect())
    assert got == [(2013, 1, 1, 1, 0, D("10.0000")), (2013, 2, 2, 1, 1, D("40.0000"))]


def test_channel_mix_skips_unknown_channel(spark):
    t = tables(spark, order_header=[
        header(1, territory_id=1, online_order_flag=True, sub_total=D("30")),
        header(2, territory_id=1, online_order_flag=False, sub_total=D("10")),
        header(3, territory_id=1, online_order_flag=None, sub_total=D("99")),
        header(4, territory_id=2, online_order_flag=True, sub_total=None),
        header(5, territory_id=1, online_order_flag=True, sub_total=D("50"), status=4),
    ])
    got = sorted(tuple(r) for r in sales.channel_mix_by_territory(t).collect())
    assert got == [(1, 2012, D("30.0000"), D("10.0000"), 0.75), (2, 2012, D("0.0000"), D("0.0000"), None)]


def test_late_work_orders_states(spark):
    wo = [dict(work_order_id=1, product_id=1, due_date=dt.datetime(2014, 6, 1), end_date=dt.datetime(2014, 6, 3, 8)),
          dict(work_order_id=2, product_id=1, due_date=dt.datetime(2014, 6, 20)),
          dict(work_order_id=3, product_id=1, due_date=dt.datetime(2014, 7, 2)),
          dict(work_order_id=4, product_id=1, due_date=dt.datetime(2014, 6, 1), end_date=dt.datetime(2014, 6, 1))]
    got = sorted((r[0], r[4], r[5]) for r in production.late_work_orders(tables(spark, work_order=wo)).collect())
    assert got == [(1, "closed_late", 2), (2, "open_overdue", 11)]


def test_store_quarter_comparison_needs_adjacent_quarter(spark):
    from pedalytics.plans import stores

    t = tables(
        spark,
        order_header=[header(1, order_date=dt.datetime(2013, 2, 1), sub_total=D("10")),
                      header(2, order_date=dt.datetime(2013, 5, 1), sub_total=D("15")),
                      header(3, order_date=dt.datetime(2013, 11, 1), sub_total=D("40")),
                      header(4, order_date=dt.datetime(2014, 1, 2), sub_total=None),
                      header(5, order_date=dt.datetime(2014, 1, 3), sub_total=D("5"), online_order_flag=True)],
        sales_customer=[dict(customer_id=1, store_id=10)],
        retail_store=[dict(business_entity_id=10, name="s")],
    )
    got = sorted(tuple(r) for r in stores.store_quarter_comparison(t).collect())
    assert got == [(10, 2013, 1, D("10.0000"), None, None), (10, 2013, 2, D("15.0000"), D("10.0000"), D("5.0000")),
                   (10, 2013, 4, D("40.0000"), None, None), (10, 2014, 1, None, D("40.0000"), None)]


def test_salesperson_rank_puts_null_sums_last(spark):
    q = dt.datetime(2013, 2, 1)
    t = tables(
        spark,
        order_header=[header(1, sales_person_id=7, order_date=q, total_due=D("100")),
                      header(2, sales_person_id=8, order_date=q, total_due=D("100")),
                      header(3, sales_person_id=9, order_date=q, total_due=None),
                      header(4, sales_person_id=6, order_date=q, total_due=None),
                      header(5, sales_person_id=5, order_date=q, total_due=D("50"))],
        person=[dict(business_entity_id=7, first_name=" Al ", last_name=" Bo ")],
    )
    got = sorted((r[0], r[3], r[4], r[7]) for r in sales.salesperson_quarter_sales(t).collect())
    assert got == [(5, None, None, 3), (6, None, None, 4), (7, "Bo", "Al", 1), (8, None, None, 1), (9, None, None, 4)]


def test_revision_history_intervals_and_funnel(spark):
    from pedalytics.plans import history

    d1, d2, d3 = dt.datetime(2013, 1, 1), dt.datetime(2013, 1, 5), dt.datetime(2013, 2, 1)
    rows = [header(1, revision_number=1, status=1, modified_date=d1), header(1, revision_number=3, status=5, modified_date=d3),
            header(1, revision_number=2, status=None, modified_date=d2), header(1, revision_number=2, status=None, modified_date=d2),
            header(2, revision_number=1, status=5, modified_date=d1)]
    t = tables(spark, order_header=rows)
    got = sorted((r[0], r[1], r[2], r[5], r[6], r[7]) for r in history.order_revision_history(t).collect())
    assert got == [(1, 1, 1, d1, d2, False), (1, 2, None, d2, d3, False), (1, 3, 5, d3, None, True), (2, 1, 5, d1, None, True)]
    funnel = sorted(tuple(r) for r in history.order_status_funnel(t).collect())
    assert funnel == [(1, 5, 1, 1), (5, 5, 1, 0)]


def test_subtree_counts_documents_and_products(spark):
    from pedalytics.plans import documents

    docs = [dict(document_node="/", folder_flag=True, owner=1, status=2, product_ids=[]),
            dict(document_node="/1/", folder_flag=True, owner=2, status=2, product_ids=[]),
            dict(document_node="/1/1/", folder_flag=False, owner=2, status=2, product_ids=[5, 6, 5]),
            dict(document_node="/1/2/", folder_flag=False, owner=2, status=1, product_ids=[6]),
            dict(document_node="/12/", folder_flag=False, owner=3, status=2, product_ids=[7])]
    got = sorted(tuple(r) for r in documents.document_subtree_products(tables(spark, document=docs)).collect())
    assert got == [("/", 1, 3, 3, 2), ("/1/", 2, 2, 2, 1)]


def test_model_description_coverage_by_trimmed_culture(spark):
    from pedalytics.plans import catalog

    md = [dict(product_model_id=1, product_description_id=1, culture_id="en    ", culture_name="English", model_name="m", description="d"),
          dict(product_model_id=1, product_description_id=2, culture_id="fr    ", culture_name="French", model_name="m", description="d"),
          dict(product_model_id=2, product_description_id=3, culture_id="en", culture_name="English", model_name="n", description="e")]
    products = [dict(product_id=1, product_model_id=2, finished_goods_flag=True),
                dict(product_id=2, product_model_id=2, finished_goods_flag=False),
                dict(product_id=3, product_model_id=3, finished_goods_flag=True),
                dict(product_id=4, product_model_id=None, finished_goods_flag=True)]
    got = sorted(tuple(r) for r in catalog.model_description_coverage(tables(spark, model_description=md, product=products)).collect())
    assert got == [(2, "fr", 1), (3, "en", 1), (3, "fr", 1)]


def test_cohort_retention(spark):
    q = [dt.datetime(2013, 2, 1), dt.datetime(2013, 5, 1), dt.datetime(2013, 8, 1)]
    t = tables(spark, order_header=[
        header(1, customer_id=1, order_date=q[0]), header(2, customer_id=1, order_date=q[2]),
        header(3, customer_id=2, order_date=q[0]), header(4, customer_id=2, order_date=q[1]),
        header(5, customer_id=3, order_date=q[1]), header(6, customer_id=3, order_date=q[0], status=4),
    ])
    got = sorted(tuple(r) for r in customers.customer_cohort_retention(t).collect())
    assert got == [(2013, 1, 0, 2, 2, 1.0), (2013, 1, 1, 2, 1, 0.5), (2013, 1, 2, 2, 1, 0.5), (2013, 2, 0, 1, 1, 1.0)]


def test_customer_directory_resolution(spark):
    t = tables(
        spark,
        sales_customer=[dict(customer_id=1, store_id=10, person_id=20, territory_id=3),
                        dict(customer_id=2, person_id=21), dict(customer_id=3, store_id=11),
                        dict(customer_id=4, person_id=99), dict(customer_id=5)],
        retail_store=[dict(business_entity_id=10, name="  Bike Hut ")],
        person=[dict(business_entity_id=20, last_name="Zed", first_name="Amy"),
                dict(business_entity_id=21, last_name=" Lee ", first_name=" Samé ")],
    )
    got = sorted(tuple(r) for r in customers.customer_directory(t).collect())
    assert got == [(1, "store", "Bike Hut", 3), (2, "individual", "Lee, Samé", None), (3, "store", None, None),
                   (4, "individual", None, None), (5, "individual", None, None)]


def test_stock_vs_recent_demand_window(spark):
    from pedalytics.plans import catalog

    as_of = dt.datetime(2014, 7, 1)
    t = tables(
        spark,
        order_header=[header(1, order_date=as_of - dt.timedelta(days=90)), header(2, order_date=as_of - dt.timedelta(seconds=1)),
                      header(3, order_date=as_of), header(4, order_date=as_of - dt.timedelta(days=91)),
                      header(5, order_date=as_of - dt.timedelta(days=3), status=6)],
        order_detail=[line(1, 1, 7, 4), line(2, 2, 7, 5), line(3, 3, 7, 100), line(4, 4, 7, 100), line(5, 5, 7, 100),
                      line(6, 2, 7, -3), line(7, 2, 8, 2)],
        product=[dict(product_id=7, name="seven"), dict(product_id=8, name="eight")],
        product_inventory=[dict(product_id=7, location_id=1, quantity=27), dict(product_id=7, location_id=2, quantity=0)],
    )
    got = sorted(tuple(r) for r in catalog.stock_vs_recent_demand(t).collect())
    assert got == [(7, "seven", 27, 9, 270.0), (8, "eight", 0, 2, 0.0)]


def test_reorder_alerts_and_stock_value(spark):
    from pedalytics.plans import catalog

    products = [dict(product_id=1, name="a", reorder_point=5, safety_stock_level=3, standard_cost=D("2")),
                dict(product_id=2, name="b", reorder_point=5, safety_stock_level=3, sell_end_date=T0),
                dict(product_id=3, name="c", reorder_point=0, safety_stock_level=1),
                dict(product_id=4, name="d", reorder_point=10, safety_stock_level=3, standard_cost=D("1"))]
    inv = [dict(product_id=1, location_id=1, location_name="L1", quantity=2),
           dict(product_id=4, location_id=1, location_name="L1", quantity=0),
           dict(product_id=4, location_id=2, location_name="L2", quantity=7),
           dict(product_id=9, location_id=2, location_name="L2", quantity=5)]
    t = tables(spark, product=products, product_inventory=inv)
    alerts = sorted(tuple(r) for r in catalog.reorder_alerts(t).collect())
    assert alerts == [(1, "a", 2, 5, 3, True), (3, "c", 0, 0, 1, True), (4, "d", 7, 10, 3, False)]
    value = sorted(tuple(r) for r in catalog.inventory_by_location(t).collect())
    assert value == [(1, "L1", 2, 2, 1, D("4.0000")), (2, "L2", 2, 12, 0, D("7.0000"))]


def test_routing_overruns_and_margins(spark):
    from pedalytics.plans import catalog

    start = dt.datetime(2013, 3, 1)
    steps = [dict(work_order_id=1, operation_sequence=1, location_id=5, actual_start_date=start, planned_cost=D("10"), actual_cost=D("12")),
             dict(work_order_id=1, operation_sequence=2, location_id=5, actual_start_date=start, planned_cost=D("10"), actual_cost=None),
             dict(work_order_id=1, operation_sequence=2, location_id=5, actual_start_date=start, planned_cost=D("10"), actual_cost=None),
             dict(work_order_id=2, operation_sequence=1, location_id=6, actual_start_date=start, planned_cost=D("3"), actual_cost=D("1"))]
    got = sorted(tuple(r) for r in production.routing_cost_overruns(tables(spark, work_order_routing=steps)).collect())
    assert got == [(5, 2013, 2, 1, D("20.0000"), D("12.0000"), 1, D("2.0000")),
                   (6, 2013, 1, 1, D("3.0000"), D("1.0000"), 0, D("0.0000"))]
    t = tables(spark, order_detail=[line(1, 1, 1, 2, "0"), line(2, 1, 2, 1, "10"), line(3, 1, 2, 0, "99")],
               product=[dict(product_id=1, name="free", standard_cost=D("1")), dict(product_id=2, name="x", standard_cost=D("4"))])
    margins = sorted(tuple(r) for r in catalog.product_margin_sales(t).collect())
    assert margins == [(1, "free", 2, D("0E-6"), D("2.0000"), D("-2.000000"), None),
                       (2, "x", 1, D("10.000000"), D("4.0000"), D("6.000000"), 0.6)]
