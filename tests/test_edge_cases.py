"""Small hand-built inputs (all rows made up for the tests) covering boundaries, NULLs and ties."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pedalytics.plans import catalog, customers, discounts, documents, production, sales, stores
from pedalytics.sources import SCHEMAS, Tables


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def tables(spark, **rows):
    return Tables.from_frames(spark, **{name: frame(spark, name, r) for name, r in rows.items()})


T0 = dt.datetime(2012, 6, 1)


def header(i, **kw):
    row = dict(sales_order_id=i, revision_number=1, order_date=T0, due_date=T0, status=5, online_order_flag=False,
               customer_id=1, sub_total=D("10"), total_due=D("10"), territory_group="North America",
               country_region_code="US", modified_date=T0)
    row.update(kw)
    return row


def line(i, order, product, qty, total=None, **kw):
    row = dict(sales_order_detail_id=i, sales_order_id=order, product_id=product, order_qty=qty,
               line_total=D(str(total if total is not None else qty)), unit_price=D("1"), unit_price_discount=D("0"),
               special_offer_id=1, modified_date=T0)
    row.update(kw)
    return row


def test_top_stocked_products_multiplying_joins(spark):
    t = tables(
        spark,
        product=[dict(product_id=p, name=f"P{p}", finished_goods_flag=True, product_model_id=p) for p in (1, 2, 3)],
        model_description=[dict(product_model_id=p, product_description_id=p, culture_id="fr    ", culture_name=" French ",
                                model_name=f"M{p}", description=f"D{p}") for p in (1, 2, 3)],
        product_inventory=[dict(product_id=1, location_id=1, quantity=1), dict(product_id=1, location_id=2, quantity=1),
                           dict(product_id=2, location_id=1, quantity=1), dict(product_id=3, location_id=1, quantity=1)],
        order_detail=[line(1, 1, 1, 3), line(2, 1, 1, 4), line(2, 1, 1, 4), line(3, 1, 2, 5), line(4, 1, 2, 6),
                      line(5, 1, 3, 9)],
    )
    parity = {r[0]: (r[3], r[4]) for r in catalog.top_stocked_products(t).collect()}
    assert parity == {"P1": (2, 14), "P2": (1, 11)}
    corrected = {r[0]: (r[3], r[4]) for r in catalog.top_stocked_products_corrected(t).collect()}
    assert corrected == {"P1": (2, 7)}


def _store_tables(spark, orders):
    return tables(
        spark,
        order_header=orders,
        sales_customer=[dict(customer_id=1, store_id=10), dict(customer_id=2, store_id=20), dict(customer_id=3, person_id=30)],
        retail_store=[dict(business_entity_id=10, name="apple"), dict(business_entity_id=20, name="Banana")],
    )


def test_store_sales_for_year_bounds_statuses_and_format(spark):
    t = _store_tables(spark, [
        header(1, customer_id=2, order_date=dt.datetime(2012, 12, 31, 23, 59, 59), total_due=D("2.345")),
        header(2, customer_id=2, order_date=dt.datetime(2013, 1, 1)),
        header(3, customer_id=1, status=4), header(4, customer_id=1, status=6), header(5, customer_id=1, status=None),
        header(6, customer_id=1, online_order_flag=True), header(7, customer_id=1, total_due=D("1234.5")),
        header(8, customer_id=1, status=6, revision_number=2), header(8, customer_id=1, status=5),
    ])
    rows = [tuple(r) for r in stores.store_sales_for_year(t, 2012).collect()]
    assert rows == [(10, "apple", "1,234.50$"), (20, "Banana", "2.35$")]


def test_stores_above_baseline_repeats_and_empty_baseline(spark):
    base = dt.datetime(2013, 11, 1)
    period = dt.datetime(2014, 2, 1)
    orders = [header(1, order_date=base, sub_total=D("50")), header(2, order_date=base, sub_total=D("150")),
              header(3, order_date=period, sub_total=D("150")), header(4, order_date=period, sub_total=D("150")),
              header(5, order_date=period, sub_total=D("200")), header(6, customer_id=2, order_date=period, sub_total=D("60"))]
    t = _store_tables(spark, orders)
    assert sorted(tuple(r) for r in stores.stores_above_baseline(t).collect()) == [(10, "apple"), (10, "apple")]
    assert [tuple(r) for r in stores.stores_above_baseline_corrected(t).collect()] == [(10, "apple")]
    empty = _store_tables(spark, [h for h in orders if h["order_date"] == period])
    assert stores.stores_above_baseline(empty).count() == 0
    assert stores.stores_above_baseline_corrected(empty).count() == 0


def test_scrap_losses_threshold_and_negative_profit(spark):
    wo = [dict(work_order_id=1, product_id=1, order_qty=10, scrapped_qty=1, scrap_reason_id=1, scrap_reason="A",
               start_date=dt.datetime(2013, 3, 1)),
          dict(work_order_id=2, product_id=2, order_qty=10, scrapped_qty=1, scrap_reason_id=1, scrap_reason="A",
               start_date=dt.datetime(2013, 3, 1)),
          dict(work_order_id=3, product_id=3, order_qty=10, scrapped_qty=10, scrap_reason_id=2, scrap_reason="B",
               start_date=dt.datetime(2013, 3, 1))]
    products = [dict(product_id=1, name="low", standard_cost=D("149.9950"), list_price=D("200")),
                dict(product_id=2, name="high", standard_cost=D("150.0000"), list_price=D("200")),
                dict(product_id=3, name="free", standard_cost=D("20"), list_price=D("0"))]
    t = tables(spark, work_order=wo, product=products)
    got = {r[0]: tuple(r[2:]) for r in production.scrap_losses(t).collect()}
    assert got == {"high": (1, "150.00$", "50.00$"), "free": (10, "200.00$", "-200.00$")}


def test_work_order_costs_skip_null_actuals(spark):
    t = tables(
        spark,
        work_order=[dict(work_order_id=1, product_id=1, order_qty=3), dict(work_order_id=2, product_id=1, order_qty=4)],
        product=[dict(product_id=1, name="frame")],
        work_order_routing=[dict(work_order_id=1, operation_sequence=1, actual_resource_hrs=D("1"), planned_cost=D("5"), actual_cost=D("5")),
                            dict(work_order_id=1, operation_sequence=2, actual_resource_hrs=D("2"), planned_cost=D("4"), actual_cost=None),
                            dict(work_order_id=1, operation_sequence=2, actual_resource_hrs=D("2"), planned_cost=D("4"), actual_cost=None)],
    )
    rows = [tuple(r) for r in production.work_order_costs(t).collect()]
    assert rows == [(1, "frame", 3, D("3.0000"), 2, "09.00$", "05.00$", "00.00$")]


def test_regional_sales_measures(spark):
    t = tables(
        spark,
        order_header=[header(1, total_due=D("110"))],
        order_detail=[line(1, 1, 1, 1, 60), line(2, 1, 2, 1, 40), line(3, 1, 3, 1, 5)],
        product=[dict(product_id=1, category_name="Bikes", subcategory_name="Road"),
                 dict(product_id=2, category_name="Bikes", subcategory_name="Road"),
                 dict(product_id=3)],
    )
    parity = {(r[1], r[2], r[3]): r[0] for r in sales.north_america_category_sales(t).collect()}
    assert parity == {("United States", "Bikes", "Road"): "0,220.00$", ("United States", None, "Missing Subcategory"): "0,110.00$"}
    corrected = {(r[1], r[2], r[3]): r[0] for r in sales.north_america_category_sales_corrected(t).collect()}
    assert corrected == {("United States", "Bikes", "Road"): "100.00$", ("United States", None, "Missing Subcategory"): "5.00$"}


def test_discount_sales_crediting(spark):
    t = tables(
        spark,
        order_detail=[line(1, 1, 7, 2, 18, special_offer_id=2)],
        special_offer=[dict(special_offer_id=2, type="Volume", description="X", category="Reseller", discount_pct=D("0.1"), product_ids=[7]),
                       dict(special_offer_id=3, type="Seasonal", description="Y", category="Customer", discount_pct=D("0.2"), product_ids=[7, 7]),
                       dict(special_offer_id=4, type="Seasonal", description="Z", category="Customer", discount_pct=D("0.2"), product_ids=[])],
    )
    parity = [tuple(r) for r in discounts.discount_sales(t).collect()]
    assert parity == [("Seasonal", "Y", "Customer", 2, "18.00$"), ("Volume", "X", "Reseller", 2, "18.00$")]
    corrected = [tuple(r) for r in discounts.discount_sales_corrected(t).collect()]
    assert corrected == [("Volume", "X", "Reseller", 2, "18.00$")]


@pytest.mark.parametrize("salesperson", [None, 5])
def test_largest_quarter_sale_missing_salesperson_and_ties(spark, salesperson):
    q1 = dt.datetime(2014, 2, 1)
    t = tables(
        spark,
        order_header=[header(9, order_date=q1, total_due=D("500"), sales_person_id=salesperson),
                      header(3, order_date=q1, total_due=D("500"), sales_person_id=salesperson),
                      header(4, order_date=q1, total_due=None)],
        order_detail=[line(1, 3, 1, 2), line(2, 3, 1, 5)],
        person=[dict(business_entity_id=5, first_name="Ann", last_name="Lee")],
    )
    parity = [tuple(r) for r in sales.largest_quarter_sale(t).collect()]
    corrected = [tuple(r) for r in sales.largest_quarter_sale_corrected(t).collect()]
    if salesperson is None:
        assert parity == []
        assert corrected == [(3, D("500.0000"), q1, None, None, 7)]
    else:
        assert parity == [(3, D("500.0000"), q1, 5, "Lee Ann", 7)]
        assert corrected == parity


def test_documented_products_merge_same_last_names(spark):
    t = tables(
        spark,
        person=[dict(business_entity_id=1, last_name="Lee"), dict(business_entity_id=2, last_name="Lee")],
        document=[dict(document_node="/1/", owner=1, product_ids=[1, 2, 2]), dict(document_node="/2/", owner=2, product_ids=[2, 3]),
                  dict(document_node="/3/", owner=2, product_ids=[])],
    )
    assert [tuple(r) for r in documents.documented_products_by_owner_name(t).collect()] == [("Lee", 3)]
    assert sorted(tuple(r) for r in documents.documented_products_by_employee(t).collect()) == [(1, "Lee", 2), (2, "Lee", 2)]


def test_web_segments_tiers_and_names(spark):
    q1 = dt.datetime(2014, 1, 15)
    totals = {1: D("1000"), 2: D("2000"), 3: D("3000"), 4: D("3000.0001"), 5: None}
    t = tables(
        spark,
        order_header=[header(i, customer_id=i, online_order_flag=True, order_date=q1, sub_total=v) for i, v in totals.items()],
        sales_customer=[dict(customer_id=i, person_id=100 + i) for i in totals],
        person=[dict(business_entity_id=101, title=None, last_name=" Lee ", first_name="Sam "),
                dict(business_entity_id=102, title="Dr.", last_name="Ng", first_name="Al"),
                dict(business_entity_id=103, title="  ", last_name="Ho", first_name="Bo"),
                dict(business_entity_id=104, title="Ms.", last_name="He", first_name="Warren"),
                dict(business_entity_id=105, title=None, last_name="Xu", first_name="Yi")],
    )
    parity = {r[0]: (r[1], r[3]) for r in customers.web_customer_segments(t).collect()}
    assert parity == {1: (" Lee Sam", "Unimportant customer"), 2: ("Dr. Ng Al", "Low importance customer"),
                      3: ("   Ho Bo", "Very important customer"), 4: ("Ms. He Warren", "VIP customer"),
                      5: (" Xu Yi", "VIP customer")}
    vip = sorted(r[0] for r in customers.vip_web_customers(t).collect())
    assert vip == [4, 5]
    corrected = {r[0]: (r[1], r[3]) for r in customers.web_customer_segments_corrected(t).collect()}
    assert corrected == {1: ("Lee, Sam", "Unimportant customer"), 2: ("Dr. Ng, Al", "Low importance customer"),
                         3: ("Ho, Bo", "Very important customer"), 4: ("Ms. He, Warren", "VIP customer"),
                         5: ("Xu, Yi", None)}


def test_original_headings(spark, sf001):
    from pedalytics.functions.headings import REPORT_HEADINGS, with_headings

    df = with_headings(stores.store_sales_for_year(spark, sf001, year=2012), "store_sales_for_year", year=2012)
    assert df.columns == ["StoreID of the store", "Store name", "Sales in 2012"]
    for name, fn in [("top_stocked_products_corrected", catalog.top_stocked_products_corrected),
                     ("work_order_costs", production.work_order_costs),
                     ("documented_products_by_employee", documents.documented_products_by_employee),
                     ("vip_web_customers", customers.vip_web_customers)]:
        assert len(fn(spark, sf001).columns) == len(REPORT_HEADINGS[name])
