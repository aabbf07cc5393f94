"""Allocation, shares, peaks, offers, baskets, references and surveys: against SQL, and on rows made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest

from pedalytics.plans import capacity, discounts, facts, fulfilment, published, quality, relationships, store_profiles
from tests.conftest import assert_same_rows, spark_rows
from tests.test_edge_cases import header, line, tables


def day(n, month=1, year=2013, hour=0):
    return dt.datetime(year, month, n, hour)


def test_stock_runs_out_in_the_middle_of_a_line(spark):
    t = tables(
        spark,
        order_header=[header(1, status=2, order_date=day(3)), header(2, status=1, order_date=day(1)), header(3, status=5, order_date=day(1)), header(4, status=3, order_date=day(3, hour=5))],
        order_detail=[line(1, 1, 7, 4), line(2, 2, 7, 5), line(3, 3, 7, 9), line(4, 4, 7, 2), line(5, 4, 8, 1), line(6, 2, 9, 1), line(7, 1, 7, 0), line(1, 1, 7, 4)],
        product_inventory=[dict(product_id=7, location_id=1, quantity=6), dict(product_id=7, location_id=2, quantity=2), dict(product_id=8, location_id=1, quantity=1), dict(product_id=9, location_id=1, quantity=-3)],
    )
    found = {r[0]: (r.allocated_qty, r.missing_qty, r.order_complete) for r in fulfilment.open_order_allocation(t).collect()}
    assert found == {2: (5, 0, False), 6: (0, 1, False), 1: (3, 1, False), 4: (0, 2, False), 5: (1, 0, False)}


def test_shares_add_up_to_the_total_due(spark):
    t = tables(
        spark,
        order_header=[header(1, total_due=D("100")), header(2, total_due=D("9.99")), header(3, total_due=None), header(4, total_due=D("-0.0003"))],
        order_detail=[*(line(i, 1, 1, 1, "33.33") for i in (1, 2, 3)), line(4, 2, 1, 1, "5"), line(5, 2, 1, 1, "-5"), line(6, 3, 1, 1, "2"), line(7, 4, 1, 1, "1"), line(8, 4, 1, 1, "1")],
        sales_customer=[dict(customer_id=1, store_id=10)], product=[],
    )
    rows = facts.sales_fact_table(t).collect()
    assert {r[0]: r.due_share for r in rows} == {
        1: D("33.3333"), 2: D("33.3333"), 3: D("33.3334"), 4: D("0"), 5: D("9.9900"), 6: None, 7: D("-0.0002"), 8: D("-0.0001"),
    }
    assert {(r.store_id, r.category_name) for r in rows} == {(10, None)}


def test_peak_load_carries_steps_into_later_months(spark):
    step = lambda i, a, b, planned=None: dict(work_order_id=i, operation_sequence=1, location_id=1, actual_start_date=a, actual_end_date=b, scheduled_end_date=planned)
    t = tables(spark, work_order_routing=[
        step(1, day(20), day(5, 3)),  # in work in three months
        step(2, day(2, 2), day(4, 2)), step(3, day(4, 2), day(6, 2)),  # the second starts as the first ends
        step(4, day(7, 3), None, day(8, 3)), step(5, day(9, 3), day(9, 3)), step(2, day(2, 2), day(4, 2)),
        step(6, day(30, 3), day(1, 4)),  # ends as April starts
    ])
    found = {r.month.month: (r.peak_steps, r.peak_start) for r in capacity.location_peak_load(t).collect()}
    assert found == {1: (1, day(20)), 2: (2, day(2, 2)), 3: (1, day(1, 3))}


def test_offers_overlap_and_start_with_the_first_days(spark):
    offer = lambda i, a, b, products, pct="0.1": dict(special_offer_id=i, discount_pct=D(pct), start_date=a, end_date=b, product_ids=products)
    t = tables(
        spark,
        special_offer=[offer(1, day(1), day(9), [1], "0"), offer(2, day(5), day(8), [1, 2]), offer(3, day(7), day(30), [1]), offer(4, day(20), day(25), [1]), offer(5, day(2), day(3), [3])],
        order_header=[header(i, order_date=day(i, hour=7)) for i in range(1, 10)] + [header(10, order_date=day(6), status=6)],
        order_detail=[*(line(i, i, 1, i, special_offer_id=2 if i % 2 else 3) for i in range(1, 10)), line(10, 10, 1, 99), line(11, 8, 2, 1, special_offer_id=None)],
    )
    found = {r[0]: tuple(r[1:]) for r in discounts.offer_sales_lift(t, first_day="2013-01-03", last_day="2013-01-10").collect()}
    assert found == {2: (2, 4, 7, 27, 12, pytest.approx(27 / 4 / 3.5)), 3: (4, 4, 18, 24, 8, pytest.approx(6 / 4.5)), 5: (0, 2, 0, 0, 0, None)}


def test_repeated_parents_change_nothing(spark):
    rows = dict(
        order_header=[header(1, customer_id=5, sales_person_id=None), header(1, customer_id=5, sales_person_id=None), header(2, customer_id=6, sales_person_id=1), header(3, customer_id=6)],
        order_detail=[], sales_customer=[dict(customer_id=5, person_id=1)], person=[dict(business_entity_id=1)], retail_store=[], product=[dict(product_id=1)],
        model_description=[], product_inventory=[], special_offer=[dict(special_offer_id=1, product_ids=[1, 1, 2, 2, None])], work_order=[], work_order_routing=[], document=[],
    )
    audit = lambda **own: {(r[0], r[1]): tuple(r[3:]) for r in relationships.relationship_audit(tables(spark, **own)).collect()}
    found = audit(**rows)
    assert len(found) == 16
    assert found["order_header", "customer_id"] == (3, 0, 2, 1) and found["order_header", "sales_person_id"] == (3, 2, 0, 0)
    assert found["special_offer", "product_ids"] == (5, 1, 2, 1) and found["document", "owner"] == (0, 0, 0, 0)
    assert audit(**rows | {"sales_customer": rows["sales_customer"] * 3, "person": rows["person"] * 2, "product": rows["product"] * 2}) == found


def test_values_and_parents_are_grouped_not_joined(spark):
    rows = dict(
        order_header=[header(1, customer_id=None, sales_person_id=None), header(None, customer_id=7)],
        order_detail=[line(1, 1, None, 1), line(1, 2, None, 1), line(1, 2, None, 1), line(None, None, 3, 1, special_offer_id=None)],  # an id that stands for two lines
        sales_customer=[dict(customer_id=None)], person=[], retail_store=[], product=[dict(product_id=None), dict(product_id=3)], model_description=[], product_inventory=[],
        special_offer=[dict(special_offer_id=1, product_ids=[])], work_order=[], work_order_routing=[], document=[dict(document_node="a", owner=4), dict(document_node="b", product_ids=[3, None, 4])],
    )
    audit = relationships.relationship_audit(tables(spark, **rows))
    found = {(r[0], r[1]): tuple(r[3:]) for r in audit.collect() if r.checked}
    assert found == {
        ("order_header", "customer_id"): (2, 1, 1, 1), ("order_header", "sales_person_id"): (2, 2, 0, 0),
        ("order_detail", "sales_order_id"): (3, 1, 1, 1), ("order_detail", "product_id"): (3, 2, 0, 0), ("order_detail", "special_offer_id"): (3, 1, 0, 0),
        ("sales_customer", "person_id"): (1, 1, 0, 0), ("sales_customer", "store_id"): (1, 1, 0, 0), ("product", "product_model_id"): (2, 2, 0, 0),
        ("document", "product_ids"): (3, 1, 1, 1), ("document", "owner"): (2, 1, 1, 1),
    }
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1  # only the list of references is joined


def test_surveys_of_all_kinds(spark):
    survey = lambda inner: f"<StoreSurvey>{inner}</StoreSurvey>"
    texts = {
        1: survey("<SquareFeet> 20 </SquareFeet><SquareFeet>9</SquareFeet><BankName>A &amp; B</BankName><NumberEmployees>0</NumberEmployees>"),
        2: survey("<SquareFeet>2e3</SquareFeet><Brands/>"), 3: "<StoreSurvey><SquareFeet>1</SquareFeet>", 4: "<Other><SquareFeet>1</SquareFeet></Other>", 5: None,
        6: survey("") + "more", 7: "<?xml version='1.0'?>\n" + survey("<YearOpened>1999</YearOpened>"), 8: "",
    }
    t = tables(
        spark, retail_store=[dict(business_entity_id=i, name=f"S{i}", demographics=x) for i, x in texts.items()], sales_customer=[dict(customer_id=1, store_id=1)],
        order_header=[header(1, total_due=D("30")), header(2, total_due=D("10")), header(3, status=None), header(4, online_order_flag=True), header(5, total_due=None)],
    )
    rows = {r.store_id: r for r in store_profiles.store_performance_profile(t).collect()}
    assert {i for i, r in rows.items() if r.survey_read} == {1, 2, 7}
    assert (rows[1].square_feet, rows[1].bank_name, rows[1].sales, rows[1].sales_per_square_foot, rows[1].sales_per_employee) == (20, "A & B", D("40"), 2.0, None)
    assert (rows[2].square_feet, rows[2].brands, rows[2].sales, rows[7].year_opened) == (None, None, D("0"), 1999)


def test_large_prices_and_discounts_validate(spark):
    price, discount = D("123456789012345.6789"), D("12.5")
    lines = [line(1, 1, 1, 3, price * (1 - discount) * 3, unit_price=price, unit_price_discount=discount), line(2, 1, 1, 1, "0.000001", unit_price=D("0.0001"), unit_price_discount=D("0.9950"))]
    t = tables(spark, order_header=[header(1)], product=[dict(product_id=1)], order_detail=lines)
    assert quality.quarantine_order_lines(t).collect() == []


def test_validation_jobs_leave_both_tables(spark, sf0001):
    clean = published.clean_order_lines(spark, sf0001)
    assert_same_rows(spark_rows(published.latest(spark, "clean_order_lines")), spark_rows(clean))
    assert_same_rows(spark_rows(published.latest(spark, "quarantine_order_lines")), spark_rows(quality.quarantine_order_lines(spark, sf0001)))
    orders = published.validated_work_orders(spark, sf0001)
    assert_same_rows(spark_rows(orders), spark_rows(quality.validated_work_orders(spark, sf0001)))
    for name, valid in (("clean_work_orders", True), ("quarantine_work_orders", False)):
        ids = {r.work_order_id for r in published.latest(spark, name).collect()}
        assert ids == {r.work_order_id for r in orders.filter(orders.is_valid == valid).collect()}
