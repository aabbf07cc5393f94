"""Hand-worked rows for amounts, coordinates and order picks at the edges of their types."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pedalytics.functions.geo import globe_section_legacy
from pedalytics.plans import catalog, discounts, published, quality, sales
from pedalytics.sources.schemas import ORDER_DETAIL, ORDER_HEADER, SPECIAL_OFFER
from pedalytics.sources.tables import Tables
from pedalytics.streaming import jobs

DAY = dt.datetime(2014, 1, 15)


def rows(spark, schema, *values):
    """Rows of a declared table; columns not given are null."""
    return spark.createDataFrame([tuple(v.get(c) for c in schema.fieldNames()) for v in values], schema)


def line(n, order=1, **values):
    return {"sales_order_detail_id": n, "sales_order_id": order, "order_qty": 1, "product_id": 1, "unit_price": Decimal(1),
            "unit_price_discount": Decimal(0), "line_total": Decimal(1), "modified_date": DAY} | values


def order(n, revision=1, **values):
    return {"sales_order_id": n, "revision_number": revision, "order_date": DAY, "online_order_flag": False, "status": 5, "total_due": Decimal(10)} | values


def test_line_with_a_very_high_price_is_clean(spark):
    price = Decimal(20_000_000_000_000)
    tables = Tables.from_frames(
        spark, order_detail=rows(spark, ORDER_DETAIL, line(1, unit_price=price, line_total=price), line(2, unit_price=price, line_total=price + 1)),
        order_header=rows(spark, ORDER_HEADER, order(1)), product=spark.createDataFrame([(1,)], "product_id long"),
    )
    assert [r.sales_order_detail_id for r in quality.clean_order_lines(tables).collect()] == [1]
    assert [(r.sales_order_detail_id, r.reason) for r in quality.quarantine_order_lines(tables).collect()] == [(2, "bad_line_total")]


def test_discount_amount_keeps_all_decimals(spark):
    detail = line(1, special_offer_id=2, order_qty=3, unit_price=Decimal("12.3457"), unit_price_discount=Decimal("0.1235"))
    offer = {"special_offer_id": 2, "start_date": DAY, "end_date": DAY, "min_qty": 5, "product_ids": [1]}
    tables = Tables.from_frames(spark, order_detail=rows(spark, ORDER_DETAIL, detail), order_header=rows(spark, ORDER_HEADER, order(1)), special_offer=rows(spark, SPECIAL_OFFER, offer))
    assert [(r.reason, r.discount_amount) for r in discounts.offer_window_violations(tables).collect()] == [("below_min_qty", Decimal("4.57408185"))]


@pytest.mark.parametrize("latitude, label", [(1e10, "Error"), (-1e10, "Error"), (float("nan"), "Error"), (95.5, "Error"), (45.0, "NorthEast"), (0.5, "Equator")])
def test_globe_section_of_extreme_coordinates(spark, latitude, label):
    points = spark.createDataFrame([(latitude, 10.0)], "lat double, lon double")
    assert points.select(globe_section_legacy(spark, "lat", "lon")).first()[0] == label


def test_largest_order_filters_lines_before_dropping_copies(spark, sf001):
    plan = sales.largest_quarter_sale(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.rindex("Aggregate [sales_order_detail_id"):]
    assert "LeftSemi" in below
    chosen = [r for r in sales.largest_order_per_quarter(spark, sf001).collect() if (r.year, r.quarter) == (2014, 1)]
    top = sales.largest_quarter_sale_corrected(spark, sf001).first()
    assert [(r.sales_order_id, r.total_due, r.quantity) for r in chosen] == [(top.order_number, top.total_due, top.product_quantity)]


def test_order_keys_are_reduced_before_the_search_for_missing_ones(spark, sf001):
    for query in (catalog.products_never_sold, quality.orders_without_lines):
        plan = query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" in plan[plan.index("LeftAnti"):]


def test_an_order_that_changes_territory_counts_once(spark, tmp_path):
    header = rows(spark, ORDER_HEADER, order(1, 1, territory_id=1), order(1, 2, territory_id=2), order(2, order_date=DAY + dt.timedelta(90), territory_id=1))
    header.coalesce(1).write.parquet(str(tmp_path / "order_header.parquet"))
    found = jobs.streaming_daily_territory_sales(spark, str(tmp_path)).where(F.col("day") == F.lit(DAY).cast("timestamp_ntz")).collect()
    assert [(r.territory_id, r.orders) for r in found] == [(2, 1)]


def test_published_jobs_return_the_rows_of_their_reports(spark, sf0001):
    assert published.product_catalog(spark, sf0001).inputFiles()
    assert sorted(published.product_catalog(spark, sf0001).collect()[:5]) and published.current_orders(spark, sf0001).count() > 0
    assert published.quarantine_order_lines(spark, sf0001).exceptAll(quality.quarantine_order_lines(spark, sf0001)).count() == 0
