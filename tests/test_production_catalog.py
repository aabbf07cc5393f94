import pytest

from pedalytics.plans import catalog, production
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (production.scrap_losses, production.SCRAP_LOSSES_SQL, False),
    (production.scrap_losses_by_reason_year, production.SCRAP_LOSSES_BY_REASON_YEAR_SQL, False),
    (production.scrap_rate_by_product_month, production.SCRAP_RATE_BY_PRODUCT_MONTH_SQL, False),
    (production.work_order_costs, production.WORK_ORDER_COSTS_SQL, True),
    (production.work_order_lead_time, production.WORK_ORDER_LEAD_TIME_SQL, False),
    (production.late_work_orders, production.LATE_WORK_ORDERS_SQL, False),
    (production.routing_cost_overruns, production.ROUTING_COST_OVERRUNS_SQL, False),
    (production.location_monthly_hours, production.LOCATION_MONTHLY_HOURS_SQL, False),
    (catalog.top_stocked_products, catalog.TOP_STOCKED_PRODUCTS_SQL, True),
    (catalog.top_stocked_products_corrected, catalog.TOP_STOCKED_PRODUCTS_CORRECTED_SQL, True),
    (catalog.product_catalog, catalog.PRODUCT_CATALOG_SQL, False),
    (catalog.inventory_by_location, catalog.INVENTORY_BY_LOCATION_SQL, False),
    (catalog.reorder_alerts, catalog.REORDER_ALERTS_SQL, False),
    (catalog.products_never_sold, catalog.PRODUCTS_NEVER_SOLD_SQL, False),
    (catalog.product_margin_sales, catalog.PRODUCT_MARGIN_SALES_SQL, False),
    (catalog.top_products_per_category, catalog.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (catalog.stock_vs_recent_demand, catalog.STOCK_VS_RECENT_DEMAND_SQL, False),
    (catalog.model_description_coverage, catalog.MODEL_DESCRIPTION_COVERAGE_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, sql, ordered):
    actual = spark_rows(fn(spark, sf001))
    assert_same_rows(actual, duck_rows(duck001, sql), ordered=ordered)


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck_rows(duck_odd, sql), ordered=ordered)
