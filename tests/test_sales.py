import pytest

from pedalytics.plans import discounts, sales
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (sales.north_america_category_sales, sales.NORTH_AMERICA_CATEGORY_SALES_SQL, True),
    (sales.north_america_category_sales_corrected, sales.NORTH_AMERICA_CATEGORY_SALES_CORRECTED_SQL, True),
    (sales.category_sales_by_territory_year, sales.CATEGORY_SALES_BY_TERRITORY_YEAR_SQL, False),
    (sales.largest_quarter_sale, sales.LARGEST_QUARTER_SALE_SQL, False),
    (sales.largest_quarter_sale_corrected, sales.LARGEST_QUARTER_SALE_CORRECTED_SQL, False),
    (sales.largest_order_per_quarter, sales.LARGEST_ORDER_PER_QUARTER_SQL, False),
    (sales.territory_monthly_sales, sales.TERRITORY_MONTHLY_SALES_SQL, False),
    (sales.territory_sales_ytd, sales.TERRITORY_SALES_YTD_SQL, False),
    (sales.channel_mix_by_territory, sales.CHANNEL_MIX_BY_TERRITORY_SQL, False),
    (sales.salesperson_quarter_sales, sales.SALESPERSON_QUARTER_SALES_SQL, False),
    (sales.salesperson_store_portfolio, sales.SALESPERSON_STORE_PORTFOLIO_SQL, False),
    (sales.late_shipments, sales.LATE_SHIPMENTS_SQL, False),
    (discounts.offer_product_bridge, discounts.OFFER_PRODUCT_BRIDGE_SQL, False),
    (discounts.discount_sales, discounts.DISCOUNT_SALES_SQL, True),
    (discounts.discount_sales_corrected, discounts.DISCOUNT_SALES_CORRECTED_SQL, True),
    (discounts.offer_product_coverage, discounts.OFFER_PRODUCT_COVERAGE_SQL, False),
    (discounts.offer_window_violations, discounts.OFFER_WINDOW_VIOLATIONS_SQL, False),
    (discounts.discount_depth_by_category, discounts.DISCOUNT_DEPTH_BY_CATEGORY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, sql, ordered):
    actual = spark_rows(fn(spark, sf001))
    assert_same_rows(actual, duck_rows(duck001, sql), ordered=ordered)

@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck_rows(duck_odd, sql), ordered=ordered)



def test_corrected_regional_totals_add_up(spark, sf001):
    from pyspark.sql import functions as F

    from pedalytics.sources import Tables

    t = Tables(spark, sf001)
    regional = sales.north_america_category_sales_corrected(t, formatted=False).agg(F.sum("total_sales")).first()[0]
    yearly = (
        sales.category_sales_by_territory_year(t)
        .filter(F.col("country_region_code").isin("US", "CA", "MX"))
        .agg(F.sum("sales"))
        .first()[0]
    )
    assert regional == yearly


def test_added_domain_reports_match_reference_sql(spark, sf001, duck001):
    from pedalytics.plans import production

    for fn, sql in [
        (sales.ship_method_performance, sales.SHIP_METHOD_PERFORMANCE_SQL),
        (sales.territory_sales_growth, sales.TERRITORY_SALES_GROWTH_SQL),
        (production.routing_schedule_slip, production.ROUTING_SCHEDULE_SLIP_SQL),
    ]:
        assert_same_rows(spark_rows(fn(spark, sf001)), duck_rows(duck001, sql))
