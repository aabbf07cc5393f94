import pytest
from pyspark.sql import functions as F

from pedalytics.functions.tiers import TIER_NAMES
from pedalytics.plans import customers
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (customers.web_customer_segments, customers.WEB_CUSTOMER_SEGMENTS_SQL),
    (customers.vip_web_customers, customers.VIP_WEB_CUSTOMERS_SQL),
    (customers.web_customer_segments_corrected, customers.WEB_CUSTOMER_SEGMENTS_CORRECTED_SQL),
    (customers.web_customer_tiers_by_quarter, customers.WEB_CUSTOMER_TIERS_BY_QUARTER_SQL),
    (customers.tier_transitions, customers.TIER_TRANSITIONS_SQL),
    (customers.new_vs_returning_customers, customers.NEW_VS_RETURNING_CUSTOMERS_SQL),
    (customers.customer_cohort_retention, customers.CUSTOMER_COHORT_RETENTION_SQL),
    (customers.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (customers.customer_directory, customers.CUSTOMER_DIRECTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, sql):
    actual = spark_rows(fn(spark, sf001))
    assert_same_rows(actual, duck_rows(duck001, sql))

@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck_rows(duck_odd, sql))



def test_segment_view_is_registered(spark, sf001):
    customers.web_customer_segments(spark, sf001)
    assert spark.catalog.tableExists(customers.WEB_SEGMENTS_VIEW)


def test_corrected_tiers_partition_non_null_totals(spark, sf001):
    df = customers.web_customer_segments_corrected(spark, sf001)
    non_null = df.filter(F.col("total_sum_per_web_customer").isNotNull())
    assert non_null.filter(~F.col("customer_importance").isin(*TIER_NAMES)).count() == 0
    assert df.filter(F.col("total_sum_per_web_customer").isNull() & F.col("customer_importance").isNotNull()).count() == 0


def test_quarter_tiers_agree_with_corrected_segments(spark, sf001):
    q = customers.web_customer_tiers_by_quarter(spark, sf001).filter("year = 2014 AND quarter = 1").select("customer_id", "total", "tier")
    s = customers.web_customer_segments_corrected(spark, sf001).select("customer_id", "total_sum_per_web_customer", "customer_importance")
    assert_same_rows(spark_rows(q), spark_rows(s))


def test_segment_view_replaces_an_earlier_view(spark, sf001):
    spark.range(3).createOrReplaceTempView(customers.WEB_SEGMENTS_VIEW)
    customers.web_customer_segments(spark, sf001)
    view = spark.table(customers.WEB_SEGMENTS_VIEW)
    assert view.columns == ["customer_id", "full_name", "total_sum_per_web_customer", "customer_importance"]
    assert view.count() == customers.web_customer_segments_corrected(spark, sf001).count()
