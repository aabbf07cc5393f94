import pytest

from pedalytics.plans import stores
from tests.conftest import assert_same_rows, duck_rows, spark_rows

CASES = [
    (stores.store_sales_for_year, stores.STORE_SALES_FOR_YEAR_SQL, True),
    (stores.store_sales_by_year, stores.STORE_SALES_BY_YEAR_SQL, False),
    (stores.stores_above_baseline, stores.STORES_ABOVE_BASELINE_SQL, False),
    (stores.stores_above_baseline_corrected, stores.STORES_ABOVE_BASELINE_CORRECTED_SQL, True),
    (stores.store_quarter_comparison, stores.STORE_QUARTER_COMPARISON_SQL, False),
    (stores.store_rank_in_territory, stores.STORE_RANK_IN_TERRITORY_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, fn, sql, ordered):
    df = fn(spark, sf001)
    actual = spark_rows(df)
    assert len(actual) > 0
    assert_same_rows(actual, duck_rows(duck001, sql), ordered=ordered)

@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, fn, sql, ordered):
    assert_same_rows(spark_rows(fn(spark, odd_dir)), duck_rows(duck_odd, sql), ordered=ordered)



def test_store_sales_for_year_matches_yearly_numbers(spark, sf001):
    yearly = stores.store_sales_by_year(spark, sf001).filter("year = 2012").select("store_id", "store_name", "sales")
    numbers = stores.store_sales_for_year(spark, sf001, formatted=False)
    assert_same_rows(spark_rows(numbers), spark_rows(yearly))
