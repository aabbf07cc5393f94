import contextlib
import io
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from pedalytics.functions.money import money, money_four_digits, money_two_digits
from pedalytics.plans import catalog, customers, discounts, history, production, sales, stores
from pedalytics.sources import Tables
from tests.conftest import TABLES, assert_same_rows, spark_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_bounds_reach_the_scan_of_materialized_orders(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="run-plan-"), "current")
    history.write_current_orders(spark, sf001, path)
    t = Tables(spark, sf001, current_orders_path=path)
    text = plan_text(stores.store_sales_for_year(t, 2012))
    assert "GreaterThanOrEqual(order_date,2012-01-01T00:00)" in text
    assert "LessThan(order_date,2013-01-01T00:00)" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(stores.store_sales_for_year(spark, sf001))
    schema_lines = [ln for ln in text.splitlines() if "ReadSchema" in ln and "sales_order_id" in ln]
    assert schema_lines and all("comment" not in ln and "ship_method" not in ln for ln in schema_lines)


BATCH_REPORTS = [
    stores.store_sales_for_year, stores.stores_above_baseline, sales.north_america_category_sales,
    sales.largest_quarter_sale, discounts.discount_sales, catalog.top_stocked_products,
    production.work_order_costs, customers.web_customer_segments_corrected, customers.tier_transitions,
]


@pytest.mark.parametrize("fn", BATCH_REPORTS, ids=[f.__name__ for f in BATCH_REPORTS])
def test_no_python_evaluation_in_plans(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("fn", BATCH_REPORTS, ids=[f.__name__ for f in BATCH_REPORTS])
def test_results_survive_repartitioning(spark, sf001, fn):
    plain = Tables(spark, sf001)
    shuffled = Tables.from_frames(
        spark, **{name: plain[name].repartition(7, F.rand(seed=3)) for name in TABLES}
    )
    ordered = fn in (stores.store_sales_for_year, sales.north_america_category_sales, discounts.discount_sales,
                     catalog.top_stocked_products, production.work_order_costs)
    assert_same_rows(spark_rows(fn(shuffled)), spark_rows(fn(plain)), ordered=ordered)


def _cents(d: Decimal) -> Decimal:
    r = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return abs(r) if r == 0 else r


def _group(digits: str) -> str:
    head = len(digits) % 3 or 3
    return ",".join([digits[:head]] + [digits[i:i + 3] for i in range(head, len(digits), 3)])


def _grouped(d: Decimal) -> str:
    return f"{_cents(d):,.2f}$"


def _min_digits(d: Decimal, int_digits: int, grouped: bool) -> str:
    r = _cents(d)
    sign = "-" if r < 0 else ""
    whole, frac = f"{abs(r):.2f}".split(".")
    whole = whole.rjust(int_digits, "0")
    return f"{sign}{_group(whole) if grouped else whole}.{frac}$"


money_values = st.decimals(min_value=Decimal("-99999999.9999"), max_value=Decimal("99999999.9999"), places=4,
                           allow_nan=False, allow_infinity=False)


@settings(max_examples=5, deadline=None)
@given(st.lists(money_values, min_size=50, max_size=200))
def test_money_formats_match_decimal_formatting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x decimal(19,4)")
    rows = df.select("x", money("x"), money_two_digits("x"), money_four_digits("x")).collect()
    for x, grouped, two, four in rows:
        assert grouped == _grouped(x)
        assert two == _min_digits(x, 2, grouped=False)
        assert four == _min_digits(x, 4, grouped=True)
