import datetime as dt

import pytest
from pyspark.sql import functions as F

from pedalytics.functions.periods import days_between, in_quarter, in_year, month_start, quarter_range
from pedalytics.functions.text import equals_ignore_case
from pedalytics.functions.tiers import importance_tier


def test_quarter_ranges():
    assert quarter_range(2014, 1) == (dt.datetime(2014, 1, 1), dt.datetime(2014, 4, 1))
    assert quarter_range(2013, 4) == (dt.datetime(2013, 10, 1), dt.datetime(2014, 1, 1))
    with pytest.raises(ValueError):
        quarter_range(2014, 5)


def test_period_filters_and_months(spark):
    ts = [dt.datetime(2013, 12, 31, 23, 59, 59, 999999), dt.datetime(2014, 1, 1), dt.datetime(2014, 3, 31, 12),
          dt.datetime(2014, 4, 1), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    rows = df.select(in_year("t", 2014), in_quarter("t", 2014, 1), month_start("t"),
                     days_between(F.lit(dt.datetime(2014, 1, 1, 23)).cast("timestamp_ntz"), "t")).collect()
    assert [r[0] for r in rows] == [False, True, True, True, None]
    assert [r[1] for r in rows] == [False, True, True, False, None]
    assert [r[2] for r in rows] == [dt.datetime(2013, 12, 1), dt.datetime(2014, 1, 1), dt.datetime(2014, 3, 1),
                                    dt.datetime(2014, 4, 1), None]
    assert [r[3] for r in rows] == [-1, 0, 89, 90, None]


def test_tiers_with_and_without_null_as_vip(spark):
    df = spark.createDataFrame([(v,) for v in ["1000", "1000.0001", "2000", "3000", "3000.0001", None, "-5"]], "x string")
    df = df.select(F.col("x").cast("decimal(29,4)").alias("x"))
    legacy = [r[0] for r in df.select(importance_tier("x", null_is_vip=True)).collect()]
    stated = [r[0] for r in df.select(importance_tier("x")).collect()]
    assert legacy == ["Unimportant customer", "Low importance customer", "Low importance customer",
                      "Very important customer", "VIP customer", "VIP customer", "Unimportant customer"]
    assert stated == legacy[:5] + [None, "Unimportant customer"]


def test_case_insensitive_equality(spark):
    df = spark.createDataFrame([(" French ",), ("FRENCH",), ("Frenchy",), (None,)], "c string")
    assert [r[0] for r in df.select(equals_ignore_case("c", "french", trim=True)).collect()] == [True, True, False, None]
    assert [r[0] for r in df.select(equals_ignore_case("c", "French")).collect()] == [False, True, False, None]


def test_money_golden_values(spark):
    from pedalytics.functions.money import money, money_four_digits, money_two_digits

    df = spark.createDataFrame([("418802.4507",), ("10",), ("5.5",), ("-1234.565",), (None,)], "x string")
    df = df.select(F.col("x").cast("decimal(19,4)").alias("x"))
    rows = df.select(money("x"), money_four_digits("x"), money_two_digits("x")).collect()
    assert [tuple(r) for r in rows] == [
        ("418,802.45$", "418,802.45$", "418802.45$"),
        ("10.00$", "0,010.00$", "10.00$"),
        ("5.50$", "0,005.50$", "05.50$"),
        ("-1,234.57$", "-1,234.57$", "-1234.57$"),
        (None, None, None),
    ]


def test_globe_section_function_replaces_an_earlier_one(spark):
    from pedalytics.functions.geo import LEGACY_FUNCTION_NAME, register_globe_section_legacy

    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {LEGACY_FUNCTION_NAME}(lat INT, lon INT) RETURNS STRING RETURN 'old'")
    assert spark.sql(f"SELECT {LEGACY_FUNCTION_NAME}(10, 10)").first()[0] == "old"
    register_globe_section_legacy(spark)
    assert spark.sql(f"SELECT {LEGACY_FUNCTION_NAME}(10, 10)").first()[0] == "NorthEast"
