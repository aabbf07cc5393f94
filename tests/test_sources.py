import os
import tempfile

from pedalytics.plans import discounts, sales, stores
from pedalytics.sources import SCHEMAS, Tables
from pedalytics.streaming import jobs
from tests.conftest import assert_same_rows, spark_rows


def test_catalog_tables_feed_the_same_reports(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS extracts_test")
    for name in ("order_header", "sales_customer", "retail_store"):
        df = Tables(spark, sf001)[name]
        # a wider column type in the catalog is cast back to the declared one
        if name == "retail_store":
            df = df.withColumn("business_entity_id", df["business_entity_id"].cast("decimal(20,0)"))
        df.write.mode("errorifexists").saveAsTable(f"extracts_test.{name}")
    from_catalog = Tables(spark, database="extracts_test")
    got = [(f.name, f.dataType) for f in from_catalog["retail_store"].schema]
    assert got == [(f.name, f.dataType) for f in SCHEMAS["retail_store"]]
    assert_same_rows(spark_rows(stores.store_sales_for_year(from_catalog)), spark_rows(stores.store_sales_for_year(spark, sf001)), ordered=True)


def test_reports_can_read_de_duplicated_lines(spark, sf001):
    work = os.path.join(tempfile.mkdtemp(prefix="run-sources-"), "dedup")
    jobs.streaming_line_dedup(spark, sf001, work)
    t = Tables(spark, sf001, distinct_lines_path=f"{work}/lines")
    for fn in (discounts.discount_sales, sales.north_america_category_sales_corrected):
        assert_same_rows(spark_rows(fn(t)), spark_rows(fn(spark, sf001)), ordered=True)


def test_extracts_as_sql_views(spark, sf001):
    views = Tables(spark, sf001).register_views(["order_header", "sales_customer"], prefix="x_")
    assert views == ["x_order_header", "x_sales_customer"]
    n = spark.sql("SELECT count(DISTINCT sales_order_id) FROM x_order_header").first()[0]
    assert n == Tables(spark, sf001)["order_header"].select("sales_order_id").distinct().count()


def test_extracts_are_read_with_declared_schemas(spark, sf001):
    t = Tables(spark, sf001)
    for name, schema in SCHEMAS.items():
        assert [(f.name, f.dataType) for f in t[name].schema] == [(f.name, f.dataType) for f in schema]
