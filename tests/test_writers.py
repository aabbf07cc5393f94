import os
import tempfile

from pyspark.sql import functions as F

from pedalytics.plans import catalog, customers, discounts, documents, history, quality
from pedalytics.sources import Tables
from pedalytics.sources.schemas import ORDER_HEADER
from tests.conftest import assert_same_rows, spark_rows


def _pieces(spark, sf_dir, n):
    raw = spark.read.schema(ORDER_HEADER).parquet(os.path.join(sf_dir, "order_header.parquet"))
    with_row = raw.withColumn("_piece", F.pmod(F.xxhash64(*raw.columns), F.lit(n)))
    return [with_row.filter(F.col("_piece") == i).drop("_piece") for i in range(n)]


def test_current_orders_upsert_converges_in_any_order(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-writers-"), "current")
    pieces = _pieces(spark, sf001, 3)
    for piece in [pieces[2], pieces[0], pieces[2], pieces[1]]:
        history.write_current_orders(Tables.from_frames(spark, order_header=piece), out)
    got = history.stored_current_orders(spark, out)
    assert_same_rows(spark_rows(got), spark_rows(history.current_orders(spark, sf001)))


def test_reports_can_read_materialized_current_orders(spark, sf001):
    from pedalytics.plans import stores

    out = os.path.join(tempfile.mkdtemp(prefix="run-writers-"), "current")
    history.write_current_orders(spark, sf001, out)
    t = Tables(spark, sf001, current_orders_path=out)
    assert_same_rows(spark_rows(stores.store_sales_for_year(t)), spark_rows(stores.store_sales_for_year(spark, sf001)), ordered=True)


def test_revision_history_merge_adds_nothing_twice(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-writers-"), "history")
    pieces = _pieces(spark, sf001, 2)
    for piece in [pieces[1], pieces[0], pieces[0]]:
        history.write_order_revision_history(Tables.from_frames(spark, order_header=piece), out)
    got = history.stored_revision_history(spark, out)
    assert spark.read.parquet(out).count() == got.count()
    assert_same_rows(spark_rows(got), spark_rows(history.order_revision_history(spark, sf001)))


def test_line_validation_writes_clean_and_quarantine(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-writers-")
    clean, bad = quality.write_order_line_validation(spark, sf001, f"{root}/clean", f"{root}/quarantine")
    assert_same_rows(spark_rows(clean), spark_rows(quality.clean_order_lines(spark, sf001)))
    assert_same_rows(spark_rows(bad), spark_rows(quality.quarantine_order_lines(spark, sf001)))


def test_work_order_validation_writes_both_tables(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-writers-")
    clean, bad = quality.write_work_order_validation(spark, sf001, f"{root}/clean", f"{root}/quarantine")
    checked = quality.validated_work_orders(spark, sf001)
    assert clean.count() == checked.filter("is_valid").count()
    assert_same_rows(spark_rows(bad.select("work_order_id", "problems")),
                     spark_rows(checked.filter("NOT is_valid").select("work_order_id", "problems")))


def test_table_writers_round_trip(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-writers-")
    pairs = [
        (catalog.write_product_catalog(spark, sf001, f"{root}/catalog"), catalog.product_catalog(spark, sf001)),
        (discounts.write_offer_product_bridge(spark, sf001, f"{root}/offers"), discounts.offer_product_bridge(spark, sf001)),
        (documents.write_document_product_bridge(spark, sf001, f"{root}/docs"), documents.document_product_bridge(spark, sf001)),
        (customers.write_customer_directory(spark, sf001, f"{root}/dir"), customers.customer_directory(spark, sf001)),
        (quality.write_clean_routing_steps(spark, sf001, f"{root}/routing"), quality.clean_routing_steps(spark, sf001)),
    ]
    for written, direct in pairs:
        assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in direct.schema]
        assert_same_rows(spark_rows(written), spark_rows(direct))
