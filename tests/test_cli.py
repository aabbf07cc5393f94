import os
import tempfile

from pedalytics import cli


def test_every_report_is_runnable_by_name():
    names = set(cli.available_reports())
    assert {"store_sales_for_year", "largest_quarter_sale_corrected", "document_ancestry", "customer_spend_clusters"} <= names
    assert not any(n.startswith("write_") for n in names)
    assert "normalized_name" not in names and "vector_to_array" not in names
    assert len(names) == 87  # every registered batch report


def test_cli_writes_a_report(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "report")
    assert cli.main(["store_sales_for_year", "--data", sf001, "--out", out, "--param", "year=2013"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["store_id", "store_name", "sales"]
    assert written.count() > 0


def test_cli_csv_with_headings(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "report")
    args = ["store_sales_for_year", "--data", sf001, "--out", out, "--param", "year=2013", "--headings", "--format", "csv"]
    assert cli.main(args) == 0
    written = spark.read.option("header", "true").csv(out)
    assert written.columns == ["StoreID of the store", "Store name", "Sales in 2013"]


def test_cli_tuple_parameters(spark, sf001):
    from pedalytics.plans import stores

    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "report")
    args = ["stores_above_baseline_corrected", "--data", sf001, "--out", out,
            "--param", "period=2013,2", "--param", "baseline=2013,1"]
    assert cli.main(args) == 0
    expected = stores.stores_above_baseline_corrected(spark, sf001, period=(2013, 2), baseline=(2013, 1))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))
