"""Jobs that build a table, write it under the shared checkpoint folder and return it.

The reports of the same names only compute rows. These jobs leave a table
behind: ``pedalytics/tables/<name>`` holds one folder for each run, named by
its time, and :func:`latest` reads the newest. To choose another place, call
the ``write_*`` functions of the business areas instead.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from pedalytics.plans import catalog, customers, discounts, documents, facts, history, quality
from pedalytics.session import checkpoint_root
from pedalytics.streaming.jobs import new_work_dir


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the runs of a published table lie."""
    return f"{checkpoint_root(spark).rstrip('/')}/pedalytics/tables/{name}"


def new_run(spark: SparkSession, name: str) -> str:
    """A new folder for one more run of a published table."""
    return f"{table_folder(spark, name)}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as a new run of a published table and read them back."""
    path = new_run(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def latest(spark: SparkSession, name: str) -> DataFrame:
    """The newest run of a published table."""
    runs = spark.read.option("mergeSchema", "false").parquet(table_folder(spark, name))
    return runs.filter(F.col("run") == runs.agg(F.max("run")).first()[0]).drop("run")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest version, upserted into a table keyed by order."""
    return history.write_current_orders(spark, data_dir, new_work_dir(spark, "current_orders"))


def order_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each order with validity intervals, merged into a table keyed by order."""
    return history.write_order_revision_history(spark, data_dir, new_work_dir(spark, "order_revision_history"))


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that pass validation; those that fail go to the quarantine table."""
    clean, _ = quality.write_order_line_validation(spark, data_dir, new_run(spark, "clean_order_lines"), new_run(spark, "quarantine_order_lines"))
    return clean


def quarantine_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that fail validation, with the rules they break."""
    return publish(quality.quarantine_order_lines(spark, data_dir), "quarantine_order_lines")


def validated_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """All work orders with the rules they break; valid and invalid ones go to tables of their own."""
    clean, invalid = quality.write_work_order_validation(spark, data_dir, new_run(spark, "clean_work_orders"), new_run(spark, "quarantine_work_orders"))
    valid = clean.select("work_order_id", F.lit(True).alias("is_valid"), F.array().cast("array<string>").alias("problems"))
    return valid.union(invalid.select("work_order_id", F.lit(False), "problems"))


def clean_routing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing steps without copies whose work order exists."""
    return publish(quality.clean_routing_steps(spark, data_dir), "clean_routing_steps")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with category, model and stock."""
    return publish(catalog.product_catalog(spark, data_dir), "product_catalog")


def offer_product_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers and their products."""
    return publish(discounts.offer_product_bridge(spark, data_dir), "offer_product_bridge")


def document_product_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and their products."""
    return publish(documents.document_product_bridge(spark, data_dir), "document_product_bridge")


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with type, name and territory."""
    return publish(customers.customer_directory(spark, data_dir), "customer_directory")


def sales_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of current orders with their shares of the total due."""
    return publish(facts.sales_fact_table(spark, data_dir), "sales_fact_table")
