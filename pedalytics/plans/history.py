"""Order versions: the current-orders table, version history and status flow.

The header extract carries every revision of an order. These jobs resolve
it into the current version per order, keep the full history with
validity intervals, and summarize how orders move between statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pedalytics.operators.appended import append_new, read_appended
from pedalytics.operators.versions import (
    ORDER_KEY, ORDER_VERSION, current_orders as _current_orders, merge_latest_orders, stored_current_orders,
)
from pedalytics.sources.schemas import ORDER_HEADER
from pedalytics.sources.tables import Tables, report

# Shared SQL fragments (DuckDB/ANSI) used by the reference queries of the
# reports: each order's latest version, and order lines without re-deliveries.
CURRENT_ORDERS_CTE = """cur AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)"""
DISTINCT_LINES_CTE = "lines AS (SELECT DISTINCT * FROM order_detail)"

CURRENT_ORDERS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM cur"


@report
def current_orders(tables: Tables) -> DataFrame:
    """One row per order: its highest revision, all columns unchanged."""
    return _current_orders(tables)


@report
def write_current_orders(tables: Tables, path: str) -> DataFrame:
    """Read the raw extract and upsert it into the table at ``path``."""
    merge_latest_orders(tables["order_header"], path)
    return stored_current_orders(tables.spark, path)


ORDER_REVISION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT sales_order_id, revision_number, status, sub_total, total_due, modified_date
           FROM order_header)
SELECT sales_order_id, revision_number, status, sub_total, total_due,
       modified_date AS valid_from,
       lead(modified_date) OVER (PARTITION BY sales_order_id ORDER BY revision_number) AS valid_to,
       revision_number = max(revision_number) OVER (PARTITION BY sales_order_id) AS is_current
FROM v
"""

VERSION_COLUMNS = [ORDER_KEY, ORDER_VERSION, "status", "sub_total", "total_due", "modified_date"]
STORED_VERSIONS = T.StructType([ORDER_HEADER[c] for c in VERSION_COLUMNS])


@report
def order_revision_history(tables: Tables) -> DataFrame:
    """Every distinct order version with its validity interval.

    ``valid_to`` is the next revision's ``modified_date``; the window is
    partitioned by order id and only holds that order's few versions.
    """
    # Copies of a version are identical, so a distinct over these columns
    # (a hash aggregate) keeps one row per (order, revision).
    return _history_intervals(tables["order_header"].select(*VERSION_COLUMNS).distinct())


def _history_intervals(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy(ORDER_KEY).orderBy(ORDER_VERSION)
    return versions.select(
        ORDER_KEY, ORDER_VERSION, "status", "sub_total", "total_due",
        F.col("modified_date").alias("valid_from"),
        F.lead("modified_date").over(w).alias("valid_to"),
        F.lead(ORDER_VERSION).over(w).isNull().alias("is_current"),
    )


def stored_revision_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table at ``path``: all stored versions with their validity intervals."""
    return _history_intervals(read_appended(spark, path, STORED_VERSIONS))


@report
def write_order_revision_history(tables: Tables, path: str) -> DataFrame:
    """Add versions that are not stored yet to the history table at ``path``.

    A new version ends the interval of the one before it, so intervals are
    derived when the table is read and stored rows never change.
    """
    versions = tables["order_header"].select(*VERSION_COLUMNS).distinct()
    append_new(versions, read_appended(tables.spark, path, STORED_VERSIONS), path, [ORDER_KEY, ORDER_VERSION])
    return stored_revision_history(tables.spark, path)


ORDER_STATUS_FUNNEL_SQL = """
WITH v AS (SELECT DISTINCT sales_order_id, revision_number, status FROM order_header),
o AS (SELECT DISTINCT sales_order_id,
             first_value(status) OVER (PARTITION BY sales_order_id ORDER BY revision_number) AS first_status,
             first_value(status) OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) AS current_status,
             count(*) OVER (PARTITION BY sales_order_id) > 1 AS revised
      FROM v)
SELECT first_status, current_status, count(*) AS orders, CAST(sum(CASE WHEN revised THEN 1 ELSE 0 END) AS BIGINT) AS revised
FROM o GROUP BY 1, 2
"""


@report
def order_status_funnel(tables: Tables) -> DataFrame:
    """Orders counted by (first status, current status)."""
    per_order = tables["order_header"].groupBy(ORDER_KEY).agg(
        F.min_by("status", ORDER_VERSION).alias("first_status"),
        F.max_by("status", ORDER_VERSION).alias("current_status"),
        (F.max(ORDER_VERSION) > F.min(ORDER_VERSION)).alias("revised"),
    )
    return per_order.groupBy("first_status", "current_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("revised"), 1)).alias("revised"),
    )
