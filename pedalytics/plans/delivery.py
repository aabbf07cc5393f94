"""Delivery zones: label each order's ship-to point with its globe section."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pedalytics.functions.geo import LEGACY_BODY, globe_section, globe_section_legacy
from pedalytics.operators.versions import current_orders
from pedalytics.plans.history import CURRENT_ORDERS_CTE
from pedalytics.sources.tables import Tables, report

DELIVERY_ZONE_LABELS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
t AS (SELECT sales_order_id, ship_to_latitude, ship_to_longitude,
             CAST(trunc(ship_to_latitude) AS INTEGER) AS lat, CAST(trunc(ship_to_longitude) AS INTEGER) AS lon
      FROM cur)
SELECT sales_order_id, ship_to_latitude, ship_to_longitude, {LEGACY_BODY} AS globe_section FROM t
"""


@report
def delivery_zone_labels(tables: Tables) -> DataFrame:
    """Globe section of every current order's ship-to point, by the legacy function's rules.

    Registers the rules as the session SQL function
    ``globe_section_legacy(lat INT, lon INT)`` (replacing an earlier one)
    and calls it on the coordinates truncated to integers.
    """
    orders = current_orders(tables).select("sales_order_id", "ship_to_latitude", "ship_to_longitude")
    return orders.withColumn(
        "globe_section", globe_section_legacy(tables.spark, "ship_to_latitude", "ship_to_longitude")
    )


_CORRECTED_CASE = """CASE WHEN ship_to_latitude IS NULL OR ship_to_longitude IS NULL THEN NULL
     WHEN ship_to_latitude < -90 OR ship_to_latitude > 90 OR ship_to_longitude < -180 OR ship_to_longitude > 180 THEN 'Error'
     WHEN ship_to_latitude = 0 THEN 'Equator'
     ELSE (CASE WHEN ship_to_latitude > 0 THEN 'N' ELSE 'S' END) || (CASE WHEN ship_to_longitude > 0 THEN 'E' ELSE 'W' END) END"""

DELIVERY_ZONE_LABELS_CORRECTED_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT sales_order_id, ship_to_latitude, ship_to_longitude, {_CORRECTED_CASE} AS globe_section FROM cur
"""


@report
def delivery_zone_labels_corrected(tables: Tables) -> DataFrame:
    """Globe section (NE/NW/SE/SW/Equator/Error) of every current order by the stated rules."""
    orders = current_orders(tables).select("sales_order_id", "ship_to_latitude", "ship_to_longitude")
    return orders.withColumn("globe_section", globe_section("ship_to_latitude", "ship_to_longitude"))


DELIVERY_ZONE_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT {_CORRECTED_CASE} AS globe_section, CAST(year(order_date) AS INTEGER) AS year, count(*) AS orders,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum, count(*) FILTER (WHERE online_order_flag) AS online_orders
FROM cur GROUP BY 1, 2
"""


@report
def delivery_zone_sales(tables: Tables) -> DataFrame:
    """Orders, sales and online orders per globe section and year."""
    orders = current_orders(tables)
    return orders.groupBy(
        globe_section("ship_to_latitude", "ship_to_longitude").alias("globe_section"),
        F.year("order_date").alias("year"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_due").alias("total_due_sum"),
        F.count(F.when(F.col("online_order_flag"), 1)).alias("online_orders"),
    )
