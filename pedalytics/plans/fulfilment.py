"""Allocation of stock on hand to open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.tables import Tables, report

#: In process, approved and backordered.
OPEN_STATUSES = (1, 2, 3)

OPEN_ORDER_ALLOCATION_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
stock AS (SELECT product_id, greatest(sum(quantity), 0) AS stock FROM product_inventory GROUP BY 1),
open_lines AS (
  SELECT l.*, coalesce(s.stock, 0) AS stock,
         sum(l.order_qty) OVER (PARTITION BY l.product_id ORDER BY c.order_date, l.sales_order_id, l.sales_order_detail_id) AS asked
  FROM lines l JOIN cur c USING (sales_order_id) LEFT JOIN stock s USING (product_id)
  WHERE c.status IN (1, 2, 3) AND l.order_qty > 0),
given AS (SELECT *, greatest(0, least(order_qty, stock - (asked - order_qty))) AS allocated FROM open_lines)
SELECT sales_order_detail_id, sales_order_id, product_id, order_qty, CAST(allocated AS BIGINT) AS allocated_qty,
       CAST(order_qty - allocated AS BIGINT) AS missing_qty,
       bool_and(allocated = order_qty) OVER (PARTITION BY sales_order_id) AS order_complete
FROM given
"""


@report
def open_order_allocation(tables: Tables) -> DataFrame:
    """Give each product's stock to its open order lines, oldest order first.

    A line gets its full quantity, or what the lines before it have left. The
    quantity asked for earlier is the sum of the days before, taken from one
    row per product and day, plus a running total within the day, so that a
    product with very many open lines spreads over tasks.
    """
    orders = current_orders(tables).filter(F.col("status").isin(*OPEN_STATUSES)).select("sales_order_id", "order_date")
    lines = order_lines(tables, "sales_order_id", "product_id", "order_qty").filter("order_qty > 0").join(orders, "sales_order_id")
    lines = lines.withColumn("day", F.col("order_date").cast("date"))
    days = lines.groupBy("product_id", "day").agg(F.sum("order_qty").alias("asked"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.coalesce(F.sum("asked").over(earlier), F.lit(0)).alias("asked_before"))
    stock = tables["product_inventory"].groupBy("product_id").agg(F.greatest(F.sum("quantity"), F.lit(0)).alias("stock"))
    within = Window.partitionBy("product_id", "day").orderBy("order_date", "sales_order_id", "sales_order_detail_id")
    left = F.coalesce("stock", F.lit(0)) - F.col("asked_before") - (F.sum("order_qty").over(within) - F.col("order_qty"))
    given = lines.join(days.join(stock, "product_id", "left"), ["product_id", "day"]).withColumn(
        "allocated_qty", F.greatest(F.lit(0), F.least("order_qty", left)).cast("bigint")
    )
    order = Window.partitionBy("sales_order_id")
    return given.select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty", "allocated_qty",
        (F.col("order_qty") - F.col("allocated_qty")).alias("missing_qty"),
        F.min(F.col("allocated_qty") == F.col("order_qty")).over(order).alias("order_complete"),
    )
