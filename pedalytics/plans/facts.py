"""The line-level sales table that reports on sales including tax and freight can share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.tables import Tables, report

WHOLE = "decimal(38,0)"

SALES_FACT_TABLE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
l AS (SELECT l.*, c.order_date, c.status, c.online_order_flag, c.customer_id, c.sales_person_id, c.territory_id, c.country_region_code, c.total_due,
             sum(l.line_total) OVER o AS order_total, max(l.sales_order_detail_id) OVER o = l.sales_order_detail_id AS takes_rest
      FROM lines l JOIN cur c USING (sales_order_id) WINDOW o AS (PARTITION BY l.sales_order_id)),
n AS (SELECT *, CAST(total_due * 10000 AS HUGEINT) * CAST(line_total * 1000000 AS HUGEINT) AS up, CAST(order_total * 1000000 AS HUGEINT) AS down FROM l),
s AS (SELECT *, CASE WHEN total_due IS NULL THEN NULL WHEN takes_rest OR down = 0 THEN 0
                     ELSE sign(up) * sign(down) * ((2 * abs(up) + abs(down)) // (2 * abs(down))) END AS share FROM n)
SELECT s.sales_order_detail_id, s.sales_order_id, s.order_date, s.status, s.online_order_flag, s.customer_id, k.store_id, s.sales_person_id,
       s.territory_id, s.country_region_code, s.product_id, p.category_name, p.subcategory_name, s.special_offer_id, s.order_qty, s.line_total,
       CAST(CAST(CASE WHEN takes_rest THEN CAST(total_due * 10000 AS HUGEINT) - sum(share) OVER (PARTITION BY s.sales_order_id) ELSE share END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(38,4)) AS due_share
FROM s LEFT JOIN sales_customer k ON k.customer_id = s.customer_id LEFT JOIN product p ON p.product_id = s.product_id
"""


def rounded_share(total: Column, part: Column, whole: Column) -> Column:
    """``total * part / whole`` to 4 decimals, half away from zero, from whole numbers so that nothing is rounded before.

    Exact while the product of the two amounts, in units of their last
    digits, has at most 37 digits. Beyond that, and if ``whole`` is 0, the
    share is 0.
    """
    units = F.try_multiply((total * 10_000).cast(WHOLE), (part * 1_000_000).cast(WHOLE))
    by = F.abs((whole * 1_000_000).cast(WHOLE))
    doubled = F.abs(units) * 2 + by
    away = ((doubled - doubled % (by * 2)) / (by * 2)).cast(WHOLE)
    sign = F.when((part < 0) != (whole < 0), -1).otherwise(1) * F.when(total < 0, -1).otherwise(1)
    share = F.when(whole != 0, away * sign * F.lit("0.0001").cast("decimal(4,4)"))
    return F.when(total.isNotNull(), F.coalesce(share, F.lit(0))).cast("decimal(38,4)")


@report
def sales_fact_table(tables: Tables) -> DataFrame:
    """One row per line of a current order, with its share of the order's total due.

    Shares follow the line totals. The line with the highest id takes what
    rounding leaves, so the shares of an order add up to its total exactly.
    """
    orders = current_orders(tables).select(
        "sales_order_id", "order_date", "status", "online_order_flag", "customer_id", "sales_person_id", "territory_id", "country_region_code", "total_due"
    )
    lines = order_lines(tables, "sales_order_id", "product_id", "special_offer_id", "order_qty", "line_total").join(orders, "sales_order_id")
    order = Window.partitionBy("sales_order_id")
    lines = lines.withColumn("takes_rest", F.max("sales_order_detail_id").over(order) == F.col("sales_order_detail_id"))
    share = F.when(~F.col("takes_rest"), rounded_share(F.col("total_due"), F.col("line_total"), F.sum("line_total").over(order)))
    lines = lines.withColumn("share", share)
    rest = F.col("total_due") - F.coalesce(F.sum("share").over(order), F.lit(0))
    lines = lines.withColumn("due_share", F.when(F.col("takes_rest"), rest).otherwise(F.col("share")).cast("decimal(38,4)"))
    customers = tables["sales_customer"].select("customer_id", "store_id")
    products = tables["product"].select("product_id", "category_name", "subcategory_name")
    return lines.join(customers, "customer_id", "left").join(products, "product_id", "left").select(
        "sales_order_detail_id", "sales_order_id", "order_date", "status", "online_order_flag", "customer_id", "store_id", "sales_person_id",
        "territory_id", "country_region_code", "product_id", "category_name", "subcategory_name", "special_offer_id", "order_qty", "line_total", "due_share",
    )
