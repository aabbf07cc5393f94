"""Approximate and one-pass summaries over all history.

Distinct customers use HyperLogLog++ sketches and quantiles use
Greenwald-Khanna sketches; both are merged from per-task partial states,
so a territory holding a large share of orders never gathers its raw
values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.sources.tables import Tables, report

# Relative standard deviation of the distinct-count sketch (1%, well inside
# a 5% tolerance), and the quantile sketch accuracy (rank error <= n / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


@report
def approx_customers_by_territory_quarter(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact order count and estimated distinct customers per territory and quarter."""
    return current_orders(tables).groupBy(
        "territory_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
    )


@report
def order_value_quantiles(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order total due per territory."""
    orders = current_orders(tables).filter(F.col("total_due").isNotNull())
    g = orders.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_due", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "territory_id", "n",
        *[F.col("q")[i].cast("decimal(19,4)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


HEAVY_HITTER_PRODUCTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_detail WHERE order_qty > 0),
t AS (SELECT sum(order_qty) AS total FROM l)
SELECT product_id, CAST(sum(order_qty) AS DOUBLE) AS quantity, CAST(sum(order_qty) AS DOUBLE) / any_value(t.total) AS share
FROM l, t GROUP BY product_id HAVING sum(order_qty) / any_value(t.total) >= 0.01
"""


@report
def heavy_hitter_products(tables: Tables, threshold: float = 0.01) -> DataFrame:
    """Products with at least ``threshold`` of all units ordered.

    Product ids come from a fixed-size catalog, so per-product sums are
    built in one pass with map-side partial aggregation: each task keeps
    one counter per product it sees, like a counter-based heavy-hitter
    sketch with room for every product, which makes the answer exact.
    """
    lines = order_lines(tables, "product_id", "order_qty").filter(F.col("order_qty") > 0)
    # One row per product; checkpointed so the total and the shares come
    # from a single pass over the lines.
    per_product = checkpointed(lines.groupBy("product_id").agg(F.sum("order_qty").alias("quantity")))
    total = per_product.agg(F.sum("quantity")).scalar()
    return per_product.select(
        "product_id",
        F.col("quantity").cast("double").alias("quantity"),
        (F.col("quantity") / total).cast("double").alias("share"),
    ).filter(F.col("share") >= threshold)
