"""Product catalog, stock and product-level sales reports.

The catalog tables (product, model descriptions, inventory, offers) have a
fixed size that does not grow with order volume; order lines do. Every
report here reduces lines to one row per product (partial aggregation
first, so a product holding a large share of lines costs one row per task)
before meeting the catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.functions.text import equals_ignore_case
from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.plans.common import not_excluded
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.tables import Tables, report

TOP_STOCKED_PRODUCTS_SQL = f"""
WITH {DISTINCT_LINES_CTE}
SELECT p.name AS product_name, m.model_name, m.description AS description_fr,
       count(DISTINCT i.location_id) AS location_count, CAST(sum(l.order_qty) AS BIGINT) AS total_order_qty
FROM product p
JOIN model_description m ON m.product_model_id = p.product_model_id AND lower(trim(m.culture_name)) = 'french'
JOIN product_inventory i ON i.product_id = p.product_id
JOIN lines l ON l.product_id = p.product_id
WHERE p.finished_goods_flag
GROUP BY p.product_id, p.name, m.model_name, m.description
HAVING count(*) >= 2
ORDER BY total_order_qty DESC, p.product_id, description_fr
LIMIT 20
"""


def _line_totals_per_product(tables: Tables) -> DataFrame:
    lines = order_lines(tables, "product_id", "order_qty")
    return lines.groupBy("product_id").agg(F.sum("order_qty").alias("qty"), F.count(F.lit(1)).alias("n_lines"))


def _stock_per_product(tables: Tables) -> DataFrame:
    inv = tables["product_inventory"].select("product_id", "location_id", "quantity")
    return inv.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("inv_rows"),
        F.count_distinct("location_id").alias("location_count"),
        F.sum("quantity").alias("stock"),
    )


def _french_descriptions(tables: Tables, culture: str) -> DataFrame:
    md = tables["model_description"].filter(equals_ignore_case("culture_name", culture, trim=True))
    return md.select("product_model_id", "model_name", "description")


@report
def top_stocked_products(tables: Tables, culture: str = "FRENCH", min_rows: int = 2, n: int = 20) -> DataFrame:
    """Most-ordered finished products with a description in ``culture``, counted as the original report does.

    The original joins each product to its descriptions, inventory rows and
    order lines at once, so its quantity is multiplied by the inventory
    and description row counts and its "two locations" test counts joined
    rows. The same numbers are computed here without materializing that
    product: per product, lines give quantity ``q`` and count ``n``,
    inventory gives row count ``i``; per (model name, description) the
    description rows give ``m``. The joined-row count is ``n * i * m`` and
    the total ``q * i * m``.
    """
    descriptions = (
        _french_descriptions(tables, culture)
        .groupBy("product_model_id", "model_name", "description")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    products = tables["product"].filter(F.col("finished_goods_flag")).select(
        "product_id", F.col("name").alias("product_name"), "product_model_id"
    )
    joined = (
        products.join(descriptions, "product_model_id")
        .join(_stock_per_product(tables), "product_id")
        .join(_line_totals_per_product(tables), "product_id")
    )
    rows = F.col("n_lines") * F.col("inv_rows") * F.col("m")
    total = (F.col("qty") * F.col("inv_rows") * F.col("m")).cast("bigint")
    return (
        joined.filter(rows >= min_rows)
        .select(
            "product_id", "product_name", "model_name", F.col("description").alias("description_fr"),
            "location_count", total.alias("total_order_qty"),
        )
        .orderBy(F.col("total_order_qty").desc(), "product_id", "description_fr")
        .limit(n)
        .drop("product_id")
    )


TOP_STOCKED_PRODUCTS_CORRECTED_SQL = f"""
WITH {DISTINCT_LINES_CTE},
q AS (SELECT product_id, sum(order_qty) AS qty FROM lines GROUP BY 1),
loc AS (SELECT product_id, count(DISTINCT location_id) AS location_count FROM product_inventory GROUP BY 1)
SELECT p.name AS product_name, m.model_name, m.description AS description_fr, loc.location_count,
       CAST(q.qty AS BIGINT) AS total_order_qty
FROM product p
JOIN model_description m ON m.product_model_id = p.product_model_id AND lower(trim(m.culture_name)) = 'french'
JOIN loc ON loc.product_id = p.product_id JOIN q ON q.product_id = p.product_id
WHERE p.finished_goods_flag AND loc.location_count >= 2
ORDER BY total_order_qty DESC, p.product_id, description_fr
LIMIT 20
"""


@report
def top_stocked_products_corrected(tables: Tables, culture: str = "FRENCH", min_locations: int = 2, n: int = 20) -> DataFrame:
    """Most-ordered finished products stocked in ``min_locations`` or more distinct locations.

    Each order line counts once; a product with two descriptions in the
    culture gives two rows with the same numbers.
    """
    products = tables["product"].filter(F.col("finished_goods_flag")).select(
        "product_id", F.col("name").alias("product_name"), "product_model_id"
    )
    stock = _stock_per_product(tables).filter(F.col("location_count") >= min_locations)
    joined = (
        products.join(_french_descriptions(tables, culture), "product_model_id")
        .join(stock, "product_id")
        .join(_line_totals_per_product(tables), "product_id")
    )
    return (
        joined.select(
            "product_id", "product_name", "model_name", F.col("description").alias("description_fr"),
            "location_count", F.col("qty").cast("bigint").alias("total_order_qty"),
        )
        .orderBy(F.col("total_order_qty").desc(), "product_id", "description_fr")
        .limit(n)
        .drop("product_id")
    )


PRODUCT_CATALOG_SQL = """
WITH mn AS (SELECT product_model_id, any_value(model_name) AS model_name FROM model_description GROUP BY 1),
inv AS (SELECT product_id, count(*) AS location_count, sum(quantity) AS stock_quantity FROM product_inventory GROUP BY 1)
SELECT p.product_id, p.name, p.category_name, p.subcategory_name, p.finished_goods_flag, p.standard_cost,
       p.list_price, mn.model_name, coalesce(inv.location_count, 0) AS location_count,
       CAST(coalesce(inv.stock_quantity, 0) AS BIGINT) AS stock_quantity
FROM product p LEFT JOIN mn ON mn.product_model_id = p.product_model_id
LEFT JOIN inv ON inv.product_id = p.product_id
"""


@report
def product_catalog(tables: Tables) -> DataFrame:
    """One row per product with category, model name and stock summary."""
    models = tables["model_description"].groupBy("product_model_id").agg(F.max("model_name").alias("model_name"))
    stock = tables["product_inventory"].groupBy("product_id").agg(
        F.count(F.lit(1)).alias("location_count"), F.sum("quantity").alias("stock_quantity")
    )
    products = tables["product"].select(
        "product_id", "name", "category_name", "subcategory_name", "finished_goods_flag",
        "standard_cost", "list_price", "product_model_id",
    )
    return products.join(models, "product_model_id", "left").join(stock, "product_id", "left").select(
        "product_id", "name", "category_name", "subcategory_name", "finished_goods_flag",
        "standard_cost", "list_price", "model_name",
        F.coalesce("location_count", F.lit(0)).cast("bigint").alias("location_count"),
        F.coalesce("stock_quantity", F.lit(0)).cast("bigint").alias("stock_quantity"),
    )


@report
def write_product_catalog(tables: Tables, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the catalog table to ``path`` and return it (``mode`` as in ``DataFrameWriter.mode``)."""
    product_catalog(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)


INVENTORY_BY_LOCATION_SQL = """
SELECT i.location_id, any_value(i.location_name) AS location_name, count(DISTINCT i.product_id) AS products,
       CAST(sum(i.quantity) AS BIGINT) AS units, count(*) FILTER (WHERE i.quantity = 0) AS empty_slots,
       CAST(coalesce(sum(i.quantity * p.standard_cost), 0) AS DECIMAL(38,4)) AS stock_value
FROM product_inventory i LEFT JOIN product p ON p.product_id = i.product_id
GROUP BY 1
"""


@report
def inventory_by_location(tables: Tables) -> DataFrame:
    """Products, units, empty slots and stock value at standard cost per location."""
    inv = tables["product_inventory"].select("product_id", "location_id", "location_name", "quantity")
    costs = tables["product"].select("product_id", "standard_cost")
    return inv.join(costs, "product_id", "left").groupBy("location_id").agg(
        F.max("location_name").alias("location_name"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("empty_slots"),
        F.coalesce(F.sum(F.col("quantity") * F.col("standard_cost")), F.lit(0)).cast("decimal(38,4)").alias("stock_value"),
    )


REORDER_ALERTS_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY 1)
SELECT p.product_id, p.name, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock, p.reorder_point, p.safety_stock_level,
       coalesce(s.stock, 0) < p.safety_stock_level AS below_safety
FROM product p LEFT JOIN s ON s.product_id = p.product_id
WHERE p.sell_end_date IS NULL AND p.discontinued_date IS NULL AND coalesce(s.stock, 0) <= p.reorder_point
"""


@report
def reorder_alerts(tables: Tables) -> DataFrame:
    """Products on sale whose stock on hand is at or below their reorder point."""
    stock = tables["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    products = tables["product"].filter(F.col("sell_end_date").isNull() & F.col("discontinued_date").isNull()).select(
        "product_id", "name", "reorder_point", "safety_stock_level"
    )
    joined = products.join(stock, "product_id", "left").withColumn("stock", F.coalesce("stock", F.lit(0)).cast("bigint"))
    return joined.filter(F.col("stock") <= F.col("reorder_point")).select(
        "product_id", "name", "stock", "reorder_point", "safety_stock_level",
        (F.col("stock") < F.col("safety_stock_level")).alias("below_safety"),
    )


PRODUCTS_NEVER_SOLD_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY 1)
SELECT p.product_id, p.name, p.list_price, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock_quantity
FROM product p LEFT JOIN s ON s.product_id = p.product_id
WHERE p.finished_goods_flag AND p.product_id NOT IN (SELECT product_id FROM order_detail WHERE product_id IS NOT NULL)
"""


@report
def products_never_sold(tables: Tables) -> DataFrame:
    """Finished products that no order line has sold, with their stock on hand."""
    sold = tables["order_detail"].select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    stock = tables["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    products = tables["product"].filter(F.col("finished_goods_flag")).select("product_id", "name", "list_price")
    return products.join(sold, "product_id", "left_anti").join(stock, "product_id", "left").select(
        "product_id", "name", "list_price", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock_quantity")
    )


PRODUCT_MARGIN_SALES_SQL = f"""
WITH {DISTINCT_LINES_CTE},
g AS (SELECT l.product_id, sum(l.order_qty) AS quantity, sum(l.line_total) AS revenue
      FROM lines l WHERE l.order_qty > 0 GROUP BY 1)
SELECT g.product_id, p.name, CAST(g.quantity AS BIGINT) AS quantity, CAST(g.revenue AS DECIMAL(38,6)) AS revenue,
       CAST(g.quantity * p.standard_cost AS DECIMAL(38,4)) AS cost,
       CAST(g.revenue - g.quantity * p.standard_cost AS DECIMAL(38,6)) AS margin,
       CASE WHEN g.revenue = 0 THEN NULL
            ELSE CAST(g.revenue - g.quantity * p.standard_cost AS DOUBLE) / CAST(g.revenue AS DOUBLE) END AS margin_pct
FROM g JOIN product p ON p.product_id = g.product_id
"""


@report
def product_margin_sales(tables: Tables) -> DataFrame:
    """Quantity, revenue, standard cost and gross margin per sold product."""
    lines = order_lines(tables, "product_id", "order_qty", "line_total").filter(F.col("order_qty") > 0)
    g = lines.groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("revenue")
    )
    products = tables["product"].select("product_id", "name", "standard_cost")
    cost = (F.col("quantity") * F.col("standard_cost")).cast("decimal(38,4)")
    return g.join(products, "product_id").select(
        "product_id", "name", "quantity", "revenue", cost.alias("cost"),
        (F.col("revenue") - cost).cast("decimal(38,6)").alias("margin"),
    ).withColumn(
        "margin_pct",
        F.when(F.col("revenue") != 0, F.col("margin").cast("double") / F.col("revenue").cast("double")),
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {DISTINCT_LINES_CTE},
g AS (SELECT l.product_id, sum(l.order_qty) AS quantity, sum(l.line_total) AS sales
      FROM lines l WHERE l.order_qty > 0 GROUP BY 1),
r AS (SELECT p.category_name, p.product_id, p.name, CAST(g.quantity AS BIGINT) AS quantity,
             CAST(g.sales AS DECIMAL(38,6)) AS sales,
             row_number() OVER (PARTITION BY p.category_name ORDER BY g.quantity DESC, p.product_id) AS rank
      FROM g JOIN product p ON p.product_id = g.product_id)
SELECT category_name, CAST(rank AS INTEGER) AS rank, product_id, name, quantity, sales FROM r WHERE rank <= 5
"""


@report
def top_products_per_category(tables: Tables, n: int = 5) -> DataFrame:
    """The ``n`` best-selling products by quantity in each category."""
    lines = order_lines(tables, "product_id", "order_qty", "line_total").filter(F.col("order_qty") > 0)
    g = lines.groupBy("product_id").agg(
        F.sum("order_qty").cast("bigint").alias("quantity"), F.sum("line_total").cast("decimal(38,6)").alias("sales")
    )
    products = tables["product"].select("product_id", "name", "category_name")
    w = Window.partitionBy("category_name").orderBy(F.col("quantity").desc(), "product_id")
    ranked = g.join(products, "product_id").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("category_name", "rank", "product_id", "name", "quantity", "sales")


STOCK_VS_RECENT_DEMAND_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
d AS (SELECT l.product_id, sum(l.order_qty) AS demand FROM lines l JOIN cur c ON c.sales_order_id = l.sales_order_id
      WHERE l.order_qty > 0 AND (c.status IS NULL OR c.status NOT IN (4, 6))
        AND c.order_date >= TIMESTAMP '2014-07-01' - INTERVAL 90 DAY AND c.order_date < TIMESTAMP '2014-07-01'
      GROUP BY 1),
s AS (SELECT product_id, sum(quantity) AS stock FROM product_inventory GROUP BY 1)
SELECT p.product_id, p.name, CAST(coalesce(s.stock, 0) AS BIGINT) AS stock, CAST(d.demand AS BIGINT) AS demand,
       CAST(coalesce(s.stock, 0) AS DOUBLE) * 90 / d.demand AS cover_days
FROM product p JOIN d ON d.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
WHERE d.demand > 0
"""


@report
def stock_vs_recent_demand(tables: Tables, as_of: dt.datetime = dt.datetime(2014, 7, 1), days: int = 90) -> DataFrame:
    """Stock on hand against quantity ordered in the ``days`` before ``as_of``."""
    from pedalytics.functions.periods import between_half_open

    start = as_of - dt.timedelta(days=days)
    orders = current_orders(tables).filter(not_excluded()).filter(between_half_open("order_date", start, as_of))
    lines = order_lines(tables, "sales_order_id", "product_id", "order_qty").filter(F.col("order_qty") > 0)
    per_order = lines.groupBy("sales_order_id", "product_id").agg(F.sum("order_qty").alias("qty"))
    demand = (
        per_order.join(orders.select("sales_order_id"), "sales_order_id")
        .groupBy("product_id")
        .agg(F.sum("qty").cast("bigint").alias("demand"))
        .filter(F.col("demand") > 0)
    )
    stock = tables["product_inventory"].groupBy("product_id").agg(F.sum("quantity").alias("stock"))
    products = tables["product"].select("product_id", "name")
    return products.join(demand, "product_id").join(stock, "product_id", "left").select(
        "product_id", "name", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"), "demand",
        (F.coalesce("stock", F.lit(0)).cast("double") * days / F.col("demand")).alias("cover_days"),
    )


MODEL_DESCRIPTION_COVERAGE_SQL = """
WITH cultures AS (SELECT DISTINCT trim(culture_id) AS culture_id FROM model_description),
models AS (SELECT product_model_id FROM product WHERE product_model_id IS NOT NULL
           UNION SELECT product_model_id FROM model_description),
have AS (SELECT DISTINCT product_model_id, trim(culture_id) AS culture_id FROM model_description),
fp AS (SELECT product_model_id, count(*) AS n FROM product WHERE finished_goods_flag GROUP BY 1)
SELECT m.product_model_id, c.culture_id, coalesce(fp.n, 0) AS finished_products
FROM models m CROSS JOIN cultures c
LEFT JOIN have h ON h.product_model_id = m.product_model_id AND h.culture_id = c.culture_id
LEFT JOIN fp ON fp.product_model_id = m.product_model_id
WHERE h.product_model_id IS NULL
"""


@report
def model_description_coverage(tables: Tables) -> DataFrame:
    """Product models missing a description per culture, with their finished-product count.

    The set of cultures comes from a scalar subquery (a handful of codes);
    each model's missing cultures are that set minus its own, so only the
    missing (model, culture) pairs are ever produced.
    """
    md = tables["model_description"].select("product_model_id", F.trim("culture_id").alias("culture_id"))
    all_cultures = md.agg(F.array_sort(F.collect_set("culture_id"))).scalar()
    have = md.groupBy("product_model_id").agg(F.collect_set("culture_id").alias("have"))
    products = tables["product"].filter(F.col("product_model_id").isNotNull())
    finished = products.groupBy("product_model_id").agg(
        F.count(F.when(F.col("finished_goods_flag"), 1)).alias("finished_products")
    )
    models = products.select("product_model_id").union(md.select("product_model_id")).distinct()
    per_model = models.join(have, "product_model_id", "left").join(finished, "product_model_id", "left")
    missing = F.array_except(all_cultures, F.coalesce("have", F.array().cast("array<string>")))
    return per_model.select(
        "product_model_id",
        F.explode(missing).alias("culture_id"),
        F.coalesce("finished_products", F.lit(0)).cast("bigint").alias("finished_products"),
    )
