"""Special offers: bridge table, offer sales, coverage and rule violations.

Offers carry the products they may apply to as an id list. The bridge
(offer, product) is exploded from the offer catalog, which does not grow
with order volume. Offer-sales reports aggregate lines per product (or per
offer and product) before touching the bridge, so the fan-out of a line to
every offer that lists its product is paid on a few thousand aggregates,
not on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from pedalytics.functions.money import money
from pedalytics.operators.bridge import explode_ids
from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.plans.common import not_excluded
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.tables import Tables, report

NO_DISCOUNT_OFFER = 1

OFFER_PRODUCT_BRIDGE_SQL = """
SELECT DISTINCT special_offer_id, unnest(product_ids) AS product_id FROM special_offer
"""


@report
def offer_product_bridge(tables: Tables) -> DataFrame:
    """One row per distinct (offer, listed product)."""
    return explode_ids(tables["special_offer"], "product_ids", "product_id", "special_offer_id")


@report
def write_offer_product_bridge(tables: Tables, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the bridge table to ``path`` and return it (``mode`` as in ``DataFrameWriter.mode``)."""
    offer_product_bridge(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)


def _offers(tables: Tables) -> DataFrame:
    return tables["special_offer"].select(
        "special_offer_id",
        F.col("type").alias("discount_type"),
        F.col("description").alias("discount_description"),
        F.col("category").alias("discount_category"),
        "discount_pct",
    )


def _offer_sales_output(credited: DataFrame, formatted: bool) -> DataFrame:
    grouped = credited.groupBy("discount_type", "discount_description", "discount_category").agg(
        F.sum("qty").cast("bigint").alias("discounted_qty"),
        F.sum("amount").alias("discounted_amount"),
    )
    ordered = grouped.orderBy(F.lower("discount_type"), F.lower("discount_description"), "discount_category")
    if formatted:
        ordered = ordered.withColumn("discounted_amount", money("discounted_amount"))
    return ordered


DISCOUNT_SALES_SQL = f"""
WITH {DISTINCT_LINES_CTE},
b AS (SELECT DISTINCT special_offer_id, unnest(product_ids) AS product_id FROM special_offer),
g AS (SELECT o.type, o.description, o.category, sum(l.order_qty) AS qty, sum(l.line_total) AS amount
      FROM lines l JOIN b ON b.product_id = l.product_id JOIN special_offer o ON o.special_offer_id = b.special_offer_id
      GROUP BY 1, 2, 3)
SELECT type AS discount_type, description AS discount_description, category AS discount_category,
       CAST(qty AS BIGINT) AS discounted_qty, format('{{:,.2f}}', round(amount, 2)) || '$' AS discounted_amount
FROM g ORDER BY lower(type), lower(description), category
"""


@report
def discount_sales(tables: Tables, formatted: bool = True) -> DataFrame:
    """Quantity and amount per offer, crediting every line to every offer listing its product.

    This is the original report's measure, which ignores the offer a line
    was actually sold under; see :func:`discount_sales_corrected`.
    """
    lines = order_lines(tables, "product_id", "order_qty", "line_total")
    per_product = lines.groupBy("product_id").agg(
        F.sum("order_qty").alias("qty"), F.sum("line_total").alias("amount")
    )
    credited = per_product.join(offer_product_bridge(tables), "product_id").join(_offers(tables), "special_offer_id")
    return _offer_sales_output(credited, formatted)


DISCOUNT_SALES_CORRECTED_SQL = f"""
WITH {DISTINCT_LINES_CTE},
b AS (SELECT DISTINCT special_offer_id, unnest(product_ids) AS product_id FROM special_offer),
g AS (SELECT o.type, o.description, o.category, sum(l.order_qty) AS qty, sum(l.line_total) AS amount
      FROM lines l JOIN b ON b.product_id = l.product_id AND b.special_offer_id = l.special_offer_id
      JOIN special_offer o ON o.special_offer_id = b.special_offer_id
      WHERE o.discount_pct > 0
      GROUP BY 1, 2, 3)
SELECT type AS discount_type, description AS discount_description, category AS discount_category,
       CAST(qty AS BIGINT) AS discounted_qty, format('{{:,.2f}}', round(amount, 2)) || '$' AS discounted_amount
FROM g ORDER BY lower(type), lower(description), category
"""


@report
def discount_sales_corrected(tables: Tables, formatted: bool = True) -> DataFrame:
    """Quantity and amount actually sold at a discount, per offer the line was sold under."""
    lines = order_lines(tables, "special_offer_id", "product_id", "order_qty", "line_total")
    per_offer_product = lines.groupBy("special_offer_id", "product_id").agg(
        F.sum("order_qty").alias("qty"), F.sum("line_total").alias("amount")
    )
    offers = _offers(tables).filter(F.col("discount_pct") > 0)
    credited = per_offer_product.join(offer_product_bridge(tables), ["special_offer_id", "product_id"]).join(
        offers, "special_offer_id"
    )
    return _offer_sales_output(credited, formatted)


OFFER_PRODUCT_COVERAGE_SQL = f"""
WITH {DISTINCT_LINES_CTE},
listed AS (SELECT special_offer_id, count(DISTINCT p) AS listed_products
           FROM (SELECT special_offer_id, unnest(product_ids) AS p FROM special_offer) GROUP BY 1),
sold AS (SELECT special_offer_id, count(DISTINCT product_id) AS sold_products, count(*) AS lines,
                CAST(sum(line_total) AS DECIMAL(38,6)) AS revenue
         FROM lines GROUP BY 1)
SELECT o.special_offer_id, o.type, coalesce(listed.listed_products, 0) AS listed_products,
       coalesce(sold.sold_products, 0) AS sold_products, coalesce(sold.lines, 0) AS lines, sold.revenue
FROM special_offer o LEFT JOIN listed ON listed.special_offer_id = o.special_offer_id
LEFT JOIN sold ON sold.special_offer_id = o.special_offer_id
"""


@report
def offer_product_coverage(tables: Tables) -> DataFrame:
    """Per offer: products listed, products sold under it, lines and revenue."""
    offers = tables["special_offer"].select("special_offer_id", "type")
    listed = offer_product_bridge(tables).groupBy("special_offer_id").agg(F.count(F.lit(1)).alias("listed_products"))
    lines = order_lines(tables, "special_offer_id", "product_id", "line_total")
    per_pair = lines.groupBy("special_offer_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue")
    )
    sold = per_pair.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("sold_products"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("decimal(38,6)").alias("revenue"),
    )
    return offers.join(listed, "special_offer_id", "left").join(sold, "special_offer_id", "left").select(
        "special_offer_id", "type",
        F.coalesce("listed_products", F.lit(0)).cast("bigint").alias("listed_products"),
        F.coalesce("sold_products", F.lit(0)).cast("bigint").alias("sold_products"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "revenue",
    )


OFFER_WINDOW_VIOLATIONS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
j AS (SELECT l.sales_order_detail_id, l.special_offer_id, l.order_qty, l.product_id,
             CAST(l.unit_price * l.unit_price_discount * l.order_qty AS DECIMAL(38,8)) AS discount_amount,
             c.order_date, o.start_date, o.end_date, o.min_qty, o.max_qty, o.product_ids
      FROM lines l JOIN cur c ON c.sales_order_id = l.sales_order_id
      JOIN special_offer o ON o.special_offer_id = l.special_offer_id
      WHERE l.special_offer_id IS NOT NULL AND l.special_offer_id <> 1)
SELECT sales_order_detail_id, special_offer_id, 'outside_window' AS reason, discount_amount FROM j
  WHERE order_date < start_date OR order_date > end_date
UNION ALL SELECT sales_order_detail_id, special_offer_id, 'below_min_qty', discount_amount FROM j WHERE order_qty < min_qty
UNION ALL SELECT sales_order_detail_id, special_offer_id, 'above_max_qty', discount_amount FROM j
  WHERE max_qty IS NOT NULL AND order_qty > max_qty
UNION ALL SELECT sales_order_detail_id, special_offer_id, 'product_not_listed', discount_amount FROM j
  WHERE NOT list_contains(product_ids, product_id)
"""


@report
def offer_window_violations(tables: Tables) -> DataFrame:
    """Discounted lines sold outside their offer's window, quantity limits or product list.

    One row per line and broken rule. The rules are evaluated as an array
    of optional reasons and exploded, so each line is read once.
    """
    lines = order_lines(
        tables, "sales_order_id", "special_offer_id", "product_id", "order_qty", "unit_price", "unit_price_discount"
    ).filter(F.col("special_offer_id").isNotNull() & (F.col("special_offer_id") != NO_DISCOUNT_OFFER))
    orders = current_orders(tables).select("sales_order_id", "order_date")
    offers = tables["special_offer"].select("special_offer_id", "start_date", "end_date", "min_qty", "max_qty", "product_ids")
    j = lines.join(orders, "sales_order_id").join(offers, "special_offer_id")
    reasons = F.array(
        F.when((F.col("order_date") < F.col("start_date")) | (F.col("order_date") > F.col("end_date")), F.lit("outside_window")),
        F.when(F.col("order_qty") < F.col("min_qty"), F.lit("below_min_qty")),
        F.when(F.col("max_qty").isNotNull() & (F.col("order_qty") > F.col("max_qty")), F.lit("above_max_qty")),
        F.when(~F.array_contains("product_ids", F.col("product_id")), F.lit("product_not_listed")),
    )
    # a narrow discount keeps all 8 decimals of the product; only bad data needs the wide one
    amount = lambda share: (F.col("unit_price") * share * F.col("order_qty")).cast("decimal(38,8)")
    discount = F.coalesce(amount(F.col("unit_price_discount").try_cast("decimal(5,4)")), amount(F.col("unit_price_discount")))
    return j.select(
        "sales_order_detail_id", "special_offer_id",
        F.explode(F.array_compact(reasons)).alias("reason"),
        discount.alias("discount_amount"),
    )


DISCOUNT_DEPTH_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
g AS (SELECT p.category_name, CAST(year(c.order_date) AS INTEGER) AS year,
             CAST(sum(l.unit_price * l.order_qty) AS DECIMAL(38,4)) AS gross,
             CAST(sum(l.line_total) AS DECIMAL(38,6)) AS net,
             sum(CASE WHEN l.unit_price_discount > 0 THEN l.line_total END) AS disc_net
      FROM lines l JOIN cur c ON c.sales_order_id = l.sales_order_id
      JOIN product p ON p.product_id = l.product_id GROUP BY 1, 2)
SELECT category_name, year, gross, net, CAST(gross - net AS DECIMAL(38,6)) AS discount,
       CASE WHEN net = 0 THEN NULL ELSE CAST(coalesce(disc_net, 0) AS DOUBLE) / CAST(net AS DOUBLE) END AS discounted_share
FROM g
"""


@report
def discount_depth_by_category(tables: Tables) -> DataFrame:
    """Gross sales, discount given and discounted revenue share per category and year."""
    lines = order_lines(tables, "sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount", "line_total")
    products = tables["product"].select("product_id", "category_name")
    per_order = (
        lines.join(products, "product_id")
        .groupBy("sales_order_id", "category_name")
        .agg(
            F.sum(F.col("unit_price") * F.col("order_qty")).alias("gross"),
            F.sum("line_total").alias("net"),
            F.sum(F.when(F.col("unit_price_discount") > 0, F.col("line_total"))).alias("disc_net"),
        )
    )
    orders = current_orders(tables).select("sales_order_id", F.year("order_date").alias("year"))
    g = per_order.join(orders, "sales_order_id").groupBy("category_name", "year").agg(
        F.sum("gross").cast("decimal(38,4)").alias("gross"),
        F.sum("net").cast("decimal(38,6)").alias("net"),
        F.sum("disc_net").alias("disc_net"),
    )
    return g.select(
        "category_name", "year", "gross", "net",
        (F.col("gross") - F.col("net")).cast("decimal(38,6)").alias("discount"),
        F.when(F.col("net") != 0, F.coalesce("disc_net", F.lit(0)).cast("double") / F.col("net").cast("double")).alias(
            "discounted_share"
        ),
    )


OFFER_SALES_LIFT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
s AS (SELECT l.product_id, l.special_offer_id, l.order_qty, CAST(c.order_date AS DATE) AS day
      FROM lines l JOIN cur c USING (sales_order_id) WHERE (c.status IS NULL OR c.status NOT IN (4, 6)) AND l.order_qty > 0),
p AS (SELECT special_offer_id, product_ids, CAST(start_date AS DATE) AS a, least(CAST(end_date AS DATE), DATE '2014-06-30') AS b
      FROM special_offer WHERE discount_pct > 0),
d AS (SELECT *, CAST(b - a + 1 AS INT) AS days_during, CAST(greatest(0, least(b - a + 1, a - DATE '2011-05-31')) AS INT) AS days_before FROM p WHERE b >= a),
u AS (SELECT special_offer_id, days_before, days_during,
        (SELECT coalesce(sum(order_qty), 0) FROM s WHERE list_contains(d.product_ids, s.product_id) AND day >= a - days_before AND day < a) AS units_before,
        (SELECT coalesce(sum(order_qty), 0) FROM s WHERE list_contains(d.product_ids, s.product_id) AND day >= a AND day <= b) AS units_during,
        (SELECT coalesce(sum(order_qty), 0) FROM s WHERE list_contains(d.product_ids, s.product_id) AND day >= a AND day <= b AND s.special_offer_id = d.special_offer_id) AS units_discounted
      FROM d)
SELECT special_offer_id, days_before, days_during, CAST(units_before AS BIGINT) AS units_before, CAST(units_during AS BIGINT) AS units_during,
       CAST(units_discounted AS BIGINT) AS units_discounted,
       CASE WHEN units_before > 0 THEN (units_during / days_during) / (units_before / days_before) END AS lift
FROM u
"""


@report
def offer_sales_lift(tables: Tables, first_day: str = "2011-05-31", last_day: str = "2014-06-30") -> DataFrame:
    """Units per day of an offer's products during the offer, against an equally long period just before.

    ``first_day`` and ``last_day`` bound the days that the extracts cover. A
    lift of 1 means no change; it is null if nothing was sold before. Lines
    are summed per product, day and offer before they meet the offers.
    """
    orders = current_orders(tables).filter(not_excluded()).select("sales_order_id", F.col("order_date").cast("date").alias("day"))
    lines = order_lines(tables, "sales_order_id", "product_id", "special_offer_id", "order_qty").filter("order_qty > 0")
    sold = lines.join(orders, "sales_order_id").groupBy("product_id", "day", F.col("special_offer_id").alias("sold_under")).agg(F.sum("order_qty").alias("units"))
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    offers = tables["special_offer"].filter("discount_pct > 0").select(
        "special_offer_id", F.col("start_date").cast("date").alias("start"), F.least(F.col("end_date").cast("date"), last).alias("end")
    ).withColumn("days_during", F.datediff("end", "start") + 1).filter("days_during > 0")
    offers = offers.withColumn("days_before", F.greatest(F.lit(0), F.least("days_during", F.datediff("start", first))))
    listed = offers.join(offer_product_bridge(tables), "special_offer_id").join(sold, "product_id")
    during = F.col("day").between(F.col("start"), F.col("end"))
    before = (F.col("day") < F.col("start")) & (F.col("day") >= F.date_sub("start", F.col("days_before")))
    total = lambda rows: F.sum(F.when(rows, F.col("units")))
    units = listed.filter(during | before).groupBy("special_offer_id").agg(
        total(before).alias("units_before"), total(during).alias("units_during"),
        total(during & (F.col("sold_under") == F.col("special_offer_id"))).alias("units_discounted"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("units_before", "units_during", "units_discounted")]
    found = offers.join(units, "special_offer_id", "left").select("special_offer_id", "days_before", "days_during", *counts)
    lift = (F.col("units_during") / F.col("days_during")) / (F.col("units_before") / F.col("days_before"))
    return found.withColumn("lift", F.when(F.col("units_before") > 0, lift))
