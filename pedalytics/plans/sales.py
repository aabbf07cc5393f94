"""Sales by territory, category, channel, salesperson and largest order.

Line-level reports never join raw order lines to raw orders: lines are
first reduced per (order, product attributes) with a hash aggregate
(map-side partial aggregation absorbs a product or order that holds a
large share of lines) and only those aggregates meet the orders. The
product catalog has a fixed size, so its join is left to adaptive
execution, which broadcasts it when its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.functions.money import money, money_four_digits
from pedalytics.functions.periods import in_quarter, month_start
from pedalytics.functions.text import equals_ignore_case, last_space_first
from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders, order_lines
from pedalytics.plans.common import not_excluded, online
from pedalytics.plans.history import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from pedalytics.sources.tables import Tables, report

MISSING_SUBCATEGORY = "Missing Subcategory"


def _line_groups(tables: Tables) -> DataFrame:
    """Per order and (category, subcategory): line count, quantity and line total."""
    lines = order_lines(tables, "sales_order_id", "product_id", "order_qty", "line_total")
    products = tables["product"].select("product_id", "category_name", "subcategory_name")
    return (
        lines.join(products, "product_id")
        .groupBy("sales_order_id", "category_name", "subcategory_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("order_qty").alias("quantity"),
            F.sum("line_total").alias("line_total"),
        )
    )


def _country_name(code: str = "country_region_code"):
    return F.replace(F.replace(F.col(code), F.lit("US"), F.lit("United States")), F.lit("CA"), F.lit("Canada"))


NORTH_AMERICA_CATEGORY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
g AS (SELECT o.country_region_code AS code, p.category_name AS category, p.subcategory_name AS sub,
             sum(o.total_due) AS total
      FROM cur o JOIN lines l ON l.sales_order_id = o.sales_order_id
      JOIN product p ON l.product_id = p.product_id
      WHERE lower(o.territory_group) = 'north america'
      GROUP BY 1, 2, 3)
SELECT CASE WHEN total < 0 THEN '-' ELSE '' END ||
       CASE WHEN abs(round(total, 2)) < 1000 THEN '0,' || format('{{:06.2f}}', abs(round(total, 2)))
            ELSE format('{{:,.2f}}', abs(round(total, 2))) END || '$' AS total_sales,
       replace(replace(code, 'US', 'United States'), 'CA', 'Canada') AS country,
       category, coalesce(sub, 'Missing Subcategory') AS subcategory
FROM g ORDER BY total DESC, code NULLS FIRST, category NULLS FIRST, sub NULLS FIRST
"""


@report
def north_america_category_sales(tables: Tables, territory_group: str = "North America", formatted: bool = True) -> DataFrame:
    """Sales per country, category and subcategory, adding each order's total due once per line.

    This keeps the original report's measure: an order with three lines in
    a subcategory contributes three times its total due. See
    :func:`north_america_category_sales_corrected` for line totals.
    """
    orders = current_orders(tables).filter(equals_ignore_case("territory_group", territory_group))
    joined = _line_groups(tables).join(
        orders.select("sales_order_id", "country_region_code", "total_due"), "sales_order_id"
    )
    totals = joined.groupBy("country_region_code", "category_name", "subcategory_name").agg(
        F.sum(F.col("total_due") * F.col("n_lines")).alias("total")
    )
    return _regional_output(totals, money_four_digits, formatted)


def _regional_output(totals: DataFrame, fmt, formatted: bool) -> DataFrame:
    ordered = totals.orderBy(F.col("total").desc(), "country_region_code", "category_name", "subcategory_name")
    amount = fmt("total") if formatted else F.col("total")
    return ordered.select(
        amount.alias("total_sales"),
        _country_name().alias("country"),
        F.col("category_name").alias("category"),
        F.coalesce("subcategory_name", F.lit(MISSING_SUBCATEGORY)).alias("subcategory"),
    )


NORTH_AMERICA_CATEGORY_SALES_CORRECTED_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
g AS (SELECT o.country_region_code AS code, p.category_name AS category, p.subcategory_name AS sub,
             sum(l.line_total) AS total
      FROM cur o JOIN lines l ON l.sales_order_id = o.sales_order_id
      JOIN product p ON l.product_id = p.product_id
      WHERE lower(o.territory_group) = 'north america'
      GROUP BY 1, 2, 3)
SELECT format('{{:,.2f}}', round(total, 2)) || '$' AS total_sales,
       replace(replace(code, 'US', 'United States'), 'CA', 'Canada') AS country,
       category, coalesce(sub, 'Missing Subcategory') AS subcategory
FROM g ORDER BY total DESC, code NULLS FIRST, category NULLS FIRST, sub NULLS FIRST
"""


@report
def north_america_category_sales_corrected(tables: Tables, territory_group: str = "North America", formatted: bool = True) -> DataFrame:
    """Sales per country, category and subcategory measured by line totals."""
    orders = current_orders(tables).filter(equals_ignore_case("territory_group", territory_group))
    joined = _line_groups(tables).join(orders.select("sales_order_id", "country_region_code"), "sales_order_id")
    totals = joined.groupBy("country_region_code", "category_name", "subcategory_name").agg(
        F.sum("line_total").alias("total")
    )
    return _regional_output(totals, money, formatted)


CATEGORY_SALES_BY_TERRITORY_YEAR_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE}
SELECT o.country_region_code, CAST(year(o.order_date) AS INTEGER) AS year, p.category_name,
       coalesce(p.subcategory_name, 'Missing Subcategory') AS subcategory_name,
       CAST(sum(l.order_qty) AS BIGINT) AS quantity, CAST(sum(l.line_total) AS DECIMAL(38,6)) AS sales
FROM cur o JOIN lines l ON l.sales_order_id = o.sales_order_id
JOIN product p ON l.product_id = p.product_id
GROUP BY 1, 2, 3, 4
"""


@report
def category_sales_by_territory_year(tables: Tables) -> DataFrame:
    """Line-level quantity and sales per country, year, category and subcategory."""
    orders = current_orders(tables).select("sales_order_id", "country_region_code", F.year("order_date").alias("year"))
    joined = _line_groups(tables).join(orders, "sales_order_id")
    return joined.groupBy(
        "country_region_code", "year", "category_name",
        F.coalesce("subcategory_name", F.lit(MISSING_SUBCATEGORY)).alias("subcategory_name"),
    ).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("sales"),
    )


LARGEST_QUARTER_SALE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
top AS (SELECT * FROM cur WHERE order_date >= TIMESTAMP '2014-01-01' AND order_date < TIMESTAMP '2014-04-01'
          AND total_due IS NOT NULL ORDER BY total_due DESC, sales_order_id LIMIT 1)
SELECT t.sales_order_id AS order_number, t.total_due, t.order_date, t.sales_person_id AS salesperson_id,
       concat(p.last_name, ' ', p.first_name) AS salesperson_full_name,
       CAST(sum(l.order_qty) AS BIGINT) AS product_quantity
FROM top t JOIN lines l ON l.sales_order_id = t.sales_order_id
JOIN person p ON p.business_entity_id = t.sales_person_id
GROUP BY 1, 2, 3, 4, 5
"""


def _largest_in_quarter(tables: Tables, year: int, quarter: int) -> DataFrame:
    """The quarter's largest order by total due (ties: lowest id), as a one-row DataFrame.

    ``orderBy().limit(1)`` plans as a top-k without a global sort; the
    single row is then broadcast to the joins below.
    """
    orders = current_orders(tables).filter(in_quarter("order_date", year, quarter) & F.col("total_due").isNotNull())
    return orders.orderBy(F.col("total_due").desc(), "sales_order_id").limit(1).select(
        "sales_order_id", "total_due", "order_date", "sales_person_id"
    )


def _with_quantities(tables: Tables, chosen: DataFrame, keep_without_lines: bool) -> DataFrame:
    """Add ``quantity`` (sum of line quantities) to a small set of chosen orders.

    The chosen orders are broadcast to the raw lines, and only the lines of
    those orders are shuffled to drop copies. To keep an order without lines, the chosen
    rows are also unioned in with a NULL quantity; both branches share the
    same plan below, so Spark reuses one exchange for them.
    """
    cols = chosen.columns
    lines = order_lines(tables, "sales_order_id", "order_qty", of_orders=chosen)
    matched = lines.join(F.broadcast(chosen), "sales_order_id").select(*cols, "order_qty")
    if keep_without_lines:
        matched = matched.unionByName(chosen.select(*cols, F.lit(None).cast("int").alias("order_qty")))
    return matched.groupBy(*cols).agg(F.sum("order_qty").alias("quantity"))


def _salespersons(tables: Tables) -> DataFrame:
    return tables["person"].select(
        F.col("business_entity_id").alias("sales_person_id"), "last_name", "first_name",
        F.lit(True).alias("_person_found"),
    )


@report
def largest_quarter_sale(tables: Tables, year: int = 2014, quarter: int = 1) -> DataFrame:
    """The quarter's largest order with salesperson name and product quantity.

    As in the original report, the order is chosen first and then joined
    to its lines and salesperson, so no row is returned when that order
    has no salesperson or no lines.
    """
    top = _largest_in_quarter(tables, year, quarter)
    joined = _with_quantities(tables, top, keep_without_lines=False).join(_salespersons(tables), "sales_person_id")
    return joined.select(
        F.col("sales_order_id").alias("order_number"), "total_due", "order_date",
        F.col("sales_person_id").alias("salesperson_id"),
        last_space_first(F.col("last_name"), F.col("first_name")).alias("salesperson_full_name"),
        F.col("quantity").cast("bigint").alias("product_quantity"),
    )


LARGEST_QUARTER_SALE_CORRECTED_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
top AS (SELECT * FROM cur WHERE order_date >= TIMESTAMP '2014-01-01' AND order_date < TIMESTAMP '2014-04-01'
          AND total_due IS NOT NULL ORDER BY total_due DESC, sales_order_id LIMIT 1),
q AS (SELECT l.sales_order_id, sum(l.order_qty) AS quantity FROM lines l JOIN top t ON l.sales_order_id = t.sales_order_id GROUP BY 1)
SELECT t.sales_order_id AS order_number, t.total_due, t.order_date, t.sales_person_id AS salesperson_id,
       CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE concat(p.last_name, ' ', p.first_name) END AS salesperson_full_name,
       CAST(q.quantity AS BIGINT) AS product_quantity
FROM top t LEFT JOIN q ON q.sales_order_id = t.sales_order_id
LEFT JOIN person p ON p.business_entity_id = t.sales_person_id
"""


@report
def largest_quarter_sale_corrected(tables: Tables, year: int = 2014, quarter: int = 1) -> DataFrame:
    """The quarter's largest order, always one row when the quarter has an order.

    The chosen order is checkpointed because two branches read it (its
    lines, and the order itself for when it has none).
    """
    top = checkpointed(_largest_in_quarter(tables, year, quarter))
    joined = _with_quantities(tables, top, keep_without_lines=True).join(
        _salespersons(tables), "sales_person_id", "left"
    )
    return joined.select(
        F.col("sales_order_id").alias("order_number"), "total_due", "order_date",
        F.col("sales_person_id").alias("salesperson_id"),
        F.when(F.col("_person_found"), last_space_first(F.col("last_name"), F.col("first_name"))).alias(
            "salesperson_full_name"
        ),
        F.col("quantity").cast("bigint").alias("product_quantity"),
    )


LARGEST_ORDER_PER_QUARTER_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {DISTINCT_LINES_CTE},
top AS (SELECT * FROM cur WHERE total_due IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY year(order_date), quarter(order_date)
                                   ORDER BY total_due DESC, sales_order_id) = 1),
q AS (SELECT l.sales_order_id, sum(l.order_qty) AS quantity FROM lines l JOIN top t ON l.sales_order_id = t.sales_order_id GROUP BY 1)
SELECT CAST(year(t.order_date) AS INTEGER) AS year, CAST(quarter(t.order_date) AS INTEGER) AS quarter,
       t.sales_order_id, t.total_due, t.order_date, t.sales_person_id,
       CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE concat(p.last_name, ' ', p.first_name) END AS salesperson_name,
       CAST(q.quantity AS BIGINT) AS quantity
FROM top t LEFT JOIN q ON q.sales_order_id = t.sales_order_id
LEFT JOIN person p ON p.business_entity_id = t.sales_person_id
"""


@report
def largest_order_per_quarter(tables: Tables) -> DataFrame:
    """For every calendar quarter, its largest order with salesperson and quantity.

    ``row_number() = 1`` per quarter is planned with a partial group limit,
    so each task forwards one candidate per quarter to the shuffle even
    though a quarter is a very hot key.
    """
    orders = current_orders(tables).filter(F.col("total_due").isNotNull()).select(
        "sales_order_id", "total_due", "order_date", "sales_person_id",
        F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("total_due").desc(), "sales_order_id")
    # One row per quarter, read by two branches below: checkpointed so the
    # current orders are resolved once.
    top = checkpointed(orders.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))
    joined = _with_quantities(tables, top, keep_without_lines=True).join(
        _salespersons(tables), "sales_person_id", "left"
    )
    return joined.select(
        "year", "quarter", "sales_order_id", "total_due", "order_date", "sales_person_id",
        F.when(F.col("_person_found"), last_space_first(F.col("last_name"), F.col("first_name"))).alias(
            "salesperson_name"
        ),
        F.col("quantity").cast("bigint").alias("quantity"),
    )


TERRITORY_MONTHLY_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT territory_id, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month, online_order_flag,
       count(*) AS order_count, CAST(sum(sub_total) AS DECIMAL(29,4)) AS sub_total_sum,
       CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
FROM cur GROUP BY 1, 2, 3
"""


@report
def territory_monthly_sales(tables: Tables) -> DataFrame:
    """Order count and sales per territory, month and channel."""
    return current_orders(tables).groupBy(
        "territory_id", month_start("order_date").alias("month"), "online_order_flag"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sub_total").alias("sub_total_sum"),
        F.sum("total_due").alias("total_due_sum"),
    )


TERRITORY_SALES_YTD_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
m AS (SELECT territory_id, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month,
             CAST(coalesce(sum(total_due), 0) AS DECIMAL(29,4)) AS month_sales
      FROM cur WHERE status IS NULL OR status NOT IN (4, 6) GROUP BY 1, 2)
SELECT territory_id, month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY territory_id, year(month) ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS ytd_sales
FROM m
"""


@report
def territory_sales_ytd(tables: Tables) -> DataFrame:
    """Monthly sales per territory with a year-to-date running total."""
    monthly = (
        current_orders(tables)
        .filter(not_excluded())
        .groupBy("territory_id", month_start("order_date").alias("month"))
        .agg(F.coalesce(F.sum("total_due"), F.lit(0)).cast("decimal(29,4)").alias("month_sales"))
    )
    w = (
        Window.partitionBy("territory_id", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("ytd_sales", F.sum("month_sales").over(w).cast("decimal(38,4)"))


CHANNEL_MIX_BY_TERRITORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT territory_id, CAST(year(order_date) AS INTEGER) AS year,
             CAST(coalesce(sum(CASE WHEN online_order_flag THEN sub_total END), 0) AS DECIMAL(29,4)) AS online_amount,
             CAST(coalesce(sum(CASE WHEN NOT online_order_flag THEN sub_total END), 0) AS DECIMAL(29,4)) AS store_amount
      FROM cur WHERE (status IS NULL OR status NOT IN (4, 6)) AND online_order_flag IS NOT NULL
      GROUP BY 1, 2)
SELECT *, CASE WHEN online_amount + store_amount = 0 THEN NULL
               ELSE CAST(online_amount AS DOUBLE) / CAST(online_amount + store_amount AS DOUBLE) END AS online_share
FROM g
"""


@report
def channel_mix_by_territory(tables: Tables) -> DataFrame:
    """Online versus in-store share of ordered amount per territory and year."""
    orders = current_orders(tables).filter(not_excluded() & F.col("online_order_flag").isNotNull())
    g = orders.groupBy("territory_id", F.year("order_date").alias("year")).agg(
        F.coalesce(F.sum(F.when(online(), F.col("sub_total"))), F.lit(0)).cast("decimal(29,4)").alias("online_amount"),
        F.coalesce(F.sum(F.when(~F.col("online_order_flag"), F.col("sub_total"))), F.lit(0)).cast("decimal(29,4)").alias("store_amount"),
    )
    total = F.col("online_amount") + F.col("store_amount")
    return g.withColumn(
        "online_share",
        F.when(total != 0, F.col("online_amount").cast("double") / total.cast("double")),
    )


SALESPERSON_QUARTER_SALES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT sales_person_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
             count(*) AS order_count, CAST(sum(total_due) AS DECIMAL(29,4)) AS total_due_sum
      FROM cur WHERE sales_person_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.sales_person_id, g.year, g.quarter, trim(p.last_name) AS last_name, trim(p.first_name) AS first_name,
       g.order_count, g.total_due_sum,
       CAST(rank() OVER (PARTITION BY g.year, g.quarter ORDER BY g.total_due_sum DESC NULLS LAST) AS INTEGER) AS rank
FROM g LEFT JOIN person p ON p.business_entity_id = g.sales_person_id
"""


@report
def salesperson_quarter_sales(tables: Tables) -> DataFrame:
    """Orders and total due per salesperson and quarter, ranked within the quarter."""
    g = (
        current_orders(tables)
        .filter(F.col("sales_person_id").isNotNull())
        .groupBy("sales_person_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("total_due_sum"))
    )
    people = tables["person"].select(
        F.col("business_entity_id").alias("sales_person_id"),
        F.trim("last_name").alias("last_name"), F.trim("first_name").alias("first_name"),
    )
    w = Window.partitionBy("year", "quarter").orderBy(F.col("total_due_sum").desc_nulls_last())
    return g.join(people, "sales_person_id", "left").select(
        "sales_person_id", "year", "quarter", "last_name", "first_name", "order_count", "total_due_sum",
        F.rank().over(w).cast("int").alias("rank"),
    )


SALESPERSON_STORE_PORTFOLIO_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
st AS (SELECT business_entity_id AS store_id, sales_person_id FROM retail_store WHERE sales_person_id IS NOT NULL),
sy AS (SELECT c.store_id, CAST(year(o.order_date) AS INTEGER) AS year, sum(o.total_due) AS sales
       FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
       WHERE o.online_order_flag = false AND o.status IS NOT NULL AND o.status NOT IN (4, 6)
       GROUP BY 1, 2),
n AS (SELECT sales_person_id, count(DISTINCT store_id) AS stores FROM st GROUP BY 1)
SELECT st.sales_person_id, sy.year, trim(p.last_name) AS last_name, n.stores,
       count(DISTINCT st.store_id) AS active_stores, CAST(coalesce(sum(sy.sales), 0) AS DECIMAL(29,4)) AS sales
FROM st JOIN sy ON sy.store_id = st.store_id JOIN n ON n.sales_person_id = st.sales_person_id
LEFT JOIN person p ON p.business_entity_id = st.sales_person_id
GROUP BY st.sales_person_id, sy.year, p.last_name, n.stores
"""


@report
def salesperson_store_portfolio(tables: Tables) -> DataFrame:
    """Stores per salesperson and the in-store sales they generated each year."""
    orders = current_orders(tables).filter(
        (F.col("online_order_flag") == F.lit(False)) & not_excluded(keep_null=False)
    )
    per_customer = orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.sum("total_due").alias("sales")
    )
    customers = tables["sales_customer"].select("customer_id", "store_id").filter(F.col("store_id").isNotNull())
    store_year = per_customer.join(customers, "customer_id").groupBy("store_id", "year").agg(
        F.sum("sales").alias("sales")
    )
    assigned = tables["retail_store"].filter(F.col("sales_person_id").isNotNull()).select(
        F.col("business_entity_id").alias("store_id"), "sales_person_id"
    )
    portfolio = assigned.groupBy("sales_person_id").agg(F.count_distinct("store_id").alias("stores"))
    active = (
        store_year.join(assigned, "store_id")
        .groupBy("sales_person_id", "year")
        .agg(
            F.count_distinct("store_id").alias("active_stores"),
            F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(29,4)").alias("sales"),
        )
    )
    people = tables["person"].select(
        F.col("business_entity_id").alias("sales_person_id"), F.trim("last_name").alias("last_name")
    )
    return active.join(portfolio, "sales_person_id").join(people, "sales_person_id", "left").select(
        "sales_person_id", "year", "last_name", "stores", "active_stores", "sales"
    )


LATE_SHIPMENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT territory_id, CAST(date_trunc('month', order_date) AS TIMESTAMP) AS month, count(*) AS shipped,
       count(*) FILTER (WHERE ship_date > due_date) AS late,
       avg(CAST(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) AS DOUBLE)) AS mean_days_to_ship
FROM cur WHERE ship_date IS NOT NULL GROUP BY 1, 2
"""


@report
def late_shipments(tables: Tables) -> DataFrame:
    """Shipped and late-shipped orders per territory and order month."""
    from pedalytics.functions.periods import days_between

    shipped = current_orders(tables).filter(F.col("ship_date").isNotNull())
    return shipped.groupBy("territory_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count(F.when(F.col("ship_date") > F.col("due_date"), 1)).alias("late"),
        F.avg(days_between("order_date", "ship_date").cast("double")).alias("mean_days_to_ship"),
    )


SHIP_METHOD_PERFORMANCE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT ship_method, CAST(year(order_date) AS INTEGER) AS year, count(*) AS shipped,
       count(*) FILTER (WHERE ship_date > due_date) AS late,
       avg(CAST(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) AS DOUBLE)) AS mean_days_to_ship,
       CAST(sum(freight) AS DECIMAL(29,4)) AS freight_sum,
       CAST(sum(freight) AS DOUBLE) / nullif(count(freight), 0) AS mean_freight
FROM cur WHERE ship_date IS NOT NULL GROUP BY 1, 2
"""


@report
def ship_method_performance(tables: Tables) -> DataFrame:
    """Per shipping method and order year: shipped and late orders, days to ship and freight.

    Compares carriers on punctuality (shipped after the due date) and cost
    (freight total and mean per shipped order, NULL freight skipped).
    """
    from pedalytics.functions.periods import days_between

    shipped = current_orders(tables).filter(F.col("ship_date").isNotNull())
    return shipped.groupBy("ship_method", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("shipped"),
        F.count(F.when(F.col("ship_date") > F.col("due_date"), 1)).alias("late"),
        F.avg(days_between("order_date", "ship_date").cast("double")).alias("mean_days_to_ship"),
        F.sum("freight").alias("freight_sum"),
        F.count("freight").alias("_n_freight"),
    ).select(
        "ship_method", "year", "shipped", "late", "mean_days_to_ship", "freight_sum",
        F.when(F.col("_n_freight") > 0, F.col("freight_sum").cast("double") / F.col("_n_freight")).alias("mean_freight"),
    )


TERRITORY_SALES_GROWTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
y AS (SELECT territory_id, CAST(year(order_date) AS INTEGER) AS year,
             CAST(coalesce(sum(total_due), 0) AS DECIMAL(29,4)) AS sales
      FROM cur WHERE status IS NULL OR status NOT IN (4, 6) GROUP BY 1, 2)
SELECT a.territory_id, a.year, a.sales, p.sales AS previous_sales,
       CASE WHEN p.sales IS NULL OR p.sales = 0 THEN NULL
            ELSE CAST(a.sales - p.sales AS DOUBLE) / CAST(p.sales AS DOUBLE) END AS growth
FROM y a LEFT JOIN y p ON p.territory_id IS NOT DISTINCT FROM a.territory_id AND p.year = a.year - 1
"""


@report
def territory_sales_growth(tables: Tables) -> DataFrame:
    """Yearly sales per territory beside the previous calendar year's, with relative growth.

    Rejected and cancelled orders are left out. The previous year is NULL
    when the territory had no kept order that year; growth is NULL when
    the previous year is NULL or zero.
    """
    yearly = (
        current_orders(tables)
        .filter(not_excluded())
        .groupBy("territory_id", F.year("order_date").alias("year"))
        .agg(F.coalesce(F.sum("total_due"), F.lit(0)).cast("decimal(29,4)").alias("sales"))
    )
    w = Window.partitionBy("territory_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales").over(w))
    with_prev = yearly.withColumn("previous_sales", prev)
    growth = F.when(
        F.col("previous_sales") != 0,
        (F.col("sales") - F.col("previous_sales")).cast("double") / F.col("previous_sales").cast("double"),
    )
    return with_prev.withColumn("growth", growth)
