"""In-store sales per store: yearly totals, baselines, quarter comparisons, ranks.

Orders reach a store through their customer account (``sales_customer``
``store_id``). Every report first aggregates orders per customer (and
period) and only then joins to the customer and store tables: a customer
that places a large share of all orders is reduced to one row per period
by partial aggregation before any shuffle on its key, and the joins work
on aggregates instead of raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.functions.money import money
from pedalytics.functions.periods import in_quarter, in_year, quarter_index
from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders
from pedalytics.plans.common import EXCLUDED_STATUSES, customer_stores, in_store, not_excluded
from pedalytics.plans.history import CURRENT_ORDERS_CTE
from pedalytics.sources.tables import Tables, report

SUM_MONEY = "decimal(29,4)"

STORE_SALES_FOR_YEAR_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT s.business_entity_id AS store_id, s.name AS store_name,
       CASE WHEN sum(o.total_due) IS NULL THEN NULL
            ELSE format('{{:,.2f}}', round(sum(o.total_due), 2)) || '$' END AS sales
FROM cur o
JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN retail_store s ON c.store_id = s.business_entity_id
WHERE o.order_date >= TIMESTAMP '2012-01-01' AND o.order_date < TIMESTAMP '2013-01-01'
  AND o.online_order_flag = false AND o.status IS NOT NULL AND o.status NOT IN (4, 6)
GROUP BY s.business_entity_id, s.name
ORDER BY lower(s.name), s.business_entity_id
"""


def _kept_store_orders(tables: Tables, excluded=EXCLUDED_STATUSES) -> DataFrame:
    return current_orders(tables).filter(in_store() & not_excluded(excluded=excluded, keep_null=False))


@report
def store_sales_for_year(tables: Tables, year: int = 2012, excluded_statuses=EXCLUDED_STATUSES, formatted: bool = True) -> DataFrame:
    """In-store sales (total due, so tax and freight included) per store for one year.

    Rejected and cancelled orders (and orders without a status) are left
    out. Sorted by store name ignoring case, then store id. With
    ``formatted=False`` the sales stay numeric.
    """
    orders = _kept_store_orders(tables, excluded_statuses).filter(in_year("order_date", year))
    per_customer = orders.groupBy("customer_id").agg(F.sum("total_due").alias("sales"))
    per_store = (
        per_customer.join(customer_stores(tables), "customer_id")
        .groupBy("store_id", "store_name")
        .agg(F.sum("sales").cast(SUM_MONEY).alias("sales"))
    )
    out = per_store.orderBy(F.lower("store_name"), "store_id")
    if formatted:
        out = out.select("store_id", "store_name", money("sales").alias("sales"))
    return out


STORE_SALES_BY_YEAR_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT s.business_entity_id AS store_id, s.name AS store_name, CAST(year(o.order_date) AS INTEGER) AS year,
       count(*) AS order_count, CAST(sum(o.total_due) AS DECIMAL(29,4)) AS sales
FROM cur o
JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN retail_store s ON c.store_id = s.business_entity_id
WHERE o.online_order_flag = false AND o.status IS NOT NULL AND o.status NOT IN (4, 6)
GROUP BY 1, 2, 3
"""


@report
def store_sales_by_year(tables: Tables, excluded_statuses=EXCLUDED_STATUSES) -> DataFrame:
    """In-store order count and sales per store and calendar year, as numbers."""
    orders = _kept_store_orders(tables, excluded_statuses)
    per_customer = orders.groupBy("customer_id", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("total_due").alias("sales")
    )
    return (
        per_customer.join(customer_stores(tables), "customer_id")
        .groupBy("store_id", "store_name", "year")
        .agg(F.sum("order_count").alias("order_count"), F.sum("sales").cast(SUM_MONEY).alias("sales"))
    )


STORES_ABOVE_BASELINE_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
base AS (SELECT sum(sub_total) AS s, count(sub_total) AS n FROM cur
         WHERE order_date >= TIMESTAMP '2013-10-01' AND order_date < TIMESTAMP '2014-01-01'),
q AS (SELECT DISTINCT s.business_entity_id AS store_id, s.name AS store_name, o.sub_total
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN retail_store s ON c.store_id = s.business_entity_id, base
      WHERE o.order_date >= TIMESTAMP '2014-01-01' AND o.order_date < TIMESTAMP '2014-04-01'
        AND o.sub_total * base.n > base.s)
SELECT store_id, store_name FROM q
"""


def _baseline_filter(orders: DataFrame, baseline_orders: DataFrame):
    """``sub_total`` strictly above the baseline mean, compared exactly.

    ``x > sum / n`` is evaluated as ``x * n > sum`` so no rounded mean is
    involved; an empty baseline (NULL sum) keeps nothing. Both values come
    from one scalar subquery, so the filter runs inside the same job.
    """
    base = baseline_orders.agg(F.sum("sub_total").alias("s"), F.count("sub_total").alias("n"))
    return orders.filter(F.col("sub_total") * base.select("n").scalar() > base.select("s").scalar())


def _two_quarters(tables: Tables, period, baseline, in_store_only: bool) -> DataFrame:
    """Current orders of the two quarters, narrowed to the columns both steps need.

    Checkpointed: the baseline mean and the period filter both read it, and
    resolving order versions is the expensive part.
    """
    orders = current_orders(tables)
    if in_store_only:
        orders = orders.filter(in_store())
    q = in_quarter("order_date", *period) | in_quarter("order_date", *baseline)
    return checkpointed(orders.filter(q).select("order_date", "customer_id", "sub_total"))


@report
def stores_above_baseline(tables: Tables, period=(2014, 1), baseline=(2013, 4)) -> DataFrame:
    """Stores with an order in ``period`` above the mean order subtotal of ``baseline``.

    The baseline mean and the period's orders cover every channel, and a
    store is listed once per distinct qualifying subtotal, matching the
    original report's semantics. Unordered.
    """
    orders = _two_quarters(tables, period, baseline, in_store_only=False)
    base_orders = orders.filter(in_quarter("order_date", *baseline))
    period_orders = _baseline_filter(orders.filter(in_quarter("order_date", *period)), base_orders)
    return (
        period_orders.select("customer_id", "sub_total")
        .join(customer_stores(tables), "customer_id")
        .select("store_id", "store_name", "sub_total")
        .distinct()
        .select("store_id", "store_name")
    )


STORES_ABOVE_BASELINE_CORRECTED_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
base AS (SELECT sum(sub_total) AS s, count(sub_total) AS n FROM cur
         WHERE online_order_flag = false
           AND order_date >= TIMESTAMP '2013-10-01' AND order_date < TIMESTAMP '2014-01-01')
SELECT DISTINCT s.business_entity_id AS store_id, s.name AS store_name
FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
JOIN retail_store s ON c.store_id = s.business_entity_id, base
WHERE o.online_order_flag = false
  AND o.order_date >= TIMESTAMP '2014-01-01' AND o.order_date < TIMESTAMP '2014-04-01'
  AND o.sub_total * base.n > base.s
ORDER BY store_id
"""


@report
def stores_above_baseline_corrected(tables: Tables, period=(2014, 1), baseline=(2013, 4)) -> DataFrame:
    """Each store once, with an in-store order in ``period`` above the in-store baseline mean."""
    orders = _two_quarters(tables, period, baseline, in_store_only=True)
    base_orders = orders.filter(in_quarter("order_date", *baseline))
    qualifying = _baseline_filter(orders.filter(in_quarter("order_date", *period)), base_orders)
    customers = qualifying.select("customer_id").distinct()
    return (
        customers.join(customer_stores(tables), "customer_id")
        .select("store_id", "store_name")
        .distinct()
        .orderBy("store_id")
    )


STORE_QUARTER_COMPARISON_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
q AS (SELECT s.business_entity_id AS store_id, CAST(year(o.order_date) AS INTEGER) AS year,
             CAST(quarter(o.order_date) AS INTEGER) AS quarter, CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS amount
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN retail_store s ON c.store_id = s.business_entity_id
      WHERE o.online_order_flag = false GROUP BY 1, 2, 3)
SELECT a.store_id, a.year, a.quarter, a.amount, p.amount AS previous_amount,
       CAST(a.amount - p.amount AS DECIMAL(30,4)) AS change
FROM q a LEFT JOIN q p ON a.store_id = p.store_id
  AND a.year * 4 + a.quarter - 1 = p.year * 4 + p.quarter
"""


@report
def store_quarter_comparison(tables: Tables) -> DataFrame:
    """In-store ordered amount per store and quarter beside the previous quarter's."""
    orders = current_orders(tables).filter(in_store())
    per_customer = orders.groupBy(
        "customer_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")
    ).agg(F.sum("sub_total").alias("amount"))
    per_store = (
        per_customer.join(customer_stores(tables), "customer_id")
        .groupBy("store_id", "year", "quarter")
        .agg(F.sum("amount").cast(SUM_MONEY).alias("amount"))
        .withColumn("qi", quarter_index(F.col("year"), F.col("quarter")))
    )
    w = Window.partitionBy("store_id").orderBy("qi")
    prev_qi = F.lag("qi").over(w)
    prev_amount = F.lag("amount").over(w)
    previous = F.when(prev_qi == F.col("qi") - 1, prev_amount)
    return per_store.select(
        "store_id", "year", "quarter", "amount", previous.alias("previous_amount")
    ).withColumn("change", (F.col("amount") - F.col("previous_amount")).cast("decimal(30,4)"))


STORE_RANK_IN_TERRITORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
s AS (SELECT o.territory_id, CAST(year(o.order_date) AS INTEGER) AS year, st.business_entity_id AS store_id,
             CAST(coalesce(sum(o.total_due), 0) AS DECIMAL(29,4)) AS sales
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN retail_store st ON c.store_id = st.business_entity_id
      WHERE o.online_order_flag = false AND o.status IS NOT NULL AND o.status NOT IN (4, 6)
      GROUP BY 1, 2, 3)
SELECT territory_id, year, store_id, sales,
       CAST(rank() OVER (PARTITION BY territory_id, year ORDER BY sales DESC) AS INTEGER) AS rank
FROM s
"""


@report
def store_rank_in_territory(tables: Tables) -> DataFrame:
    """Rank stores by yearly in-store sales within the order's territory.

    Stores are dealt to tasks by ranges of territory, year and sales, so a
    territory with very many stores spreads over several tasks. Each task
    ranks its own range, and the number of stores in the ranges before it is
    added. Equal sales fall into one range and share a rank.
    """
    orders = _kept_store_orders(tables)
    per_customer = orders.groupBy("territory_id", F.year("order_date").alias("year"), "customer_id").agg(
        F.sum("total_due").alias("sales")
    )
    per_store = (
        per_customer.join(customer_stores(tables), "customer_id")
        .groupBy("territory_id", "year", "store_id")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast(SUM_MONEY).alias("sales"))
    )
    ranges = per_store.repartitionByRange("territory_id", "year", F.col("sales").desc()).withColumn("part", F.spark_partition_id())
    ranges = checkpointed(ranges, "store_sales_ranges")
    # one row per territory, year and range
    before = Window.partitionBy("territory_id", "year").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ranges.groupBy("territory_id", "year", "part").count().select(
        F.col("territory_id").alias("of_territory"), F.col("year").alias("of_year"), F.col("part").alias("of_part"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead"),
    )
    same_range = F.col("territory_id").eqNullSafe(F.col("of_territory")) & (F.col("year") == F.col("of_year")) & (F.col("part") == F.col("of_part"))
    within = Window.partitionBy("territory_id", "year", "part").orderBy(F.col("sales").desc())
    ranked = ranges.withColumn("within", F.rank().over(within)).join(ahead, same_range)
    return ranked.select("territory_id", "year", "store_id", "sales", (F.col("within") + F.col("ahead")).cast("int").alias("rank"))
