"""Customers: web spend segments (as a named view), tiers over time,
cohorts, lifetime summaries and the customer directory.

Spend is first summed per customer and period from the current orders;
joins to the customer and person tables happen on those sums, so a
customer placing a large share of orders never forms a skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from pedalytics.functions.periods import in_quarter, quarter_index
from pedalytics.functions.text import blank_to_null, concat_nulls_empty
from pedalytics.functions.tiers import DEFAULT_BOUNDS, VIP, importance_tier
from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import current_orders
from pedalytics.plans.common import customer_persons, not_excluded, online
from pedalytics.plans.history import CURRENT_ORDERS_CTE
from pedalytics.sources.tables import Tables, report

WEB_SEGMENTS_VIEW = "web_customer_segments"
SUM_MONEY = "decimal(29,4)"

# Tier CASE used by the reference SQL below (bounds 1000, 2000, 3000).
_TIER_SQL = """CASE WHEN total <= 1000 THEN 'Unimportant customer'
     WHEN total <= 2000 THEN 'Low importance customer'
     WHEN total <= 3000 THEN 'Very important customer'
     {tail} END"""

WEB_CUSTOMER_SEGMENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT c.customer_id, p.title, p.last_name, p.first_name, CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS total
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN person p ON p.business_entity_id = c.person_id
      WHERE o.online_order_flag = true
        AND o.order_date >= TIMESTAMP '2014-01-01' AND o.order_date < TIMESTAMP '2014-04-01'
      GROUP BY 1, 2, 3, 4)
SELECT customer_id, concat(coalesce(title, ''), ' ', trim(last_name), ' ', trim(first_name)) AS full_name,
       total AS total_sum_per_web_customer,
       {_TIER_SQL.format(tail="ELSE 'VIP customer'")} AS customer_importance
FROM g
"""


def _web_spend(tables: Tables, period_filter=None, by_quarter: bool = False) -> DataFrame:
    orders = current_orders(tables).filter(online())
    if period_filter is not None:
        orders = orders.filter(period_filter)
    keys = ["customer_id"]
    if by_quarter:
        orders = orders.withColumn("year", F.year("order_date")).withColumn("quarter", F.quarter("order_date"))
        keys += ["year", "quarter"]
    spend = orders.groupBy(*keys).agg(F.sum("sub_total").cast(SUM_MONEY).alias("total"))
    return spend.join(customer_persons(tables), "customer_id")


def define_web_customer_segments(spark: SparkSession, segments: DataFrame, view_name: str = WEB_SEGMENTS_VIEW) -> DataFrame:
    """Register ``segments`` as a session view, dropping any earlier view of that name."""
    spark.sql(f"DROP VIEW IF EXISTS {view_name}")
    segments.createTempView(view_name)
    return spark.table(view_name)


@report
def web_customer_segments(
    tables: Tables, year: int = 2014, quarter: int = 1, bounds=DEFAULT_BOUNDS, view_name: str = WEB_SEGMENTS_VIEW
) -> DataFrame:
    """Online subtotal and importance tier per customer for one quarter, as a named view.

    Keeps the original view's conventions: the name is
    ``title + ' ' + last + ' ' + first`` with NULL parts empty (so a missing
    title leaves a leading space), and a NULL total is tiered VIP.
    """
    spend = _web_spend(tables, in_quarter("order_date", year, quarter))
    segments = spend.select(
        "customer_id",
        concat_nulls_empty(F.col("title"), F.lit(" "), F.trim("last_name"), F.lit(" "), F.trim("first_name")).alias("full_name"),
        F.col("total").alias("total_sum_per_web_customer"),
        importance_tier("total", bounds, null_is_vip=True).alias("customer_importance"),
    )
    return define_web_customer_segments(tables.spark, segments, view_name)


VIP_WEB_CUSTOMERS_SQL = f"SELECT * FROM ({WEB_CUSTOMER_SEGMENTS_SQL}) WHERE customer_importance = 'VIP customer'"


@report
def vip_web_customers(tables: Tables, tier: str = VIP, view_name: str = WEB_SEGMENTS_VIEW, **segment_args) -> DataFrame:
    """The rows of the web segment view in one tier (VIP by default), read through the view."""
    web_customer_segments(tables, view_name=view_name, **segment_args)
    return tables.spark.table(view_name).filter(F.col("customer_importance") == tier)


WEB_CUSTOMER_SEGMENTS_CORRECTED_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT c.customer_id, p.title, p.last_name, p.first_name, CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS total
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN person p ON p.business_entity_id = c.person_id
      WHERE o.online_order_flag = true
        AND o.order_date >= TIMESTAMP '2014-01-01' AND o.order_date < TIMESTAMP '2014-04-01'
      GROUP BY 1, 2, 3, 4)
SELECT customer_id,
       concat_ws(' ', nullif(trim(title), ''), trim(last_name)) || ', ' || trim(first_name) AS full_name,
       total AS total_sum_per_web_customer,
       {_TIER_SQL.format(tail="WHEN total > 3000 THEN 'VIP customer'")} AS customer_importance
FROM g
"""


def _title_last_first(title="title", last="last_name", first="first_name"):
    head = F.concat_ws(" ", blank_to_null(F.col(title)), F.trim(last))
    return F.concat(head, F.lit(", "), F.trim(first))


@report
def web_customer_segments_corrected(tables: Tables, year: int = 2014, quarter: int = 1, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Online subtotal per customer with a ``'Title Last, First'`` name; a NULL total has no tier."""
    spend = _web_spend(tables, in_quarter("order_date", year, quarter))
    return spend.select(
        "customer_id",
        _title_last_first().alias("full_name"),
        F.col("total").alias("total_sum_per_web_customer"),
        importance_tier("total", bounds).alias("customer_importance"),
    )


WEB_CUSTOMER_TIERS_BY_QUARTER_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
g AS (SELECT c.customer_id, CAST(year(o.order_date) AS INTEGER) AS year, CAST(quarter(o.order_date) AS INTEGER) AS quarter,
             CAST(sum(o.sub_total) AS DECIMAL(29,4)) AS total
      FROM cur o JOIN sales_customer c ON o.customer_id = c.customer_id
      JOIN person p ON p.business_entity_id = c.person_id
      WHERE o.online_order_flag = true GROUP BY 1, 2, 3)
SELECT customer_id, year, quarter, total,
       {_TIER_SQL.format(tail="WHEN total > 3000 THEN 'VIP customer'")} AS tier
FROM g
"""


@report
def web_customer_tiers_by_quarter(tables: Tables, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Online spend tier of every web customer in every quarter with orders."""
    spend = _web_spend(tables, by_quarter=True)
    return spend.select("customer_id", "year", "quarter", "total", importance_tier("total", bounds).alias("tier"))


TIER_TRANSITIONS_SQL = f"""
WITH t AS ({WEB_CUSTOMER_TIERS_BY_QUARTER_SQL}),
q AS (SELECT customer_id, year * 4 + quarter - 1 AS qi, coalesce(tier, 'Unknown') AS tier FROM t),
r AS (SELECT min(qi) AS lo, max(qi) AS hi FROM q),
pairs AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, coalesce(a.qi, b.qi - 1) AS qi,
         coalesce(a.tier, 'Inactive') AS from_tier, coalesce(b.tier, 'Inactive') AS to_tier
  FROM q a FULL OUTER JOIN q b ON a.customer_id = b.customer_id AND b.qi = a.qi + 1)
SELECT CAST(qi // 4 AS INTEGER) AS year, CAST(qi % 4 + 1 AS INTEGER) AS quarter, from_tier, to_tier, count(*) AS customers
FROM pairs, r WHERE qi >= r.lo AND qi < r.hi
GROUP BY 1, 2, 3, 4
"""


@report
def tier_transitions(tables: Tables, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Customers moving between tiers from each quarter to the next.

    Each customer-quarter row is matched with the same customer's row of
    the following quarter by a full outer join on (customer, quarter
    index); a missing side is 'Inactive'. Only pairs that exist are ever
    produced, so no customer-by-quarter grid is built.
    """
    # Read three times below (both sides of the join and the quarter range):
    # checkpointed so the tiers are computed from the orders once.
    tiers = checkpointed(web_customer_tiers_by_quarter(tables, bounds).select(
        "customer_id",
        quarter_index(F.col("year"), F.col("quarter")).alias("qi"),
        F.coalesce("tier", F.lit("Unknown")).alias("tier"),
    ))
    a = tiers.select("customer_id", "qi", F.col("tier").alias("from_tier"))
    b = tiers.select("customer_id", (F.col("qi") - 1).alias("qi"), F.col("tier").alias("to_tier"))
    pairs = a.join(b, ["customer_id", "qi"], "full").select(
        "qi",
        F.coalesce("from_tier", F.lit("Inactive")).alias("from_tier"),
        F.coalesce("to_tier", F.lit("Inactive")).alias("to_tier"),
    )
    bounds_df = tiers.agg(F.min("qi").alias("lo"), F.max("qi").alias("hi"))
    in_range = (F.col("qi") >= bounds_df.select("lo").scalar()) & (F.col("qi") < bounds_df.select("hi").scalar())
    return (
        pairs.filter(in_range)
        .groupBy(
            F.floor(F.col("qi") / 4).cast("int").alias("year"),
            (F.col("qi") % 4 + 1).cast("int").alias("quarter"),
            "from_tier", "to_tier",
        )
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def _kept_customer_quarters(tables: Tables) -> DataFrame:
    """Per customer and quarter with a kept order: quarter index, first quarter, subtotal sum."""
    orders = current_orders(tables).filter(not_excluded())
    per_quarter = orders.groupBy(
        "customer_id", quarter_index(F.year("order_date"), F.quarter("order_date")).alias("qi")
    ).agg(F.sum("sub_total").alias("sub_total"))
    w = Window.partitionBy("customer_id")
    return per_quarter.withColumn("first_qi", F.min("qi").over(w))


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
k AS (SELECT customer_id, year(order_date) * 4 + quarter(order_date) - 1 AS qi, sub_total FROM cur
      WHERE status IS NULL OR status NOT IN (4, 6)),
f AS (SELECT customer_id, min(qi) AS first_qi FROM k GROUP BY 1),
cq AS (SELECT k.customer_id, k.qi, f.first_qi, sum(k.sub_total) AS s FROM k JOIN f USING (customer_id) GROUP BY 1, 2, 3)
SELECT CAST(qi // 4 AS INTEGER) AS year, CAST(qi % 4 + 1 AS INTEGER) AS quarter, count(*) AS active_customers,
       count(*) FILTER (WHERE qi = first_qi) AS new_customers,
       count(*) - count(*) FILTER (WHERE qi = first_qi) AS returning_customers,
       CAST(sum(CASE WHEN qi = first_qi THEN s END) AS DECIMAL(29,4)) AS new_revenue
FROM cq GROUP BY qi
"""


@report
def new_vs_returning_customers(tables: Tables) -> DataFrame:
    """Per quarter: active, new and returning customers and new customers' revenue."""
    cq = _kept_customer_quarters(tables)
    is_new = F.col("qi") == F.col("first_qi")
    return cq.groupBy("qi").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.sum(F.when(is_new, F.col("sub_total"))).cast(SUM_MONEY).alias("new_revenue"),
    ).select(
        F.floor(F.col("qi") / 4).cast("int").alias("year"),
        (F.col("qi") % 4 + 1).cast("int").alias("quarter"),
        "active_customers", "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
        "new_revenue",
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
k AS (SELECT DISTINCT customer_id, year(order_date) * 4 + quarter(order_date) - 1 AS qi FROM cur
      WHERE status IS NULL OR status NOT IN (4, 6)),
f AS (SELECT customer_id, min(qi) AS first_qi FROM k GROUP BY 1),
s AS (SELECT first_qi, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.first_qi, k.qi - f.first_qi AS k, count(*) AS active FROM k JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(a.first_qi // 4 AS INTEGER) AS cohort_year, CAST(a.first_qi % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(a.k AS INTEGER) AS k, s.cohort_size, a.active, CAST(a.active AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s USING (first_qi)
"""


@report
def customer_cohort_retention(tables: Tables) -> DataFrame:
    """Of customers first ordering in a quarter, how many order again k quarters later."""
    cq = _kept_customer_quarters(tables)
    active = cq.groupBy("first_qi", (F.col("qi") - F.col("first_qi")).cast("int").alias("k")).agg(
        F.count(F.lit(1)).alias("active")
    )
    w = Window.partitionBy("first_qi")
    sized = active.withColumn("cohort_size", F.max(F.when(F.col("k") == 0, F.col("active"))).over(w))
    return sized.select(
        F.floor(F.col("first_qi") / 4).cast("int").alias("cohort_year"),
        (F.col("first_qi") % 4 + 1).cast("int").alias("cohort_quarter"),
        "k", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS order_count, CAST(sum(sub_total) AS DECIMAL(29,4)) AS total_sub_total,
       count(*) FILTER (WHERE online_order_flag) AS online_orders
FROM cur WHERE status IS NULL OR status NOT IN (4, 6) GROUP BY 1
"""


@report
def customer_lifetime_summary(tables: Tables) -> DataFrame:
    """Per customer: first and last order, order count, total spend and online orders."""
    return current_orders(tables).filter(not_excluded()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sub_total").alias("total_sub_total"),
        F.count(F.when(online(), 1)).alias("online_orders"),
    )


CUSTOMER_DIRECTORY_SQL = """
SELECT c.customer_id, CASE WHEN c.store_id IS NOT NULL THEN 'store' ELSE 'individual' END AS customer_type,
       CASE WHEN c.store_id IS NOT NULL THEN trim(s.name)
            WHEN p.business_entity_id IS NOT NULL THEN trim(p.last_name) || ', ' || trim(p.first_name) END AS display_name,
       c.territory_id
FROM sales_customer c
LEFT JOIN retail_store s ON s.business_entity_id = c.store_id
LEFT JOIN person p ON p.business_entity_id = c.person_id
"""


@report
def customer_directory(tables: Tables) -> DataFrame:
    """One row per customer with its type, display name and territory."""
    customers = tables["sales_customer"].select("customer_id", "person_id", "store_id", "territory_id")
    stores = tables["retail_store"].select(F.col("business_entity_id").alias("store_id"), F.col("name").alias("store_name"))
    people = tables["person"].select(
        F.col("business_entity_id").alias("person_id"), "last_name", "first_name", F.lit(True).alias("_found")
    )
    joined = customers.join(stores, "store_id", "left").join(people, "person_id", "left")
    is_store = F.col("store_id").isNotNull()
    return joined.select(
        "customer_id",
        F.when(is_store, "store").otherwise("individual").alias("customer_type"),
        F.when(is_store, F.trim("store_name"))
        .when(F.col("_found"), F.concat(F.trim("last_name"), F.lit(", "), F.trim("first_name")))
        .alias("display_name"),
        "territory_id",
    )


@report
def write_customer_directory(tables: Tables, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the directory table to ``path`` and return it (``mode`` as in ``DataFrameWriter.mode``)."""
    customer_directory(tables).write.mode(mode).parquet(path)
    return tables.spark.read.parquet(path)
