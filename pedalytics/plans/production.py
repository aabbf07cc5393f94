"""Manufacturing: scrap losses, work-order costs, lead times and routing capacity.

Routing steps are re-delivered as exact copies; every report de-duplicates
them on their key columns first. Work-order cost reports aggregate the
steps per work order before joining the (unique) work order and the
product catalog.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from pedalytics.functions.money import money, money_two_digits
from pedalytics.functions.periods import days_between, in_year, month_start, ts
from pedalytics.operators.versions import routing_steps
from pedalytics.sources.tables import Tables, report

SCRAP_LOSSES_SQL = """
WITH g AS (SELECT p.name AS product_name, w.scrap_reason, sum(w.scrapped_qty) AS scrapped_qty,
                  sum(w.scrapped_qty * p.standard_cost) AS loss,
                  sum(w.scrapped_qty * (p.list_price - p.standard_cost)) AS lost_profit
           FROM work_order w JOIN product p ON p.product_id = w.product_id
           WHERE w.start_date >= TIMESTAMP '2013-01-01' AND w.start_date < TIMESTAMP '2014-01-01'
             AND w.scrap_reason_id IS NOT NULL
           GROUP BY 1, 2)
SELECT product_name, scrap_reason, CAST(scrapped_qty AS BIGINT) AS scrapped_qty,
       format('{:,.2f}', round(loss, 2)) || '$' AS monetary_loss,
       format('{:,.2f}', round(lost_profit, 2)) || '$' AS lost_profit
FROM g WHERE loss >= 150
"""


def _scrapped(tables: Tables) -> DataFrame:
    orders = tables["work_order"].filter(F.col("scrap_reason_id").isNotNull())
    products = tables["product"].select(
        "product_id", F.col("name").alias("product_name"), "standard_cost", "list_price"
    )
    return orders.join(products, "product_id")


def _scrap_measures():
    qty = F.col("scrapped_qty")
    return [
        F.sum(qty).cast("bigint").alias("quantity"),
        F.sum(qty * F.col("standard_cost")).cast("decimal(38,4)").alias("loss"),
        F.sum(qty * (F.col("list_price") - F.col("standard_cost"))).cast("decimal(38,4)").alias("lost_profit"),
    ]


@report
def scrap_losses(tables: Tables, year: int = 2013, min_loss: float = 150, formatted: bool = True) -> DataFrame:
    """Scrap quantity, cost loss and lost profit per product name and scrap reason for one year.

    Products sharing a name are merged, as in the original report; groups
    with a loss under ``min_loss`` are dropped. Unordered.
    """
    scrapped = _scrapped(tables).filter(in_year("start_date", year))
    g = scrapped.groupBy("product_name", "scrap_reason").agg(*_scrap_measures()).filter(F.col("loss") >= min_loss)
    if not formatted:
        return g
    return g.select(
        "product_name", "scrap_reason", F.col("quantity").alias("scrapped_qty"),
        money("loss").alias("monetary_loss"), money("lost_profit").alias("lost_profit"),
    )


SCRAP_LOSSES_BY_REASON_YEAR_SQL = """
SELECT w.scrap_reason_id, CAST(year(w.start_date) AS INTEGER) AS year, any_value(w.scrap_reason) AS scrap_reason,
       CAST(sum(w.scrapped_qty) AS BIGINT) AS quantity,
       CAST(sum(w.scrapped_qty * p.standard_cost) AS DECIMAL(38,4)) AS loss,
       CAST(sum(w.scrapped_qty * (p.list_price - p.standard_cost)) AS DECIMAL(38,4)) AS lost_profit
FROM work_order w JOIN product p ON p.product_id = w.product_id
WHERE w.scrap_reason_id IS NOT NULL GROUP BY 1, 2
"""


@report
def scrap_losses_by_reason_year(tables: Tables) -> DataFrame:
    """Scrap quantity, loss and lost profit per scrap reason and year, no minimum."""
    return scrap_losses_by_reason_year_of(_scrapped(tables))


def scrap_losses_by_reason_year_of(scrapped: DataFrame) -> DataFrame:
    """The yearly scrap aggregate over work orders already joined to product."""
    return scrapped.groupBy("scrap_reason_id", F.year("start_date").alias("year")).agg(
        F.max("scrap_reason").alias("scrap_reason"), *_scrap_measures()
    )


SCRAP_RATE_BY_PRODUCT_MONTH_SQL = """
SELECT product_id, CAST(date_trunc('month', start_date) AS TIMESTAMP) AS month, count(*) AS work_orders,
       CAST(sum(order_qty) AS BIGINT) AS ordered, CAST(sum(scrapped_qty) AS BIGINT) AS scrapped,
       CASE WHEN sum(order_qty) = 0 THEN NULL ELSE CAST(sum(scrapped_qty) AS DOUBLE) / sum(order_qty) END AS scrap_rate
FROM work_order GROUP BY 1, 2
"""


@report
def scrap_rate_by_product_month(tables: Tables) -> DataFrame:
    """Scrap rate per manufactured product and start month."""
    g = tables["work_order"].groupBy("product_id", month_start("start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("order_qty").cast("bigint").alias("ordered"),
        F.sum("scrapped_qty").cast("bigint").alias("scrapped"),
    )
    return g.withColumn(
        "scrap_rate", F.when(F.col("ordered") != 0, F.col("scrapped").cast("double") / F.col("ordered"))
    )


WORK_ORDER_COSTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM work_order_routing),
g AS (SELECT w.work_order_id, p.name AS product_name, w.order_qty,
             CAST(sum(r.actual_resource_hrs) AS DECIMAL(19,4)) AS total_hours, count(*) AS step_count,
             sum(r.planned_cost) AS planned, sum(r.actual_cost) AS actual,
             sum(CASE WHEN r.actual_cost IS NOT NULL THEN r.planned_cost - r.actual_cost END) AS diff
      FROM work_order w JOIN product p ON p.product_id = w.product_id
      JOIN r ON r.work_order_id = w.work_order_id
      GROUP BY 1, 2, 3)
SELECT work_order_id, product_name, order_qty, total_hours, step_count,
       CASE WHEN planned IS NULL THEN NULL ELSE (CASE WHEN round(planned, 2) < 0 THEN '-' ELSE '' END) || format('{:05.2f}', abs(round(planned, 2))) || '$' END AS planned_cost_total,
       CASE WHEN actual IS NULL THEN NULL ELSE (CASE WHEN round(actual, 2) < 0 THEN '-' ELSE '' END) || format('{:05.2f}', abs(round(actual, 2))) || '$' END AS actual_cost_total,
       CASE WHEN diff IS NULL THEN NULL ELSE (CASE WHEN round(diff, 2) < 0 THEN '-' ELSE '' END) || format('{:05.2f}', abs(round(diff, 2))) || '$' END AS cost_difference
FROM g ORDER BY diff NULLS FIRST, work_order_id
"""


@report
def work_order_costs(tables: Tables, formatted: bool = True) -> DataFrame:
    """Hours, step count, planned and actual cost and their difference per work order.

    The difference sums ``planned - actual`` over steps with a known
    actual cost, so an overrun is negative. Sorted by the unrounded
    difference (NULLs first), then work order id. Work orders without
    steps or without a known product are absent.
    """
    steps = routing_steps(tables, "actual_resource_hrs", "planned_cost", "actual_cost")
    per_order = steps.groupBy("work_order_id").agg(
        F.sum("actual_resource_hrs").cast("decimal(19,4)").alias("total_hours"),
        F.count(F.lit(1)).alias("step_count"),
        F.sum("planned_cost").alias("planned"),
        F.sum("actual_cost").alias("actual"),
        F.sum(F.when(F.col("actual_cost").isNotNull(), F.col("planned_cost") - F.col("actual_cost"))).alias("diff"),
    )
    orders = tables["work_order"].select("work_order_id", "product_id", "order_qty")
    products = tables["product"].select("product_id", F.col("name").alias("product_name"))
    joined = per_order.join(orders, "work_order_id").join(products, "product_id")
    ordered = joined.orderBy(F.col("diff").asc_nulls_first(), "work_order_id")
    fmt = money_two_digits if formatted else (lambda c: F.col(c))
    return ordered.select(
        "work_order_id", "product_name", "order_qty", "total_hours", "step_count",
        fmt("planned").alias("planned_cost_total"),
        fmt("actual").alias("actual_cost_total"),
        fmt("diff").alias("cost_difference"),
    )


WORK_ORDER_LEAD_TIME_SQL = """
WITH c AS (SELECT w.product_id, date_diff('day', CAST(w.start_date AS DATE), CAST(w.end_date AS DATE)) AS days,
                  p.days_to_manufacture
           FROM work_order w JOIN product p ON p.product_id = w.product_id WHERE w.end_date IS NOT NULL)
SELECT product_id, count(*) AS closed_orders, avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days,
       any_value(days_to_manufacture) AS days_to_manufacture, avg(days) - any_value(days_to_manufacture) AS mean_excess
FROM c GROUP BY 1
"""


@report
def work_order_lead_time(tables: Tables) -> DataFrame:
    """Actual manufacturing lead time per product against its nominal days."""
    closed = tables["work_order"].filter(F.col("end_date").isNotNull()).select(
        "product_id", days_between("start_date", "end_date").alias("days")
    )
    per_product = closed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("closed_orders"),
        F.avg(F.col("days").cast("double")).alias("mean_days"),
        F.max("days").cast("int").alias("max_days"),
    )
    products = tables["product"].select("product_id", "days_to_manufacture")
    return per_product.join(products, "product_id").withColumn(
        "mean_excess", F.col("mean_days") - F.col("days_to_manufacture")
    )


LATE_WORK_ORDERS_SQL = """
SELECT work_order_id, product_id, due_date, end_date,
       CASE WHEN end_date IS NOT NULL THEN 'closed_late' ELSE 'open_overdue' END AS state,
       CAST(date_diff('day', CAST(due_date AS DATE), CAST(coalesce(end_date, TIMESTAMP '2014-07-01') AS DATE)) AS INTEGER) AS days_late
FROM work_order
WHERE (end_date IS NOT NULL AND end_date > due_date) OR (end_date IS NULL AND due_date < TIMESTAMP '2014-07-01')
"""


@report
def late_work_orders(tables: Tables, as_of: dt.datetime = dt.datetime(2014, 7, 1)) -> DataFrame:
    """Work orders closed after their due date, or still open past it at ``as_of``."""
    w = tables["work_order"]
    closed = F.col("end_date").isNotNull()
    late = (closed & (F.col("end_date") > F.col("due_date"))) | (~closed & (F.col("due_date") < ts(as_of)))
    return w.filter(late).select(
        "work_order_id", "product_id", "due_date", "end_date",
        F.when(closed, "closed_late").otherwise("open_overdue").alias("state"),
        days_between(F.col("due_date"), F.coalesce(F.col("end_date"), ts(as_of))).cast("int").alias("days_late"),
    )


ROUTING_COST_OVERRUNS_SQL = """
WITH r AS (SELECT DISTINCT * FROM work_order_routing)
SELECT location_id, CAST(year(actual_start_date) AS INTEGER) AS year, count(*) AS steps,
       count(actual_cost) AS steps_with_cost, CAST(sum(planned_cost) AS DECIMAL(29,4)) AS planned,
       CAST(sum(actual_cost) AS DECIMAL(29,4)) AS actual,
       count(*) FILTER (WHERE actual_cost > planned_cost) AS overrun_steps,
       CAST(coalesce(sum(CASE WHEN actual_cost > planned_cost THEN actual_cost - planned_cost END), 0) AS DECIMAL(30,4)) AS overrun_amount
FROM r GROUP BY 1, 2
"""


@report
def routing_cost_overruns(tables: Tables) -> DataFrame:
    """Steps, planned versus actual cost and overruns per location and year."""
    steps = routing_steps(tables, "location_id", "actual_start_date", "planned_cost", "actual_cost")
    over = F.col("actual_cost") > F.col("planned_cost")
    return steps.groupBy("location_id", F.year("actual_start_date").alias("year")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.count("actual_cost").alias("steps_with_cost"),
        F.sum("planned_cost").alias("planned"),
        F.sum("actual_cost").alias("actual"),
        F.count(F.when(over, 1)).alias("overrun_steps"),
        F.coalesce(F.sum(F.when(over, F.col("actual_cost") - F.col("planned_cost"))), F.lit(0)).cast("decimal(30,4)").alias("overrun_amount"),
    )


LOCATION_MONTHLY_HOURS_SQL = """
WITH r AS (SELECT DISTINCT * FROM work_order_routing)
SELECT location_id, CAST(date_trunc('month', actual_start_date) AS TIMESTAMP) AS month, count(*) AS steps,
       count(DISTINCT work_order_id) AS work_orders, CAST(sum(actual_resource_hrs) AS DECIMAL(19,4)) AS hours
FROM r GROUP BY 1, 2
"""


@report
def location_monthly_hours(tables: Tables) -> DataFrame:
    """Resource hours booked per production location and month."""
    steps = routing_steps(tables, "location_id", "actual_start_date", "actual_resource_hrs")
    return location_monthly_hours_of(steps)


def location_monthly_hours_of(steps: DataFrame) -> DataFrame:
    """Monthly hours over de-duplicated routing steps.

    Distinct work orders are counted by a second aggregation over
    (location, month, work order) partial results instead of a
    ``count(DISTINCT)`` beside the sums.
    """
    per_order = steps.groupBy(
        "location_id", month_start("actual_start_date").alias("month"), "work_order_id"
    ).agg(F.count(F.lit(1)).alias("steps"), F.sum("actual_resource_hrs").alias("hours"))
    return per_order.groupBy("location_id", "month").agg(
        F.sum("steps").alias("steps"),
        F.count(F.lit(1)).alias("work_orders"),
        F.sum("hours").cast("decimal(19,4)").alias("hours"),
    )


ROUTING_SCHEDULE_SLIP_SQL = """
WITH r AS (SELECT DISTINCT * FROM work_order_routing)
SELECT location_id, CAST(date_trunc('month', scheduled_start_date) AS TIMESTAMP) AS month, count(*) AS steps,
       avg(CAST(date_diff('day', CAST(scheduled_start_date AS DATE), CAST(actual_start_date AS DATE)) AS DOUBLE)) AS mean_start_slip_days,
       count(actual_end_date) AS finished_steps,
       count(*) FILTER (WHERE actual_end_date > scheduled_end_date) AS late_finishes,
       CASE WHEN count(actual_end_date) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE actual_end_date > scheduled_end_date) AS DOUBLE) / count(actual_end_date) END AS late_finish_share
FROM r GROUP BY 1, 2
"""


@report
def routing_schedule_slip(tables: Tables) -> DataFrame:
    """Per production location and scheduled month: start slip and late finishes of routing steps.

    Start slip is whole days from the scheduled to the actual start date;
    a step finishes late when its actual end is after its scheduled end.
    Unfinished steps count in ``steps`` but not in the finish figures.
    """
    steps = routing_steps(
        tables, "location_id", "scheduled_start_date", "scheduled_end_date", "actual_start_date", "actual_end_date"
    )
    late = F.col("actual_end_date") > F.col("scheduled_end_date")
    g = steps.groupBy("location_id", month_start("scheduled_start_date").alias("month")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(days_between("scheduled_start_date", "actual_start_date").cast("double")).alias("mean_start_slip_days"),
        F.count("actual_end_date").alias("finished_steps"),
        F.count(F.when(late, 1)).alias("late_finishes"),
    )
    return g.withColumn(
        "late_finish_share",
        F.when(F.col("finished_steps") != 0, F.col("late_finishes") / F.col("finished_steps")).cast("double"),
    )
