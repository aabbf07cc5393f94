"""Peak load of production locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from pedalytics.functions.periods import month_start
from pedalytics.operators.versions import routing_steps
from pedalytics.sources.tables import Tables, report

LOCATION_PEAK_LOAD_SQL = """
WITH steps AS (
  SELECT location_id, actual_start_date AS a, coalesce(actual_end_date, scheduled_end_date) AS b
  FROM (SELECT DISTINCT * FROM work_order_routing) WHERE coalesce(actual_end_date, scheduled_end_date) > actual_start_date),
parts AS (
  SELECT location_id, m.month, greatest(a, m.month) AS a, least(b, m.month + INTERVAL 1 MONTH) AS b
  FROM steps, LATERAL (SELECT unnest(generate_series(date_trunc('month', a)::TIMESTAMP, b - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS month) m),
load AS (
  SELECT p.location_id, p.month, p.a, count(*) AS steps
  FROM (SELECT DISTINCT location_id, month, a FROM parts) p JOIN parts q ON q.location_id = p.location_id AND q.month = p.month AND q.a <= p.a AND q.b > p.a
  GROUP BY 1, 2, 3)
SELECT location_id, month, max(steps) AS peak_steps, arg_max(a, (steps, -epoch_us(a))) AS peak_start FROM load GROUP BY 1, 2
"""


@report
def location_peak_load(tables: Tables) -> DataFrame:
    """Most manufacturing steps in work at once, per location and month, and when that was first reached.

    A step is cut at the ends of months, so a month starts with the steps
    that are still in work from before. Starts count one up and ends one
    down. The load at a moment is the sum of the days before it in the month
    plus a running total within the day, so a busy location spreads over as
    many tasks as it has days.
    """
    end = F.coalesce("actual_end_date", "scheduled_end_date").alias("end")
    steps = routing_steps(tables, "location_id", "actual_start_date", "actual_end_date", "scheduled_end_date").select("location_id", F.col("actual_start_date").alias("start"), end)
    last = F.col("end") - F.expr("INTERVAL 1 MICROSECOND")
    month = F.explode(F.sequence(month_start("start").cast("date"), month_start(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    parts = steps.filter("end > start").withColumn("month", month).withColumn("month", F.col("month").cast("timestamp_ntz"))
    next_month = F.add_months(F.col("month").cast("date"), 1).cast("timestamp_ntz")
    starts = F.struct(F.greatest("start", "month").alias("moment"), F.lit(1).alias("change"))
    ends = F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"))
    changes = F.when(F.col("end") < next_month, F.array(starts, ends)).otherwise(F.array(starts))
    events = parts.select("location_id", "month", F.explode(changes).alias("at")).groupBy("location_id", "month", "at.moment").agg(F.sum("at.change").alias("change"))
    events = events.withColumn("day", F.col("moment").cast("date"))
    earlier = Window.partitionBy("location_id", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("location_id", "month", "day").agg(F.sum("change").alias("change"))
    days = days.select("location_id", "month", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("location_id", "month", "day").orderBy("moment")
    load = F.col("before") + F.sum("change").over(within)
    loads = events.join(days, ["location_id", "month", "day"]).select("location_id", "month", F.struct((-load).alias("load"), "moment").alias("at"))
    return loads.groupBy("location_id", "month").agg(F.min("at").alias("peak")).select(
        "location_id", "month", (-F.col("peak.load")).alias("peak_steps"), F.col("peak.moment").alias("peak_start")
    )
