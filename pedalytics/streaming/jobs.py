"""Structured Streaming jobs over the extracts read as file streams.

Every job keeps its progress in a checkpoint folder and writes to tables
under a work folder; both should live on shared storage (by default under
``spark.checkpoint.dir``). A stopped job restarted with the same folders
resumes from its checkpoint: sources replay exactly the unfinished batch,
which adds only the rows it had not written yet, so no row is lost or
counted twice. Result tables are plain Parquet that only grows.

Each ``start_*`` function returns the running :class:`StreamingQuery`; the
function of the same name without the prefix runs the stream over all
available input (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from pedalytics.functions.periods import month_start
from pedalytics.functions.tiers import DEFAULT_BOUNDS, importance_tier
from pedalytics.operators.appended import append_new, read_appended, within_range
from pedalytics.operators.versions import latest_versions, merge_latest_orders, stored_current_orders
from pedalytics.plans import customers as _customers, history as _history, production as _production, stores as _stores
from pedalytics.plans.common import EXCLUDED_STATUSES, customer_persons, customer_stores, in_store, not_excluded, online
from pedalytics.plans.production import scrap_losses_by_reason_year_of
from pedalytics.session import checkpoint_root
from pedalytics.sources.schemas import ORDER_DETAIL
from pedalytics.sources.tables import Tables
from pedalytics.streaming.revisions import BATCH, ROWS, RevisedSums
from pedalytics.streaming.sources import stream_table

# Reference SQL of each stream's final table: once all input is consumed it
# equals the batch report computed over the same extract.
STREAMING_CURRENT_ORDERS_SQL = _history.CURRENT_ORDERS_SQL
STREAMING_STORE_SALES_SQL = _stores.STORE_SALES_BY_YEAR_SQL
STREAMING_WEB_SEGMENTS_SQL = _customers.WEB_CUSTOMER_TIERS_BY_QUARTER_SQL
STREAMING_SCRAP_LOSSES_SQL = _production.SCRAP_LOSSES_BY_REASON_YEAR_SQL
STREAMING_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM order_detail"
STREAMING_ROUTING_HOURS_SQL = _production.LOCATION_MONTHLY_HOURS_SQL


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/pedalytics/{job}/{uuid.uuid4().hex}"


def _start(stream: DataFrame, work_dir: str, available_now: bool, process, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a stream started with ``available_now=True``; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---------------------------------------------------------------- current orders

def start_current_orders(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Upsert each header micro-batch into the current-orders table (``{work_dir}/current_orders``)."""
    stream = stream_table(spark, data_dir, "order_header", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_latest_orders(batch, f"{work_dir}/current_orders")

    return _start(stream, work_dir, available_now, process)


def streaming_current_orders(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Maintain the current-orders table from the header stream; returns the table."""
    work_dir = work_dir or new_work_dir(spark, "current_orders")
    run_until_done(start_current_orders(spark, data_dir, work_dir))
    return stored_current_orders(spark, f"{work_dir}/current_orders")


# ---------------------------------------------------------------- store sales

def _store_sales(work_dir: str) -> RevisedSums:
    groups = [T.StructField("store_id", T.LongType()), T.StructField("year", T.IntegerType())]
    return RevisedSums(f"{work_dir}/store_sales", groups, ["total_due"])


def start_store_sales(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Keep yearly in-store sales per store current, retracting revised orders."""
    stores = customer_stores(Tables(spark, data_dir)).select("customer_id", "store_id")

    def contribution_of(orders: DataFrame) -> DataFrame:
        kept = orders.filter(in_store() & not_excluded(keep_null=False))
        return kept.join(stores, "customer_id").select(
            "sales_order_id", "store_id", F.year("order_date").alias("year"), "total_due"
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_sales(work_dir).apply(batch, batch_id, contribution_of)

    return _start(stream_table(spark, data_dir, "order_header", max_files_per_trigger), work_dir, available_now, process)


def read_store_sales(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """The maintained store sales with store names, in the batch report's columns."""
    names = customer_stores(Tables(spark, data_dir)).select("store_id", "store_name").distinct()
    return _store_sales(work_dir).read(spark).join(names, "store_id").select(
        "store_id", "store_name", "year", F.col(ROWS).alias("order_count"), F.col("total_due").cast("decimal(29,4)").alias("sales")
    )


def streaming_store_sales(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "store_sales")
    run_until_done(start_store_sales(spark, data_dir, work_dir))
    return read_store_sales(spark, data_dir, work_dir)


# ---------------------------------------------------------------- web segments

WEB_KEYS = ["customer_id", "year", "quarter"]


def _web_spend(work_dir: str) -> RevisedSums:
    groups = [T.StructField(k, t) for k, t in zip(WEB_KEYS, (T.LongType(), T.IntegerType(), T.IntegerType()))]
    return RevisedSums(f"{work_dir}/web_spend", groups, ["sub_total"])


def start_web_segments(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Keep each web customer's quarterly online spend current."""
    persons = customer_persons(Tables(spark, data_dir)).select("customer_id")

    def contribution_of(orders: DataFrame) -> DataFrame:
        return orders.filter(online()).join(persons, "customer_id").select(
            "sales_order_id", "customer_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
            "sub_total",
        )

    def process(batch: DataFrame, batch_id: int) -> None:
        _web_spend(work_dir).apply(batch, batch_id, contribution_of)

    return _start(stream_table(spark, data_dir, "order_header", max_files_per_trigger), work_dir, available_now, process)


def read_web_tiers(spark: SparkSession, work_dir: str, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Quarterly online spend and tier per web customer from the maintained sums."""
    total = F.col("sub_total").cast("decimal(29,4)").alias("total")
    return _web_spend(work_dir).read(spark).select(*WEB_KEYS, total).withColumn("tier", importance_tier("total", bounds))


def streaming_web_segments(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "web_segments")
    run_until_done(start_web_segments(spark, data_dir, work_dir))
    return read_web_tiers(spark, work_dir)


# ---------------------------------------------------------------- scrap losses

SCRAP_KEYS = ["scrap_reason_id", "year"]
SCRAP = T.StructType([
    T.StructField("scrap_reason_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("scrap_reason", T.StringType()), T.StructField("quantity", T.LongType()),
    T.StructField("loss", T.DecimalType(38, 4)), T.StructField("lost_profit", T.DecimalType(38, 4)),
    T.StructField(BATCH, T.LongType()),
])


def start_scrap_losses(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Stateful streaming aggregate of scrap per reason and year (product joined as a static table).

    The aggregate runs in update mode: each batch emits the complete new
    values of the groups it changed. They are appended with the batch id,
    and readers take the latest of each group. Group state lives in the
    checkpoint.
    """
    products = Tables(spark, data_dir)["product"].select(
        "product_id", F.col("name").alias("product_name"), "standard_cost", "list_price"
    )
    orders = stream_table(spark, data_dir, "work_order", max_files_per_trigger).filter(F.col("scrap_reason_id").isNotNull())
    aggregated = scrap_losses_by_reason_year_of(orders.join(products, "product_id"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).select(*SCRAP.fieldNames())
        rows.write.mode("append").parquet(f"{work_dir}/scrap_losses")

    return _start(aggregated, work_dir, available_now, process, output_mode="update")


def read_scrap_losses(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest values of every reason and year."""
    return latest_versions(read_appended(spark, f"{work_dir}/scrap_losses", SCRAP), SCRAP_KEYS, BATCH).drop(BATCH)


def streaming_scrap_losses(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "scrap_losses")
    run_until_done(start_scrap_losses(spark, data_dir, work_dir))
    return read_scrap_losses(spark, work_dir)


# ---------------------------------------------------------------- line de-duplication

def start_line_dedup(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Append each order line once to ``{work_dir}/lines``.

    Seen line ids are kept in the streaming de-duplication state (in the
    checkpoint), so a copy arriving days later is dropped; the Parquet sink
    commits each batch's files atomically through its metadata log.
    """
    lines = stream_table(spark, data_dir, "order_detail", max_files_per_trigger).dropDuplicates(["sales_order_detail_id"])
    writer = (
        lines.writeStream.format("parquet")
        .option("path", f"{work_dir}/lines")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_line_dedup(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "line_dedup")
    run_until_done(start_line_dedup(spark, data_dir, work_dir))
    return spark.read.schema(ORDER_DETAIL).parquet(f"{work_dir}/lines")


# ---------------------------------------------------------------- routing hours

HOUR_KEYS = ["location_id", "month"]
STEP_KEYS = ["work_order_id", "operation_sequence"]
STEPS = T.StructType([
    T.StructField(BATCH, T.LongType()), T.StructField("work_order_id", T.LongType()),
    T.StructField("operation_sequence", T.IntegerType()), T.StructField("location_id", T.LongType()),
    T.StructField("month", T.TimestampNTZType()), T.StructField("actual_resource_hrs", T.DecimalType(19, 4)),
])
HOURS = T.StructType([
    T.StructField(BATCH, T.LongType()), T.StructField("location_id", T.LongType()), T.StructField("month", T.TimestampNTZType()),
    T.StructField("steps", T.LongType()), T.StructField("work_orders", T.LongType()), T.StructField("hours", T.DecimalType(38, 4)),
])


def start_routing_hours(spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None) -> StreamingQuery:
    """Accumulate booked hours per location and month, counting each step once.

    Re-delivered steps are dropped by streaming de-duplication on the step
    key (seen keys live in the checkpointed state store). Each batch stores
    its new steps and then what they add to every location and month. A work
    order counts there in the batch that first brings one of its steps.
    """
    steps = (
        stream_table(spark, data_dir, "work_order_routing", max_files_per_trigger)
        .dropDuplicates(STEP_KEYS)
        .select(*STEP_KEYS, "location_id", month_start("actual_start_date").alias("month"), "actual_resource_hrs")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        add_routing_steps(batch, batch_id, work_dir)

    return _start(steps, work_dir, available_now, process)


def add_routing_steps(batch: DataFrame, batch_id: int, work_dir: str) -> None:
    """Store a micro-batch of new steps and what they add per location and month."""
    session, this_batch = batch.sparkSession, F.col(BATCH) == batch_id
    steps_path, hours_path = f"{work_dir}/steps", f"{work_dir}/location_hours"
    rows = batch.select(F.lit(batch_id).cast("long").alias(BATCH), *STEPS.fieldNames()[1:])
    append_new(rows, read_appended(session, steps_path, STEPS).filter(this_batch), steps_path, STEP_KEYS)

    stored = read_appended(session, steps_path, STEPS)
    added = stored.filter(this_batch)
    known = within_range(stored.filter(F.col(BATCH) < batch_id), added, "work_order_id")
    triple = [*HOUR_KEYS, "work_order_id"]
    known = known.select(*[F.col(k).alias(f"known_{k}") for k in triple]).distinct().withColumn("known", F.lit(True))
    per_order = added.groupBy(*triple).agg(F.count(F.lit(1)).alias("steps"), F.sum("actual_resource_hrs").alias("hours"))
    changes = per_order.join(known, [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in triple], "left").groupBy(*HOUR_KEYS).agg(
        F.sum("steps").alias("steps"), F.count(F.when(F.col("known").isNull(), F.col("work_order_id"))).alias("work_orders"),
        F.sum("hours").cast("decimal(38,4)").alias("hours"),
    )
    changes = changes.select(F.lit(batch_id).cast("long").alias(BATCH), *HOURS.fieldNames()[1:])
    append_new(changes, read_appended(session, hours_path, HOURS).filter(this_batch), hours_path, HOUR_KEYS)


def read_location_hours(spark: SparkSession, work_dir: str) -> DataFrame:
    """Steps, work orders and hours so far per location and month."""
    changes = read_appended(spark, f"{work_dir}/location_hours", HOURS)
    return changes.groupBy(*HOUR_KEYS).agg(
        F.sum("steps").alias("steps"), F.sum("work_orders").alias("work_orders"), F.sum("hours").cast("decimal(19,4)").alias("hours")
    )


def streaming_routing_hours(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "routing_hours")
    run_until_done(start_routing_hours(spark, data_dir, work_dir))
    return read_location_hours(spark, work_dir)


# ---------------------------------------------------------------- daily territory sales

DAILY = T.StructType([
    T.StructField("territory_id", T.LongType()), T.StructField("day", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()), T.StructField("total_due_sum", T.DecimalType(29, 4)),
])


def _wall_clock_seconds(ts):
    """Seconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock time (fractions dropped)."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def start_daily_territory_sales(
    spark, data_dir, work_dir, available_now=True, max_files_per_trigger=None, lateness: str = "30 days"
) -> StreamingQuery:
    """Daily order count and total due per territory by order date, excluding rejected and cancelled orders.

    Two chained event-time aggregations, both closed by the watermark
    (which trails the latest order date seen by ``lateness``):

    1. per (day, order): the order's latest revision seen, by ``max_by``
       over the revision number, whatever the arrival order;
    2. per (day, territory of that revision): kept orders and their total due.

    A day is written once the watermark passes its end; rows for a day that
    is already closed are dropped as too late. All state is JVM-side and
    checkpointed.
    """
    stream = stream_table(spark, data_dir, "order_header", max_files_per_trigger)
    # Wall-clock order dates become instants whose UTC rendering is the same
    # wall clock (computed from calendar fields, so the session time zone
    # plays no part); one-day windows then start at wall-clock midnight.
    events = stream.select(
        "sales_order_id", "revision_number", "territory_id", "status", "total_due",
        F.timestamp_seconds(_wall_clock_seconds(F.col("order_date"))).alias("event_time"),
    ).withWatermark("event_time", lateness)
    per_order = events.groupBy(F.window("event_time", "1 day").alias("day"), "sales_order_id").agg(
        F.max_by(F.struct("territory_id", "status", "total_due"), "revision_number").alias("latest")
    )
    kept = F.col("latest.status").isNull() | ~F.col("latest.status").isin(*EXCLUDED_STATUSES)
    daily = per_order.groupBy("day", F.col("latest.territory_id").alias("territory_id")).agg(
        F.count(F.when(kept, 1)).alias("orders"),
        F.sum(F.when(kept, F.col("latest.total_due"))).cast("decimal(29,4)").alias("total_due_sum"),
    )
    day_start = F.date_add(F.lit("1970-01-01").cast("date"), (F.unix_seconds(F.col("day.start")) / 86400).cast("int"))
    out = daily.select("territory_id", day_start.cast("timestamp_ntz").alias("day"), "orders", "total_due_sum")
    writer = (
        out.writeStream.format("parquet")
        .option("path", f"{work_dir}/daily_territory_sales")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streaming_daily_territory_sales(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed days of daily territory sales after consuming all available input."""
    work_dir = work_dir or new_work_dir(spark, "daily_territory_sales")
    run_until_done(start_daily_territory_sales(spark, data_dir, work_dir))
    return spark.read.schema(DAILY).parquet(f"{work_dir}/daily_territory_sales")
