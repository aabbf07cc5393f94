"""Resolve raw extracts into their current, de-duplicated form.

The order header extract holds every version of an order (plus exact
repeats); nearly every sales report works on each order's latest version.
The detail and routing extracts contain exact re-deliveries of rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from pedalytics.operators.appended import read_appended, within_range
from pedalytics.sources.schemas import ORDER_HEADER
from pedalytics.sources.tables import Tables, read_table

ORDER_KEY = "sales_order_id"
ORDER_VERSION = "revision_number"


def latest_versions(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """Keep, per key, the row with the highest ``version``.

    Written as ``row_number() = 1`` so Spark plans a partial group limit on
    the map side: each task keeps only its best row per key before the
    shuffle, so a key with very many versions (or copies) never sends more
    than one row per task across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


# Marks stored order versions that replaced an older stored one.
REPLACES = "replaces_stored"
STORED_ORDERS = T.StructType(ORDER_HEADER.fields + [T.StructField(REPLACES, T.BooleanType())])


def merge_latest_orders(updates: DataFrame, path: str) -> None:
    """Upsert order versions into the current-orders table at ``path``.

    A version is appended if it is newer than the stored one; an older or
    equal one changes nothing. So the same input can be applied again, and
    inputs in pieces and in any order lead to the same table.
    """
    stored = within_range(read_appended(updates.sparkSession, path, STORED_ORDERS), updates, ORDER_KEY)
    known = stored.groupBy(ORDER_KEY).agg(F.max(ORDER_VERSION).alias("stored_version"))
    incoming = latest_versions(updates.select(*ORDER_HEADER.fieldNames()), ORDER_KEY, ORDER_VERSION)
    newer = incoming.join(known, ORDER_KEY, "left").filter(
        F.col("stored_version").isNull() | (F.col(ORDER_VERSION) > F.col("stored_version"))
    )
    rows = newer.select(*ORDER_HEADER.fieldNames(), F.col("stored_version").isNotNull().alias(REPLACES))
    rows.write.mode("append").parquet(path)


def stored_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The current-orders table: stored versions that no newer one replaced.

    Only versions marked as replacing another can be the newer one, so the
    anti-join compares with few rows, and a report's own filters still reach
    the scan.
    """
    stored = read_appended(spark, path, STORED_ORDERS)
    newer = stored.filter(REPLACES).select(F.col(ORDER_KEY).alias("newer_order"), F.col(ORDER_VERSION).alias("newer_version"))
    replaced = (F.col(ORDER_KEY) == F.col("newer_order")) & (F.col(ORDER_VERSION) < F.col("newer_version"))
    return stored.join(newer, replaced, "left_anti").select(*ORDER_HEADER.fieldNames())


def current_orders(tables: Tables) -> DataFrame:
    """Each order's latest version (exact repeats count once).

    Reads the materialized current-orders table when the ``Tables`` object
    names one, otherwise resolves versions from the raw extract.
    """
    if tables.current_orders_path:
        return stored_current_orders(tables.spark, tables.current_orders_path)
    return latest_versions(tables["order_header"], ORDER_KEY, ORDER_VERSION)


def distinct_copies(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop exact re-deliveries, keeping only ``columns``.

    Copies of a row agree on every column, so de-duplicating the projected
    columns (which must include the row's identifying key) is the same as
    de-duplicating whole rows, and it is a plain hash aggregate over the
    few columns a report needs.
    """
    return df.select(*columns).distinct()


def order_lines(tables: Tables, *columns: str, of_orders: DataFrame | None = None) -> DataFrame:
    """Distinct order lines with the requested columns (id always included).

    ``of_orders``, a few rows with ``sales_order_id``, restricts the lines to
    those orders before copies are dropped, so no other line is shuffled.

    Reads the already de-duplicated lines when the ``Tables`` object names
    them, otherwise drops re-delivered copies from the raw extract.
    """
    cols = ["sales_order_detail_id"] + [c for c in columns if c != "sales_order_detail_id"]
    if tables.distinct_lines_path:
        lines = read_table(tables.spark, tables.distinct_lines_path, "order_detail")
    else:
        lines = tables["order_detail"]
    if of_orders is not None:
        lines = lines.join(F.broadcast(of_orders.select(ORDER_KEY)), ORDER_KEY, "left_semi")
    return lines.select(*cols) if tables.distinct_lines_path else distinct_copies(lines, cols)


def routing_steps(tables: Tables, *columns: str) -> DataFrame:
    """Distinct routing steps with the requested columns (keys always included)."""
    keys = ["work_order_id", "operation_sequence"]
    return distinct_copies(tables["work_order_routing"], keys + [c for c in columns if c not in keys])
