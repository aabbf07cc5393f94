"""Filters and joins shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pedalytics.sources.tables import Tables

# Order statuses that never count as sales: rejected and cancelled.
EXCLUDED_STATUSES = (4, 6)


def not_excluded(status: str = "status", excluded=EXCLUDED_STATUSES, keep_null: bool = True) -> Column:
    """Status is not rejected/cancelled; a NULL status is kept unless ``keep_null`` is False."""
    c = F.col(status)
    kept = ~c.isin(*excluded)
    return (c.isNull() | kept) if keep_null else (c.isNotNull() & kept)


def in_store(flag: str = "online_order_flag") -> Column:
    """Placed in a store (a NULL flag is neither online nor in store)."""
    return F.col(flag) == F.lit(False)


def online(flag: str = "online_order_flag") -> Column:
    return F.col(flag) == F.lit(True)


def customer_stores(tables: Tables) -> DataFrame:
    """customer_id -> store_id, store_name for customers that are existing stores."""
    customers = tables["sales_customer"].select("customer_id", "store_id").filter(F.col("store_id").isNotNull())
    stores = tables["retail_store"].select(
        F.col("business_entity_id").alias("store_id"), F.col("name").alias("store_name")
    )
    return customers.join(stores, "store_id")


def customer_persons(tables: Tables) -> DataFrame:
    """customer_id -> the person record behind an individual customer (inner)."""
    customers = tables["sales_customer"].select("customer_id", "person_id").filter(F.col("person_id").isNotNull())
    persons = tables["person"].select(
        F.col("business_entity_id").alias("person_id"), "title", "first_name", "last_name"
    )
    return customers.join(persons, "person_id")
