"""Reusable DataFrame operators."""

from pedalytics.operators.appended import append_new, read_appended
from pedalytics.operators.bridge import explode_ids
from pedalytics.operators.lineage import checkpointed
from pedalytics.operators.versions import (
    current_orders, distinct_copies, latest_versions, merge_latest_orders, order_lines, routing_steps, stored_current_orders,
)

__all__ = [
    "append_new", "checkpointed", "current_orders", "distinct_copies", "explode_ids", "latest_versions",
    "merge_latest_orders", "order_lines", "read_appended", "routing_steps", "stored_current_orders",
]
