"""Customer importance tiers by online spend."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

UNIMPORTANT = "Unimportant customer"
LOW = "Low importance customer"
VERY_IMPORTANT = "Very important customer"
VIP = "VIP customer"
TIER_NAMES = (UNIMPORTANT, LOW, VERY_IMPORTANT, VIP)
DEFAULT_BOUNDS = (1000, 2000, 3000)


def importance_tier(total: Column | str, bounds=DEFAULT_BOUNDS, null_is_vip: bool = False) -> Column:
    """Tier by inclusive upper bounds; above the last bound is VIP.

    With ``null_is_vip`` a NULL total falls through to VIP (the behavior of
    the original segmentation view); otherwise a NULL total has no tier.
    """
    total = F.col(total) if isinstance(total, str) else total
    low, mid, high = bounds
    tier = (
        F.when(total <= low, UNIMPORTANT)
        .when(total <= mid, LOW)
        .when(total <= high, VERY_IMPORTANT)
    )
    return tier.otherwise(VIP) if null_is_vip else tier.when(total > high, VIP)
