"""Column-level building blocks shared by the reports."""

from pedalytics.functions.geo import globe_section, globe_section_legacy, register_globe_section_legacy
from pedalytics.functions.money import money, money_four_digits, money_two_digits
from pedalytics.functions.periods import in_quarter, in_year, month_start, quarter_range, year_range
from pedalytics.functions.text import equals_ignore_case, last_space_first
from pedalytics.functions.tiers import importance_tier

__all__ = [
    "equals_ignore_case", "globe_section", "globe_section_legacy", "importance_tier",
    "in_quarter", "in_year", "last_space_first", "money", "money_four_digits",
    "money_two_digits", "month_start", "quarter_range", "register_globe_section_legacy",
    "year_range",
]
