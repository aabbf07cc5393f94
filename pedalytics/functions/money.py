"""Money display formats.

All three round half away from zero to cents first (Spark's ``round`` on a
decimal), so the half-even rounding inside ``format_number`` never applies.
A NULL amount stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Display patterns: grouped thousands with cents; at least two integer
# digits without separators; at least four integer digits with separators.
GROUPED = 2
TWO_DIGITS = "00.00"
FOUR_DIGITS = "0,000.00"


def cents(c: Column | str) -> Column:
    """Round to two decimals, half away from zero."""
    return F.round(c, 2)


def money(c: Column | str) -> Column:
    """``418802.4507`` -> ``'418,802.45$'``; negative amounts keep ``-``."""
    return F.concat(F.format_number(cents(c), GROUPED), F.lit("$"))


def money_pattern(c: Column | str, pattern: str) -> Column:
    """Format with a fixed digit pattern, then add ``$``.

    ``money_pattern(5.5, TWO_DIGITS)`` gives ``'05.50$'`` and
    ``money_pattern(10, FOUR_DIGITS)`` gives ``'0,010.00$'``.
    """
    return F.concat(F.call_function("format_number", cents(c), F.lit(pattern)), F.lit("$"))


def money_two_digits(c: Column | str) -> Column:
    return money_pattern(c, TWO_DIGITS)


def money_four_digits(c: Column | str) -> Column:
    return money_pattern(c, FOUR_DIGITS)
