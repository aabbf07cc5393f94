"""Text comparison and person-name display helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def equals_ignore_case(c: Column | str, value: str, trim: bool = False) -> Column:
    """Case-insensitive equality with a literal (optionally ignoring outer spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    if trim:
        return F.lower(F.trim(c)) == value.strip().lower()
    return F.lower(c) == value.lower()


def concat_nulls_empty(*parts: Column) -> Column:
    """Concatenate, treating NULL parts as empty strings."""
    return F.concat_ws("", *parts)


def last_space_first(last: Column, first: Column) -> Column:
    """``'Last First'`` with NULL parts as empty."""
    return concat_nulls_empty(last, F.lit(" "), first)


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)
