"""Calendar periods as half-open ranges on a timestamp column.

``year(c) = y`` cannot be pushed into a Parquet scan, but a range on the
raw column can, so every period filter here is written as a range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F


def ts(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal (no time zone is involved)."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def year_range(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def quarter_range(year: int, quarter: int) -> tuple[dt.datetime, dt.datetime]:
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1-4, got {quarter}")
    start = dt.datetime(year, 3 * quarter - 2, 1)
    end = dt.datetime(year + 1, 1, 1) if quarter == 4 else dt.datetime(year, 3 * quarter + 1, 1)
    return start, end


def between_half_open(c: Column | str, start, end) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= ts(start)) & (c < ts(end))


def in_year(c: Column | str, year: int) -> Column:
    return between_half_open(c, *year_range(year))


def in_quarter(c: Column | str, year: int, quarter: int) -> Column:
    return between_half_open(c, *quarter_range(year, quarter))


def month_start(c: Column | str) -> Column:
    """First day of the month at midnight, as TIMESTAMP_NTZ."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month").cast("timestamp_ntz")


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive quarter number, so the next quarter is ``index + 1``."""
    return year * 4 + quarter - 1


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from the date of ``start`` to the date of ``end``."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.datediff(end.cast("date"), start.cast("date"))
