"""Plain Parquet tables that only grow: jobs append rows that are not stored yet, and readers resolve them.

Nothing is rewritten or deleted, and each append is one Spark write. A job
that failed halfway is run again with the same input: it finds the rows it
had already written and adds the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows appended so far; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new(rows: DataFrame, stored: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` are not in ``stored``; null equals null."""
    seen = stored.select(*[F.col(k).alias(f"stored_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in keys])
    rows.join(seen, same, "left_anti").write.mode("append").parquet(path)


def within_range(stored: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Stored rows between the lowest and highest ``key`` of ``rows``.

    Ids grow with time, so the files of one append hold neighbouring ids and
    the bounds let the scan skip most files.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    return stored.filter(F.col(key).between(F.lit(low), F.lit(high)))
