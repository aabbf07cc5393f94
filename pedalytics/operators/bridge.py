"""Flatten id lists stored on catalog rows into bridge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def explode_ids(df: DataFrame, list_col: str, id_name: str, *keep: str) -> DataFrame:
    """One row per distinct (kept columns, element of ``list_col``).

    Empty or NULL lists contribute nothing; an id repeated within one list
    gives one row.
    """
    return df.select(*keep, F.explode(list_col).alias(id_name)).distinct()
