"""Access to the extracts as lazily read DataFrames.

A :class:`Tables` object maps a table name to a DataFrame read with its
declared schema from ``{data_dir}/{name}.parquet`` (a file or a folder of
files). Nothing is read until a report runs an action; each report only
references the columns it needs, so Parquet column pruning and predicate
pushdown apply to every scan.

Reports accept either a ``Tables`` object or ``(spark, data_dir)``; the
second form is what a scheduled job uses, the first lets tests and
notebooks substitute DataFrames built in memory.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from pedalytics.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one extract under a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a table registered in the session catalog, shaped to the declared schema.

    Columns are selected by name and cast to the declared types, so a
    catalog table with extra columns or wider types feeds the same plans.
    """
    table = spark.table(f"{database}.{name}")
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class Tables:
    """Name-to-DataFrame mapping over one data folder or catalog database.

    Tables are read from ``{data_dir}/{name}.parquet`` or, with
    ``database``, from the session catalog (``spark.table``). ``frames``
    overrides individual tables with ready DataFrames (used for hand-built
    inputs).

    Two optional materializations let reports skip repeated work on large
    data: ``current_orders_path`` points at the upserted current-orders
    table (see :func:`pedalytics.plans.history.write_current_orders`), so
    order versions are not resolved again and date filters reach the scan;
    ``distinct_lines_path`` points at order lines already stored once per
    line id (for example the output of the streaming de-duplication job),
    so reports skip the de-duplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        current_orders_path: str | None = None,
        database: str | None = None,
        distinct_lines_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.current_orders_path = current_orders_path
        self.distinct_lines_path = distinct_lines_path

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = read_catalog_table(self.spark, self.database, name)
            elif self.data_dir is not None:
                self._frames[name] = read_table(self.spark, table_path(self.data_dir, name), name)
            else:
                raise KeyError(f"table {name!r} was not supplied and no data folder or database is set")
        return self._frames[name]

    def register_views(self, names=None, prefix: str = "") -> list[str]:
        """Register extracts as session views (``{prefix}{name}``) for Spark SQL users."""
        registered = []
        for name in names or SCHEMAS:
            view = f"{prefix}{name}"
            self[name].createOrReplaceTempView(view)
            registered.append(view)
        return registered

    def path(self, name: str) -> str:
        if self.data_dir is None:
            raise KeyError("no data folder is set")
        return table_path(self.data_dir, name)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)


def as_tables(source, data_dir: str | None = None) -> Tables:
    if isinstance(source, Tables):
        return source
    return Tables(source, data_dir)


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report take ``(tables, ...)`` or ``(spark, data_dir, ...)``."""

    @functools.wraps(fn)
    def run(source, *args, **kwargs):
        if isinstance(source, Tables):
            return fn(source, *args, **kwargs)
        if not args:
            raise TypeError(f"{fn.__name__}() needs a data folder after the Spark session")
        return fn(Tables(source, args[0]), *args[1:], **kwargs)

    run.is_report = True
    return run
