"""Materialize intermediate results so later steps do not recompute them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pedalytics.session import checkpoint_root


def checkpointed(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder and read it back.

    Used for results that several branches of a plan read (a chosen order,
    per-customer quarterly tiers, per-store history): without it, each
    branch would recompute the expensive input behind them (for example
    resolving every order's current version). Writing Parquet rather than
    a serialized RDD checkpoint keeps the copy columnar and compressed, and
    the read-back gets column pruning. The folder comes from
    ``spark.checkpoint.dir`` and is new for every call.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/pedalytics/intermediate/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
