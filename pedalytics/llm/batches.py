"""Bound what a task sends to Python at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(docs: DataFrame, rows: int = 1_000) -> DataFrame:
    """``docs`` as it is, after lowering the session's Arrow batches to ``rows`` rows.

    Spark counts rows and not bytes, and its default of 10,000 whole texts
    takes tens to hundreds of megabytes several times over: in the JVM's
    buffer, in Python's copy and in the strings made from it. The setting
    stays lowered, since Spark reads it when the result is computed. A
    session that already has smaller batches keeps them.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= rows:
        conf.set(BATCH_ROWS, rows)
    return docs
