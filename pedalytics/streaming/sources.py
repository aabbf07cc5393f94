"""Streaming readers over the extract folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pedalytics.sources.schemas import SCHEMAS
from pedalytics.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one extract as a file stream with its declared schema.

    An extract stored as a folder of files is streamed file by file in
    arrival order; an extract stored as a single file is picked out of its
    data folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
