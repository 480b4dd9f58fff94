"""File-stream sources over the inventory tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tagflow.schemas import TABLES
from tagflow.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    A table kept as a folder is streamed as the folder; a table kept as one file is streamed
    from its parent folder, filtered to that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
