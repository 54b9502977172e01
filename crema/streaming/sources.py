"""Streaming reads of the raw tables.

A file stream source watches a folder (or a glob). Tables stored as a folder
of Parquet files are watched as that folder; a table stored as one file is
watched through a glob that matches exactly that file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crema.sources.tables import SCHEMAS, table_path


def stream_path(base: str, name: str, fmt: str = "parquet") -> str:
    path = table_path(base, name, fmt)
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession,
    base: str,
    name: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_path(base, name, fmt))
