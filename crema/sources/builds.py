"""Tables that are rebuilt while others read them.

Every build of a table gets a folder of its own, and readers take the newest
complete one. A frame that reads an older build therefore goes on working, and
a build that stopped half-way is never seen. Nothing here deletes a build; drop
old ones on whatever schedule the readers allow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_build(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete build of ``table``, or None if there is none."""
    pattern, files = _hadoop_path(spark, f"{table}/build-*/_SUCCESS")
    done = [status.getPath().getParent() for status in files.globStatus(pattern) or []]
    return max(done, key=lambda folder: folder.getName()).toString() if done else None


def new_build(spark: SparkSession, table: str) -> str:
    """A folder for the next build of ``table``. It counts once a Spark writer has completed in it."""
    last = latest_build(spark, table)
    number = int(last.rsplit("/build-", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{table}/build-{number:09d}-{uuid.uuid4().hex[:8]}"


def write_build(df: DataFrame, table: str) -> str:
    """Store ``df`` as the newest build of ``table``; returns its folder."""
    folder = new_build(df.sparkSession, table)
    df.write.parquet(folder)
    return folder
