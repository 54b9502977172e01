"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.sources.sinks import output_root

# ASCII white space: the space and the control characters 9 to 13.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later reads start from the stored rows, so they survive a lost executor and
    do not repeat the work.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(output_root(df.sparkSession))
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def running_total(rows: DataFrame, group: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row of its group.

    Rows are ordered by ``chunk``, then ``order``. Only one chunk of a group is
    ever sorted together; the chunks' own totals are summed apart, so a group
    that holds most rows still spreads over as many tasks as it has chunks.
    """
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, chunk)
        .agg(F.sum(value).alias("_chunk_total"))
        .select(group, chunk, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, [group, chunk])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_offset", "_inside")
    )
