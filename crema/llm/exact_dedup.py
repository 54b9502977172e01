"""Exact de-duplication that takes frequent texts out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.common import stored


def resolve_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", support: float = 0.002
) -> DataFrame:
    """Say for every document which of its identical copies stays: the largest id.

    A Misra-Gries pass proposes the digests that may hold at least ``support``
    of all rows. At most 1 / ``support`` of them can, so their exact counts are
    small enough to broadcast, and their copies are settled where they are
    read. Only the other digests are shuffled, and none of them is frequent.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per
    input row. A NULL text counts as empty. A NULL id stays only where no copy
    has an id; rows that repeat both id and text get the same answer. Other
    columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
        )
    )
    proposed = rows.stat.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    totals = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = stored(
        rows.join(F.broadcast(proposed), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(*totals)
        .where(F.col("group_size") >= F.lit(support) * F.lit(rows.count()))
    )
    frequent = rows.join(F.broadcast(winners), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    others = rows.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256",
        "doc_id",
        F.max("doc_id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
    )
    return frequent.unionByName(others).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
