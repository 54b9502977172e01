"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.llm.common import WHITE_SPACE, ascii_lower


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _digest(key: Column) -> list[Column]:
    """128 bits of a line key, as two hashes with different seeds."""
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the ascending positions in ``dropped``.

    Joins the runs of lines between one dropped position and the next, so the
    work is linear in the number of lines.
    """
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    runs = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return F.flatten(F.transform(runs, lambda r: F.slice(lines, r["start"] + 1, r["end"] - r["start"])))


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    min_docs: int = 2,
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the first of them.

    Lines are compared by key: white space stripped at both ends and A-Z
    lower-cased. Keys under ``min_chars`` characters never count as repeated.
    The document with the smallest id keeps all its copies of a line.

    Returns doc_id, text (the lines that stay, joined by line feeds), n_lines
    (before dropping) and n_dropped, one row per input row. A NULL or empty
    text is one empty line. A NULL id never holds a line against a real id;
    rows that share an id keep the same lines. Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))
    long_enough = F.length("key") >= min_chars
    repeated = (
        rows.select("doc_id", F.explode(F.array_distinct(_line_keys(F.col("text")))).alias("key"))
        .where(long_enough)
        .select("doc_id", *_digest(F.col("key")))
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        rows.select("doc_id", "text_hash", F.posexplode(_line_keys(F.col("text"))).alias("position", "key"))
        .where(long_enough)
        .select("doc_id", "text_hash", "position", *_digest(F.col("key")))
        .join(repeated, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"), "dropped")
    )
    joined = rows.join(
        dropped,
        rows.doc_id.eqNullSafe(dropped.dropped_id) & (rows.text_hash == dropped.dropped_hash),
        "left",
    )
    # The one-element array binds the split lines to a name, so that they are split once a row.
    kept = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.struct(
            F.array_join(_without(lines, F.col("dropped")), "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
        ),
    )[0]
    untouched = F.struct(F.col("text"), (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), untouched).otherwise(kept).alias("kept"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    ).select("doc_id", "kept.text", "kept.n_lines", "n_dropped")
