"""Mixing of sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.common import WORD_PATTERN, running_total, stored
from crema.operators.common import bounded_broadcast

# Rows that one chunk of a running total holds, on average for documents and at most for slots.
CHUNK_ROWS = 50_000
# Multiples of 2^32 / golden ratio, modulo 2^32, fill the range evenly.
GOLDEN_STEP = 2_654_435_769
POINTS = 1 << 32
# Slots added to every source, more than the schedule's points can be off by.
SPARE_SLOTS = 32
LOOKUP_CELLS = 4096


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by name with NULL last, the weights in turn."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(number, len(weights)) + 1))


def source_targets(sources: DataFrame, *, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``: each source's part of ``share`` of all words, by ``weight``.

    A target stops at ``max_repeats`` times its source's size, and what is over
    goes to the others by weight. With sources in order of limit over weight,
    the level that fills the budget is the highest of "words left over weights
    left"; every target is the smaller of its limit and that level times its
    weight. Works on one row per source.
    """
    limit = (F.col("source_size") * max_repeats).cast("double")
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", left / weights_left)
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
        .drop("level")
    )


def _slots(sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: one row per slot with its source and its rank among that source's slots."""
    shares = sources.where(F.col("n_slots") > 0).withColumn("_room", F.col("n_slots") + SPARE_SLOTS)
    n_points = shares.agg(F.sum("_room")).first()[0] or 0
    upto = F.sum("_room").over(Window.orderBy("source_no"))
    point_at = lambda slots: F.floor(slots * (POINTS / max(n_points, 1))).cast("long")
    cell_size = POINTS // LOOKUP_CELLS
    # A source's stretch of the point range, listed under every cell it touches, so that points find it by an equal key.
    stretches = (
        shares.select("source_no", point_at(upto - F.col("_room")).alias("low"), point_at(upto).alias("high"))
        .where("low < high")
        .withColumn("cell", F.explode(F.sequence(F.expr(f"low div {cell_size}"), F.expr(f"(high - 1) div {cell_size}"))))
    )
    points = sources.sparkSession.range(n_points).select(
        F.col("id").alias("slot"),
        (F.pmod("id", F.lit(1 << 31)) * F.lit(GOLDEN_STEP)).bitwiseAND(F.lit(POINTS - 1)).alias("point"),
        F.expr(f"id div {CHUNK_ROWS}").alias("chunk"),
        F.lit(1).alias("one"),
    )
    placed = (
        points.withColumn("cell", F.expr(f"point div {cell_size}"))
        .join(bounded_broadcast(stretches), "cell")
        .where("point >= low and point < high")
        .select("source_no", "chunk", "slot", "one")
    )
    return running_total(placed, "source_no", "chunk", ["slot"], "one", "rank").select("source_no", "slot", "rank")


def mix_sources(
    docs: DataFrame,
    weights=cycling_weights,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 256,
) -> DataFrame:
    """Mix the sources towards target weights; say how many words of each document are taken.

    ``weights`` gets one row per source and adds a positive ``weight``. Each
    source's documents are laid end to end in a fixed shuffled order and cut
    into blocks of ``block_words`` words. Golden-ratio points, mapped through
    the cumulative targets, name the source of each slot of the mix, and a
    source's slots take its blocks in turn, starting over at the end. The last
    slot is cut where the target is reached.

    Returns doc_id, source, size (words), source_size, target, taken (words,
    repeats counted) and slots (those that take from the document, in order),
    one row per input row. NULL is a source of its own; a text without words
    has size 0 and is never taken. Other columns are ignored. The order depends
    on ids and sizes only, so reruns agree.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        )
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(by_name))
    sources = source_targets(weights(sources), share=share, max_repeats=max_repeats)
    whole = F.expr("floor(target / source_size)")
    last_words = F.round(F.col("target")).cast("long") - F.col("whole_rounds") * F.col("source_size")
    sources = stored(
        sources.withColumn("n_blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("whole_rounds", F.when(F.col("source_size") > 0, whole).otherwise(0).cast("long"))
        .withColumn("last_words", last_words)
        .withColumn("n_slots", F.col("whole_rounds") * F.col("n_blocks") + F.ceil(F.col("last_words") / block_words))
    )
    small_sources = bounded_broadcast(sources.select("source", "source_no", "source_size", "target"))
    named = rows.join(small_sources, rows.source.eqNullSafe(small_sources.source)).drop(small_sources.source)

    n_chunks = rows.count() // CHUNK_ROWS + 1
    order = F.xxhash64("doc_id", "size")
    lined_up = running_total(
        named.where("size > 0").withColumn("order", order).withColumn("chunk", F.pmod(order, F.lit(n_chunks))),
        "source_no", "chunk", ["order", "doc_id", "size"], "size", "begin",
    )
    first, last = F.expr(f"begin div {block_words}"), F.expr(f"(begin + size - 1) div {block_words}")
    pieces = lined_up.withColumn("block", F.explode(F.sequence(first, last)))

    plan = bounded_broadcast(sources.select("source_no", "n_blocks", "n_slots", "whole_rounds", "last_words"))
    slots = (
        _slots(sources, block_words)
        .join(plan, "source_no")
        .where("rank < n_slots")
        .select(
            "source_no",
            "slot",
            F.expr("rank % n_blocks").alias("block"),
            F.when(F.expr("rank div n_blocks") == F.col("whole_rounds"), F.col("last_words")).alias("stop"),
        )
    )
    words = _overlap(F.col("begin"), F.col("begin") + F.col("size"), F.col("block") * block_words, block_words, F.col("stop"))
    about = ["doc_id", "source", "size", "source_size", "target"]
    taken = (
        pieces.join(slots, ["source_no", "block"], "left")
        .withColumn("words", F.when(F.col("slot").isNull(), 0).otherwise(words))
        .groupBy(*about, "begin")
        .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.when(F.col("words") > 0, F.col("slot")))).alias("slots"))
        .select(*about, "taken", "slots")
    )
    empty = named.where("size = 0").select(*about, F.lit(0).cast("long").alias("taken"), F.array().cast("array<bigint>").alias("slots"))
    return taken.unionByName(empty)


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", **mix) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns as they are.

    The document in which a source reaches its target comes whole if the mix
    takes at least half of it. Rows that share an id come equally often.
    """
    taken = mix_sources(docs, id_col=id_col, **mix).where("size > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    )
    copies = taken.where("times > 0").select("taken_id", F.explode(F.sequence(F.lit(1), "times")))
    return docs.join(copies, docs[id_col].eqNullSafe(copies.taken_id)).select(*(docs[name] for name in docs.columns))


def _overlap(begin: Column, end: Column, block_begin: Column, block_words: int, stop: Column) -> Column:
    """Words that [begin, end) has in a block, up to ``stop`` on the source's line if that is set."""
    block_end = F.least(block_begin + block_words, stop)
    return F.greatest(F.lit(0).cast("long"), F.least(end, block_end) - F.greatest(begin, block_begin))
