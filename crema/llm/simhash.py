"""SimHash near-duplicate detection through per-segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crema.llm.common import stored
from crema.llm.components import connected_components
from crema.operators.common import bounded_broadcast

SHINGLES_AT_ONCE = 1 << 16
# Low bit of each of the 32 two-bit segments of a fingerprint.
LOW_BITS = 0x5555_5555_5555_5555
# A cell with more fingerprints than this is divided further.
CROWDED = 64


def _shingles(text: bytes, length: int) -> Iterator[list[bytes]]:
    """The shingles of a lower-cased text, a bounded number at a time."""
    words, rest = [], text.lower()
    while True:
        more = rest.split(None, SHINGLES_AT_ONCE)
        rest = more.pop() if len(more) > SHINGLES_AT_ONCE else b""
        words = words[max(0, len(words) - length + 1) :] + more
        if len(words) >= length:
            yield [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        if not rest:
            break
    if 0 < len(words) < length:
        yield [b" ".join(words)]


def fingerprint(text: bytes, length: int) -> int:
    """64 bits, each set if it is set in over half the shingles' hashes; 0 without words."""
    ones, total = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, length):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(shingles)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column, length: int) -> Column:
    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(bytes(t), length)).astype("int64")

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def _segment_counts(bits: Column) -> Column:
    """How many bits are set in each two-bit segment, packed the same way (0, 1 or 2)."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _nearby(counts: Column) -> Column:
    """The grid cells at Manhattan distance one: one segment's count up or down by one."""

    def steps(i: Column) -> Column:
        count = F.call_function("shiftrightunsigned", counts, i * 2).bitwiseAND(F.lit(3))
        one, three = (F.call_function("shiftleft", F.lit(x).cast("long"), i * 2) for x in (1, 3))
        # 0 and 1 differ in the low bit, 1 and 2 in both.
        return F.when(count == 0, F.array(one)).when(count == 2, F.array(three)).otherwise(F.array(one, three))

    flips = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(31)), steps))
    return F.transform(flips, lambda flip: counts.bitwiseXOR(flip))


def _cells(bits: Column, max_bits: int) -> Column:
    """Grid cells whose Manhattan distance from ``bits``' segment counts is at most half of ``max_bits``."""
    cells = F.array(_segment_counts(bits))
    for _ in range((max_bits + 1) // 2):
        cells = F.array_distinct(F.concat(cells, F.flatten(F.transform(cells, _nearby))))
    return cells


def _flips(bits: Column, times: int) -> Column:
    """``bits`` and every fingerprint up to ``times`` bits away."""
    around = F.array(bits)
    one_bit = F.sequence(F.lit(0), F.lit(63))
    flip = lambda x: F.transform(one_bit, lambda i: x.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    for _ in range(times):
        around = F.array_distinct(F.concat(around, F.flatten(F.transform(around, flip))))
    return around


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column bits) at most ``max_bits`` apart.

    Two fingerprints that differ in d bits have segment counts at a Manhattan
    distance of at most d, and then some grid cell lies within half of
    ``max_bits`` of both. Those that meet in a cell are compared bit by bit. A
    crowded cell is not compared in pairs: its fingerprints meet again at the
    exact values halfway between them, where an even ``max_bits`` makes all
    that meet close enough, so each is linked to the least one there only.
    """
    placed = prints.select("bits", F.explode(_cells(F.col("bits"), max_bits)).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = stored(placed.join(shared, "cell"))
    few = met.where(F.col("members") <= CROWDED)
    a, b = (few.select("cell", F.col("bits").alias(x)) for x in "ab")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = a.join(b, "cell").where((F.col("a") < F.col("b")) & close).select("a", "b")

    half = max_bits // 2
    halfway = met.where(F.col("members") > CROWDED).select("bits").distinct().select(
        "bits", F.explode(_flips(F.col("bits"), half)).alias("middle")
    )
    least = halfway.groupBy("middle").agg(F.min("bits").alias("b"))
    stars = halfway.join(least, "middle").select(F.col("bits").alias("a"), "b").where("a <> b")
    if max_bits % 2:  # one bit further: meet at any value one flip beyond the middle
        least = least.select("b", F.explode(_flips(F.col("middle"), 1)).alias("middle"))
        stars = stars.unionByName(
            halfway.join(least, "middle").select(F.col("bits").alias("a"), "b").where((F.col("a") != F.col("b")) & close)
        )
    return pairs.unionByName(stars).distinct()


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns doc_id, fingerprint (hex digits) and component_id, the smallest
    doc_id in the group, one row per input row. A NULL or empty text, like any
    without words, has fingerprint zero and is linked like the others. A NULL
    id belongs to a group but never names one that has ids. Other columns are
    ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` that stand for their near-duplicate group: the smallest id of each.

    Of rows that share that id, the one with the smallest fingerprint stays,
    and of those with equal fingerprints any one. Columns stay as they are.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_bits)
    alike = groups.groupBy("component", "doc_id", "bits", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = alike.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "bits", "text_hash", "copies")).alias("first")
    )
    stays = stored(
        first.select(F.col("first.doc_id").alias("stays_id"), F.col("first.text_hash").alias("stays_hash"), "first.copies")
    )
    # Ids and hashes decide. Whole rows are only brought together where both are repeated.
    whole = docs.select(
        F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    )

    def chosen(which: str) -> DataFrame:
        wanted = bounded_broadcast(stays.where(which))
        same = whole.id.eqNullSafe(wanted.stays_id) & (whole.text_hash == wanted.stays_hash)
        return whole.join(wanted, same, "left_semi")

    return chosen("copies = 1").unionByName(chosen("copies > 1").dropDuplicates(["id", "text_hash"])).select("row.*")


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Per input row: doc_id, text_hash, bits, component (a fingerprint) and component_id."""
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), _text_hash(text_col).alias("text_hash"), simhash(F.col(text_col), shingle_words).alias("bits"))
    )
    prints = stored(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "bits")
    named = prints.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(smallest, "component").select("bits", "component", "component_id"), "bits")
