"""Benchmark passages in training documents, found through a positional index of rare terms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.llm.common import stored
from crema.operators.common import bounded_broadcast

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Words of benchmark items that are searched at once; longer benchmarks take several passes.
BLOCK_WORDS = 2_000_000
# Windows of an item that are looked up together; longer items are searched in parts.
PART_WINDOWS = 40
# A window has at least this many words for each word that may differ.
WORDS_PER_EDIT = 5


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text")
    )


def term_counts(rows: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How often each of ``terms`` stands in all texts."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(filter(terms.__contains__, words_of(bytes(text))))
        yield pd.DataFrame({"term": list(total), "n": list(total.values())})

    counted = rows.select("text").mapInPandas(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in counted.collect()}


def positional_index(rows: DataFrame, terms: set[bytes]) -> DataFrame:
    """Postings of ``terms``: one row per term and document, with the term's word positions."""

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text_hash, text in zip(frame["doc_id"], frame["text_hash"], frame["text"]):
                places = defaultdict(list)
                for at, word in enumerate(words_of(bytes(text))):
                    if word in terms:
                        places[word].append(at)
                out += [(doc_id, text_hash, term, at) for term, at in places.items()]
            yield pd.DataFrame(out, columns=["doc_id", "text_hash", "term", "positions"])

    return rows.mapInPandas(post, "doc_id long, text_hash long, term binary, positions array<int>")


def _windows(length: int, window: int) -> range:
    """First words of the windows of an item; a shorter item is one window."""
    return range(max(1, length - window + 1)) if length else range(0)


def _edits(words: list[bytes], window: int, slop: int) -> int:
    """How many words may differ in a window of an item."""
    return min(slop, min(len(words), window) // WORDS_PER_EDIT)


def _rare_places(words: list[bytes], window: int, counts: dict[bytes, int], n_terms: int, edits: int) -> tuple[set[int], int]:
    """Places of the rarest words of each window, and how many of them any match holds.

    An edit takes away one word at most. So each window lists as many words
    more as it may lose, less those that stand in no document and are lost anyway.
    """
    rarity = [(counts.get(w, 0), i) for i, w in enumerate(words)]
    places, needed = set(), n_terms
    for start in _windows(len(words), window):
        part = sorted(rarity[start : start + window])
        present = [i for n, i in part if n]
        spare = edits - (len(part) - len(present))
        if spare >= 0:
            rare = present[: n_terms + spare]
            places.update(rare)
            needed = min(needed, len(rare) - spare)
    return places, needed


def phrase_candidates(postings: DataFrame, places: DataFrame, slop: int = 0) -> DataFrame:
    """Where enough listed words of an item stand in a document at nearly the same distances as in the item.

    ``places`` has item_id, term, place (of the term in the item) and needed
    (how many must meet). A posting less its place says where the item would
    begin; these shifts agree within a match, but for up to ``slop`` words
    added or missing. Returns doc_id, text_hash, item_id and shift: the first of
    the ``_shifts`` to compare.
    """
    shifts = (
        postings.join(bounded_broadcast(places), "term")
        .select("doc_id", "text_hash", "item_id", "place", "needed", F.explode("positions").alias("at"))
        .withColumn("shift", F.col("at") - F.col("place"))
    )
    if slop:  # shifts at most slop apart fall into the same or the next stretch of slop + 1
        stretch = F.floor(F.col("shift") / (slop + 1)).cast("int") * (slop + 1)
        shifts = shifts.withColumn("shift", F.explode(F.array(stretch - (slop + 1), stretch)))
    return (
        shifts.groupBy("doc_id", "text_hash", "item_id", "shift", "needed")
        .agg(F.count(F.lit(1)).alias("met"))
        .where("met >= needed")
        .drop("met", "needed")
    )


def _shifts(first: int, slop: int) -> range:
    return range(first, first + (2 * (slop + 1) if slop else 1))


def _is_near(words: list[bytes], at: int, wanted: list[bytes], edits: int) -> bool:
    """Whether ``wanted`` stands at ``at`` with at most ``edits`` words changed, added or missing."""
    for i, word in enumerate(wanted):
        if at + i >= len(words) or words[at + i] != word:
            return edits > 0 and any(
                _is_near(words, at + i + skipped, wanted[i + left_out :], edits - 1)
                for skipped, left_out in ((1, 1), (1, 0), (0, 1))
            )
    return True


def _mark(
    text: bytes, found: list[tuple[int, int]], items: dict[int, list[bytes]], window: int, slop: int
) -> tuple[int, np.ndarray, set[int], set[int]]:
    """The number of words, which of them lie inside exact matches, and the items that match exactly and nearly."""
    words = words_of(text)
    hit, matched, near = np.zeros(len(words), bool), set(), set()
    for number, first in found:
        item, equal = items[number], 0
        size = min(window, len(item))
        for shift in _shifts(first, slop):
            skipped = max(0, -shift)
            same = [a == b for a, b in zip(item[skipped:], words[shift + skipped : shift + len(item)])]
            equal += sum(same)
            run = 0
            for at, one in enumerate(same, shift + skipped + 1):
                run = run + 1 if one else 0
                if run >= size:
                    hit[at - size : at] = True
                    matched.add(number)
        edits = _edits(item, window, slop)
        if edits and number not in matched and number not in near and equal >= size - edits:
            starts = ((start, max(0, start + shift)) for start in _windows(len(item), window) for shift in _shifts(first, slop))
            if any(_is_near(words, at, item[start : start + window], edits) for start, at in starts):
                near.add(number)
    return len(words), hit, matched, near


def _item_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[dict]:
    """The benchmark's items as words, a bounded number at a time; long ones in parts that share no window."""
    block, size = {}, 0
    rows = benchmark.select(F.col(id_col).cast("string").alias("item_id"), F.col(text_col).cast("binary").alias("text"))
    for row in rows.where("text is not null").orderBy("item_id", "text").toLocalIterator():
        words = words_of(bytes(row.text))
        for start in _windows(len(words), window)[::PART_WINDOWS]:
            part = words[start : start + PART_WINDOWS + window - 1]
            block[len(block)] = (row.item_id, part)
            size += len(part)
        if size >= BLOCK_WORDS:
            yield block
            block, size = {}, 0
    if block:
        yield block


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    slop: int = 1,
    rare_terms: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Find every run of ``window`` words that a document shares with a benchmark item, exactly or nearly.

    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item shorter than the window counts as a whole. Postings
    are made for the rarest words of each window only; where these agree, the
    document's words are compared with the item's. In a near match up to
    ``slop`` words of the window are changed, added or missing, but no more
    than one for each five words, so items of one to four words match exactly only.

    Returns doc_id, n_words, n_hit (words inside an exact match), items (ids of
    the exactly matching items as strings, sorted, once each) and near_items
    (the same for items with near matches only), one row per input row. NULL
    and empty texts have no words and match nothing; repeated rows get the same
    answer; a NULL item id is an empty string; other columns are ignored. The
    benchmark is read in blocks of
    bounded size, each searched in all documents.
    """
    rows = _identified(docs, id_col, text_col)
    spark = docs.sparkSession
    results = []
    for block in _item_blocks(benchmark, item_col, item_text_col, window):
        items = {number: words for number, (_, words) in block.items()}
        names = {number: name or "" for number, (name, _) in block.items()}
        counts = term_counts(rows, {w for words in items.values() for w in words})
        places = []
        for number, words in items.items():
            rare, needed = _rare_places(words, window, counts, rare_terms, _edits(words, window, slop))
            places += [(number, words[at], at, needed) for at in rare]
        listed = spark.createDataFrame(places, "item_id int, term binary, place int, needed int")
        postings = positional_index(rows, {p[1] for p in places})
        met = stored(
            phrase_candidates(postings, listed, slop)
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("item_id", "shift")).alias("found"))
            .select(F.col("doc_id").alias("met_id"), F.col("text_hash").alias("met_hash"), "found")
        )
        results.append(_checked(rows, met, items, names, window, slop))
    if not results:
        return _checked(rows, None, {}, {}, window, slop).drop("hits")
    if len(results) == 1:
        return results[0].drop("hits")
    every = results[0]
    for more in results[1:]:
        every = every.unionByName(more)
    return (
        every.groupBy("doc_id", "text_hash", "n_words")
        .agg(
            (F.count(F.lit(1)) / len(results)).cast("int").alias("copies"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
        )
        .withColumn("near_items", F.array_except("near_items", "items"))
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc_id", "text_hash", "n_words", "n_hit", "items", "near_items")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, exactly or nearly, with their columns as they are."""
    found = find_benchmark_passages(docs, benchmark, id_col=id_col, text_col=text_col, **search)
    found = found.where("n_hit > 0 or size(near_items) > 0")
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
    same = docs[id_col].eqNullSafe(found.found_id) & (F.xxhash64(F.coalesce(docs[text_col], F.lit(""))) == found.found_hash)
    return docs.join(found, same, "left_anti")


def _checked(rows: DataFrame, met: DataFrame | None, items: dict, names: dict, window: int, slop: int) -> DataFrame:
    """Compare the candidates with the texts; count the words of every document."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc_id, text_hash, text, found in zip(*(frame[c] for c in ("doc_id", "text_hash", "text", "found"))):
                found = [] if found is None else [(f["item_id"], f["shift"]) for f in found]
                n_words, hit, matched, near = _mark(bytes(text), found, items, window, slop)
                hits, exact = np.flatnonzero(hit).tolist(), {names[i] for i in matched}
                out.append((doc_id, text_hash, n_words, len(hits), hits, sorted(exact), sorted({names[i] for i in near} - exact)))
            table = pd.DataFrame(out, columns=["doc_id", "text_hash", "n_words", "n_hit", "hits", "items", "near_items"])
            yield table.astype({"doc_id": "Int64"})

    found_type = "array<struct<item_id: int, shift: int>>"
    if met is None:
        joined = rows.withColumn("found", F.lit(None).cast(found_type))
    else:
        met = bounded_broadcast(met, 100_000)
        same = rows.doc_id.eqNullSafe(met.met_id) & (rows.text_hash == met.met_hash)
        joined = rows.join(met, same, "left").drop("met_id", "met_hash")
    return joined.mapInPandas(
        check,
        "doc_id long, text_hash long, n_words long, n_hit long, hits array<int>, items array<string>, near_items array<string>",
    )
