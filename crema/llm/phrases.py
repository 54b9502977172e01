"""Word sequences that occur together more often than their parts would by chance."""

from __future__ import annotations

import string
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crema.llm.common import running_total
from crema.operators.common import bounded_broadcast
from crema.sources.sinks import output_root

BREAKS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, breaks as line ends, tabs as spaces.
FOLDED = bytes.maketrans(
    string.ascii_uppercase.encode() + BREAKS + b"\t", string.ascii_lowercase.encode() + b"\n" * len(BREAKS) + b" "
)
# The cut with the lowest score. Its products pass 64 bits, so they are whole decimals.
WEAKEST_CUT = """
array_min(transform(sequence(1, words - 1), k -> struct(
    (CAST(1000 AS DECIMAL(4, 0)) * CAST(n AS DECIMAL(15, 0)) * CAST(total AS DECIMAL(17, 0)))
        DIV (CAST(starts[k - 1] AS DECIMAL(15, 0)) * CAST(ends[words - k - 1] AS DECIMAL(15, 0))) AS score,
    k, starts[k - 1] AS l, ends[words - k - 1] AS r)))
"""
BLOCK_BYTES = 4 << 20  # text of one language numbered together
STORED_SQL = "struct<size: int, bytes: binary>"
BUCKET_BLOCKS = 2  # blocks' worth of words whose phrases are counted together
TILE = 1024  # ids along each side of a tile
NEAR_TILES = 4  # tiles along each side that may be dense
DENSE = 8  # a tile is dense with one pair or more for this many of its cells


def _joined(texts: list[bytes]) -> pa.Array:
    """The words of texts, in order, with a line end wherever a phrase must stop."""
    text = b"\n".join(texts).translate(FOLDED).replace(b"\n", b" \n ")
    words = pc.split_pattern(pa.array([text], pa.large_binary()), pattern=b" ").flatten()
    return words.filter(pc.greater(pc.binary_length(words), 0))


def _squeezed(ids: np.ndarray) -> np.ndarray:
    """``ids`` with a single -1 for each run of them."""
    gap = ids < 0
    return ids[~(gap & np.concatenate([[True], gap[:-1]]))]


def _stored(ids: np.ndarray) -> pa.StructArray:
    """Ids as bytes, four or eight each: Spark moves these much faster than an array of numbers."""
    ids = ids.astype("<i4" if ids.max(initial=0) < 1 << 31 else "<i8")
    return pa.StructArray.from_arrays([pa.array([ids.itemsize], pa.int32()), pa.array([ids.tobytes()], pa.binary())], ["size", "bytes"])


def _restored(ids: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(ids["bytes"].as_buffer(), f"<i{ids['size'].as_py()}").astype(np.int64)


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of text as word numbers of their own, with each block's words and their counts."""
    waiting, sizes = defaultdict(list), defaultdict(int)
    task, serial = TaskContext.get().partitionId(), 0

    def block(lang: str) -> pa.RecordBatch:
        nonlocal serial
        words = _joined(waiting.pop(lang)).dictionary_encode()
        ids = words.indices.to_numpy()
        names = words.dictionary
        stop = pc.index(names, pa.scalar(b"\n", names.type)).as_py()
        counts = np.bincount(ids, minlength=len(names))
        if stop >= 0:
            counts[stop] = 0
            ids = np.where(ids == stop, -1, ids)
        serial += 1
        columns = {
            "block": pa.array([task << 32 | serial]),
            "lang": pa.array([lang], pa.string()),
            "words": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names.cast(pa.binary()).cast(pa.string())),
            "counts": pa.array([counts]),
            "ids": _stored(_squeezed(ids)),
        }
        return pa.record_batch(list(columns.values()), list(columns))

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            waiting[lang].append(text.as_buffer().to_pybytes())
            sizes[lang] += len(waiting[lang][-1])
            if sizes[lang] > BLOCK_BYTES:
                sizes[lang] = 0
                yield block(lang)
    for lang in list(waiting):
        yield block(lang)
    pa.default_memory_pool().release_unused()  # the worker process lives on beside later steps


def _packed(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    if len(left) and int(left.max()) >= (1 << 63) // width - 1:
        raise OverflowError("too many phrases of one length to number their pairs in 64 bits")
    return left * width + right


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and their counts.

    Ids are ranks by frequency, so most pairs fall into the tiles next to the
    origin. A dense tile is counted directly, one cell per pair; the pairs
    of sparse tiles are sorted.
    """
    side = np.int64(TILE * NEAR_TILES)
    tile = np.where((left < side) & (right < side), left // TILE * NEAR_TILES + right // TILE, NEAR_TILES**2)
    found = []
    dense = np.flatnonzero(np.bincount(tile, minlength=NEAR_TILES**2 + 1)[:-1] * DENSE >= TILE**2)
    for number in dense:
        inside = tile == number
        counts = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE, minlength=TILE**2)
        cells = np.flatnonzero(counts)
        row, column = divmod(int(number), NEAR_TILES)
        found.append((cells // TILE + row * TILE, cells % TILE + column * TILE, counts[cells]))
    rest = ~np.isin(tile, dense)
    width = int(right.max(initial=0)) + 1
    pairs, counts = np.unique(_packed(left[rest], right[rest], width), return_counts=True)
    found.append((pairs // width, pairs % width, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


def _around(ids: np.ndarray, reach: int) -> np.ndarray:
    """A row for each word beside a more frequent one: the word in the middle, more frequent ones around it.

    Rows end at the first rarer word on each side, after ``reach`` words or at a
    break; -1 fills them. Of equal words the leftmost is the rarer one.
    """
    rows = np.full((2 * reach + 1, len(ids)), -1, np.int32)
    rows[reach] = ids
    for step in (-1, 1):
        inside = ids >= 0
        for k in range(1, min(reach, len(ids) - 1) + 1):
            near = np.full(len(ids), -1, np.int32)
            near[max(0, -step * k) : len(ids) - max(0, step * k)] = ids[max(0, step * k) : len(ids) - max(0, -step * k)]
            inside = inside & (near >= 0) & (near < ids + (step > 0))
            rows[reach + step * k] = np.where(inside, near, -1)
    return rows[:, (rows[reach - 1 : reach + 2 : 2] >= 0).any(axis=0)] if reach else rows[:, :0]


def _merged(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows around the most frequent words once each, the others as they are, and how often each occurs."""
    reach = len(rows) // 2
    base = int(2 ** (62 / len(rows)))  # a row of ids below it fits into 64 bits
    often = rows[reach] < base - 1
    parts = [np.zeros(int(often.sum()), np.int64) for _ in range(2)]
    for k, column in enumerate(rows[:, often]):
        parts[k > reach] = parts[k > reach] * base + column + 1
    left, right, counts = count_pairs(*parts)
    unpacked = np.empty((len(rows), len(left)), np.int32)
    for k in reversed(range(len(rows))):
        part = right if k > reach else left
        unpacked[k] = part % base - 1
        part //= base
    return np.concatenate([unpacked, rows[:, ~often]], axis=1), np.concatenate([counts, np.ones(int((~often).sum()), np.int64)])


def _words_named(ids: np.ndarray, at: np.ndarray, name: np.ndarray) -> np.ndarray:
    names = np.full(max(int(ids.max(initial=0)), int(at.max(initial=0))) + 2, -1)
    names[at] = name
    return names[ids]


def _deal_words(blocks: pa.Table, names: pa.Table, reach: int, buckets: int) -> pa.Table:
    """All that is around each frequent word of a block, under the word's bucket; rarer words become breaks.

    ``names`` has the places of the frequent words in the block's list and their corpus-wide ids.
    """
    at, name = (names[column].to_numpy() for column in ("at", "id"))
    found, parts = [], []
    for row in blocks["ids"]:
        rows, counts = _merged(_around(_squeezed(_words_named(_restored(row), at, name)), reach))
        bucket = rows[reach] % buckets
        order = np.lexsort((rows[reach], bucket))
        table = np.vstack([rows, counts.astype(np.int32)])[:, order].astype("<i4", copy=False)
        dealt, starts = np.unique(bucket[order], return_index=True)
        found.extend(dealt.tolist())
        parts.extend(table[:, start:end].tobytes() for start, end in zip(starts, [*starts[1:], len(order)]))
    return pa.table({"bucket": pa.array(found, pa.int64()), "rows": pa.array(parts, pa.binary())})


def _numbered(left: np.ndarray, right: np.ndarray, counts: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers for the frequent pairs (-1 for others and where a side is missing), a place of each and its count."""
    numbers = np.full(len(left), -1)
    both = np.flatnonzero((left >= 0) & (right >= 0))
    pairs = _packed(left[both], right[both], int(right.max(initial=0)) + 1)
    _, first, which = np.unique(pairs, return_index=True, return_inverse=True)
    total = np.bincount(which, counts[both], len(first)).astype(np.int64)
    frequent = total >= min_count
    numbers[both] = np.where(frequent, np.cumsum(frequent) - 1, -1)[which]
    return numbers, both[first[frequent]], total[frequent]


def _count_phrases(bucket: pa.Table, reach: int, min_count: int) -> pa.Table:
    """The frequent phrases whose rarest word is in the bucket, as word ids."""
    width = 2 * reach + 2
    table = np.concatenate([np.frombuffer(part.as_buffer(), "<i4").reshape(width, -1) for part in bucket["rows"]], axis=1)
    rows, counts = table[:-1], table[-1]
    phrases, totals = [], []

    def count(left: np.ndarray, right: np.ndarray, before: int, after: int) -> np.ndarray:
        numbers, places, total = _numbered(left, right, counts, min_count)
        phrases.extend(rows[reach - before : reach + after + 1, places].T.tolist())
        totals.extend(total.tolist())
        return numbers

    sides = []
    for step in (-1, 1):
        side = [rows[reach].astype(np.int64)]
        for k in range(1, reach + 1):
            side.append(count(side[-1], rows[reach + step * k].astype(np.int64), *((k, 0) if step < 0 else (0, k))))
        sides.append(side)
    for before in range(1, reach):
        for after in range(1, reach - before + 1):
            count(sides[0][before], sides[1][after], before, after)
    return pa.table({"ids": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(totals, pa.int64())})


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _ranked(rows: DataFrame, *key: str) -> DataFrame:
    """``rows`` with an id from 0 on: more frequent ones come first, to within a few percent."""
    level = -F.floor(F.log2("n") * 16).cast("long") * 64 + F.pmod(F.xxhash64(*key), F.lit(64))
    chunked = rows.select("*", F.lit(1).alias("one"), level.alias("level"))
    return running_total(chunked, "one", "level", list(key), "one", "id").drop("one", "level")


def frequent_phrases(
    docs: DataFrame, *, max_words: int = 5, min_count: int = 100, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Phrases of up to ``max_words`` words that occur at least ``min_count`` times in texts of one language.

    Returns lang, total (all words of the language), words (those of the phrase),
    phrase, n, starts and ends (counts of the phrase's first and last 1, 2, ...
    words), and inside (the count of the most frequent phrase one word longer
    that holds this one, if any is listed).

    Texts are lower-cased in A-Z. Phrases end at ``.,;:!?`` and line ends, and words
    at spaces and tabs. A NULL text is empty and a NULL language is ``und``;
    repeated rows count each; other columns are ignored.

    Frequent words get ids by rank, and all others break the text. A phrase is
    counted where its rarest word is: each word is sent once, with the more
    frequent words around it, to the task that counts the phrases of that word.
    So very frequent words, which are the rarest of few phrases, fill no task.
    """
    folder = f"{output_root(docs.sparkSession)}/crema/phrases/{uuid.uuid4().hex}"
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    schema = f"block long, lang string, words array<string>, counts array<long>, ids {STORED_SQL}"
    blocks = _written(texts.mapInArrow(_number_words, schema), folder, "blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "block", "lang", F.col("at").cast("long").alias("at"), F.col("w.words").alias("phrase"), F.col("w.counts").alias("n")
    )
    # Words are shuffled once, with their places: rare ones are gone before ids are joined.
    counted = (
        listed.repartition("lang", "phrase")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"), F.collect_list(F.struct("block", "at")).alias("places"))
        .where(F.col("n") >= min_count)
    )
    counted = _written(counted, folder, "counts-1")
    found = _written(_ranked(counted.drop("places"), "lang", "phrase"), folder, "phrases-1").select(
        F.array("id").alias("ids"), "lang", "phrase", F.col("phrase").alias("last"), "n", F.array("n").alias("starts"), F.array("n").alias("ends")
    )
    ids = found.select("lang", "phrase", F.col("ids")[0].alias("id"))
    names = counted.join(ids, ["lang", "phrase"]).select(F.inline("places"), "id")
    reach, buckets = max_words - 1, blocks.count() // BUCKET_BLOCKS + 1
    dealt = (
        blocks.select("block", "ids")
        .groupBy("block")
        .cogroup(names.withColumnRenamed("block", "of_block").groupBy("of_block"))
        .applyInArrow(lambda texts, ids: _deal_words(texts, ids, reach, buckets), "bucket long, rows binary")
    )
    longer = dealt.groupBy("bucket").applyInArrow(lambda rows: _count_phrases(rows, reach, min_count), "ids array<long>, n long")
    longer = _written(longer, folder, "counts")
    levels = [found]
    for words in range(2, max_words + 1):
        parts = longer.where(F.size("ids") == words).select(
            "ids", "n", F.slice("ids", 1, words - 1).alias("left"), F.slice("ids", 2, words - 1).alias("right")
        )
        before, after = found.alias("a"), found.alias("b")
        found = _written(
            parts.alias("p")
            .join(before, F.col("p.left") == F.col("a.ids"))
            .join(after, F.col("p.right") == F.col("b.ids"))
            .select(
                "p.ids",
                "a.lang",
                F.concat_ws(" ", "a.phrase", "b.last").alias("phrase"),
                "b.last",
                "p.n",
                F.concat("a.starts", F.array("p.n")).alias("starts"),
                F.concat("b.ends", F.array("p.n")).alias("ends"),
            ),
            folder,
            f"phrases-{words}",
        )
        holding = parts.select(F.explode(F.array("left", "right")).alias("ids"), F.col("n").alias("longer"))
        levels[-1] = levels[-1].join(holding.groupBy("ids").agg(F.max("longer").alias("inside")), "ids", "left")
        levels.append(found)
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level, allowMissingColumns=True)
    totals = listed.groupBy("lang").agg(F.sum("n").alias("total"))
    return phrases.join(bounded_broadcast(totals), "lang").select(
        "lang", "total", F.size("starts").alias("words"), "phrase", "n", "starts", "ends", "inside"
    )


def collocations(
    docs: DataFrame,
    *,
    max_words: int = 5,
    min_count: int = 100,
    per_language: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Each language's phrases of two words or more that hold together best.

    A phrase of count ``a`` cut into parts of counts ``l`` and ``r`` scores
    ``1000 * a * n / (l * r)``, rounded down, where ``n`` is the number of words of
    the language. Its weakest cut counts, the first of equal ones. A phrase that
    only ever occurs inside a longer listed one is left out. Texts are read as
    in ``frequent_phrases``.

    Returns lang, rank (from 1), phrase, a, l, r, n and score: the first
    ``per_language`` phrases by score, then count, then the phrase itself.
    """
    found = frequent_phrases(docs, max_words=max_words, min_count=min_count, text_col=text_col, lang_col=lang_col)
    candidates = found.where((F.col("words") > 1) & (F.col("inside").isNull() | (F.col("inside") < F.col("n"))))
    scored = candidates.select("lang", "phrase", "n", "total", F.expr(WEAKEST_CUT).alias("cut"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= per_language)
        .select(
            "lang",
            F.col("rank").cast("long").alias("rank"),
            "phrase",
            F.col("n").alias("a"),
            "cut.l",
            "cut.r",
            F.col("total").alias("n"),
            "cut.score",
        )
    )
