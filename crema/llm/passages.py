"""Passages that repeat across documents, found as common-prefix intervals of suffix arrays.

One suffix array over a whole corpus fits no machine. So texts are cut where
their content says so: each stretch of ``min_bytes`` bytes belongs to the
short string inside it with the least hash, its anchor. Equal stretches have
equal anchors wherever they stand, so the pieces around one anchor hold all
that can repeat there, and each such bucket gets a small suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_BYTES = 24
SEED = 42  # of Spark's xxhash64, so that digests agree
# An anchor with more different pieces than this is compared stretch by stretch.
CROWDED = 10_000
# Bytes of texts worked on together, and of pieces that share a suffix array.
BLOCK_BYTES, ARRAY_BYTES = 8 << 20, 1 << 20
# What is known of an anchor: no other document has it; all have the same piece
# around it; the pieces differ; or too many differ.
ALONE, SAME, VARIED, SPLIT = range(4)
OPEN = -1
SPAN = 1 << 32  # more than the bytes of any text


def digest(data: bytes) -> int:
    """XXH64 as a signed number."""
    value = xxhash.xxh64_intdigest(data, SEED)
    return value - (value >> 63 << 64)


def _gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the ANCHOR_BYTES bytes from each position on."""
    word = lambda at: np.ndarray(len(text) - ANCHOR_BYTES + 1, "<u8", text, at, (1,))
    mixed = word(0) * np.uint64(0x9E3779B97F4A7C15)
    for at, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9)):
        mixed ^= mixed >> np.uint64(32)
        mixed += word(at)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(29)


def cut(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a text: where each starts and ends, its anchor's hash, and the hashes of all short strings.

    A piece is the run of stretches that have the same anchor, up to the end of
    the last of them. Every stretch of the text is in exactly one piece.
    """
    if len(text) < min_bytes:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    hashes = _gram_hashes(text)
    width = min_bytes - ANCHOR_BYTES + 1
    # The low bits give way to the position, so that the least number tells where it stands.
    low = np.uint64((1 << width.bit_length()) - 1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64) & low
    span = 1
    while span < width:  # the least of ever wider spans
        step = min(span, width - span)
        least = np.minimum(least[step:], least[:-step])
        span += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    at = starts + (least[starts] - starts.astype(np.uint64) & low).astype(np.int64)
    return starts, np.append(starts[1:], len(least)) + min_bytes - 1, hashes[at].view(np.int64), hashes


def prefix_intervals(common: list[int], before: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Scan a suffix array with a stack for maximal repeats: (length, first row, end row).

    ``common`` has the length of the prefix that each row shares with the next,
    ``before`` the byte before each suffix, or OPEN where that is open. An
    interval whose suffixes all follow the same byte is part of a longer repeat
    and left out.
    """
    opened: list[list[int]] = []
    for row, length in enumerate(common):
        start, left = row, before[row]
        while opened and opened[-1][0] > length:
            depth, start, seen = opened.pop()
            left = left if left == seen else OPEN
            if left == OPEN:
                yield depth, start, row + 1
        if length >= least:
            if opened and opened[-1][0] == length:
                opened[-1][2] = left if left == opened[-1][2] else OPEN
            else:
                opened.append([length, start, left])


def maximal_repeats(texts: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All occurrences of all maximal repeats of at least ``least`` bytes in some short texts.

    Returns, for each occurrence, the number of its repeat, the text, the
    offset in it, and the repeat's length.
    """
    lengths = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"".join(texts) + bytes(lengths.max()), np.uint8)
    counts = np.maximum(lengths - least + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, rest = (np.cumsum(lengths) - lengths)[owner] + offset, lengths[owner] - offset
    width = int(lengths.max())
    suffixes = np.lib.stride_tricks.sliding_window_view(joined, width)[at]
    suffixes[np.arange(width) >= rest[:, None]] = 0
    order = np.lexsort((rest, suffixes.view(f"S{width}").ravel()))
    suffixes, rest = suffixes[order], rest[order]
    differs = suffixes[1:] != suffixes[:-1]
    common = np.where(differs.any(1), differs.argmax(1), width)
    common = np.append(np.minimum(common, np.minimum(rest[1:], rest[:-1])), 0)
    before = np.where(offset > 0, joined[at - 1].astype(np.int64), OPEN)[order]
    found = np.array(list(prefix_intervals(common.tolist(), before.tolist(), least)), np.int64).reshape(-1, 3)
    sizes = found[:, 2] - found[:, 1]
    repeat = np.repeat(np.arange(len(found)), sizes)
    rows = order[np.arange(len(repeat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + found[repeat, 1]]
    return repeat, owner[rows], offset[rows], found[repeat, 0]


def _digests(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int) -> np.ndarray:
    """A digest of the bytes of each piece or stretch, from the hashes of short strings that cover it."""
    mixed = (ends - starts).astype(np.uint64)
    for at in range(0, 2 * min_bytes - ANCHOR_BYTES, ANCHOR_BYTES):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[np.minimum(starts + at, ends - ANCHOR_BYTES)]
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these lengths laid end to end: the run of each element, and its place in the run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)


def _pieces(table: pa.Table, min_bytes: int) -> tuple[np.ndarray, ...]:
    """The pieces of a block's texts: row, start, end, anchor; then the texts' hashes, and where each text's begin."""
    found, sizes = [], []
    for row, (doc_id, text) in enumerate(zip(table["doc_id"], table["text"])):
        starts, ends, anchors, hashes = cut(text.as_py() if doc_id.is_valid else b"", min_bytes)
        sizes.append(len(hashes))
        found.append((np.full(len(starts), row), starts, ends, anchors, hashes))
    return *(np.concatenate(column) for column in zip(*found)), np.cumsum(sizes) - sizes


def _split(crowded: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Cut crowded pieces into their stretches: the piece each part comes from, its start and its end."""
    run, offset = _spread(np.where(crowded, ends - starts - min_bytes + 1, 1))
    starts = starts[run] + offset
    return run, starts, np.where(crowded[run], starts + min_bytes, ends[run])


def _places(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Where an anchor is looked up: its bucket, then 32 bits of its hash."""
    hashes = anchors.view(np.uint64)
    return ((hashes >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)).view(np.int64)


def _begins(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows begin."""
    differs = np.any([np.diff(column) != 0 for column in sorted_columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(differs) + 1]) if len(sorted_columns[0]) else np.empty(0, np.int64)


def _per_run(how: np.ufunc, values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``values`` of each run put together."""
    return how.reduceat(values, begins) if len(begins) else values[:0]


def _packed(key: str, keys: np.ndarray, columns: dict[str, np.ndarray | list[bytes]]) -> pa.Table:
    """One row per key, with each column's values as bytes.

    Numbers are laid out by their first bytes, then their second ones and so
    on, so that small ones take little room in a compressed shuffle.
    """
    order = np.argsort(keys, kind="stable")
    edges = np.append(_begins(keys[order]), len(keys)).astype(int)
    out = {key: pa.array(keys[order][edges[:-1]], pa.int64())}
    for name, values in columns.items():
        if isinstance(values, list):
            parts = [b"".join(values[i] for i in order[a:b].tolist()) for a, b in zip(edges[:-1], edges[1:])]
        else:
            values = values[order].astype(np.int64)
            parts = [values[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() for a, b in zip(edges[:-1], edges[1:])]
        out[name] = pa.array(parts, pa.binary())
    return pa.table(out)


def _unpacked(table: pa.Table, *names: str) -> list[np.ndarray]:
    """The numbers of packed columns, over all rows."""
    whole = lambda data: np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
    return [np.concatenate([np.empty(0, np.int64), *map(whole, table[name].to_pylist())]) for name in names]


def _ids(table: pa.Table) -> np.ndarray:
    """The document ids of a block, 0 where NULL."""
    return table["doc_id"].fill_null(0).to_numpy()


def _offers(table: pa.Table, min_bytes: int, buckets: int) -> pa.Table:
    """The anchors of a block, each once, packed by bucket.

    With each goes the digest of a piece around it, and how many different
    pieces the block has; this count is doubled, and odd if several documents
    have the anchor.
    """
    row, start, end, anchors, hashes, base = _pieces(table, min_bytes)
    digests = _digests(hashes, base[row] + start, base[row] + end, min_bytes)
    ids, places = _ids(table)[row], _places(anchors, buckets)
    order = np.lexsort((digests, places))
    ids, places, digests = ids[order], places[order], digests[order]
    begins = _begins(places)
    kinds = np.diff(np.searchsorted(_begins(places, digests), np.append(begins, len(places))))
    several = _per_run(np.minimum, ids, begins) < _per_run(np.maximum, ids, begins)
    counts = np.minimum(kinds, CROWDED + 1) * 2 + several
    places, digests = places[begins], digests[begins]
    numbers = {"anchors": places & 0xFFFFFFFF, "pieces": digests & (1 << 48) - 1, "counts": counts}
    packed = _packed("bucket", places >> 32, numbers)
    return packed.add_column(1, "block", pa.array([table["block"][0].as_py()] * len(packed), pa.int64()))


def _answers(table: pa.Table) -> pa.Table:
    """For each block, which of its anchors in this bucket are ALONE, SAME, VARIED or SPLIT."""
    anchors, pieces, counts = _unpacked(table, "anchors", "pieces", "counts")
    order = np.argsort(anchors, kind="stable")
    begins = _begins(anchors[order])
    sizes = np.diff(np.append(begins, len(order)))
    kinds, pieces = np.add.reduceat(counts[order] >> 1, begins), pieces[order]
    shared = (sizes > 1) | (np.add.reduceat(counts[order] & 1, begins) > 0)
    varied = (np.minimum.reduceat(pieces, begins) != np.maximum.reduceat(pieces, begins)) | (kinds > sizes)
    state = np.where(shared, np.where(varied, np.where(kinds > CROWDED, SPLIT, VARIED), SAME), ALONE)
    answer = np.empty(len(order), np.uint8)
    answer[order] = np.repeat(state, sizes)
    ends = np.cumsum([len(a) // 8 for a in table["anchors"].to_pylist()])
    return pa.table([table["block"], table["bucket"], pa.array([a.tobytes() for a in np.split(answer, ends[:-1])], pa.binary())],
                    ["block", "bucket", "states"])


def _shared_pieces(table: pa.Table, answers: pa.Table, min_bytes: int, buckets: int, everywhere: bool) -> pa.Table:
    """The different pieces of a block whose anchor other documents have too.

    The sum of their holders' marks is given only if ``everywhere``.
    """
    row, start, end, anchors, hashes, base = _pieces(table, min_bytes)
    states = np.frombuffer(b"".join(answers.sort_by("bucket")["states"].to_pylist()), np.uint8)
    state = states[np.unique(_places(anchors, buckets), return_inverse=True)[1]]
    keep = np.flatnonzero(state != ALONE)
    run, start, end = _split(state[keep] == SPLIT, start[keep], end[keep], min_bytes)
    row, anchors, state = (c[keep][run] for c in (row, anchors, state))
    digests = _digests(hashes, base[row] + start, base[row] + end, min_bytes)
    order = np.lexsort((digests, anchors))
    row, start, end, anchors, digests, state = (c[order] for c in (row, start, end, anchors, digests, state))
    begins = _begins(anchors, digests)
    ids = _ids(table)[row]
    marks = _marks(ids) if everywhere else np.zeros_like(ids)
    first, last, holders = (_per_run(how, c, begins) for how, c in ((np.minimum, ids), (np.maximum, ids), (np.add, marks)))
    row, start, end, anchors, digests, state = (c[begins] for c in (row, start, end, anchors, digests, state))
    key = np.where(state == SPLIT, digests, anchors).view(np.uint64)
    texts = table["text"].to_pylist()
    data = [texts[r][a:b] if s == VARIED else b"" for r, a, b, s in zip(row.tolist(), start.tolist(), end.tolist(), state.tolist())]
    numbers = {"anchor": anchors, "piece": digests, "length": end - start, "first": first, "range": last - first, "holders": holders}
    packed = _packed("bucket", (key >> np.uint64(20)) % np.uint64(buckets), numbers | {"state": state, "bytes": data})
    return packed.add_column(1, "block", pa.array([table["block"][0].as_py()] * len(packed), pa.int64()))


def _marks(ids: np.ndarray) -> np.ndarray:
    """A hash of each document id; their sum tells sets of holders apart."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(SEED)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def _compared(table: pa.Table, min_bytes: int, everywhere: bool) -> pa.Table:
    """Tell each block which parts of its pieces other documents hold, and the first that does.

    Equal pieces are one repeat. Different pieces around one anchor get a
    suffix array. Blocks without a document after the first holder are told
    nothing, nor of repeats that have the piece's own first holder, unless
    ``everywhere``.
    """
    columns = _unpacked(table, "anchor", "piece", "length", "first", "range", "holders", "state")
    block = np.repeat(table["block"].to_numpy(), [len(data) // 8 for data in table["anchor"].to_pylist()])
    data, stored = b"".join(table["bytes"].to_pylist()), np.where(columns[-1] == VARIED, columns[2], 0)
    order = np.lexsort((columns[1], columns[0]))
    anchor, piece, length, first, last, holders, state, block, at_byte = (c[order] for c in (*columns, block, np.cumsum(stored) - stored))
    last = first + last
    begins = _begins(anchor, piece)
    sizes = np.diff(np.append(begins, len(order)))
    firsts, lasts, marks = np.minimum.reduceat(first, begins), np.maximum.reduceat(last, begins), np.add.reduceat(holders, begins)
    whole = np.flatnonzero(firsts < lasts)
    found = [(whole, np.zeros(len(whole), np.int64), length[begins[whole]], firsts[whole], marks[whole])]
    varied = np.flatnonzero(state[begins] == VARIED)
    texts = [data[a : a + n] for a, n in zip(at_byte[begins[varied]].tolist(), length[begins[varied]].tolist())]
    edges = np.append(_begins(anchor[begins[varied]]), len(varied)).tolist()
    at, held = 0, 0
    for a, b in zip(edges[:-1], edges[1:]):
        held += sum(map(len, texts[a:b]))
        if held >= ARRAY_BYTES or b == len(varied):
            repeat, owner, offset, size = maximal_repeats(texts[at:b], min_bytes)
            if len(repeat):
                owner, runs = varied[at + owner], _begins(repeat)
                least, mark = np.minimum.reduceat(firsts[owner], runs), np.add.reduceat(marks[owner], runs)
                least, mark = least[repeat], mark[repeat]
                keep = everywhere | (least < firsts[owner])
                found.append(tuple(c[keep] for c in (owner, offset, size, least, mark)))
            at, held = b, 0
    owner, offset, size, least, mark = (np.concatenate(c) for c in zip(*found))
    run, place = _spread(sizes[owner])  # every block that holds the piece
    row = begins[owner[run]] + place
    keep = np.ones(len(row), bool) if everywhere else last[row] > least[run]
    row, run = row[keep], run[keep]
    return _packed("block", block[row], {
        "anchor": anchor[row], "piece": piece[row], "offset": offset[run], "size": size[run], "first_doc": least[run],
        "holders": mark[run], "split": state[row] == SPLIT,
    })


def _passages(table: pa.Table, repeats: pa.Table, min_bytes: int) -> Iterator[tuple[int | None, bytes, np.ndarray]]:
    """Each text of a block with its id and its passages: rows of start, end and first document.

    Repeats that continue each other in the same documents are one passage.
    """
    columns = _unpacked(repeats, "piece", "anchor", "offset", "size", "first_doc", "holders", "split")
    order = np.argsort(columns[0], kind="stable")
    piece, anchor, offset, size, first, holders, split = (c[order] for c in columns)
    row, start, end, anchors, hashes, base = _pieces(table, min_bytes)
    known = np.zeros(1 << 22, bool)  # by the last bits of an anchor: most pieces have no repeat
    known[anchor & len(known) - 1] = True
    keep = np.flatnonzero(known[anchors & len(known) - 1])
    crowded = np.isin(anchors[keep], anchor[split == 1])
    run, start, end = _split(crowded, start[keep], end[keep], min_bytes)
    row, anchors = (c[keep][run] for c in (row, anchors))
    digests = _digests(hashes, base[row] + start, base[row] + end, min_bytes)
    low = np.searchsorted(piece, digests)
    run, place = _spread(np.searchsorted(piece, digests, "right") - low)
    at = low[run] + place
    same = anchor[at] == anchors[run]
    at, run = at[same], run[same]
    row, start = row[run], start[run] + offset[at]
    end, first, holders = start + size[at], first[at], holders[at]
    order = np.lexsort((end, start, first, holders, row))
    row, start, end, first, holders = (c[order] for c in (row, start, end, first, holders))
    # Within one set of holders, ends rise with starts but for nested repeats, which the running maximum covers.
    group = np.zeros(len(row), np.int64)
    group[_begins(row, holders, first)[1:]] = 1
    group = np.cumsum(group)
    reach = np.maximum.accumulate(end + group * SPAN) - group * SPAN if len(row) else end
    fresh = np.ones(len(row), bool)
    fresh[1:] = (np.diff(group) != 0) | (start[1:] > reach[:-1] - min_bytes + 1)
    begins = np.flatnonzero(fresh)
    ends = reach[np.append(begins[1:], len(row)) - 1] if len(row) else end
    spans = np.stack([start[begins], ends, first[begins]], axis=1)
    edges = np.searchsorted(row[begins], np.arange(len(table) + 1))
    for i, (doc_id, text) in enumerate(zip(table["doc_id"], table["text"])):
        yield doc_id.as_py(), text.as_py(), spans[edges[i] : edges[i + 1]]


def _by_block(docs: DataFrame, min_bytes: int, id_col: str, text_col: str, everywhere: bool, finish: Callable, schema: str) -> DataFrame:
    """Find the passages of every text and apply ``finish`` to blocks of texts with them.

    Texts are shuffled once, into blocks, and that shuffle is read by three
    steps: offer the anchors, send the pieces around shared anchors, and
    finish. An anchor or piece costs one entry per block, however many
    documents hold it.
    """
    if min_bytes < ANCHOR_BYTES:
        raise ValueError(f"min_bytes must be at least {ANCHOR_BYTES}")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    # As many buckets as blocks while there are few; then larger ones, so that packed rows stay worth their while.
    buckets = max(min(blocks, 256), blocks // 16)
    texts = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")
    offers = texts.applyInArrow(
        lambda t: _offers(t, min_bytes, buckets), "bucket long, block long, anchors binary, pieces binary, counts binary"
    )
    answers = offers.groupBy("bucket").applyInArrow(_answers, "block long, bucket long, states binary")
    pieces = texts.cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _shared_pieces(t, a, min_bytes, buckets, everywhere),
        "bucket long, block long, anchor binary, piece binary, length binary, first binary, range binary, holders binary, state binary, bytes binary",
    )
    repeats = pieces.groupBy("bucket").applyInArrow(
        lambda t: _compared(t, min_bytes, everywhere),
        "block long, anchor binary, piece binary, offset binary, size binary, first_doc binary, holders binary, split binary",
    )
    return texts.cogroup(repeats.groupBy("block")).applyInArrow(lambda t, r: finish(_passages(t, r, min_bytes)), schema)


def repeated_passages(docs: DataFrame, *, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every occurrence of every passage of at least ``min_bytes`` UTF-8 bytes found in several documents.

    Returns repeat (a digest of the passage), first_doc (the smallest id that
    holds it), doc_id, start and size (in bytes). A passage is as long as the
    same documents hold it. Where some of them share more around it, that
    longer text is a passage of its own, which may begin inside the first.
    NULL and empty texts have none, nor do rows without an id; other columns
    are ignored.
    """

    def listed(found: Iterator[tuple[int | None, bytes, np.ndarray]]) -> pa.Table:
        out = [(digest(text[a:b]), first, doc_id, a, b - a) for doc_id, text, spans in found for a, b, first in spans.tolist()]
        columns = zip(*out) if out else ((),) * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["repeat", "first_doc", "doc_id", "start", "size"])

    return _by_block(docs, min_bytes, id_col, text_col, True, listed, "repeat long, first_doc long, doc_id long, start long, size long")


def drop_repeated_passages(docs: DataFrame, *, min_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove passages that a document with a smaller id holds too.

    Returns doc_id, kept (the bytes that stay; a cut may split a character),
    n_bytes, n_removed and n_spans (removed runs), one row per input row. NULL
    counts as empty. Rows without an id keep their text. Rows that share an id
    do not count against each other. Other columns are ignored.
    """

    def strip(found: Iterator[tuple[int | None, bytes, np.ndarray]]) -> pa.Table:
        out = [(doc_id, *_without(text, [(a, b) for a, b, first in spans.tolist() if first < doc_id])) for doc_id, text, spans in found]
        kinds = [("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
        return pa.table([pa.array([r[i] for r in out], kind) for i, (_, kind) in enumerate(kinds)], [name for name, _ in kinds])

    return _by_block(docs, min_bytes, id_col, text_col, False, strip, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int, int]:
    """``text`` without the spans; its length, the bytes removed, and in how many runs."""
    kept, end, removed, runs = [], 0, 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
            end = start
        removed += max(0, stop - end)
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), len(text), removed, runs
