"""Token ids of a corpus in compressed shards that can be searched in place."""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_SCHEMA = (
    "shard long, n_tokens long, zeros array<long>, planes array<binary>, ranks array<binary>, "
    "doc_ids array<long>, doc_ends array<long>"
)
RANK_BYTES = 64  # a running count of set bits is kept for every 64 bytes of a plane
# Printable characters before the letters whose case or composition depends on others.
PLAIN_WORD = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]*").fullmatch
SIGNS = tuple(".,;:!?")
KEPT_WORDS = 600_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@dataclass
class WaveletMatrix:
    """A sequence of ids as one bit-plane per id bit, highest first.

    Each plane holds the bits in the order left by the planes before it: ids
    with a 0 go in front of those with a 1. Counts of set bits at regular steps
    (``ranks``) make access, counting and search independent of the length.
    """

    length: int
    zeros: list[int]
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        out = cls(len(ids), [], [], [])
        bits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            steps = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), RANK_BYTES), dtype=np.uint32) if len(plane) else []
            out.zeros.append(len(ids) - int(np.count_nonzero(ones)))
            out.planes.append(plane)
            out.ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4"))
            ids = np.concatenate([ids[~ones], ids[ones]])
        return out

    def _ones(self, level: int, end: int) -> int:
        """Set bits among the first ``end`` of a plane."""
        step, byte = end // 8 // RANK_BYTES, end // 8
        plane = self.planes[level]
        count = int(self.ranks[level][step]) + int(np.bitwise_count(plane[step * RANK_BYTES : byte]).sum(dtype=np.int64))
        return count + (int(plane[byte]) & (1 << end % 8) - 1).bit_count() if end % 8 else count

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][at // 8]) >> at % 8 & 1
            ones = self._ones(level, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _stretch(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before ``end`` stand after the last plane."""
        start = 0
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if token >> len(self.zeros) - 1 - level & 1 else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Copies of ``token`` among the first ``end`` ids."""
        start, stop = self._stretch(token, self.length if end is None else end)
        return stop - start

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the bit number ``k`` (from 0) that equals ``bit`` in a plane."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def find(self, token: int, k: int) -> int:
        """Position of copy number ``k`` (from 0) of ``token``."""
        start, stop = self._stretch(token, self.length)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for level in reversed(range(len(self.zeros))):
            bit = token >> len(self.zeros) - 1 - level & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[~ones], above[ones] = values[:zeros], values[zeros:] | values.dtype.type(1 << bit)
            values = above
        return values.astype("<u4")


class _Kept(dict):
    """A dictionary that finds the value of a new key once."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class _Encoder:
    """Texts to ids.

    Where the tokenizer drops white space, words that a space separates never
    share a token, so each word's ids are found once and kept. A new word of
    plain Latin letters is cut by the tokenizer's own pattern and its parts go
    straight to the tokenizer's model; any other word takes the full way.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.end = np.array([end_id], "<u4").tobytes()
        self.words, self.parts = _Kept(self._word), _Kept(self._part)
        stages = json.loads(definition)
        steps = (stages["pre_tokenizer"] or {}).get("pretokenizers", [])
        kinds = [step["type"] for step in (stages["normalizer"] or {}).get("normalizers", [])]
        self.by_word = (
            [step["type"] for step in steps] == ["Split", "ByteLevel"]
            and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
            and r"[^\s" in steps[0]["pattern"]["Regex"]
            and kinds == ["NFC", "Replace", "Lowercase"]
        )
        if self.by_word:
            self.cut = regex.compile(steps[0]["pattern"]["Regex"]).findall
            # One character stands for each byte of UTF-8; Latin letters below show most of them.
            latin = "".join(map(chr, range(33, 592)))
            shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(latin)[0][0]
            self.shown = dict(zip(latin.encode(), shown))

    def _part(self, part: str) -> bytes:
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(self.shown)
        return self._packed([token.id for token in self.tokenizer.model.tokenize(shown)])

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        if not PLAIN_WORD(word) or "<|" in word:
            return self._whole(word)
        word = word.lower()
        # Most words are letters alone, or with one sign behind them, and need no pattern to be cut.
        if word.isalpha():
            return self.parts[word]
        if word[-1:] in SIGNS and word[:-1].isalpha():
            return self.parts[word[:-1]] + self.parts[word[-1]]
        return b"".join(map(self.parts.__getitem__, self.cut(word)))

    def _whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __call__(self, text: str) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._whole(text) + self.end, "<u4")
        for kept in (self.words, self.parts):
            if len(kept) > KEPT_WORDS:
                kept.clear()
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)) + self.end, "<u4")


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> _Encoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return _Encoder(definition, end_id)


def write_token_files(
    docs: DataFrame,
    path: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 1,
    shard_tokens: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the token ids of all documents, in ascending id order, under ``path``.

    Each row of the Parquet files is a shard: a wavelet matrix of about
    ``shard_tokens`` ids (more only for one longer document) with the ids and
    ends of its documents. Shards in order of their number give the whole
    sequence. Every document ends in ``end_id``; a NULL or empty text is that
    id alone. NULL ids come first; rows that share an id stay side by side.
    Other columns are ignored.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()

    def shard(number: int, ids: list[np.ndarray], doc_ids: list) -> pa.RecordBatch:
        matrix = WaveletMatrix.of(np.concatenate(ids))
        row = {
            "shard": number, "n_tokens": matrix.length, "zeros": matrix.zeros,
            "planes": [p.tobytes() for p in matrix.planes], "ranks": [r.tobytes() for r in matrix.ranks],
            "doc_ids": doc_ids, "doc_ends": np.cumsum([len(x) for x in ids]).tolist(),
        }
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = _encoder(definition, end_id), TaskContext.get().partitionId() << 32
        ids, doc_ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(encode(text.as_py()))
                doc_ids.append(doc_id.as_py())
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield shard(number, ids, doc_ids)
                    ids, doc_ids, held, number = [], [], 0, number + 1
        if ids:
            yield shard(number, ids, doc_ids)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_shard(row: dict) -> WaveletMatrix:
    """The wavelet matrix in one row of the files."""
    return WaveletMatrix(
        row["n_tokens"], list(row["zeros"]),
        [np.frombuffer(p, np.uint8) for p in row["planes"]], [np.frombuffer(r, "<u4") for r in row["ranks"]],
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: where each document's ids start in the whole sequence, their number and their CRC-32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids, ends = read_shard(row).ids(), np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "shard": pa.array([row["shard"]] * len(ends), pa.int64()),
                    "inside": starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                })

    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("offset"))
    found = shards.mapInArrow(documents, "doc_id long, shard long, inside long, n_tokens long, ids_crc32 long")
    return found.join(offsets, "shard").select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
