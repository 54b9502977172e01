"""Byte-pair encoding of texts, and back, with a published vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# White space as Unicode defines it, which leaves out the separators 28 to 31.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# How byte-level vocabularies cut a text before any merge.
PARTS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# A place between two parts whatever stands around it: before a single space between visible characters.
CUT = rf"(?<=[^{SPACE}])(?= [^{SPACE}])"
STRETCH = 1 << 20  # characters cut into parts at once
KEPT_PARTS = 400_000  # parts whose ids are remembered


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters stand for themselves; the other bytes get the
    characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class BytePairs:
    """Merges and symbols of one vocabulary, read from its definition in JSON."""

    def __init__(self, definition: str):
        stages = json.loads(definition)
        model, cut = stages["model"], stages["pre_tokenizer"] or {}
        if (
            (model["type"], cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex", True))
            != ("BPE", "ByteLevel", False, True)
            or stages["normalizer"]
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in stages["added_tokens"])
        ):
            raise ValueError("only plain byte-level vocabularies can be used")
        ids = model["vocab"]
        letters = byte_letters()
        self.of_byte = [ids[letters[byte]] for byte in range(256)]
        self.merged: list[int] = []  # by rank
        self.rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[ids[left], ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {token["content"]: token["id"] for token in stages["added_tokens"]}
        byte_of = {letter: byte for byte, letter in letters.items()}
        self.text = {id_: bytes(map(byte_of.__getitem__, symbol)) for symbol, id_ in ids.items()}
        self.text |= {id_: content.encode() for content, id_ in self.special.items()}
        self.kept: dict[str, bytes] = {}
        self.parts = regex.compile(PARTS).findall
        self.cut = regex.compile(CUT).search
        longest_first = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")").split if longest_first else None

    def merge(self, part: bytes) -> list[int]:
        """The ids of one part: the pair of lowest rank is merged until none is left.

        Symbols form a doubly linked list. The queue holds each pair that could be
        merged, by rank and place; entries whose symbols have changed since
        are skipped.
        """
        symbols = [self.of_byte[byte] for byte in part]
        last = len(symbols)
        rank_of, merged = self.rank.get, self.merged
        queue = [
            rank << 32 | at
            for at, pair in enumerate(zip(symbols, symbols[1:]))
            if (rank := rank_of(pair)) is not None
        ]
        heapify(queue)
        after, before = list(range(1, last + 1)), list(range(-1, last))
        symbols.append(-1)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            right = after[at]
            if rank_of((symbols[at], symbols[right])) != rank:
                continue
            symbols[at] = symbol = merged[rank]
            symbols[right] = -1
            after[at] = following = after[right]
            before[following] = at
            if (rank := rank_of((symbol, symbols[following]))) is not None:
                heappush(queue, rank << 32 | at)
            left = before[at]
            if left >= 0 and (rank := rank_of((symbols[left], symbol))) is not None:
                heappush(queue, rank << 32 | left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _ids_of(self, part: str) -> bytes:
        ids = self.kept.get(part)
        if ids is None:
            ids = self.kept[part] = np.array(self.merge(part.encode()), "<i4").tobytes()
        return ids

    def _plain(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            end = len(text)
            if end - start > STRETCH and (found := self.cut(text, start + STRETCH)):
                end = found.start()
            yield b"".join(map(self._ids_of, self.parts(text[start:end])))
            start = end
            if len(self.kept) > KEPT_PARTS:
                self.kept.clear()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. Special symbols written out in it get their own ids."""
        out = []
        for piece in self.specials(text) if self.specials else [text]:
            if piece in self.special:
                out.append(np.array([self.special[piece]], "<i4").tobytes())
            else:
                out.extend(self._plain(piece))
        return np.frombuffer(b"".join(out), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special symbols included. Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")


def encode_texts(
    docs: DataFrame, *, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The ids of each text, as ``(doc_id, ids)``.

    ``vocabulary`` is the file of a byte-level vocabulary in JSON, which the
    driver reads. NULL and empty texts have no ids; repeated rows and NULL
    document ids stay as they are; other columns are ignored. A text is cut
    in stretches, so its length is bounded only by what a row can hold.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for batch in batches:
            ids = [pairs.encode(text.as_py() or "") for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate([np.empty(0, "<i4"), *ids]))
            yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "ids"])

    texts = docs.selectExpr(f"`{id_col}` AS doc_id", f"CAST(`{text_col}` AS STRING) AS text")
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, *, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with the text of its column ``ids`` as a new column ``decoded``. NULL ids give an empty text."""
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = file.read()
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition)
        for batch in batches:
            texts = pa.array([pairs.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column(at)], pa.string())
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
