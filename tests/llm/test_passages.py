"""Repeated passages against a plain search for every 50-byte string."""

from __future__ import annotations

import random

import pytest

from crema.llm import passages
from crema.llm.passages import drop_repeated_passages, maximal_repeats, repeated_passages


def expected(docs: dict[int, bytes], size: int = 50) -> dict[int, tuple[bytes, int, int]]:
    first: dict[bytes, int] = {}
    out = {}
    for doc_id in sorted(docs):
        text = docs[doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - size + 1):
            if first.setdefault(text[i : i + size], doc_id) < doc_id:
                gone[i : i + size] = [True] * size
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), sum(gone), runs)
    return out


def made_up_texts() -> dict[int, str]:
    """Random words with passages, near copies and periodic runs shared between documents."""
    rng = random.Random(3)
    words = [chr(rng.choice([97, 98, 99, 233, 0x4E00])) * rng.randint(1, 4) for _ in range(40)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(rng.randint(10, 60)) for _ in range(6)]
    docs = {i: text(30) + "".join(rng.choices(shared, k=2)) + text(20) for i in range(1, 50)}
    for i in range(50, 60):  # near copies
        base = docs[i - 49]
        at = rng.randrange(len(base))
        docs[i] = base[:at] + "#" + base[at + 1 :]
    docs |= {60: docs[7], 61: docs[7], 62: "", 63: "a" * 49, 64: "a" * 130, 65: "b" + "a" * 90, 66: "\0" * 60, 67: "x" + "\0" * 55}
    return docs


@pytest.mark.parametrize("block_bytes", [passages.BLOCK_BYTES, 2_000])
@pytest.mark.parametrize("crowded", [passages.CROWDED, 1])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, crowded, block_bytes):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes)
    docs = made_up_texts()
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in drop_repeated_passages(frame).collect()}
    assert got == expected({k: v.encode() for k, v in docs.items()})


def test_odd_rows(spark):
    line = "the same sentence of more than fifty bytes, in two documents or more"
    rows = [(1, line, "a"), (1, "short", "b"), (2, "new " + line, "c"), (2, "new " + line, "c"), (None, line, "d"), (3, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = sorted((r.doc_id or 0, bytes(r.kept).decode(), r.n_removed) for r in drop_repeated_passages(frame).collect())
    assert got == [(0, line, 0), (1, "short", 0), (1, line, 0), (2, "new ", len(line)), (2, "new ", len(line)), (3, "", 0)]
    assert drop_repeated_passages(frame.limit(0)).collect() == []


def test_groups_list_all_occurrences(spark):
    line = "a passage that stands in each of these documents, word for word"
    frame = spark.createDataFrame([(i, f"{i * 37} {line}{i * 91}") for i in range(1, 6)], "doc_id long, text string")
    groups: dict[int, set] = {}
    for r in repeated_passages(frame).collect():
        assert r.first_doc == 1
        groups.setdefault(r.repeat, set()).add(r.doc_id)
    assert groups and all(g == {1, 2, 3, 4, 5} for g in groups.values())


@pytest.mark.parametrize("crowded", [passages.CROWDED, 1])
def test_a_long_passage_is_one_group(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 500)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    shared, inner = noise(500), noise(80)  # made up for the test
    docs = {1: noise(90) + "<" + shared + ">" + noise(70), 2: "(" + shared + ")" + noise(30), 3: noise(300) + "[" + shared + "]"}
    docs |= {7: "{" + inner + "}" + noise(60), 8: noise(60) + "/" + inner + "|"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = sorted((r.first_doc, r.doc_id, r.start, r.size) for r in repeated_passages(frame).collect())
    where = lambda text, ids: [(ids[0], i, docs[i].index(text), len(text)) for i in ids]
    assert found == where(shared, [1, 2, 3]) + where(inner, [7, 8])


def test_repeats_are_maximal():
    repeat, text, offset, length = maximal_repeats([b"xabcdy", b"zabcdw", b"qbcdq"], 2)
    found = {}
    for r, t, o, n in zip(repeat.tolist(), text.tolist(), offset.tolist(), length.tolist()):
        found.setdefault(r, (n, set()))[1].add((t, o))
    assert sorted(found.values(), key=lambda g: g[0]) == [(3, {(0, 2), (1, 2), (2, 1)}), (4, {(0, 1), (1, 1)})]
