"""Mined phrases against plain counting in Python."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from crema.llm import phrases as P
from crema.sources.sinks import output_root


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_collocations(rows, min_count: int, per_language: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        listed = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in listed.items():
            if any(len(q) > len(p) and 100 * b >= 100 * a and held(p, q) for q, b in listed.items()):
                continue
            score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:per_language], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture()
def rows():
    """Made-up texts over few words, so that phrases repeat and overlap; with odd spaces, breaks and letters."""
    rnd = random.Random(4)
    words = ["a", "b", "A", "new", "York", "city", "É", "é", "\x1cx", "“", " "] + [f"w{i}" for i in range(30)]
    ends = [" "] * 12 + ["\t ", ", ", ".", "\n", "\x0b", "\r\n", "  "]
    text = lambda: "".join(rnd.choice(words[: rnd.choice([3, 6, 41])]) + rnd.choice(ends) for _ in range(rnd.randint(0, 60)))
    made = [(rnd.choice(["en", "en", "de", None, "und"]), text()) for _ in range(500)]
    return made + [("en", None), ("en", ""), ("fr", " .,\n"), ("en", "same line again and again")] + [("de", "a b c d e f g")] * 40


@pytest.mark.parametrize("block_bytes, tile, dense", [(P.BLOCK_BYTES, 1024, 8), (700, 2, 8), (5000, 4, 1 << 40)])
def test_phrases_equal_plain_counts(spark, monkeypatch, rows, block_bytes, tile, dense):
    for name, value in (("BLOCK_BYTES", block_bytes), ("TILE", tile), ("DENSE", dense)):
        monkeypatch.setattr(P, name, value)
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 AS n", "'x' AS phrase", "2 AS id").repartition(3)
    got = P.collocations(docs, min_count=12, per_language=60).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 60)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert P.collocations(docs).count() == 0
    assert P.collocations(docs.limit(0)).count() == 0


def test_pairs_are_counted_alike_in_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(P, "TILE", 8)
    rnd = np.random.default_rng(1)
    left, right = (np.minimum(rnd.geometric(0.05, 20_000) - 1, 90) for _ in range(2))
    got = sorted(zip(*(part.tolist() for part in P.count_pairs(left, right))))
    assert got == sorted((a, b, n) for (a, b), n in Counter(zip(left.tolist(), right.tolist())).items())


def test_rare_pairs_of_frequent_words_are_not_stored(spark):
    """Made-up text: each word is frequent and hardly any pair occurs twice."""
    rnd = np.random.default_rng(2)
    text = " ".join(f"w{i}" for i in rnd.integers(0, 1000, 200_000))
    docs = spark.createDataFrame([("en", text)], "lang string, text string")
    root = Path(output_root(spark).removeprefix("file:")) / "crema/phrases"
    before = set(root.glob("*"))
    assert P.frequent_phrases(docs).count() == 1000
    (folder,) = set(root.glob("*")) - before
    assert sum(file.stat().st_size for file in folder.rglob("*.parquet")) < len(text)


def test_words_around_each_word_take_little_memory():
    """Several tasks share a machine, so a block may need no more than a few times its rows of numbers."""
    ids = np.minimum(np.random.default_rng(3).zipf(1.3, 500_000), 20_000) - 1
    tracemalloc.start()
    try:
        P._merged(P._around(ids, 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * len(ids)
