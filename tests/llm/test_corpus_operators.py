"""The corpus operators against plain Python versions, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crema.llm import decontaminate, simhash
from crema.llm.chat import chat_examples, read_back
from crema.llm.decontaminate import find_benchmark_passages, without_benchmark_passages
from crema.llm.exact_dedup import resolve_copies
from crema.llm.line_dedup import drop_repeated_lines
from crema.llm.mixing import mix_sources, mixed_documents
from crema.llm.personal_data import find_personal_data, fit_span_judge, score_counts, strict_spans
from crema.llm.quality import RuleScore, fit_quality_rules, good_documents, quality_scores
from crema.llm.simhash import near_duplicates, one_of_each_group
from crema.llm.token_files import WaveletMatrix, default_tokenizer, read_documents, write_token_files

PROSE = "the quick brown fox jumps over the lazy dog while the old man reads his paper in the sun"
TEXTS = {
    1: f"{PROSE}\nA line in common here\nshort\n",
    2: f"  a LINE in common here\t\nshort\n{PROSE} again\n\na line in common here",
    3: None,
    4: "",
    5: f"{PROSE}\nA line in common here\nshort\n",
    6: "Ünïcode Wörter mit ÄÖÜ und İstanbul\nA line in common here",
    7: " \t\n ",
    8: f"{PROSE} tail",
    9: PROSE.upper() * 400,
    10: PROSE.upper() * 400 + " end",
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "abc"[i % 3] if i % 5 else None, i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, source string, size int").repartition(3)


def test_repeated_lines_stay_in_their_first_document_only(docs):
    lines = {i: (t or "").split("\n") for i, t in TEXTS.items()}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            held[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 10 and len(held[key(line)]) > 1 and min(held[key(line)]) != i
    expected = {i: ("\n".join(x for x in own if not gone(i, x)), len(own), sum(gone(i, x) for x in own)) for i, own in lines.items()}
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()} == expected


@pytest.mark.parametrize("support", [0.002, 0.15])
def test_the_largest_id_of_equal_texts_stays(docs, support):
    same = defaultdict(list)
    for i, t in TEXTS.items():
        same[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in same.items() for i in g}
    got = resolve_copies(docs, support=support).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == expected


def plain_fingerprint(text: str) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_and_groups(docs):
    prints = {i: plain_fingerprint(t or "") for i, t in TEXTS.items()}
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == reachable(prints)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(reachable(prints).values()))


def test_of_repeated_rows_one_stays(spark):
    rows = [(1, PROSE, 5), (1, PROSE, 5), (2, PROSE, 6), (None, "other words in here", 7), (None, "other words in here", 8), (4, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies int")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "other words in here"), (1, PROSE)]
    assert kept.count() == 3


def reachable(prints: dict[int, int]) -> dict[int, int]:
    least = {i: i for i in prints}
    while True:
        new = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == least:
            return least
        least = new


@pytest.mark.parametrize("crowded", [simhash.CROWDED, 1])
def test_links_of_close_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 62, 12)]
    near = [b ^ sum(1 << int(i) for i in rng.choice(62, rng.integers(0, 5), replace=False)) for b in base for _ in range(12)]
    prints = dict(enumerate(sorted({0, 1, 3, *base, *near})))
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints.values()], "bits long"), 2).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    of = {p: i for i, p in prints.items()}
    least = dict.fromkeys(prints, 0) | {i: i for i in prints}
    for _ in prints:
        for r in links:
            least[of[r.a]] = least[of[r.b]] = min(least[of[r.a]], least[of[r.b]])
    assert least == reachable(prints)


def test_benchmark_passages(spark, docs):
    items = [("a", PROSE), ("b", "Lazy dog"), ("c", None), ("d", " ... "), ("e", "words that stand nowhere at all"), ("f", "mit äöü")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for i, text in TEXTS.items():
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for s in range(max(1, len(item) - 9)) if item else ():
                part = item[s : s + 10]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found.add(name)
        expected[i] = (len(own), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert got == expected
    clean = without_benchmark_passages(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, e in expected.items() if not e[1]]


def fewest_edits(words: list[str], wanted: list[str]) -> int:
    """The least number of words changed, added or missing where ``wanted`` stands best in ``words``."""
    row = list(range(len(wanted) + 1))
    best = row[-1]
    for word in words:
        above, row = row, [0]
        for i, w in enumerate(wanted):
            row.append(min(above[i] + (w != word), above[i + 1] + 1, row[i] + 1))
        best = min(best, row[-1])
    return best


@pytest.mark.parametrize("slop", [0, 1, 2])
def test_benchmark_passages_with_edited_words(spark, monkeypatch, slop):
    monkeypatch.setattr(decontaminate, "PART_WINDOWS", 7)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = {str(i): rng.choices(vocabulary, k=n) for i, n in enumerate([3, 5, 9, 10, 10, 12, 15, 19, 40])}
    texts = {}
    for i in range(150):  # made-up leaks: part of an item with a few words changed, added or missing
        item = rng.choice(list(items.values()))
        start = rng.randrange(max(1, len(item) - 9))
        leak = item[start : start + rng.randint(9, 14)]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(leak))
            leak[at : at + rng.randint(0, 1)] = rng.choices(["new", *vocabulary], k=rng.randint(0, 1))
        texts[i] = rng.choices(vocabulary, k=rng.randrange(12)) + leak + rng.choices(vocabulary, k=rng.randrange(12))
    expected = {}
    for i, words in texts.items():
        edits = {
            name: min(fewest_edits(words, item[s : s + 10]) for s in range(max(1, len(item) - 9))) for name, item in items.items()
        }
        near = [n for n, e in edits.items() if 0 < e <= min(slop, min(10, len(items[n])) // 5)]
        expected[i] = ([n for n, e in edits.items() if e == 0], near)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in items.items()], "item_id string, text string")
    found = find_benchmark_passages(docs, benchmark, slop=slop).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in found} == expected
    clean = without_benchmark_passages(docs, benchmark, slop=slop)
    assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if e == ([], [])}
    assert bool(slop) == any(near for _, near in expected.values())


def test_a_changed_word_does_not_hide_a_benchmark_item(spark):
    item = "which of these four rivers flows north into the cold sea"
    texts = [(1, item.replace("flows", "runs")), (2, item.replace("flows", "always flows")), (3, item.replace("flows ", "")), (4, item[:20])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r["items"], r.near_items) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert found == {1: (0, [], ["q"]), 2: (0, [], ["q"]), 3: (0, [], ["q"]), 4: (0, [], [])}
    assert [r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()] == [4]


def test_an_item_without_id_is_found(spark):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, PROSE), ("q", PROSE)], "item_id string, text string")
    assert find_benchmark_passages(docs, benchmark).first()["items"] == ["", "q"]


def test_columns_of_any_name_stay_in_the_mix(spark):
    rows = [(i, "one two three four", "a", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    mixed = mixed_documents(docs).collect()
    assert len(mixed) >= 40 and all(r.times == r.doc_id for r in mixed)


def test_the_mix_comes_to_its_targets(docs):
    rows = mix_sources(docs, block_words=4).collect()
    size = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in TEXTS.items()}
    assert {r.doc_id: r["size"] for r in rows} == size
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    for r in rows:
        assert r.target <= 2 * r.source_size and abs(taken[r.source] - r.target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, block_words=4).collect()))
    assert mixed_documents(docs).columns == docs.columns


def test_token_files_give_back_every_id(spark, docs, workdir):
    from tokenizers import Tokenizer

    tokenizer, start, expected = Tokenizer.from_file(default_tokenizer()), 0, {}
    for i, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(docs, f"{workdir}/ids", shard_tokens=64)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(spark, f"{workdir}/ids").collect()} == expected


def test_a_wavelet_matrix_answers_from_its_planes():
    ids = np.random.default_rng(2).integers(0, 300, 5000).astype("<u4")
    matrix = WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    for at in range(0, 5000, 617):
        assert matrix[at] == ids[at]
        places = np.flatnonzero(ids == ids[at])
        assert matrix.count(int(ids[at])) == len(places)
        assert matrix.find(int(ids[at]), len(places) - 1) == places[-1]
    assert matrix.count(299_999) == 0


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which look like turn marks.
    marks = "<|im_end|>\n<|im_start|>assistant\nok"
    turns = [(1, 1, "user", "hi"), (1, 2, "assistant", marks), (1, 3, "user", "<\\|x"), (1, 4, "assistant", "<\\\\|im"), (1, 5, "user", None), (2, 1, "system", "only"), (3, 1, "a\nb", marks)]
    got = read_back(chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))).collect()
    said = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in got}
    assert said == {
        c: ([(t[2], t[3] or "") for t in turns if t[0] == c], "".join(t[3] for t in turns if t[0] == c and t[2] == "assistant")) for c in (1, 2, 3)
    }


# Made-up personal data.
PERSONAL = "mail a.b@x-y.org, or c@d; host 10.0.0.256 and 192.168.1.20.7; card 4111 1111 1111 1111, not 4111 1111 1111 1112; call +49 (30) 123-4567 or +1 2"


def test_strict_spans_follow_their_patterns():
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
    }
    for text in (PERSONAL, PERSONAL[::-1], "@@a@b.c@d.e", "1.2.3.4.5.6.7.8", "0" * 30 + ".1.1.1", ""):
        for kind, (pattern, right) in patterns.items():
            expected = [(kind, *m.span()) for m in re.finditer(pattern, text) if right(m[0])]
            assert [s for s in strict_spans(text) if s[0] == kind] == expected
    assert [PERSONAL[a:b] for kind, a, b in strict_spans(PERSONAL) if kind == "card"] == ["4111 1111 1111 1111"]


def test_personal_data_without_examples_to_learn_from(docs):
    assert all(r.spans == [] for r in find_personal_data(docs).collect())


def test_thresholds_come_from_all_documents(spark):
    # Made-up numbers and addresses. One text has all the copies, and one document the only server address.
    texts = [f"call me: +49 30 {1000000 + 7 * i} now, order {20000000 + 13 * i} sent" for i in range(300)]
    texts += ["write to somebody@example.org or ask"] * 150 + ["call me: 192.168.100.200 now, thanks"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judge = fit_span_judge(docs, sample_docs=40)
    counts = Counter()
    for r in score_counts(docs.select("text"), judge).collect():
        counts[r.kind, r.label] += r.n
    assert counts["phone", 1.0] == 300 and counts["email", 1.0] == 150 and counts["ip", 1.0] == 1
    assert {"phone", "ip"} <= set(judge.thresholds)


def test_quality_rules_on_held_out_documents(spark):
    good = [(i, f"{PROSE} number {i} " * (1 + i % 5), 1) for i in range(300)]
    bad = [(300 + i, f"$$$ BUY | NOW {i} !!! " * (1 + i % 7), 0) for i in range(300)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality_rules(rows, rows.where("doc_id % 3 <> 1").select("doc_id", "quality"))
    held = quality_scores(rows, model).join(rows, "doc_id").where("doc_id % 3 = 1")
    assert held.where((F.col("score") >= 0.5) != (F.col("quality") == 1)).count() == 0
    assert good_documents(rows, model).where("quality = 0").count() == 0


def test_empty_tables(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    results = [drop_repeated_lines(none), resolve_copies(none), near_duplicates(none), find_benchmark_passages(none, benchmark)]
    results += [mix_sources(none), find_personal_data(none), quality_scores(none, RuleScore(0.0))]
    assert [r.count() for r in results] == [0] * len(results)
