"""Personal data in texts: strict rules, and boosted trees that judge looser candidates."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crema.llm.common import stored
from crema.llm.trees import Tree, leaf, read_trees

KINDS = ("email", "ip", "card", "phone")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only, so a very long one costs no more than its length.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser forms: numbers in groups with any usual separator, and addresses with spelled-out signs.
LOOSE_NUMBER = re.compile(r"(?<![\w+.])\(?[0-9](?:[ ()./_-]{0,2}[0-9]){6,24}(?!\w)")
LOOSE_AT = re.compile(r"(?<=[\w.%+-])\s?(?:@|[(\[]at[)\]])\s?(?=\w)|(?<=\w) at (?=[\w-]{1,63}(?: dot |[(\[]dot[)\]]))", re.I)
LOOSE_DOMAIN = re.compile(r"[\w-]{1,63}(?:\s?(?:\.|[(\[]dot[)\]]| dot )\s?[\w-]{1,63}){1,4}", re.I)
LOOSE_LOCAL = re.compile(r"[\w.%+-]{1,64}$")
HINTS = (
    re.compile(r"phone|tel|call|fax|mobil|\bno\b", re.I),
    re.compile(r"mail|contact|write|@", re.I),
    re.compile(r"card|visa|pay|account", re.I),
    re.compile(r"\bip\b|server|host|address", re.I),
    re.compile(r"version|isbn|order|invoice|token|key|[=#$€]", re.I),
)
CONTEXT = 24
# Scores are counted in steps of one in so many, which bounds the counts of any table.
SCORE_STEPS = 1000

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[Span]:
    """Spans that the rules of each kind confirm, leftmost and non-overlapping within a kind."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            end = domain.end()
            spans.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def candidate_spans(text: str) -> Iterator[Span]:
    """Loose spans, which may overlap: most personal data, and much that is not."""
    for m in LOOSE_NUMBER.finditer(text):
        n = len(_digits(m[0]))
        if m[0].count(".") == 3:
            yield ("ip", *m.span())
        if n >= 12:
            yield ("card", *m.span())
        if n <= 15:
            yield ("phone", *m.span())
    for m in LOOSE_AT.finditer(text):
        local = LOOSE_LOCAL.search(text, max(0, m.start() - 64), m.start())
        if local and (domain := LOOSE_DOMAIN.match(text, m.end())):
            yield "email", local.start(), domain.end()


def features(text: str, span: Span) -> list[float]:
    """Format and context of a span. The signs that the strict rules ask for (plus, at) are left out."""
    kind, start, end = span
    inside = text[start:end].lstrip("+")
    digits = _digits(inside)
    groups = re.findall(r"[0-9]+", inside)
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return [
        float(KINDS.index(kind)),
        float(len(digits)),
        float(len(groups)),
        float(max(map(len, groups), default=0)),
        float(len(groups[-1]) if groups else 0),
        float(inside.count("(") == inside.count(")") > 0),
        float(passes_luhn(digits)),
        float(all(len(g) < 4 and int(g) < 256 for g in groups)),
        float(sum(c.isalpha() for c in inside)) / len(inside),
        float(before[-1:].isspace() or not before),
        float(after[:1].isspace() or not after),
        *(float(bool(hint.search(before))) for hint in HINTS),
    ]


class SpanJudge:
    """Boosted trees with a threshold for each kind of span."""

    def __init__(self, trees: list[Tree], weights: list[float], thresholds: dict[str, float]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def probability(self, row: list[float]) -> float:
        return 1 / (1 + math.exp(-2 * sum(w * leaf(tree, row) for tree, w in zip(self.trees, self.weights))))

    def accepted(self, text: str, strict: list[Span]) -> list[Span]:
        """Candidates over their kind's threshold, likeliest first, that overlap no other accepted or strict span."""
        likely = []
        for span in set(candidate_spans(text)) if self.trees else ():
            if (p := self.probability(features(text, span))) >= self.thresholds.get(span[0], 2.0):
                likely.append((-p, span))
        taken, added = [s[1:] for s in strict], []
        for _, span in sorted(likely):
            if all(span[2] <= a or span[1] >= b for a, b in taken):
                taken.append(span[1:])
                added.append(span)
        return added


def examples_of(text: str) -> list[tuple[Span, float]]:
    """Confirmed spans (1.0), and loose candidates that touch none of them (0.0)."""
    strict = strict_spans(text)
    loose = [s for s in set(candidate_spans(text)) if all(s[2] <= b[1] or s[1] >= b[2] for b in strict)]
    return [(s, 1.0) for s in strict] + [(s, 0.0) for s in loose]


def fit_span_judge(
    docs: DataFrame,
    *,
    sample_docs: int = 20_000,
    min_precision: float = 0.95,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SpanJudge:
    """Learn from what the strict rules confirm to judge what they cannot.

    Confirmed spans are examples of personal data, and loose candidates that
    touch none of them are not. The trees learn from at most about
    ``sample_docs`` different texts, chosen by their hash. The examples of all
    documents set each kind's threshold: the lowest at which ``min_precision``
    of the spans above it are confirmed ones. A kind without such a threshold
    accepts no candidates.
    """

    def examples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(label, features(text, span)) for text in frame["text"] for span, label in examples_of(text)]
            yield pd.DataFrame(rows, columns=["label", "row"])

    texts = docs.select(F.col(text_col).alias("text")).where("length(text) > 0")
    parts = max(1, docs.count() // sample_docs)
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0).distinct()
    found = stored(chosen.mapInPandas(examples, "label double, row array<double>"))
    training = found.select("label", array_to_vector("row").alias("features"))
    if training.select("label").distinct().count() < 2:
        return SpanJudge([], [], {})
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(training)
    judge = SpanJudge(read_trees(model.toDebugString), list(model.treeWeights), {})
    judge.thresholds = calibrated(score_counts(texts, judge).collect(), min_precision)
    return judge


def score_counts(texts: DataFrame, judge: SpanJudge) -> DataFrame:
    """How many examples of each kind and label have which score, rounded down to a step."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, known = Counter(), {}
        for frame in frames:
            for text in frame["text"]:
                for span, label in examples_of(text):
                    row = tuple(features(text, span))
                    if row not in known:
                        known[row] = math.floor(judge.probability(row) * SCORE_STEPS)
                    total[span[0], label, known[row]] += 1
            known.clear()
        yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["kind", "label", "step", "n"])

    counted = texts.mapInPandas(count, "kind string, label double, step int, n long")
    return counted.groupBy("kind", "label", "step").agg(F.sum("n").alias("n"))


def calibrated(counts: list, min_precision: float) -> dict[str, float]:
    """For each kind, the lowest score above which enough examples are confirmed."""
    thresholds, right, total = {}, Counter(), Counter()
    steps: dict[tuple[str, int], list] = {}
    for c in counts:
        steps.setdefault((c["kind"], c["step"]), []).append(c)
    for kind, step in sorted(steps, reverse=True):
        right[kind] += sum(c["n"] for c in steps[kind, step] if c["label"])
        total[kind] += sum(c["n"] for c in steps[kind, step])
        if right[kind] >= min_precision * total[kind] and 2 * step >= SCORE_STEPS:
            thresholds[kind] = step / SCORE_STEPS
    return thresholds


def find_personal_data(
    docs: DataFrame, judge: SpanJudge | None = None, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

    Returns doc_id and spans, one row per input row. A span has kind, start,
    end (in characters, end exclusive) and strict: whether the strict rules
    confirm it, or ``judge`` accepted it as a looser form. Spans go by start,
    then kind. NULL and empty texts have none; other columns are ignored.
    """
    judge = judge or fit_span_judge(docs, id_col=id_col, text_col=text_col)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = []
            for text in frame["text"]:
                strict = strict_spans(text)
                found = [(*s, True) for s in strict] + [(*s, False) for s in judge.accepted(text, strict)]
                found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                spans.append([dict(zip(("kind", "start", "end", "strict"), s)) for s in found])
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "spans": spans})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInPandas(find, "doc_id long, spans array<struct<kind: string, start: int, end: int, strict: boolean>>")
