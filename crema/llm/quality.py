"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crema.llm.common import WORD_PATTERN, stored
from crema.llm.trees import paths, read_trees

STATISTICS = (
    "chars", "word_chars", "distinct_words", "variety", "distinct_lines", "line_chars",
    "symbols", "bars", "capitals", "digits", "exclaims",
)


def text_statistics(text: Column) -> list[Column]:
    """The columns named in STATISTICS for whole texts; a NULL or empty text has defined values."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    share = lambda others: F.length(F.regexp_replace(text, others, "")) / length
    values = (
        F.log1p(F.length(text)),
        length / F.size(words),
        F.size(F.array_distinct(words)) / F.size(words),
        F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.log1p(length / F.size(lines)),
        share(r"[^#$%&*+/<=>@\\^_`{}~\[\]]+"),
        share(r"[^|]+"),
        share(r"[^\p{Lu}]+"),
        share(r"[^0-9]+"),
        share(r"[^!?]+"),
    )
    return [value.cast("double").alias(name) for name, value in zip(STATISTICS, values)]


@dataclass(frozen=True)
class RuleScore:
    """A logistic score: an intercept, and a weight for each rule that holds.

    A rule is a tuple of conditions (number of a statistic, threshold, whether
    the statistic must be above it), all of which must hold.
    """

    intercept: float
    rules: tuple[tuple[tuple, float], ...] = ()

    def column(self) -> Column:
        """The score, from 0 to 1, over the columns named in STATISTICS."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple) -> Column:
    conditions = [F.col(STATISTICS[i]) > t if above else F.col(STATISTICS[i]) <= t for i, t, above in rule]
    return reduce(lambda a, b: a & b, conditions)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 40_000,
    n_trees: int = 12,
    depth: int = 3,
    penalty: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleScore:
    """Fit the score that tells label 1 from label 0.

    A small random forest proposes the paths of its trees as rules, and a
    logistic regression with a lasso penalty keeps the few that matter. Fits on
    about ``max_labelled`` labelled documents, chosen by a hash of their id.
    Rows without an id or a label are not used. With a single label the score
    is 0.5 or leans to that label; it never fails.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("label")).dropna()
    parts = max(1, math.ceil(known.count() / max_labelled))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(texts.join(F.broadcast(chosen), "doc_id").select("label", *text_statistics(F.col("text"))))
    total, good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = math.log((good + 0.5) / (total - good + 0.5))
    if good in (0, total):
        return RuleScore(prior)

    examples = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(
        labelCol="label", numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1
    ).fit(examples)
    rules = sorted({path for tree in read_trees(forest.toDebugString) for path in paths(tree)})
    if not rules:
        return RuleScore(prior)
    held = rows.select("label", F.array(*(holds(rule).cast("double") for rule in rules)).alias("held"))
    fitted = LogisticRegression(
        labelCol="label", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=60
    ).fit(stored(held.select("label", array_to_vector("held").alias("features"))))
    weights = fitted.coefficients.toArray().tolist()
    return RuleScore(float(fitted.intercept), tuple((r, w) for r, w in zip(rules, weights) if w))


def quality_scores(docs: DataFrame, model: RuleScore, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) per input row, by the text alone. NULL counts as empty; other columns are ignored."""
    measured = docs.select(F.col(id_col).alias("doc_id"), *text_statistics(F.col(text_col)))
    return measured.select("doc_id", model.column().alias("score"))


def good_documents(docs: DataFrame, model: RuleScore, *, min_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``min_score``, with their columns as they are."""
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    scored = docs.select(whole, *text_statistics(F.col(text_col))).select("row", model.column().alias("score"))
    # A filter would move below the statistics and compute them again for every rule; a generator stays here.
    return scored.select(F.explode(F.when(F.col("score") >= min_score, F.array("row"))).alias("row")).select("row.*")
