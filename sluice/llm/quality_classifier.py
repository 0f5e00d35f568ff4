"""A quality score from a sparse ensemble of rules.

Small trees grown on text statistics are cut into their paths: conjunctions of
comparisons.  A logistic model with a lasso penalty weighs these rules and drops most of
them.  The rest becomes one column expression, so that scoring is part of the scan.

Trees and weights are fitted on at most ``most_rows`` labelled documents; every document
is scored by its whole text."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, text_of, written
from .text_stats import text_counts

STATISTICS = [
    "log_words", "word_length", "symbol_share", "repeated_lines", "repeated_words", "capital_share", "mark_share", "digit_share",
]


def statistics(text: str) -> Column:
    whole = text_of(text)
    chars = F.greatest(F.length(whole), F.lit(1))
    share = lambda pattern: (F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))) / chars

    def from_counts(c: Column) -> Column:
        words, letters = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
        values = (
            F.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / letters,
            c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)), c["n_repeat_words"] / words,
            share(r"\p{Lu}"), share(r"[!?.,;:]"), share(r"\d"),
        )
        return F.struct(*[value.cast("double").alias(name) for name, value in zip(STATISTICS, values, strict=True)])

    return let(text_counts(text), from_counts)


class Comparison(NamedTuple):
    statistic: str
    above: bool
    value: float

    def column(self) -> Column:
        return F.col(self.statistic) > self.value if self.above else F.col(self.statistic) <= self.value


def tree_paths(described: str, names: list[str]) -> set[frozenset[Comparison]]:
    """Every path from a root to any node below it, from the text form of trees."""
    paths, path = set(), []
    for line in described.splitlines():
        if split := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            depth = len(split[1])
            path = [step for step in path if step[0] < depth]
            path.append((depth, Comparison(names[int(split[2])], split[3] == ">", float(split[4]))))
            paths.add(frozenset(step for _, step in path))
    return paths


class RuleScore(NamedTuple):
    """A logistic model over rules; a rule holds when all of its comparisons do."""

    base: float
    rules: list[tuple[frozenset[Comparison], float]]

    def column(self) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: frozenset[Comparison]) -> Column:
    held = F.lit(True)
    for comparison in sorted(rule):
        held = held & comparison.column()
    return held


def fit_rules(
    labelled: DataFrame, label: str = "label", names: list[str] = STATISTICS, trees: int = 12, depth: int = 3,
    penalty: float = 0.002, seed: int = 7,
) -> RuleScore:
    """Fits the ensemble on rows of statistics and a label of 0 or 1.

    Without any label the score is one half; with labels of one kind it is that label,
    nearly."""
    rows = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    if len(rows) < 2:
        return RuleScore({0: -5.0, 1: 5.0}.get(next(iter(rows), None), 0.0), [])
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label, numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    ).fit(vectors)
    rules = sorted(tree_paths(forest.toDebugString, names), key=lambda rule: (len(rule), sorted(rule)))
    marked = labelled.select(label, *[rule_column(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    vectors = VectorAssembler(inputCols=marked.columns[1:], outputCol="features").transform(marked)
    model = LogisticRegression(
        labelCol=label, elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60
    ).fit(vectors.select(label, "features"))
    weights = [(rule, float(w)) for rule, w in zip(rules, model.coefficients, strict=True) if w]
    return RuleScore(float(model.intercept), weights)


def score_quality(
    docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text: str = "text",
    label: str = "quality", most_rows: int = 50_000,
) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: how likely its text is of quality 1.

    Only labelled rows for which ``learn`` (a condition on ``doc_id``) holds are learned
    from, at most about ``most_rows`` of them, chosen by a hash of the id.  Missing texts
    are scored as empty ones.  A missing label is no label."""
    stats = written(docs.select(F.col(id_col).alias("doc_id"), statistics(text).alias("s")).select("doc_id", "s.*"), "statistics")
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        learn & F.col("label").isin(0, 1)
    )
    every = max(1, -(-known.count() // most_rows))
    chosen = stats.join(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0), "doc_id").drop("doc_id")
    return stats.select("doc_id", fit_rules(written(chosen, "labelled")).column().alias("score"))
