"""Text quality by a sparse ensemble of rules over simple statistics.

A small random forest proposes rules: every path from a root is a conjunction
of limits on text statistics.  A lasso logistic regression keeps the few that
matter, and the score is one Spark expression over them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labcat.llm.components import written

# A rule: (statistic, above, limit) for each step of a tree path.
Rule = tuple[tuple[str, bool, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; null counts as empty, and no ratio divides by zero."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, r"[\x09-\x0D\x20]+")
    lines = F.split(text, "\n")
    chars, count = F.greatest(F.length(text), F.lit(1)), F.size(words)

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / chars

    return {
        "chars": F.log1p(F.length(text).cast("double")),
        "word_length": chars / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p(count / F.size(lines)),
        "capitals": share("[A-Z]"),
        "digits": share("[0-9]"),
        "stops": share("[.,]"),
        "marks": share(r"[!?|#*<>{}=\[\]~^$%&@\\]"),
        "other_letters": share(r"[^\x00-\x7F]"),
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    """A rule as a condition."""
    met = F.lit(True)
    for name, above, limit in rule:
        met = met & (statistics[name] > limit if above else statistics[name] <= limit)
    return met


def tree_rules(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """Every path from the root to a node below it, as the forest's nodes describe them."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        name, limit = names[split.featureIndex()], split.threshold()
        found |= tree_rules(node.leftChild(), names, (*path, (name, False, limit)))
        found |= tree_rules(node.rightChild(), names, (*path, (name, True, limit)))
    return found


def train_rules(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    trees: int = 12,
    depth: int = 3,
    lasso: float = 0.001,
    seed: int = 7,
) -> RuleModel:
    """Fit rules and weights to ``labelled``, whose label is 0 or 1.

    Rows without a label are left out.  With one label only, or none, the model
    has no rules and scores that label's share, kept within 0.01 and 0.99.
    """
    statistics = text_statistics(F.col(text_col))
    names = list(statistics)
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("double").alias("label"), *(c.alias(n) for n, c in statistics.items())
    )
    rows = written(rows, "statistics").coalesce(2)
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        share = min(0.99, max(0.01, 0.5 if share is None else share))
        return RuleModel(math.log(share / (1 - share)), ())
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(inputs)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in forest.trees)))
    columns = {name: F.col(name) for name in names}
    met = rows.select("label", *(holds(rule, columns).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    inputs = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features")
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=40).fit(inputs)
    weighted = zip(rules, map(float, fitted.coefficients.toArray()), strict=True)
    return RuleModel(float(fitted.intercept), tuple((rule, weight) for rule, weight in weighted if abs(weight) > 1e-4))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the model's score from 0 to 1 to every row; higher means label 1 is likelier.

    The statistics are computed once per row.  Null and empty texts are scored
    as empty; a column that is already called ``score_col`` is replaced.
    """
    statistics = text_statistics(F.col(text_col))
    held = docs.withColumn(score_col, F.struct(*(c.alias(n) for n, c in statistics.items())))
    return held.withColumn(score_col, model.score({name: F.col(f"{score_col}.{name}") for name in statistics}))
