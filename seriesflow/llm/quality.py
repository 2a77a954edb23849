"""Score text quality with a sparse ensemble of rules, compiled into Spark columns.

Decision trees are grown over simple statistics of a text.  Every path from a root to
a node becomes a rule: a conjunction of comparisons.  A lasso logistic regression gives
most rules the weight zero; what remains is a short list of readable rules whose
weighted sum is an ordinary column expression.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import bounded_sample, stored

#: A comparison: (statistic, "<=" or ">", threshold).
Test = tuple[str, str, float]
#: Tasks that go over the bounded sample in every step of training.
TRAINING_TASKS = 4
SPLIT = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.greatest(whole, F.lit(1)), F.lit(0.0))


def with_statistics(texts: DataFrame, text_col: str = "text") -> tuple[DataFrame, list[str]]:
    """``texts`` with numbers about each text as columns, and the names of those columns.

    Null counts as empty.  The numbers come out of a generator of one row, which keeps
    the optimizer from computing them again for every rule that reads them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = texts.withColumn("_text", text).withColumn("_words", F.split("_text", r"\s+")).withColumn(
        "_lines", F.split("_text", "\n"))
    chars, words, lines = F.length("_text"), F.size("_words"), F.size("_lines")
    stats = {
        "log_chars": F.log1p(chars),
        "word_length": _share(chars, words),
        "distinct_words": _share(F.size(F.array_distinct("_words")), words),
        "distinct_lines": _share(F.size(F.array_distinct("_lines")), lines),
        "line_length": F.log1p(_share(chars, lines)),
        "upper_share": _share(F.regexp_count("_text", F.lit(r"\p{Lu}")), chars),
        "symbol_share": _share(F.regexp_count("_text", F.lit(r"[^\p{L}\s]")), chars),
        "repeated_neighbours": _share(F.size(F.filter(F.zip_with(
            "_words", F.slice("_words", 2, 2**30), lambda a, b: a == b), lambda same: same)), words),
    }
    return split.select(*texts.columns, F.inline(F.array(F.struct(
        *[c.cast("double").alias(n) for n, c in stats.items()])))), list(stats)


def tree_rules(description: str, names: list[str]) -> set[tuple[Test, ...]]:
    """The path to every node of the trees that ``description`` (a model's debug string) prints."""
    rules: set[tuple[Test, ...]] = set()
    path: list[tuple[int, Test]] = []
    for line in description.splitlines():
        found = SPLIT.search(line)
        if found:
            depth = len(line) - len(line.lstrip())
            path = [p for p in path if p[0] < depth] + [
                (depth, (names[int(found[1])], found[2], float(found[3])))]
            rules.add(simplified([test for _, test in path]))
    return rules


def simplified(tests: list[Test]) -> tuple[Test, ...]:
    """One test for each statistic and direction: the strictest."""
    kept: dict[tuple[str, str], float] = {}
    for name, sign, value in tests:
        strictest = min if sign == "<=" else max
        kept[name, sign] = strictest(value, kept.get((name, sign), value))
    return tuple(sorted((name, sign, value) for (name, sign), value in kept.items()))


def holds(rule: tuple[Test, ...]) -> Column:
    """A rule over the columns of statistics as a boolean column."""
    return functools.reduce(operator.and_, (
        F.col(name) <= value if sign == "<=" else F.col(name) > value
        for name, sign, value in rule))


@dataclass
class RuleModel:
    """Weighted rules and the intercept of their logistic sum."""

    rules: list[tuple[tuple[Test, ...], float]]
    intercept: float

    def probability(self) -> Column:
        """The model as an expression over the columns of statistics."""
        total = functools.reduce(operator.add, (
            F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              text_col: str = "text", label_col: str = "quality", hash_col: str | None = None) -> RuleModel:
    """Learn rules from labelled texts, of which about ``max_rows`` are used.

    Rows without a label are ignored.  If all labels are equal, or there are none, the
    model has no rules and gives everything the smoothed share of label 1.

    ``hash_col`` may name a hash of the text.  If it was added before the texts were joined with their labels,
    only the texts of the sample are shuffled.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label")).where(
        "label IS NOT NULL")
    hashes = labelled.where(F.col(label_col).isNotNull()).select(hash_col) if hash_col else None
    measured, names = with_statistics(bounded_sample(usable, max_rows, "text", hashes))
    sample = stored(measured.drop("text"), "text-statistics")
    sample = sample.coalesce(TRAINING_TASKS).persist()
    good, rows = sample.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, rows):
        return RuleModel([], math.log((good + 1) / (rows - good + 1)))
    features = sample.withColumn("features", array_to_vector(F.array(*names)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7).fit(features)
    rules = sorted(tree_rules(forest.toDebugString, names))
    fired = sample.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features")).persist()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(fired)
    fired.unpersist()
    sample.unpersist()
    return RuleModel([(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w], float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """``docs`` with the likelihood of good quality, from 0 to 1, as ``score_col`` (replaced if it exists)."""
    names = [c for c in docs.columns if c != score_col]
    row = docs.select(F.struct(*names).alias("row"), F.col(text_col).alias("text"))
    return with_statistics(row)[0].select("row.*", model.probability().alias(score_col))
