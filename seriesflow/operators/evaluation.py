"""Classification quality from scored rows, as DataFrame aggregations.

Every tally is one conditional aggregation over the scored rows: each task
computes partial counts and one small merge finishes them, with every class
(pair) listed even when its count is zero.  Inputs need ``label``,
``prediction`` and, for losses, ``probs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.dataset import stacked_counts
from seriesflow.operators.model import class_name_of

LOSS_FLOOR = 1e-10


def example_loss(probs: str = "probs", label: str = "label"):
    """Cross-entropy of one row: -ln(max(probs[label], 1e-10))."""
    p = F.element_at(F.col(probs), F.col(label) + 1)
    return -F.log(F.greatest(p, F.lit(LOSS_FLOOR)))


def confusion_matrix(scored: DataFrame, classes: int = 6) -> DataFrame:
    """(label, prediction, n) for every pair of classes, zeros included."""
    cells = [(a, b) for a in range(classes) for b in range(classes)]
    conds = [(F.col("label") == a) & (F.col("prediction") == b) for a, b in cells]
    return stacked_counts(scored, cells, conds, ("label", "prediction"), ("int", "int"))


def class_tallies(scored: DataFrame, classes: int = 6) -> DataFrame:
    """Per class: support, predicted and correct counts, plus overall totals."""
    aggs = []
    for k in range(classes):
        aggs += [F.count_if(F.col("label") == k).alias(f"s{k}"),
                 F.count_if(F.col("prediction") == k).alias(f"p{k}"),
                 F.count_if((F.col("label") == k) & (F.col("prediction") == k)).alias(f"c{k}")]
    aggs += [F.count(F.lit(1)).alias("n_all"),
             F.count_if(F.col("label") == F.col("prediction")).alias("correct_all")]
    row = scored.agg(*aggs)
    args = ", ".join(f"{k}, s{k}, p{k}, c{k}" for k in range(classes))
    return row.select(F.expr(f"stack({classes}, {args}) AS (label, support, predicted, correct)"),
                      "n_all", "correct_all")


def classification_metrics(scored: DataFrame, class_names: tuple[str, ...]) -> DataFrame:
    """Per class support, precision, recall, F1 and accuracy, plus a macro-average row.

    Precision is null for a class never predicted, recall null for a class
    with no support; F1 is null when either is, 0 when both are 0.  The macro
    row averages the non-null per-class values; its support is the total.
    """
    t = class_tallies(scored, len(class_names))
    precision = F.try_divide(F.col("correct").cast("double"), F.col("predicted").cast("double"))
    recall = F.try_divide(F.col("correct").cast("double"), F.col("support").cast("double"))
    per_class = (t.withColumn("precision", precision).withColumn("recall", recall)
                 .withColumn("accuracy", F.try_divide(F.col("correct_all").cast("double"),
                                                      F.col("n_all").cast("double"))))
    p, r = F.col("precision"), F.col("recall")
    f1 = (F.when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
          .when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)))
    per_class = per_class.withColumn("f1", f1).select(
        class_name_of("label", class_names).alias("class_name"),
        F.col("support").cast("bigint").alias("support"), "precision", "recall", "f1", "accuracy")
    # One row per class goes in, so both kinds of rows come from one pass over ``scored``.
    macro = F.struct(F.lit("macro avg").alias("class_name"),
                     F.sum("support").cast("bigint").alias("support"),
                     F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                     F.avg("f1").alias("f1"), F.max("accuracy").alias("accuracy"))
    rows = per_class.agg(F.collect_list(F.struct(*per_class.columns)).alias("classes"), macro.alias("macro"))
    return rows.select(F.inline(F.concat("classes", F.array("macro"))))


def cross_entropy(scored: DataFrame) -> DataFrame:
    """One row: n scored rows and their mean cross-entropy."""
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(example_loss()).alias("loss"))


def quality_by(scored: DataFrame, key: str = "split") -> DataFrame:
    """Per ``key``: rows, accuracy and mean cross-entropy."""
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(example_loss()).alias("loss"))


def misclassified(scored: DataFrame, class_names: tuple[str, ...], key: str = "series_id") -> DataFrame:
    """Rows predicted wrong, with both class names and the top probability."""
    return (scored.where(F.col("prediction") != F.col("label"))
            .select(key, "label", "prediction",
                    class_name_of("label", class_names).alias("true_class"),
                    class_name_of("prediction", class_names).alias("predicted_class"),
                    F.array_max("probs").alias("confidence")))


def accuracy_by_step(scored: DataFrame, classes: str = "classes", label: str = "label") -> DataFrame:
    """``(t, n, accuracy, settled)`` from the class predicted after every step.

    ``settled`` is the share of series whose prediction no longer changes from step ``t`` on.
    """
    final = F.element_at(classes, -1)
    # Seen from the end: how many predictions equal the last one before another comes up.
    unlike = F.array_position(F.transform(F.reverse(classes), lambda c: c != final), True)
    since = F.when(unlike > 0, F.size(classes) - unlike + 1).otherwise(0)
    steps = scored.select(F.col(label).alias("label"), since.alias("since"), F.posexplode(classes).alias("t", "class"))
    return steps.groupBy("t").agg(
        F.count("*").alias("n"), F.avg((F.col("class") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("t") >= F.col("since")).cast("double")).alias("settled"))
