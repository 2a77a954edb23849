"""Quality rules: parsing of trees, rules as columns, and held-out accuracy on made-up texts."""

import random

from pyspark.sql import functions as F

from seriesflow.llm.quality import RuleModel, fit_rules, holds, score_quality, simplified, tree_rules, with_statistics

TREE = """RandomForestClassificationModel: uid=x, numTrees=1, numClasses=2, numFeatures=2
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0
"""


def test_every_path_becomes_a_rule():
    assert tree_rules(TREE, ["a", "b"]) == {
        (("a", "<=", 0.5),), (("a", "<=", 0.5), ("b", "<=", 2.0)), (("a", "<=", 0.5), ("b", ">", 2.0)), (("a", ">", 0.5),)}
    assert simplified([("a", "<=", 3.0), ("a", "<=", 1.0), ("a", ">", 0.0)]) == (("a", "<=", 1.0), ("a", ">", 0.0))


def test_rules_hold_where_all_comparisons_do(spark):
    table = spark.createDataFrame([(1.0, 1.0), (1.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = table.select(holds((("a", "<=", 2.0), ("b", ">", 2.0)))).collect()
    assert [r[0] for r in got] == [False, True, False]


def test_statistics_of_odd_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), ("AB ab ab!",), ("a a b",)], "text string")
    measured, names = with_statistics(texts)
    rows = [r.asDict() for r in measured.collect()]
    assert rows[3]["repeated_neighbours"] == 1 / 3
    assert all(rows[0][n] == rows[1][n] is not None for n in names)
    assert rows[2]["repeated_neighbours"] == 0 and rows[2]["upper_share"] == 2 / 9 and rows[2]["symbol_share"] == 1 / 9


def test_learns_from_labels(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):  # made-up texts: shouting and stuttering ones are bad
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
        bad = i % 5 == 0
        text = " ".join(words).upper() if i % 10 == 0 else " ".join(w for w in words for _ in range(4 if bad else 1))
        rows.append((i, text, int(not bad), "clash"))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, log_chars string")
    model = fit_rules(table.where("doc_id < 400"))
    assert 0 < len(model.rules) < 60
    scored = score_quality(table.withColumnRenamed("quality", "want"), model)
    assert scored.columns == ["doc_id", "text", "want", "log_chars", "quality"]
    right = scored.where("doc_id >= 400").select(F.avg(((F.col("quality") >= 0.7) == (F.col("want") == 1)).cast("int")))
    assert right.first()[0] > 0.97


def test_without_two_kinds_of_labels(spark):
    table = spark.createDataFrame([(None, 1), ("some text", 1), ("more", None)], "text string, quality int")
    assert fit_rules(table.limit(0)) == RuleModel([], 0.0)
    model = fit_rules(table)
    assert model.rules == [] and model.intercept > 0
    assert score_quality(table, model).where("quality > 0.5").count() == 3
