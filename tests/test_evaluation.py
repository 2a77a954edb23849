"""Metrics on rows written by hand, one pass of the network per job, and bad corpus numbers."""

from __future__ import annotations

import math

import pytest

from seriesflow.operators.evaluation import classification_metrics, cross_entropy, misclassified
from seriesflow.plans import scoring
from seriesflow.sources.corpus import label_by_position, read_series_text

NAMES = ("flat", "up", "down")


@pytest.fixture()
def scored(spark):
    rows = [(1, 0, 0, [.8, .1, .1]), (2, 0, 1, [.3, .6, .1]), (3, 1, 1, [.2, .5, .3]), (4, 2, 0, [.9, .1, 0.])]
    return spark.createDataFrame(rows, "series_id long, label int, prediction int, probs array<double>")


def test_metrics_by_hand(scored):
    got = {r.class_name: r for r in classification_metrics(scored, NAMES).collect()}
    assert (got["flat"].support, got["flat"].precision, got["flat"].recall, got["flat"].f1) == (2, .5, .5, .5)
    assert (got["up"].precision, got["up"].recall) == (.5, 1) and math.isclose(got["up"].f1, 2 / 3)
    assert (got["down"].support, got["down"].precision, got["down"].recall, got["down"].f1) == (1, None, 0, None)
    macro = got["macro avg"]
    assert (macro.support, macro.precision, macro.recall, macro.accuracy) == (4, .5, .5, .5)


def test_loss_and_mistakes_by_hand(scored):
    row = cross_entropy(scored).first()
    assert row.n == 4 and math.isclose(row.loss, -sum(map(math.log, (.8, .3, .5, 1e-10))) / 4)
    assert sorted((r.series_id, r.true_class, r.predicted_class, r.confidence)
                  for r in misclassified(scored, NAMES).collect()) == [(2, "flat", "up", .6), (4, "down", "flat", .9)]


@pytest.mark.parametrize("job", ["misclassified_series", "classification_metrics", "evaluate_test_split"])
def test_the_network_runs_once(spark, sf001, job):
    plan = getattr(scoring, job)(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_a_bad_number_fails_jobs_that_need_no_values(spark):
    lines = spark.createDataFrame([("a", 0, "1 2 3"), ("a", 1, "1 2 x"), ("a", 2, " ")],
                                  "file_name string, line_no long, raw string")
    with pytest.raises(Exception, match="not a number"):
        label_by_position(read_series_text(lines)).select("label").collect()
    assert read_series_text(lines.where("line_no <> 1")).count() == 1
