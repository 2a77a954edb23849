"""Cross-job laws over the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesflow.plans import messages, numbered, scoring
from seriesflow.plans.common import numbered_features, numbered_labels, training_pairs


def keys(df, *cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_unpaired_and_usable_cover_every_numbered_file(spark, sf001):
    reported = keys(numbered.unpaired_numbered_files(spark, sf001), "split", "seq_no")
    usable = keys(training_pairs(spark, sf001), "split", "seq_no")
    every = (keys(numbered_features(spark, sf001), "split", "seq_no")
             | keys(numbered_labels(spark, sf001), "split", "seq_no"))
    assert reported | usable == every and not reported & usable


def test_incomplete_report_is_what_assembly_leaves_out(spark, sf001):
    assembled = keys(scoring.assemble_series(spark, sf001), "series_id")
    short = keys(scoring.incomplete_series_report(spark, sf001), "series_id")
    every = keys(spark.read.parquet(f"{sf001}/series_points.parquet"), "series_id")
    assert assembled | short == every and not assembled & short


def test_quarantine_and_valid_make_all_messages(spark, sf001):
    bad = keys(messages.quarantine_invalid_messages(spark, sf001), "partition", "offset")
    good = keys(messages.decode_messages(spark, sf001).where(F.col("values").isNotNull()),
                "partition", "offset")
    total = keys(messages.topic(spark, sf001), "partition", "offset")
    assert bad | good == total and not bad & good
    counted = sum(r.n for r in messages.invalid_message_counts(spark, sf001).collect())
    assert counted == len(total)


def test_batch_scores_equal_stream_scores(spark, sf001):
    batch = sorted(((r.key, r.value) for r in messages.score_message_batch(spark, sf001).collect()),
                   key=repr)
    stream = sorted(((r.key, r.value) for r in messages.score_message_stream(spark, sf001).collect()),
                    key=repr)
    assert batch == stream


def test_evaluation_totals(spark, sf001):
    cm = numbered.split_label_counts(spark, sf001).collect()
    assert len(cm) == 18
    confusion = scoring.confusion_matrix(spark, sf001).collect()
    assert len(confusion) == 36
    tests = [r for r in cm if r.split == "test"]
    assert sum(r.n for r in confusion) == sum(r.n for r in tests)
    metrics = {r.class_name: r for r in scoring.evaluate_test_split(spark, sf001).collect()}
    assert metrics["macro avg"].support == sum(r.n for r in tests)
