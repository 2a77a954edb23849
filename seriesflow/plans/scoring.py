"""Scoring and evaluation jobs with the frozen model, and series assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import all_present, format_local_seconds
from seriesflow.operators import evaluation as ev
from seriesflow.operators.decode import decode_messages
from seriesflow.operators.episodes import cut_windows, find_episodes
from seriesflow.operators.model import classes_by_step, predict
from seriesflow.operators.series import assemble_events, assemble_readings, fill_gaps, incomplete_series
from seriesflow.plans.common import CLASSES, LENGTH, charts, frozen_model, table, training_pairs
from seriesflow.sources import corpus
from seriesflow.sources.messages import as_message, publish_messages, series_messages
from seriesflow.session import fresh_folder


def predict_series(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities, arg-max class and name for every 60-value chart."""
    model = frozen_model(spark, base)
    rows = (table(spark, base, "control_charts")
            .where((F.size("values") == model.length) & all_present(F.col("values")))
            .dropDuplicates(["series_id"]))
    return predict(rows.select("series_id", "values"), model).select(
        "series_id", "probs", "prediction", "class_name")


def scored_charts(spark: SparkSession, base: str) -> DataFrame:
    return predict(charts(spark, base).select("series_id", "label", "values"),
                   frozen_model(spark, base))


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall, F1 and accuracy over all valid charts."""
    model = frozen_model(spark, base)
    return ev.classification_metrics(scored_charts(spark, base), model.class_names)


def accuracy_by_step(spark: SparkSession, base: str) -> DataFrame:
    """How many charts the frozen model names right after each of their steps, and how many for good."""
    rows = charts(spark, base).select("label", "values")
    return ev.accuracy_by_step(classes_by_step(rows, frozen_model(spark, base)))


def cross_entropy_loss(spark: SparkSession, base: str) -> DataFrame:
    """Mean cross-entropy of the frozen model over all valid charts."""
    return ev.cross_entropy(scored_charts(spark, base)).select("n", "loss")


def misclassified_series(spark: SparkSession, base: str) -> DataFrame:
    """Charts the frozen model gets wrong, with names and confidence."""
    model = frozen_model(spark, base)
    return ev.misclassified(scored_charts(spark, base), model.class_names)


def scored_pairs(spark: SparkSession, base: str) -> DataFrame:
    return predict(training_pairs(spark, base), frozen_model(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """True against predicted class on the numbered test split, all 36 cells."""
    test = scored_pairs(spark, base).where(F.col("split") == "test")
    return ev.confusion_matrix(test, CLASSES)


def evaluate_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Per-class metrics of the frozen model on the numbered test split."""
    model = frozen_model(spark, base)
    test = scored_pairs(spark, base).where(F.col("split") == "test")
    return ev.classification_metrics(test, model.class_names)


def evaluate_all_splits(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and loss of the frozen model on each numbered split."""
    return ev.quality_by(scored_pairs(spark, base), "split").select("split", "n", "accuracy", "loss")


def assemble_event_series(spark: SparkSession, base: str) -> DataFrame:
    """Each user's first 60 event values in time order."""
    return assemble_events(table(spark, base, "events"), LENGTH)


def score_event_users(spark: SparkSession, base: str) -> DataFrame:
    """Each user's first 60 events sent through the message path and classified."""
    model = frozen_model(spark, base)
    series = assemble_events(table(spark, base, "events"), LENGTH)
    messages = series.select("series_id", *as_message(format_local_seconds("ts"), F.col("values")))
    decoded = decode_messages(messages, model.length, on_invalid="null", keep=("series_id",))
    return predict(decoded, model).select("series_id", "key", F.col("class_name").alias("value"))


def assemble_series(spark: SparkSession, base: str) -> DataFrame:
    """Long-form readings gathered into each series' first 60 values."""
    return assemble_readings(table(spark, base, "series_points"), LENGTH)


def incomplete_series_report(spark: SparkSession, base: str) -> DataFrame:
    """Series with fewer than 60 valued readings, with counts and time span."""
    return incomplete_series(table(spark, base, "series_points"), LENGTH).select(
        "series_id", "n_values", "n_null", "first_ts", "last_ts")


def score_assembled_series(spark: SparkSession, base: str) -> DataFrame:
    """Assembled long-form series classified with the frozen model."""
    model = frozen_model(spark, base)
    series = assemble_readings(table(spark, base, "series_points"), model.length)
    return predict(series, model).select("series_id", "ts", "probs", "prediction", "class_name")


def score_series_with_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Long-form series classified although single readings failed: each gap is filled from its neighbours."""
    model = frozen_model(spark, base)
    series = fill_gaps(assemble_readings(table(spark, base, "series_points"), model.length, keep_gaps=True))
    return predict(series, model).select("series_id", "ts", "filled", "values", "class_name")


def process_shape_episodes(spark: SparkSession, base: str) -> DataFrame:
    """When each long-running process changed its shape, judged every 60 readings."""
    model = frozen_model(spark, base)
    scored = predict(cut_windows(table(spark, base, "series_points"), model.length), model).drop("values", "probs")
    out = fresh_folder(spark, "scored-windows")
    scored.write.parquet(out)
    return find_episodes(spark.read.parquet(out))


def publish_assembled_series(spark: SparkSession, base: str) -> DataFrame:
    """Assembled series published as messages keyed by the time of the 60th reading."""
    series = assemble_readings(table(spark, base, "series_points"), LENGTH)
    out = fresh_folder(spark, "assembled-topic")
    publish_messages(series_messages(series), out)
    return spark.read.parquet(out).select("key", "value")


def publish_series_messages(spark: SparkSession, base: str) -> DataFrame:
    """Every chart without gaps published as a message keyed by its recording time."""
    rows = table(spark, base, "control_charts").where(all_present(F.col("values")))
    out = fresh_folder(spark, "charts-topic")
    publish_messages(series_messages(rows, time="recorded_at"), out)
    return spark.read.parquet(out).select("key", "value")


def score_raw_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Every raw corpus series classified next to its positional label."""
    model = frozen_model(spark, base)
    series = corpus.label_by_position(corpus.read_series_text(table(spark, base, "corpus_lines")))
    return predict(series, model).select("file_name", "line_ordinal", "label", "prediction",
                                         "class_name")
