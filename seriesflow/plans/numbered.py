"""Jobs over the numbered exchange files (landed as file tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import dataset as ds
from seriesflow.operators.scaling import fit_standardizer, standardize, standardizer_values
from seriesflow.plans.common import CLASSES, numbered_features, numbered_labels, training_pairs
from seriesflow.sources.numbered import LEFTOVER_FROM


def read_feature_files(spark: SparkSession, base: str) -> DataFrame:
    """Numbered feature files -> (split, seq_no, values, modified_at)."""
    return numbered_features(spark, base)


def read_label_files(spark: SparkSession, base: str) -> DataFrame:
    """Numbered label files -> (split, seq_no, label)."""
    return numbered_labels(spark, base)


def attach_labels(spark: SparkSession, base: str) -> DataFrame:
    """Feature files paired with the label file of the same split and number."""
    return (ds.attach_labels(numbered_features(spark, base), numbered_labels(spark, base))
            .select("split", "seq_no", "values", "label"))


def select_split_range(spark: SparkSession, base: str) -> DataFrame:
    """The 'validate' pairs numbered 0..99,999,999, as the training reader selects them."""
    pairs = ds.attach_labels(numbered_features(spark, base), numbered_labels(spark, base))
    return (ds.select_split(pairs, "validate", 0, LEFTOVER_FROM - 1)
            .select("split", "seq_no", "label", "values"))


def split_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Usable pairs per split and class, zeros included."""
    return ds.split_label_counts(training_pairs(spark, base), CLASSES)


def train_pairs(spark: SparkSession, base: str) -> DataFrame:
    return training_pairs(spark, base).where(F.col("split") == "train")


def fit_standardizer_job(spark: SparkSession, base: str) -> DataFrame:
    """Pooled mean and population deviation of every training value."""
    return fit_standardizer(train_pairs(spark, base))


def standardize_all_splits(spark: SparkSession, base: str) -> DataFrame:
    """All usable pairs standardized with statistics of the training pairs only."""
    pairs = training_pairs(spark, base)
    mean, std = standardizer_values(fit_standardizer(pairs.where(F.col("split") == "train")))
    return standardize(pairs, mean, std).select("split", "seq_no", "label", "values")


def assign_minibatches(spark: SparkSession, base: str) -> DataFrame:
    """Training pairs in mini-batches of ten by file number."""
    return ds.assign_minibatches(train_pairs(spark, base), 10).select("seq_no", "batch_no", "pos")


def stale_duplicate_files(spark: SparkSession, base: str) -> DataFrame:
    """Feature files that repeat another file's numbers in the same split."""
    return ds.stale_duplicates(numbered_features(spark, base))


def unpaired_numbered_files(spark: SparkSession, base: str) -> DataFrame:
    """Numbered series that cannot be trained on, with the reason."""
    return ds.unpaired_files(numbered_features(spark, base), numbered_labels(spark, base))
