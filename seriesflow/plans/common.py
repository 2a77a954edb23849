"""Shared pieces of the end-to-end jobs: tables, the frozen model, logging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.dataset import usable_pairs, valid_charts
from seriesflow.operators.model import ChartModel, load_model
from seriesflow.sources.numbered import read_feature_files, read_label_files
from seriesflow.sources.tables import read_table

log = logging.getLogger("seriesflow")

SEED = 12345
FRACTIONS = (0.75, 0.15)
LENGTH = 60
CLASSES = 6


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def frozen_model(spark: SparkSession, base: str) -> ChartModel:
    """The model stored as ``model_params``, named by ``class_names``."""
    return load_model(table(spark, base, "model_params"), table(spark, base, "class_names"))


def numbered_features(spark: SparkSession, base: str) -> DataFrame:
    return read_feature_files(table(spark, base, "feature_files"))


def numbered_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_label_files(table(spark, base, "label_files"))


def training_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Numbered pairs fit for training: current numbers, exactly 60 values."""
    return usable_pairs(numbered_features(spark, base), numbered_labels(spark, base), LENGTH)


def charts(spark: SparkSession, base: str) -> DataFrame:
    """Valid labelled charts: classes 0..5, 60 non-null values, copies once."""
    return valid_charts(table(spark, base, "control_charts"), LENGTH, CLASSES)
