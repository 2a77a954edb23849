"""Preparation jobs: raw corpus and labelled charts into split datasets.

Each function takes ``(spark, base)`` and reads the named tables under
``base``.  Jobs that write put their output in a fresh folder under the
session's shared work folder (``spark.checkpoint.dir``) and return what they
read back, so the returned rows prove the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators import dataset as ds
from seriesflow.operators.scaling import fit_standardizer, standardize, standardizer_values
from seriesflow.operators.series import to_long
from seriesflow.plans.common import CLASSES, FRACTIONS, SEED, charts, frozen_model, log, table
from seriesflow.session import fresh_folder
from seriesflow.sources import corpus
from seriesflow.sources.dataset import (
    read_series_csv, read_split_dataset, write_series_csv, write_split_dataset)
from seriesflow.sources.numbered import read_numbered_tree, write_numbered_files


def corpus_series(spark: SparkSession, base: str) -> DataFrame:
    """Corpus lines parsed into (file_name, line_ordinal, values)."""
    return corpus.read_series_text(table(spark, base, "corpus_lines"))


def read_series_text(spark: SparkSession, base: str) -> DataFrame:
    """Raw corpus lines -> one row per series with its ordinal in its file."""
    return corpus_series(spark, base)


def label_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Positional class labels: blocks of 100 non-blank lines per class."""
    return corpus.label_by_position(corpus_series(spark, base)).select(
        "file_name", "line_ordinal", "label")


def corpus_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Series per corpus file and positional label, to check the block layout."""
    labelled = corpus.label_by_position(corpus_series(spark, base))
    return labelled.groupBy("file_name", "label").agg(F.count(F.lit(1)).alias("n"))


def corpus_split(spark: SparkSession, base: str) -> DataFrame:
    """Labelled corpus series with a seeded exact split keyed by (file, ordinal)."""
    labelled = corpus.label_by_position(corpus_series(spark, base))
    return ds.shuffle_split(labelled, ["file_name", "line_ordinal"], SEED, FRACTIONS)


def split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Series per split of the prepared corpus dataset."""
    return ds.split_counts(corpus_split(spark, base))


def prepare_chart_dataset(spark: SparkSession, base: str) -> DataFrame:
    """Corpus text -> labelled, shuffled, split dataset written by split.

    Writes the dataset as Parquet partitioned by split, each split again as
    unlabelled comma-joined text in ``seq_no`` order, and logs the series
    count per split.  Output replaces (never appends to) its folder.
    """
    out = fresh_folder(spark, "chart-dataset")
    split = corpus_split(spark, base).select(
        "file_name", "line_ordinal", "label", "values", "split", "seq_no")
    write_split_dataset(split, f"{out}/dataset", mode="overwrite")
    written = read_split_dataset(spark, f"{out}/dataset")
    write_series_csv(written, f"{out}/wide", mode="overwrite")
    counts = ds.split_counts(written).collect()
    log.info("prepared series per split: %s", {r["split"]: r["n"] for r in counts})
    return written.select("file_name", "line_ordinal", "label", "values", "split", "seq_no")


def chart_split(spark: SparkSession, base: str) -> DataFrame:
    """Valid charts with a seeded exact split keyed by series_id."""
    return ds.shuffle_split(charts(spark, base), "series_id", SEED, FRACTIONS)


def shuffle_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded exact train/validate/test assignment of the valid charts."""
    return chart_split(spark, base).select("series_id", "label", "split", "seq_no")


def write_split_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the split charts as Parquet partitioned by split and read them back."""
    out = fresh_folder(spark, "split-dataset")
    rows = chart_split(spark, base).select("split", "seq_no", "series_id", "label", "values")
    write_split_dataset(rows, out, mode="overwrite")
    return read_split_dataset(spark, out).select("split", "seq_no", "series_id", "label", "values")


def write_numbered_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the split charts as numbered feature/label files and read them back."""
    root = fresh_folder(spark, "numbered")
    rows = chart_split(spark, base).select("split", "seq_no", "label", "values")
    files = write_numbered_files(rows, root)
    log.info("wrote %d numbered files under %s", files, root)
    features, labels = read_numbered_tree(spark, root)
    return ds.attach_labels(features, labels).select("split", "seq_no", "label", "values")


def write_series_csv_job(spark: SparkSession, base: str) -> DataFrame:
    """Write each split as wide text in seq_no order and read the lines back."""
    out = fresh_folder(spark, "wide-text")
    write_series_csv(chart_split(spark, base), out, mode="overwrite")
    return read_series_csv(spark, out)


def series_to_long(spark: SparkSession, base: str) -> DataFrame:
    """Every chart (copies once) as one row per time step."""
    rows = table(spark, base, "control_charts").dropDuplicates(["series_id"])
    return to_long(rows)


def align_end_targets(spark: SparkSession, base: str) -> DataFrame:
    """Valid charts as per-step rows with a one-hot target at the last step."""
    return ds.align_end_targets(charts(spark, base), CLASSES)


def standardize_series(spark: SparkSession, base: str) -> DataFrame:
    """Every chart standardized with the frozen model's mean and deviation."""
    model = frozen_model(spark, base)
    rows = table(spark, base, "control_charts").dropDuplicates(["series_id"])
    return standardize(rows.select("series_id", "label", "values"), model.mean, model.std)


def build_training_batches(spark: SparkSession, base: str) -> DataFrame:
    """Training charts standardized with train-only statistics and cut into batches of 10."""
    from seriesflow.operators.training import store_shards

    train = chart_split(spark, base).where(F.col("split") == "train")
    mean, std = standardizer_values(fit_standardizer(train))
    batches = (standardize(train, mean, std)
               .withColumn("batch_no", F.floor(F.col("seq_no") / 10).cast("bigint"))
               .withColumn("pos", F.pmod(F.col("seq_no"), F.lit(10)).cast("int")))
    stored = store_shards(batches, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return stored.select("series_id", "label", "seq_no", "batch_no", "pos", "values")

