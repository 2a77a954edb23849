"""Split datasets at rest: Parquet partitioned by split, and wide text per split.

The Parquet layout is the default: partition pruning on ``split`` and
predicate pushdown on ``seq_no`` make "one split, a range of numbers" a cheap
scan.  The wide text layout writes each split as comma-joined lines in
``seq_no`` order: rows are range-partitioned on ``(split, seq_no)`` and sorted
inside each task, so a split's part files, taken in name order, hold its lines
in order while many tasks write in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import format_numbers, strict_double
from seriesflow.operators.numbering import exact_ordinal

DATASET_COLUMNS = ("split", "seq_no", "series_id", "label", "values")


def write_split_dataset(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write labelled series as Parquet partitioned by split.

    ``mode='overwrite'`` replaces the whole dataset (never appends).
    """
    cols = [c for c in DATASET_COLUMNS if c in df.columns] + \
        [c for c in df.columns if c not in DATASET_COLUMNS]
    df.select(*cols).write.mode(mode).partitionBy("split").parquet(path)


def read_split_dataset(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    cols = [c for c in DATASET_COLUMNS if c in df.columns] + \
        [c for c in df.columns if c not in DATASET_COLUMNS]
    return df.select(*cols)


def write_series_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each split as unlabelled comma-joined lines in ``seq_no`` order."""
    (df.select("split", "seq_no", format_numbers("values").alias("value"))
     .repartitionByRange("split", "seq_no")
     .sortWithinPartitions("split", "seq_no")
     .select("split", "value")
     .write.mode(mode).partitionBy("split").text(path))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide text per split -> (split, line_ordinal, values).

    Line positions follow part-file order, then the order inside each file
    split, numbered exactly without gathering a split into one task.
    """
    scanned = (spark.read.text(path)
               .select("split",
                       F.regexp_extract(F.col("_metadata.file_name"), r"part-([0-9]+)", 1)
                       .cast("int").alias("_part"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_scan_order"),
                       "value"))
    numbered = exact_ordinal(scanned, order=["_scan_order"],
                             bucket=F.struct("_part", "_block"), group=["split"],
                             name="line_ordinal")
    values = F.transform(F.split("value", ","), strict_double)
    return numbered.select("split", "line_ordinal", values.alias("values"))
