"""The numbered exchange layout: ``{split}/features/{n}.csv`` and ``{split}/labels/{n}.csv``.

A feature file holds one number per line; a label file holds one class digit.
One file per series does not scale as a storage format (millions of tiny
files), so it is an exchange format only; Parquet partitioned by split is the
default dataset format (see :mod:`seriesflow.sources.dataset`).

Readers take either a file table ``(path, content, modified_at)`` (files
already landed in a table) or a root folder in storage.  The writer runs on
executors: each task writes the files of its rows through ``pyarrow.fs``,
which reaches local, HDFS and object-store paths.  File names are determined
by the rows, so a retried task rewrites the same files with the same bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import format_numbers, strict_double, strip_edges
from seriesflow.sources.storage import open_storage, qualified

SPLITS = ("train", "validate", "test")
LEFTOVER_FROM = 100_000_000


def path_pattern(kind: str, prefix: str = r"\Acharts/") -> str:
    return prefix + r"(train|validate|test)/" + kind + r"/([0-9]+)\.csv\z"


def numbered_parts(path: Column, kind: str, prefix: str = r"\Acharts/") -> tuple[Column, Column]:
    """(split, seq_no) from a file path; split is '' when the path does not match."""
    pattern = path_pattern(kind, prefix)
    return (F.regexp_extract(path, pattern, 1),
            F.regexp_extract(path, pattern, 2).try_cast("bigint"))


def feature_values(content: Column) -> Column:
    """File text -> numbers, one per non-empty line; null if a line is not a number."""
    lines = F.filter(F.transform(F.split(content, "\n"), strip_edges), lambda x: x != "")
    numbers = F.transform(lines, strict_double)
    return F.when(F.forall(numbers, lambda x: x.isNotNull()), numbers)


def label_value(content: Column) -> Column:
    """File text -> class 0..5, null unless the trimmed text is one such digit."""
    text = F.regexp_replace(content, r"\A\s+|\s+\z", "")
    return F.when(F.regexp_like(text, F.lit(r"\A[0-5]\z")), text.cast("int"))


def read_feature_files(files: DataFrame, prefix: str = r"\Acharts/") -> DataFrame:
    """(path, content, modified_at) -> (split, seq_no, values, modified_at)."""
    split, seq_no = numbered_parts(F.col("path"), "features", prefix)
    return (files.select(split.alias("split"), seq_no.alias("seq_no"),
                         feature_values(F.col("content")).alias("values"), "modified_at")
            .where((F.col("split") != "") & F.col("seq_no").isNotNull()))


def read_label_files(files: DataFrame, prefix: str = r"\Acharts/") -> DataFrame:
    """(path, content, ...) -> (split, seq_no, label)."""
    split, seq_no = numbered_parts(F.col("path"), "labels", prefix)
    return (files.select(split.alias("split"), seq_no.alias("seq_no"),
                         label_value(F.col("content")).alias("label"))
            .where((F.col("split") != "") & F.col("seq_no").isNotNull()))


def read_file_table(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Files under ``{root}/{split}/{kind}/`` as (path, content, modified_at).

    ``path`` is rewritten relative to the root as ``charts/{split}/{kind}/{n}.csv``
    so the table parsers apply unchanged.
    """
    files = (spark.read.text(f"{root.rstrip('/')}/*/{kind}/*.csv", wholetext=True)
             .select(F.col("_metadata.file_path").alias("_full"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").alias("modified_at")))
    relative = F.regexp_extract("_full", r"/((?:train|validate|test)/" + kind + r"/[0-9]+\.csv)\z", 1)
    return files.select(F.concat(F.lit("charts/"), relative).alias("path"), "content", "modified_at")


def read_numbered_tree(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(features, labels) read from a numbered layout in storage."""
    return (read_feature_files(read_file_table(spark, root, "features")),
            read_label_files(read_file_table(spark, root, "labels")))


def ensure_empty(root: str) -> None:
    """Refuse to write into a qualified folder that already holds files."""
    from pyarrow import fs

    filesystem, base = open_storage(root)
    if filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True)):
        raise FileExistsError(f"{root} is not empty; write numbered files to a fresh folder")


def write_numbered_files(df: DataFrame, root: str) -> int:
    """Write one feature and one label file per (split, seq_no); return the file count.

    ``df`` has ``split, seq_no, label, values``.  The root must be new or empty,
    so no files of an earlier run can be mixed in.  Numbers are written as
    decimal text that reads back as the same doubles.
    """
    base = qualified(df.sparkSession, root).rstrip("/")
    ensure_empty(base)
    rows = df.select("split", "seq_no", F.col("label").cast("string").alias("label_text"),
                     format_numbers("values", "\n").alias("feature_text"))

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, prefix = open_storage(base)
        made: set[str] = set()
        written = 0
        for pdf in batches:
            for split, seq_no, label_text, feature_text in pdf.itertuples(index=False):
                for kind, text in (("features", feature_text), ("labels", label_text)):
                    folder = f"{prefix}/{split}/{kind}"
                    if folder not in made:
                        filesystem.create_dir(folder, recursive=True)
                        made.add(folder)
                    with filesystem.open_output_stream(f"{folder}/{int(seq_no)}.csv") as out:
                        out.write((text or "").encode("utf-8"))
                    written += 1
        yield pd.DataFrame({"files": [written]})

    counts = rows.mapInPandas(write_partition, "files long")
    return int(counts.agg(F.sum("files")).first()[0] or 0)
