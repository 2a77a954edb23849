"""Raw corpus text: one series per non-blank line, numbers separated by spaces.

Input is a line table ``(file_name, line_no, raw)``.  :func:`read_text_lines`
builds that table from text files in storage; the parsers below work on it.

A line's ordinal (its position among the non-blank lines of its file) is
computed with :func:`seriesflow.operators.numbering.exact_ordinal` in buckets of
``2^16`` line numbers, so a file with billions of lines is numbered by many
tasks, never one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import SPACE_RUN, split_on_space_runs, strict_double, strip_edges
from seriesflow.operators.numbering import exact_ordinal, range_bucket


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files -> (file_name, line_no, raw), line_no 0-based within each file.

    Line order inside a file comes from the scan itself: each file split is
    read in order, so the split's start offset and an increasing id taken at
    the scan order its lines.  Spark's line reader treats ``\\r``, ``\\n`` and
    ``\\r\\n`` as line ends.
    """
    scanned = (spark.read.text(path)
               .select(F.col("_metadata.file_path").alias("file_name"),
                       F.col("_metadata.file_block_start").alias("_block"),
                       F.monotonically_increasing_id().alias("_scan_order"),
                       F.col("value").alias("raw")))
    numbered = exact_ordinal(scanned, order=["_scan_order"], bucket=F.col("_block"),
                             group=["file_name"], name="line_no")
    return numbered.select("file_name", "line_no", "raw")


def write_wide_text(lines: DataFrame, path: str) -> None:
    """Write the non-blank lines as plain text, fields joined by commas and otherwise unchanged."""
    text = strip_edges("raw")
    lines.where(text != "").select(F.regexp_replace(text, SPACE_RUN, ",").alias("value")).write.text(path)


def parse_series_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines -> (file_name, line_no, values); a bad number fails the job.

    Spaces, tabs and carriage returns at either end are ignored; fields are
    separated by runs of them and read in plain or exponent notation.
    """
    text = strip_edges("raw")
    fields = split_on_space_runs(text)
    values = F.transform(fields, strict_double)
    # The check is a filter: it also runs for jobs that don't read the values.
    is_series = F.when(text == "", False).when(F.forall(values, lambda v: v.isNotNull()), True).otherwise(
        F.raise_error(F.concat(F.lit("not a number in corpus line: '"), text, F.lit("'"))).cast("boolean"))
    return lines.where(is_series).select("file_name", "line_no", values.alias("values"))


def read_series_text(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, raw) -> (file_name, line_ordinal, values).

    ``line_ordinal`` is the 0-based position of the line among its file's
    non-blank lines, the same under any partitioning of the input.
    """
    parsed = parse_series_lines(lines)
    numbered = exact_ordinal(parsed, order=["line_no"], bucket=range_bucket(F.col("line_no")),
                             group=["file_name"], name="line_ordinal")
    return numbered.select("file_name", "line_ordinal", "values")


def label_by_position(series: DataFrame, block: int = 100) -> DataFrame:
    """Add ``label = line_ordinal div block``: consecutive blocks of lines per class."""
    return series.withColumn("label", F.floor(F.col("line_ordinal") / F.lit(block)).cast("int"))
