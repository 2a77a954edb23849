"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    Cuts the lineage: whatever reads the result again neither recomputes it nor
    depends on the executors that made it.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, max_rows: int, key: str, counted: DataFrame | None = None) -> DataFrame:
    """The different rows of ``df``, or those of about ``max_rows`` values of ``key`` if it has more.

    Values are chosen by their hash, and copies of a row count once, so the same rows come out for
    the same table under any partitioning, however large it is.  ``counted`` may hold a hash of each row's
    ``key`` as its only column, where that is cheaper to count than ``df``.
    """
    hashes = counted if counted is not None else df.select(key)
    values = hashes.agg(F.approx_count_distinct(hashes.columns[0])).first()[0]
    if values > max_rows:
        df = df.where(F.xxhash64(F.col(key), F.lit("sample")) < int(2**64 * max_rows / values) - 2**63)
    return df.distinct()


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
