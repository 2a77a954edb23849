"""Named tables under a base folder, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``{base}/{name}.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
