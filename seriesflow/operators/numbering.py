"""Exact row numbers without moving a group into one task.

``row_number()`` over a window with no (or a coarse) partition key sends every
row of the group to a single task.  Here rows are first put into ordered
buckets (a coarse, order-preserving key such as a hash prefix or
``line_no div 2^16``).  Counting rows per bucket is a small aggregate; running
sums over those counts give each bucket's first number, and rows are then
numbered inside their bucket only.  A bucket holds a bounded slice of the
rows, so no task ever sees a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def exact_ordinal(df: DataFrame, order: list[Column | str], bucket: Column,
                  group: list[str] | None = None, name: str = "ordinal",
                  total: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``group``.

    ``bucket`` must agree with ``order``: every row of a lower bucket comes
    before every row of a higher one.  With ``total`` the group's row count is
    added too.  The result is the same under any input partitioning as long
    as ``order`` has no ties.
    """
    group = list(group or [])
    keyed = df.withColumn(BUCKET, bucket)
    counts = keyed.groupBy(*group, BUCKET).agg(F.count(F.lit(1)).alias("_count"))
    running = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_count").over(running), F.lit(0)))
    if total:
        starts = starts.withColumn(total, F.sum("_count").over(Window.partitionBy(*group)))
    starts = starts.drop("_count")
    within = Window.partitionBy(*group, BUCKET).orderBy(*order)
    return (keyed.join(starts, [*group, BUCKET])
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
            .drop(BUCKET, "_start"))


def hash_prefix_bucket(hex_digest: Column, digits: int = 4) -> Column:
    """The first ``digits`` hex digits of a digest as an integer bucket."""
    return F.conv(F.substring(hex_digest, 1, digits), 16, 10).cast("int")


def range_bucket(ordinal: Column, bits: int = 16) -> Column:
    """``ordinal div 2^bits``: buckets of at most ``2^bits`` distinct ordinals."""
    return F.shiftright(ordinal.cast("bigint"), bits)
