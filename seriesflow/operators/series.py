"""Reshape series between wide rows and long readings.

Wide form is one row per series with ``values array<double>``; long form is one
row per reading.  Assembling keeps only the first ``length`` readings of each
series: the filter ``rank <= length`` lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so a series with millions of
readings (a long-running sensor) sends at most ``length`` rows per map task
and never gathers its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def to_long(df: DataFrame, key: str = "series_id", values: str = "values") -> DataFrame:
    """One row per element: (key, t, value); an empty or null series gives no rows."""
    return df.select(key, F.posexplode(values).alias("t", "value"))


def assemble_readings(points: DataFrame, length: int = 60, key: str = "series_id",
                      time: str = "ts", tiebreak: str = "point_id", value: str = "value",
                      keep_gaps: bool = False) -> DataFrame:
    """Long readings -> (key, ts of the ``length``-th reading, values).

    Readings delivered more than once (same ``tiebreak`` id) count once, null
    values are dropped unless ``keep_gaps``, and each series' readings are ordered by
    ``(time, tiebreak)``.  Series with fewer than ``length`` readings are left
    out; longer ones keep their first ``length``.
    """
    order = Window.partitionBy(key).orderBy(time, tiebreak)
    # dense_rank gives the copies of one reading the same rank, so copies do
    # not push later readings out of the first ``length``.
    ranked = (points.where(F.lit(keep_gaps) | F.col(value).isNotNull())
              .select(key, time, tiebreak, value)
              .withColumn("_rank", F.dense_rank().over(order))
              .where(F.col("_rank") <= length))
    gathered = (ranked.groupBy(key)
                .agg(F.array_sort(F.collect_set(F.struct(
                    F.col("_rank").alias("rank"), F.col(time).alias("ts"),
                    F.col(value).alias("value")))).alias("_points")))
    return (gathered.where(F.size("_points") == length)
            .select(key, F.col("_points")[length - 1]["ts"].alias("ts"),
                    F.col("_points.value").alias("values")))


def fill_gaps(df: DataFrame, values: str = "values", filled: str = "filled") -> DataFrame:
    """Replace null elements by values on the line between their neighbours, and count them in ``filled``.

    A gap at either end takes the nearest value.  Series without any value are left out.
    """
    series = F.col(values)
    known = F.filter(F.transform(series, lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda k: k["x"].isNotNull())

    def between(i):
        before = F.try_element_at(F.filter("_known", lambda k: k["i"] < i), F.lit(-1))
        after = F.try_element_at(F.filter("_known", lambda k: k["i"] > i), F.lit(1))
        line = before["x"] + (after["x"] - before["x"]) * (i - before["i"]) / (after["i"] - before["i"])
        return F.coalesce(line, before["x"], after["x"])

    gaps = F.size(values) - F.size("_known")
    return (df.withColumn("_known", known).where(F.size("_known") > 0)
            .withColumn(filled, gaps)
            .withColumn(values, F.when(F.col(filled) > 0, F.transform(series, lambda x, i: F.coalesce(x, between(i)))).otherwise(series))
            .drop("_known"))


def assemble_events(events: DataFrame, length: int = 60, key: str = "user_id",
                    order_by: tuple[str, ...] = ("ts", "event_id", "value")) -> DataFrame:
    """Each key's first ``length`` rows -> (series_id, ts of the last kept row, values).

    Rows are ordered by ``order_by`` with nulls first; repeated rows count as
    they appear, and null values stay null elements.  Keys with fewer rows
    are left out.
    """
    order = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    numbered = (events.select(key, *order_by)
                .withColumn("_n", F.row_number().over(order))
                .where(F.col("_n") <= length))
    gathered = (numbered.groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.col("_n").alias("n"), F.col("ts").alias("ts"),
                    F.col("value").alias("value")))).alias("_rows")))
    return (gathered.where(F.size("_rows") == length)
            .select(F.col(key).alias("series_id"),
                    F.col("_rows")[length - 1]["ts"].alias("ts"),
                    F.col("_rows.value").alias("values")))


def reading_counts(points: DataFrame, key: str = "series_id", time: str = "ts",
                   ident: str = "point_id", value: str = "value") -> DataFrame:
    """Per series: readings with and without a value (copies once) and time span.

    Two aggregations: the first, keyed by (series, reading), drops delivered
    copies and spreads a hot series over many tasks; the second combines
    partial counts per series map-side before its shuffle.
    """
    readings = (points.groupBy(key, ident)
                .agg(F.max(F.col(value).isNotNull().cast("int")).alias("_has"),
                     F.min(time).alias("_first"), F.max(time).alias("_last")))
    return (readings.groupBy(key)
            .agg(F.sum("_has").cast("bigint").alias("n_values"),
                 F.sum(1 - F.col("_has")).cast("bigint").alias("n_null"),
                 F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts")))


def incomplete_series(points: DataFrame, length: int = 60, **names) -> DataFrame:
    """Series with fewer than ``length`` valued readings: the ones assembling leaves out."""
    return reading_counts(points, **names).where(F.col("n_values") < length)
