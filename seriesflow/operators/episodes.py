"""Watch long-running series: cut them into windows, and find when their class changes.

A series may hold a large part of all readings, so none is gathered in one task:
readings are numbered by day, windows are grouped by (series, window), and each window
is compared with its predecessor by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.numbering import exact_ordinal, range_bucket


def cut_windows(points: DataFrame, length: int = 60) -> DataFrame:
    """Readings -> ``(series_id, window, first_ts, last_ts, values)``: consecutive windows of ``length``.

    Copies of a reading (same ``point_id``) count once, null values are dropped, and an
    unfinished last window is left out.
    """
    readings = (points.where(F.col("value").isNotNull()).select("series_id", "ts", "point_id", "value")
                .dropDuplicates(["point_id"]))
    numbered = exact_ordinal(readings, order=["ts", "point_id"], bucket=F.to_date("ts"), group=["series_id"], name="n")
    gathered = numbered.groupBy("series_id", F.floor(F.col("n") / length).alias("window")).agg(
        F.array_sort(F.collect_list(F.struct("n", "ts", "value"))).alias("readings"))
    return gathered.where(F.size("readings") == length).select(
        "series_id", "window", F.col("readings")[0]["ts"].alias("first_ts"),
        F.col("readings")[length - 1]["ts"].alias("last_ts"), F.col("readings.value").alias("values"))


def find_episodes(windows: DataFrame) -> DataFrame:
    """``windows (series_id, window, class_name, first_ts, last_ts)`` joined to runs of one class.

    Returns ``(series_id, episode_no, class_name, windows, first_ts, last_ts)``, numbered in time order.
    """
    before = windows.select("series_id", (F.col("window") + 1).alias("window"), F.col("class_name").alias("former"),
                            F.col("last_ts").alias("former_end"))
    starts = windows.join(before, ["series_id", "window"], "left").where("former IS NULL OR former <> class_name")
    numbered = exact_ordinal(starts, order=["window"], bucket=range_bucket(F.col("window")), group=["series_id"],
                             name="episode_no")
    following = numbered.select("series_id", (F.col("episode_no") - 1).alias("episode_no"),
                                F.col("window").alias("next"), F.col("former_end").alias("end"))
    whole = windows.groupBy("series_id").agg((F.max("window") + 1).alias("count"), F.max("last_ts").alias("series_end"))
    return (numbered.join(following, ["series_id", "episode_no"], "left").join(whole, "series_id")
            .select("series_id", "episode_no", "class_name",
                    (F.coalesce("next", "count") - F.col("window")).alias("windows"), "first_ts",
                    F.coalesce("end", "series_end").alias("last_ts")))
