"""Summaries of whole distributions that can be kept and merged, and how far two of them are apart.

A summary is a quantile sketch of fixed size, made with partial aggregation.  A
day's values are read once; longer periods merge the summaries of their days.
Shares read from a summary are within 0.2 percentage points of the exact ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch; its error falls almost in proportion.
SKETCH = 3200
#: Steps into which the reference distribution is cut when another is compared with it.
STEPS = 400
QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def daily_summaries(values: DataFrame, day: str = "day", value: str = "x") -> DataFrame:
    """``(day, summary)`` for every day with a value; null values don't count."""
    return values.where(F.col(value).isNotNull()).groupBy(F.col(day).alias("day")).agg(
        F.kll_sketch_agg_double(value, F.lit(SKETCH)).alias("summary"))


def by_day_and_month(days: DataFrame) -> DataFrame:
    """``(period, start, summary)``: the daily summaries, and each month merged from its days."""
    months = days.groupBy(F.trunc("day", "month").alias("start")).agg(
        F.kll_merge_agg_double("summary", F.lit(SKETCH)).alias("summary"))
    return days.select(F.lit("day").alias("period"), F.col("day").alias("start"), "summary").unionByName(
        months.select(F.lit("month").alias("period"), "start", "summary"))


def largest_difference(reference: DataFrame, summary: str = "summary"):
    """Column: the largest difference between the shares of two distributions up to any value.

    ``reference`` holds one summary, or none (the column is null then).  Its quantiles are the
    values compared, each together with the next smaller number, so that jumps are seen from both sides.
    """
    steps = F.lit([i / STEPS for i in range(STEPS + 1)])
    cuts = reference.select(F.kll_sketch_get_quantile_double("summary", steps)).first()
    if cuts is None:
        return F.lit(None).cast("double")
    points = F.lit([p for x in sorted(set(cuts[0])) for p in (math.nextafter(x, -math.inf), x)])
    shares = F.lit(reference.select(F.kll_sketch_get_rank_double("summary", points)).first()[0])
    return F.array_max(F.zip_with(F.kll_sketch_get_rank_double(summary, points), shares, lambda a, b: F.abs(a - b)))


def distribution_report(periods: DataFrame, reference: DataFrame) -> DataFrame:
    """``(period, start, n, quantiles, distance)`` of summaries against the one in ``reference``."""
    return periods.select(
        "period", "start", F.kll_sketch_get_n_double("summary").alias("n"),
        F.kll_sketch_get_quantile_double("summary", F.lit(list(QUANTILES))).alias("quantiles"),
        largest_difference(reference).alias("distance"))
