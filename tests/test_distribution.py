"""Stored summaries of live values against exact quantiles and shares."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from seriesflow.operators.distribution import QUANTILES, by_day_and_month, daily_summaries, distribution_report
from seriesflow.operators.decode import message_outcomes
from seriesflow.plans.messages import distribution_drift_report, topic
from seriesflow.plans.numbered import train_pairs


def exact_distance(a, b):
    at = np.union1d(a, b)
    share = lambda v: np.searchsorted(np.sort(v), at, side="right") / len(v)
    return np.abs(share(a) - share(b)).max()


def check(row, live, trained):
    live = np.asarray(live)
    assert row.n == len(live)
    assert row.quantiles == sorted(row.quantiles)
    for q, v in zip(QUANTILES, row.quantiles, strict=True):
        assert (live < v).mean() <= q + 0.01 and (live <= v).mean() >= q - 0.01
    assert row.distance == pytest.approx(exact_distance(live, trained), abs=0.02)


def test_days_and_months_stay_within_the_stated_error(spark):
    rng, may = np.random.default_rng(5), dt.date(2026, 5, 30)
    days = {may: rng.normal(30, 10, 40_000), may + dt.timedelta(1): np.repeat([30.0, 31.0], [9_000, 3_000]),
            may + dt.timedelta(2): np.array([7.0])}
    trained = np.concatenate([rng.normal(33, 9, 30_000), np.full(20_000, 30.0)])
    made = lambda parts: spark.createDataFrame([(d, float(x)) for d, v in parts.items() for x in v] + [(may, None)], "day date, x double")
    report = distribution_report(by_day_and_month(daily_summaries(made(days))), daily_summaries(made({may: trained})))
    rows = {(r.period, r.start): r for r in report.collect()}
    assert len(rows) == 5
    for day, values in days.items():
        check(rows["day", day], values, trained)
    check(rows["month", dt.date(2026, 5, 1)], np.concatenate([days[may], days[may + dt.timedelta(1)]]), trained)
    check(rows["month", dt.date(2026, 6, 1)], days[may + dt.timedelta(2)], trained)


def test_without_training_values_there_is_no_distance(spark):
    values = spark.createDataFrame([(dt.date(2026, 5, 1), 1.0)], "day date, x double")
    nothing = daily_summaries(values.limit(0))
    assert [r.distance for r in distribution_report(by_day_and_month(daily_summaries(values)), nothing).collect()] == [None, None]
    assert distribution_report(by_day_and_month(nothing), nothing).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_over_the_topic(spark, request, tables):
    base = request.getfixturevalue(tables)
    valid = message_outcomes(topic(spark, base), 60).where("reason IS NULL").select("timestamp", "values").collect()
    trained = [x for r in train_pairs(spark, base).collect() for x in r["values"]]
    rows = distribution_drift_report(spark, base).collect()
    assert {r.start for r in rows if r.period == "day"} == {r.timestamp.date() for r in valid}
    for row in rows:
        own = [r for r in valid if (r.timestamp.date() if row.period == "day" else r.timestamp.date().replace(day=1)) == row.start]
        check(row, [x for r in own for x in r["values"]], trained)
