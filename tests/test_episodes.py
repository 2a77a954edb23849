"""Long-running series: windows and episodes against rows written by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from seriesflow.operators.episodes import cut_windows, find_episodes

START = datetime(2026, 3, 1, 23, 59, 57)


def at(second):
    return START + timedelta(seconds=second)


def test_windows_cross_days_and_skip_copies_and_gaps(spark):
    points = [(i, 7, at(i), float(i)) for i in range(8)] + [(3, 7, at(3), 3.0), (90, 7, at(2), None), (91, 8, at(0), 1.0)]
    table = spark.createDataFrame(points[::-1], "point_id long, series_id long, ts timestamp, value double")
    got = sorted((r.series_id, r.window, r.first_ts, r.last_ts, r["values"]) for r in cut_windows(table, 3).collect())
    assert got == [(7, 0, at(0), at(2), [0.0, 1.0, 2.0]), (7, 1, at(3), at(5), [3.0, 4.0, 5.0])]


def test_episodes_are_longest_runs_of_one_class(spark):
    rows = [(s, i, c, at(10 * i), at(10 * i + 9)) for s, classes in ((1, "aabba"), (2, "c")) for i, c in enumerate(classes)]
    table = spark.createDataFrame(rows, "series_id long, window long, class_name string, first_ts timestamp, last_ts timestamp")
    assert sorted(tuple(r) for r in find_episodes(table).collect()) == [
        (1, 0, "a", 2, at(0), at(19)), (1, 1, "b", 2, at(20), at(39)), (1, 2, "a", 1, at(40), at(49)),
        (2, 0, "c", 1, at(0), at(9))]
