"""Series with failed readings: filled values against NumPy's interpolation, and classes against whole series."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from seriesflow.operators.series import fill_gaps
from seriesflow.plans.scoring import score_assembled_series, score_series_with_gaps


def test_gaps_lie_on_the_line_between_neighbours(spark):
    rows = [(1, [None, 2.0, None, None, 8.0, None]), (2, [1.0, 5.0]), (3, [None, None]), (4, [None, 3.0]), (5, [])]
    got = {r.k: (r.filled, r["values"]) for r in fill_gaps(spark.createDataFrame(rows, "k int, values array<double>")).collect()}
    assert got == {1: (4, [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]), 2: (0, [1.0, 5.0]), 4: (1, [3.0, 3.0])}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_job(spark, request, tables):
    base = request.getfixturevalue(tables)
    series = defaultdict(dict)
    for r in spark.read.parquet(f"{base}/series_points.parquet").where("ts IS NOT NULL AND point_id IS NOT NULL").collect():
        series[r.series_id][r.ts, r.point_id] = r.value
    want = {}
    for key, readings in series.items():
        first = sorted(readings)[:60]
        values = [readings[k] for k in first]
        known = [i for i, v in enumerate(values) if v is not None]
        if len(first) == 60 and known:
            want[key] = (first[-1][0], 60 - len(known), np.interp(range(60), known, [values[i] for i in known]))
    got = {r.series_id: r for r in score_series_with_gaps(spark, base).collect()}
    assert set(got) == set(want)
    for key, (ts, filled, values) in want.items():
        assert (got[key].ts, got[key].filled) == (ts, filled)
        assert np.allclose(got[key]["values"], values)
    whole = {r.series_id: r.class_name for r in score_assembled_series(spark, base).collect()}
    assert all(whole[k] == r.class_name for k, r in got.items() if not r.filled)
    assert all(r.class_name for r in got.values())
