"""The scorer against a plain NumPy loop, the SQL function, and save/load."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from seriesflow.functions import lstm
from seriesflow.operators.model import (
    ChartModel, load_model, predict, read_model, register_classifier, save_model)
from seriesflow.plans import messages, scoring
from seriesflow.plans.common import frozen_model


def sig(z):
    return 1.0 / (1.0 + math.e ** -z)


def loop_forward(model: ChartModel, values) -> np.ndarray:
    """One series, one step at a time, written out the long way."""
    p = model.params
    h = np.zeros(10)
    c = np.zeros(10)
    for v in values:
        x = (v - model.mean) / model.std
        z = x * p["W"][0] + h @ p["U"] + p["b"]
        i, f, o = sig(z[0:10]), sig(z[10:20]), sig(z[20:30])
        g = np.tanh(z[30:40])
        c = f * c + i * g
        h = o * np.tanh(c)
    s = h @ p["V"] + p["d"]
    e = np.exp(s - s.max())
    return e / e.sum()


def test_predict_series_matches_loop(spark, sf001):
    model = frozen_model(spark, sf001)
    got = {r.series_id: r for r in scoring.predict_series(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/control_charts.parquet").to_pylist()
    seen = set()
    for row in table:
        vals = row["values"]
        if len(vals) != 60 or any(v is None for v in vals) or row["series_id"] in seen:
            continue
        seen.add(row["series_id"])
        want = loop_forward(model, vals)
        r = got[row["series_id"]]
        assert np.allclose(r.probs, want, atol=1e-9)
        assert r.prediction == int(np.argmax(want))
        assert r.class_name == model.class_names[r.prediction]
    assert seen == set(got)
    assert len({r.prediction for r in got.values()}) > 2


def test_scorer_handles_bad_rows(spark, sf001):
    model = frozen_model(spark, sf001)
    rows = [(1, [30.0] * 60), (2, [30.0] * 59), (3, None), (4, [30.0] * 59 + [None])]
    df = spark.createDataFrame(rows, "id long, values array<double>")
    out = {r.id: r for r in predict(df, model).collect()}
    assert out[1].prediction is not None and abs(sum(out[1].probs) - 1) < 1e-12
    for k in (2, 3, 4):
        assert out[k].probs is None and out[k].prediction is None and out[k].class_name is None


def test_ties_take_lowest_class(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([0.5, 0.5, 0.0],)], "probs array<double>")
    from seriesflow.operators.model import arg_max
    assert [r[0] for r in df.select(arg_max("probs")).collect()] == [1, 0]


def test_sql_function_equals_dataframe_path(spark, sf001):
    sql_rows = {(r.partition, r.offset): r.class_name
                for r in messages.classify_payload_sql(spark, sf001).collect()}
    batch_rows = {(r.partition, r.offset): r.value
                  for r in messages.score_message_batch(spark, sf001).collect()}
    assert sql_rows == batch_rows
    assert any(v is None for v in sql_rows.values())


def test_sql_function_fail_mode_stops(spark, sf001):
    model = frozen_model(spark, sf001)
    register_classifier(spark, "strict_chart", model, on_invalid="fail")
    df = spark.createDataFrame([("1,2,3",)], "payload string")
    try:
        spark.sql("SELECT strict_chart(payload) FROM {df}", df=df).collect()
    except Exception as e:
        assert "invalid payload" in str(e)
    else:
        raise AssertionError("an invalid payload must stop the query")


def test_save_then_load_predicts_the_same(spark, sf001, scratch):
    model = frozen_model(spark, sf001)
    save_model(spark, model, f"{scratch}/model")
    again = read_model(spark, f"{scratch}/model")
    assert again.class_names == model.class_names and again.length == 60
    charts = spark.read.parquet(f"{sf001}/control_charts.parquet").where(F.size("values") == 60)
    a = predict(charts, model).select("series_id", "probs").collect()
    b = predict(charts, again).select("series_id", "probs").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_model_table_round_trip(spark, sf001):
    model = frozen_model(spark, sf001)
    table = spark.read.parquet(f"{sf001}/model_params.parquet")
    plain = load_model(table)
    for k in lstm.PARAM_NAMES:
        assert np.array_equal(plain.params[k], model.params[k])


def test_classes_after_each_step_keep_no_steps():
    params, x = lstm.init_params(10, 6, 1), np.random.default_rng(2).normal(size=(4_000, 60))
    tracemalloc.start()
    found = lstm.class_after_each_step(params, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(np.array_equal(found[:, t], lstm.forward(params, x[:, :t + 1]).argmax(axis=1)) for t in (0, 30, 59))
    assert peak < 20_000_000
