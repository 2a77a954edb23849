"""Results of whole jobs on a few rows written by hand, and the laws of the training jobs."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow import score_topic
from seriesflow.functions import lstm
from seriesflow.operators.dataset import assign_minibatches
from seriesflow.operators.evaluation import accuracy_by_step
from seriesflow.operators.model import classes_by_step, save_model
from seriesflow.plans import scoring
from seriesflow.plans.common import frozen_model
from seriesflow.plans.messages import replay_split_to_stream, score_message_batch

START = dt.datetime(2026, 5, 3, 21, 59, 30)
RISING = [25.0 + 0.5 * i for i in range(60)]
FALLING = [45.0 - 0.4 * i for i in range(60)]
STEPPED = [30.0 + i % 2 for i in range(30)] + [45.0 + i % 2 for i in range(30)]


def text(values, sep=","):
    return sep.join(map(repr, values))


@pytest.fixture(scope="module")
def base(spark, sf001, tmp_path_factory):
    """Tables with a few rows each, and the frozen model."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    for name in ("model_params", "class_names"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    write("control_charts", [(1, 2, RISING, START), (2, 3, [*FALLING[:59], None], START), (3, 4, STEPPED, START + dt.timedelta(days=9))],
          "series_id long, label int, values array<double>, recorded_at timestamp")
    points, at = [], 0
    for series, values in ((10, [*RISING, 0.0]), (11, RISING + FALLING + FALLING + RISING[:5]), (12, RISING[:59])):
        for i, value in enumerate(values):
            at += 1
            ts = START + dt.timedelta(seconds=10 * i)
            points.append((at, series, ts, value, ts))
    write("series_points", points[::-1], "point_id long, series_id long, ts timestamp, value double, received_at timestamp")
    events = [(i, START + dt.timedelta(seconds=i), 5, v) for i, v in enumerate([*FALLING, 99.0])] + [(900, START, 6, 1.0)]
    spark.createDataFrame(events[::-1], "event_id long, ts timestamp, user_id long, value double").withColumn(
        "ts", F.col("ts").cast("timestamp_ntz")).write.parquet(f"{folder}/events.parquet")
    write("corpus_lines", [("a.txt", i, text(FALLING, "  ")) for i in range(100)] + [("a.txt", 100, " "), ("a.txt", 101, text(RISING, " ") + "\r")],
          "file_name string, line_no long, raw string")
    files = [("train", 0, RISING, "2"), ("test", 0, RISING, "2"), ("test", 1, FALLING, "2"), ("test", 2, STEPPED, "x")]
    write("feature_files", [(f"charts/{s}/features/{n}.csv", text(v, "\n"), START) for s, n, v, _ in files],
          "path string, content string, modified_at timestamp")
    write("label_files", [(f"charts/{s}/labels/{n}.csv", label, START) for s, n, _, label in files],
          "path string, content string, modified_at timestamp")
    return folder


@pytest.fixture(scope="module")
def classify(spark, base):
    """The frozen model's class name and probabilities for a list of numbers, without Spark."""
    model = frozen_model(spark, base)

    def one(values):
        probs = lstm.forward(model.params, (np.array([values]) - model.mean) / model.std)[0]
        return model.class_names[int(probs.argmax())], probs

    return one


def test_hand_written_series_have_different_classes(classify):
    assert len({classify(v)[0] for v in (RISING, FALLING)}) == 2


def test_event_users(spark, base, classify):
    assert [tuple(r) for r in scoring.score_event_users(spark, base).collect()] == [
        (5, "03-05-2026 22:00:29", classify(FALLING)[0])]


def test_assembled_series(spark, base, classify):
    end, name = START + dt.timedelta(seconds=590), classify(RISING)[0]
    rows = scoring.score_assembled_series(spark, base).orderBy("series_id").collect()
    assert [(r.series_id, r.ts, r.class_name) for r in rows] == [(10, end, name), (11, end, name)]
    assert np.allclose(rows[0].probs, classify(RISING)[1])
    sent = scoring.publish_assembled_series(spark, base).collect()
    assert [(bytes(r.key), bytes(r.value)) for r in sent] == [(b"03-05-2026 22:09:20", text(RISING).encode())] * 2


def test_published_charts(spark, base):
    sent = {(bytes(r.key), bytes(r.value)) for r in scoring.publish_series_messages(spark, base).collect()}
    assert sent == {(b"03-05-2026 21:59:30", text(RISING).encode()), (b"12-05-2026 21:59:30", text(STEPPED).encode())}


def test_episodes(spark, base, classify):
    at = lambda i: START + dt.timedelta(seconds=10 * i)
    rows = scoring.process_shape_episodes(spark, base).where("series_id = 11").orderBy("episode_no").collect()
    assert [(r.episode_no, r.class_name, r.windows, r.first_ts, r.last_ts) for r in rows] == [
        (0, classify(RISING)[0], 1, at(0), at(59)), (1, classify(FALLING)[0], 2, at(60), at(179))]


def test_raw_corpus(spark, base, classify):
    rows = scoring.score_raw_corpus(spark, base).orderBy("line_ordinal").collect()
    assert [r.label for r in rows] == [0] * 100 + [1]
    assert [r.class_name for r in rows] == [classify(FALLING)[0]] * 100 + [classify(RISING)[0]]


def test_all_splits(spark, base, classify):
    rows = {r.split: r for r in scoring.evaluate_all_splits(spark, base).collect()}
    loss = lambda values: -np.log(max(classify(values)[1][2], 1e-10))
    names = frozen_model(spark, base).class_names
    right = [classify(v)[0] == names[2] for v in (RISING, FALLING)]
    assert {s: r.n for s, r in rows.items()} == {"train": 1, "test": 2}
    assert rows["test"].accuracy == sum(right) / 2
    assert abs(rows["test"].loss - (loss(RISING) + loss(FALLING)) / 2) < 1e-9


def test_replayed_split(spark, base, classify):
    rows = sorted(tuple(r) for r in replay_split_to_stream(spark, base).collect())
    assert rows == sorted(("03-05-2026 21:59:30", classify(v)[0]) for v in (RISING, FALLING))


def test_accuracy_by_step(spark, base, classify):
    model = frozen_model(spark, base)
    charts = spark.createDataFrame([(2, RISING), (2, FALLING), (4, STEPPED)], "label int, values array<double>")
    rows = {r.t: r for r in accuracy_by_step(classes_by_step(charts, model)).collect()}
    found = [(label, [int(lstm.forward(model.params, (np.array([v[:t + 1]]) - model.mean) / model.std).argmax()) for t in range(60)])
             for label, v in ((2, RISING), (2, FALLING), (4, STEPPED))]
    assert sorted(rows) == list(range(60))
    for t, r in rows.items():
        assert r.n == 3
        assert abs(r.accuracy - sum(c[t] == label for label, c in found) / 3) < 1e-12
        assert abs(r.settled - sum(len(set(c[t:])) == 1 for _, c in found) / 3) < 1e-12


def test_the_scorer_program(spark, base, scratch, classify):
    save_model(spark, frozen_model(spark, base), f"{scratch}/model")
    arguments = ["unused:9092", f"{scratch}/in", f"{scratch}/out", "--model", f"{scratch}/model", "--checkpoint", f"{scratch}/ckpt",
                 "--folders", "--once", "--skip-invalid"]
    for key, value in ((b"first", text(RISING).encode()), (b"second", b"1,2"), (b"third", text(FALLING).encode())):
        spark.createDataFrame([(bytearray(key), bytearray(value))], "key binary, value binary").write.mode("append").parquet(f"{scratch}/in")
        score_topic.main(arguments)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()} == {
        ("first", classify(RISING)[0]), ("second", None), ("third", classify(FALLING)[0])}
