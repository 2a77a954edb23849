"""The network's gradients and optimizer, and the data-parallel trainer."""

from __future__ import annotations

import dataclasses
import time
import timeit

import numpy as np
import pandas as pd

from seriesflow.functions import lstm
from seriesflow.operators.dataset import assign_minibatches


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    params = lstm.init_params(4, 3, 1)
    x = rng.normal(size=(5, 9))
    y = np.array([0, 2, 1, 2, 0])
    _, grads = lstm.loss_and_grads(params, x, y)
    flat, g = lstm.flatten(params), lstm.flatten(grads)
    for k in rng.choice(flat.size, 30, replace=False):
        e = np.zeros_like(flat)
        e[k] = 1e-6
        up, _ = lstm.loss_and_grads(lstm.unflatten(flat + e, 4, 3), x, y)
        down, _ = lstm.loss_and_grads(lstm.unflatten(flat - e, 4, 3), x, y)
        assert abs((up - down) / 2e-6 - g[k]) < 1e-6


def plain_loss_and_grads(params, x, labels):
    """Back-propagation written out step by step."""
    n, hidden = len(x), params["U"].shape[0]
    h, c, steps = np.zeros((n, hidden)), np.zeros((n, hidden)), []
    for t in range(x.shape[1]):
        z = x[:, t:t + 1] * params["W"] + h @ params["U"] + params["b"]
        i, f, o = (lstm.sigmoid(z[:, k * hidden:(k + 1) * hidden]) for k in range(3))
        g, before, c_before = np.tanh(z[:, 3 * hidden:]), h, c
        c = f * c + i * g
        h = o * np.tanh(c)
        steps.append((x[:, t:t + 1], before, c_before, i, f, o, g, np.tanh(c)))
    ds = lstm.softmax(h @ params["V"] + params["d"])
    loss = -np.log(ds[range(n), labels]).mean()
    ds[range(n), labels] -= 1
    ds /= n
    grads = {k: np.zeros_like(v) for k, v in params.items()} | {"V": h.T @ ds, "d": ds.sum(axis=0)}
    dh, dc = ds @ params["V"].T, 0
    for inputs, before, c_before, i, f, o, g, tc in reversed(steps):
        dc = dc + dh * o * (1 - tc * tc)
        dz = np.hstack([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)])
        grads["W"] += inputs.T @ dz
        grads["U"] += before.T @ dz
        grads["b"] += dz.sum(axis=0)
        dh, dc = dz @ params["U"].T, dc * f
    return loss, grads


def test_mini_batches_are_faster_than_plain_steps_and_give_the_same():
    rng, params = np.random.default_rng(1), lstm.init_params(10, 6, 1)
    space = lstm.Workspace(10, 60, 10)
    for _ in range(3):
        x, y = rng.normal(size=(10, 60)), rng.integers(0, 6, 10)
        loss, grads = lstm.loss_and_grads(params, x, y, space)
        plain_loss, plain_grads = plain_loss_and_grads(params, x, y)
        assert np.isclose(loss, plain_loss, rtol=1e-12)
        assert all(np.allclose(grads[k], plain_grads[k], rtol=1e-9, atol=1e-14) for k in lstm.PARAM_NAMES)
        params = {k: v + rng.normal(0, 0.2, v.shape) for k, v in params.items()}
    plain, fast = (min(timeit.repeat(work, number=10, repeat=15)) for work in (
        lambda: plain_loss_and_grads(params, x, y), lambda: lstm.loss_and_grads(params, x, y, space)))
    assert fast < 0.7 * plain


def test_each_step_reads_and_writes_whole_pieces_of_memory():
    # NumPy takes about three times as long for a small array with gaps.
    assert all(part.flags.c_contiguous for step in lstm.Workspace(10, 60, 10).forward for part in step)


def test_one_nadam_step_by_hand():
    opt = lstm.Nadam(rate=0.1, clip=0.5)
    w = opt.step(np.array([1.0, 1.0]), np.array([0.2, 3.0]))
    g = np.array([0.2, 0.5])
    m = 0.1 * g
    v = 0.001 * g * g
    m_hat, v_hat = m / 0.1, v / 0.001
    want = np.array([1.0, 1.0]) - 0.1 * (0.9 * m_hat + 0.1 * g / 0.1) / (np.sqrt(v_hat) + 1e-8)
    assert np.allclose(w, want)


def made_up_series(spark, n=120, seed=5):
    """Made-up two-class data for the test: flat series against rising series."""
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n):
        label = k % 2
        values = rng.normal(0, 0.3, 20) + (np.linspace(-1, 1, 20) * 2 if label else 0)
        rows.append((k, label, [float(v) for v in values]))
    return spark.createDataFrame(rows, "seq_no long, label int, values array<double>")
