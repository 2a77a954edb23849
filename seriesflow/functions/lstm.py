"""Arithmetic of the chart classifier: one LSTM layer read out by a softmax.

Pure NumPy over a batch of equal-length series, so a whole Arrow batch is one
set of matrix products per time step.  Spark code never imports this on the
hot path except inside pandas UDFs and grouped-map functions.

Shapes, with ``H`` hidden units, ``K`` classes and gate order i, f, o, g::

    W: 1 x 4H    U: H x 4H    b: 4H    V: H x K    d: K

    z = x_t * W + h U + b
    c = sigmoid(z_f) * c + sigmoid(z_i) * tanh(z_g)
    h = sigmoid(z_o) * tanh(c)
    p = softmax(h_last V + d)

Training uses back-propagation through all steps, the mean cross-entropy over
the batch, element-wise gradient clipping and the Nadam update (Dozat 2016).
Mini-batches are small, so a call of NumPy costs more than its arithmetic.  Training therefore
does as little as it can in each step, and the rest for all steps at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

PARAM_NAMES = ("W", "U", "b", "V", "d")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1.0)


def param_shapes(hidden: int, classes: int) -> dict[str, tuple[int, ...]]:
    return {"W": (1, 4 * hidden), "U": (hidden, 4 * hidden), "b": (4 * hidden,),
            "V": (hidden, classes), "d": (classes,)}


def init_params(hidden: int, classes: int, seed: int) -> dict[str, np.ndarray]:
    """Glorot-normal weights, zero biases except a forget-gate bias of 1."""
    rng = np.random.default_rng(seed)
    shapes = param_shapes(hidden, classes)
    params = {}
    for name in ("W", "U", "V"):
        fan_in, fan_out = shapes[name]
        params[name] = rng.normal(0.0, np.sqrt(2.0 / (fan_in + fan_out)), size=shapes[name])
    params["b"] = np.zeros(4 * hidden)
    params["b"][hidden:2 * hidden] = 1.0
    params["d"] = np.zeros(classes)
    return params


def flatten(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([np.asarray(params[n], dtype=np.float64).ravel() for n in PARAM_NAMES])


def unflatten(vector: np.ndarray, hidden: int, classes: int) -> dict[str, np.ndarray]:
    vector, out, start = np.asarray(vector, dtype=np.float64), {}, 0
    for name, shape in param_shapes(hidden, classes).items():
        size = math.prod(shape)
        out[name] = vector[start:start + size].reshape(shape)
        start += size
    return out


def softmax(s: np.ndarray) -> np.ndarray:
    e = np.exp(s - s.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def states(params: dict[str, np.ndarray], x: np.ndarray) -> Iterator[np.ndarray]:
    """The hidden state after every step of ``x`` of shape (batch, steps)."""
    W, U, b = params["W"], params["U"], params["b"]
    n, steps = x.shape
    hidden = U.shape[0]
    h = np.zeros((n, hidden))
    c = np.zeros((n, hidden))
    for t in range(steps):
        z = x[:, t:t + 1] * W + h @ U + b
        i = sigmoid(z[:, :hidden])
        f = sigmoid(z[:, hidden:2 * hidden])
        o = sigmoid(z[:, 2 * hidden:3 * hidden])
        g = np.tanh(z[:, 3 * hidden:])
        c = f * c + i * g
        h = o * np.tanh(c)
        yield h


def forward(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Class probabilities for ``x`` of shape (batch, steps)."""
    h = np.zeros((len(x), params["U"].shape[0]))
    for h in states(params, x):
        pass
    return softmax(h @ params["V"] + params["d"])


def class_after_each_step(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """The likeliest class after every step of ``x``, reading the state out there; shape (batch, steps)."""
    found = np.empty(x.shape, dtype=np.int32)
    for t, h in enumerate(states(params, x)):
        found[:, t] = softmax(h @ params["V"] + params["d"]).argmax(axis=1)
    return found


class Workspace:
    """Arrays for the passes over a mini-batch of one shape, with the parts that each step reads and writes.

    Series lie along the last axis, so each gate is one piece of memory, and neighbours share a call.
    With ``tanh(z / 2) + 1`` for ``2 sigmoid(z)``, one call serves all gates; the factors of 2 are exact and go
    into the weights.  Products and sums keep the order of the formulas, so results are those of plain steps to the last bit.
    """

    def __init__(self, n: int, steps: int, hidden: int) -> None:
        H = hidden
        # The gates i, f, o, g of each step, then the cell before it.
        self.gates = np.zeros((steps + 1, 5 * H, n))
        # Twice the state before each step and after the last.
        self.states = np.zeros((steps + 1, H, n))
        self.tanh_cell, self.to_cell = np.empty((2, steps, H, n))
        # What the slopes of state and cell are multiplied by: on the way to the cell before, and to the gates o and g.
        self.onward, self.to_gates = np.zeros((2, steps, 2 * H, n))
        self.second, self.third = np.empty((steps, 4 * H, n)), np.empty((steps, 3 * H, n))
        self.slopes = np.empty((steps, n, 4 * H))
        self.forward = [(self.states[t], z[:4 * H], z[:3 * H], z[:2 * H], z[3 * H:], self.gates[t + 1, 4 * H:],
                         self.tanh_cell[t], z[2 * H:3 * H], self.states[t + 1]) for t, z in enumerate(self.gates[:-1])]
        self.backward = [(self.onward[t], self.to_cell[t], self.gates[t, 3 * H:4 * H], self.gates[t, 4 * H:], self.to_gates[t],
                          self.second[t], self.third[t], self.slopes[t], self.slopes[t].T) for t in reversed(range(steps))]


ONE, HALF = np.array(1.0), np.array(0.5)


def loss_and_grads(params: dict[str, np.ndarray], x: np.ndarray, labels: np.ndarray, space: Workspace | None = None):
    """Mean cross-entropy of a batch and its gradient for every parameter.

    ``space`` may hold the arrays of an earlier batch of the same shape, which are used again.
    """
    W, U, b, V, d = (params[name] for name in PARAM_NAMES)
    n, steps = x.shape
    H = U.shape[0]
    space = space or Workspace(n, steps, H)
    dot, matmul, add, multiply, subtract, tanh, copy = np.dot, np.matmul, np.add, np.multiply, np.subtract, np.tanh, np.copyto

    scale = np.repeat([0.5, 1.0], [3 * H, H])
    weights, bias = (U * (scale * 0.5)).T, np.repeat(b * scale, n).reshape(4 * H, n)
    parts, cell = np.empty((2 * H, n)), np.empty((H, n))
    new, kept = parts[:H], parts[H:]
    for inputs, (state, z, sigmoids, i_f, g_cell, after, tanh_cell, o, next_state) in zip(
            np.ascontiguousarray(x.T)[:, None] * (W * scale).T, space.forward):
        dot(weights, state, z)
        add(inputs, z, z)
        add(z, bias, z)
        tanh(z, z)
        add(sigmoids, ONE, sigmoids)
        multiply(i_f, g_cell, parts)
        add(kept, new, cell)
        multiply(cell, HALF, after)
        tanh(after, tanh_cell)
        multiply(o, tanh_cell, next_state)

    h_last = np.ascontiguousarray(space.states[-1].T) * 0.5
    ds = softmax(h_last @ V + d)
    rows = np.arange(n)
    loss = float(np.mean(-np.log(np.maximum(ds[rows, labels], 1e-10))))
    ds[rows, labels] -= 1.0
    ds /= n

    second, g = space.second, space.gates[:-1, 3 * H:4 * H]
    multiply(space.gates[:-1, :3 * H], HALF, second[:, :3 * H])
    subtract(ONE, g * g, second[:, 3 * H:])
    subtract(ONE, second[:, :3 * H], space.third)
    space.onward[:, :H], space.onward[:-1, H:] = second[:, 2 * H:3 * H], second[1:, H:2 * H]
    space.to_gates[:, :H], space.to_gates[:, H:] = space.tanh_cell, second[:, :H]
    multiply(space.tanh_cell, space.tanh_cell, space.to_cell)
    subtract(ONE, space.to_cell, space.to_cell)

    # The slopes of state and cell, and of the gates.
    both, dz, d_state, back = np.zeros((2 * H, n)), np.empty((4 * H, n)), np.empty((n, H)), U.T
    state, cell, turned, sigmoids = both[:H], both[H:], d_state.T, dz[:3 * H]
    d_i, d_f, d_o_g = dz[:H], dz[H:2 * H], dz[2 * H:]
    copy(state, (ds @ V.T).T)
    for onward, to_cell, g, before, to_gates, second, third, slopes, slopes_turned in space.backward:
        multiply(both, onward, parts)
        multiply(new, to_cell, new)
        add(kept, new, cell)
        multiply(cell, g, d_i)
        multiply(cell, before, d_f)
        multiply(both, to_gates, d_o_g)
        multiply(dz, second, dz)
        multiply(sigmoids, third, sigmoids)
        copy(slopes_turned, dz)
        dot(slopes, back, d_state)
        copy(state, turned)

    # Added up from the last step to the first.
    slopes, states = space.slopes[::-1], (space.states[:-1] * 0.5)[::-1]
    return loss, {"W": add.reduce(matmul(x.T[::-1, None], slopes)), "U": add.reduce(matmul(states, slopes)),
                  "b": add.reduce(add.reduce(slopes, axis=1)), "V": h_last.T @ ds, "d": ds.sum(axis=0)}


@dataclass
class Nadam:
    """Nadam with element-wise gradient clipping; state is flat vectors."""

    rate: float = 0.01
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    clip: float = 0.5
    m: np.ndarray | None = None
    v: np.ndarray | None = None
    steps: float = 0.0
    history: list = field(default_factory=list)

    def step(self, weights: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.clip:
            grad = np.clip(grad, -self.clip, self.clip)
        if self.m is None:
            self.m = np.zeros_like(weights)
            self.v = np.zeros_like(weights)
        self.steps += 1
        t = self.steps
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        m_hat = self.m / (1 - self.beta1 ** t)
        v_hat = self.v / (1 - self.beta2 ** t)
        look_ahead = self.beta1 * m_hat + (1 - self.beta1) * grad / (1 - self.beta1 ** t)
        return weights - self.rate * look_ahead / (np.sqrt(v_hat) + self.eps)


def train_batches(weights: np.ndarray, opt: Nadam, batches, hidden: int, classes: int,
                  log_every: int = 20):
    """Run mini-batches in order; return new weights and the batch losses.

    ``batches`` yields ``(x, labels)`` pairs.  Every ``log_every``-th update's
    loss is also kept in ``opt.history`` as ``(update, loss)``.
    """
    losses = []
    spaces: dict[tuple[int, int], Workspace] = {}
    for x, labels in batches:
        params = unflatten(weights, hidden, classes)
        if x.shape not in spaces:
            spaces[x.shape] = Workspace(*x.shape, hidden)
        loss, grads = loss_and_grads(params, x, labels, spaces[x.shape])
        weights = opt.step(weights, flatten(grads))
        losses.append(loss)
        if log_every and int(opt.steps) % log_every == 0:
            opt.history.append((int(opt.steps), loss))
    return weights, losses
