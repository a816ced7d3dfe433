"""A causal self-attention language model over subword ids, in NumPy.

The next subword is predicted in two steps: its class, from the current subword
and attention over the window, and then the subword within its class, from
counts. Attention looks up queries, keys and values by subword, adds a bias for
the distance and takes in no later position. Windows overlap: each one after the
first scores only the positions with at least OVERLAP others before them.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WINDOW, OVERLAP = 32, 8
INPUTS, CLASSES, SINGLE = 2048, 96, 64
WIDTH = 16
PADDING = -1
TRAINED = ("query", "key", "value", "distance", "out")

Model = dict[str, np.ndarray]


def new_model(seed: int = 11) -> Model:
    """Attention that changes nothing yet."""
    rng = np.random.default_rng(seed)
    return {**{k: rng.normal(0, 0.3, (INPUTS, WIDTH)).astype(np.float32) for k in ("query", "key", "value")},
            "distance": np.zeros(WINDOW, np.float32), "out": np.zeros((WIDTH, CLASSES), np.float32)}


def with_counts(model: Model, pairs: np.ndarray, singles: np.ndarray) -> Model:
    """Set what counts tell: ``pairs`` (which input follows which) and ``singles`` (how often each occurs).

    The most frequent inputs are classes of their own; the others are grouped by the neighbours they have.
    """
    share = (singles + 1e-3) / (singles + 1e-3).sum()
    next_ = pairs + 2 * share + 1e-6
    next_ /= next_.sum(axis=1, keepdims=True)
    around = np.sqrt(np.c_[next_[:, :SINGLE], (next_[:SINGLE] * share[:SINGLE, None] / share).T])[SINGLE:]
    around /= np.linalg.norm(around, axis=1, keepdims=True)
    centres = around[:CLASSES - SINGLE].copy()
    for _ in range(12):
        group = (around @ centres.T).argmax(axis=1)
        for k in set(group.tolist()):
            centre = share[SINGLE:][group == k] @ around[group == k]
            centres[k] = centre / np.linalg.norm(centre)
    classes = np.r_[np.arange(SINGLE), SINGLE + group]
    by_class = np.zeros((CLASSES, INPUTS))
    np.add.at(by_class, classes, next_.T)
    return {**model, "classes": classes, "follow": np.ascontiguousarray(np.log(np.maximum(by_class.T, 1e-12)), np.float32),  # rows are taken from it
            "within": (np.log(next_) - np.log(by_class.T[:, classes])).astype(np.float32)}


def _reach(distance: np.ndarray) -> np.ndarray:
    """exp(bias) for each pair of positions, 0 for later ones."""
    back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]
    return np.where(back >= 0, np.exp(distance)[np.maximum(back, 0)], 0).astype(np.float32)


def log_probabilities(ids: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """Natural log of the probability of each sequence of inputs.

    ``ids`` holds non-empty sequences that end at ``ends``; the last id of each is
    the end mark, from which the first is predicted.
    """
    lengths = np.diff(np.r_[0, ends])
    first = ends - lengths
    inputs = np.empty_like(ids)
    inputs[1:] = ids[:-1]
    inputs[first] = ids[ends - 1]
    step = WINDOW - OVERLAP
    n = np.maximum(-(-(lengths - OVERLAP) // step), 1)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts, stop = np.repeat(first, n) + nth * step, np.repeat(ends, n)
    offsets, reach = np.arange(WINDOW), _reach(model["distance"])
    padded = np.r_[inputs, np.zeros(WINDOW, inputs.dtype)]
    query = model["query"] / np.float32(np.sqrt(WIDTH))
    key, value = model["key"], np.c_[model["value"], np.ones(INPUTS, np.float32)]
    target, ones = model["classes"][ids], np.ones(CLASSES, np.float32)
    found = model["within"][inputs, ids].astype(np.float64)
    for at in range(0, len(starts), 32):
        where = starts[at:at + 32, None] + offsets
        x = padded[where]
        weight = np.matmul(query.take(x, axis=0), key.take(x, axis=0).transpose(0, 2, 1))
        np.exp(weight, out=weight)
        weight *= reach
        mixed = np.matmul(weight, value.take(x, axis=0)).reshape(-1, WIDTH + 1)
        scored = np.flatnonzero((where < stop[at:at + 32, None]) & ((offsets >= OVERLAP) | (nth[at:at + 32, None] == 0)))
        mixed = mixed.take(scored, axis=0)
        where = where.ravel().take(scored)
        logit = (mixed[:, :WIDTH] / mixed[:, WIDTH:]) @ model["out"]
        logit += model["follow"].take(inputs[where], axis=0)
        chosen = logit[np.arange(len(where)), target[where]]
        np.exp(logit, out=logit)
        found[where] += chosen - np.log(logit @ ones)
    return np.add.reduceat(found, first)


def text_windows(inputs: np.ndarray, mark: int) -> np.ndarray:
    """A text's inputs between two end marks, in rows of WINDOW + 1 that share one input with the next; PADDING fills the last row."""
    n = len(inputs) // WINDOW + 1
    padded = np.full(n * WINDOW + 1, PADDING, np.int16)
    padded[0] = padded[len(inputs) + 1] = mark
    padded[1:len(inputs) + 1] = inputs
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + 1)[::WINDOW]


def train(windows: np.ndarray | Iterable[np.ndarray], model: Model, rate: float, batch: int = 32) -> Model:
    """One pass of Adam over windows of WINDOW + 1 inputs, in one array or many; every position but the first and PADDING is predicted."""
    parts = [windows] if isinstance(windows, np.ndarray) else windows
    model = dict(model)
    size = INPUTS * WIDTH
    names = ("query", "key", "value")
    flat = np.r_[np.concatenate([model[k] for k in names], axis=1).ravel(), model["distance"], model["out"].ravel()]
    mean, square, grad, change = [np.zeros_like(flat) for _ in range(4)]
    size = INPUTS * 3 * WIDTH
    table, grads = [v[:size].reshape(INPUTS, 3 * WIDTH) for v in (flat, grad)]  # one row holds all of an input's weights
    distance, out = flat[size:size + WINDOW], flat[size + WINDOW:].reshape(WIDTH, CLASSES)
    back = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :], 0).ravel()
    scale, ones = np.float32(1 / np.sqrt(WIDTH)), np.ones(CLASSES, np.float32)
    for step, w in enumerate((part[at:at + batch] for part in parts for at in range(0, len(part), batch)), 1):
        x, y, real = np.maximum(w[:, :-1], 0), model["classes"].take(w[:, 1:]), (w[:, 1:] != PADDING).ravel()
        held = table.take(x, axis=0)
        q, k, v = [held[:, :, j * WIDTH:(j + 1) * WIDTH] for j in range(3)]
        q *= scale
        a = np.matmul(q, k.transpose(0, 2, 1))
        np.exp(a, out=a)
        a *= _reach(distance)
        a /= a.sum(axis=2, keepdims=True)
        h = np.matmul(a, v).reshape(-1, WIDTH)
        p = h @ out
        p += model["follow"].take(x.ravel(), axis=0)
        np.exp(p, out=p)
        weight = real / np.float32(real.sum())
        p *= (weight / (p @ ones)).astype(np.float32)[:, None]
        p[np.arange(len(p)), y.ravel()] -= weight
        dh = (p @ out.T).reshape(q.shape)
        ds = np.matmul(dh, v.transpose(0, 2, 1))
        ds -= (dh * h.reshape(q.shape)).sum(axis=2, keepdims=True)
        ds *= a
        by_token = np.concatenate([np.matmul(ds, k) * scale, np.matmul(ds.transpose(0, 2, 1), q), np.matmul(a.transpose(0, 2, 1), dh)], axis=2).reshape(-1, 3 * WIDTH)
        order = np.argsort(x.ravel().astype(np.int16), kind="stable")  # short integers are sorted by digits
        token = x.ravel()[order]
        start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
        grad[:] = 0
        grads[token[start]] = np.add.reduceat(by_token.take(order, axis=0), start)
        grad[size:size + WINDOW] = np.bincount(back, ds.sum(axis=0).ravel(), WINDOW)
        grad[size + WINDOW:] = (h.T @ p).ravel()
        # Adam, in place: new arrays of this size would cost more than the sums.
        mean *= np.float32(0.9)
        mean += np.multiply(grad, np.float32(0.1), out=change)
        grad *= grad
        square *= np.float32(0.99)
        square += np.multiply(grad, np.float32(0.01), out=grad)
        np.sqrt(square, out=change)
        unbiased = np.sqrt(1 - 0.99 ** step)
        change += np.float32(1e-8 * unbiased)
        np.divide(mean, change, out=change)
        change *= np.float32(rate * unbiased / (1 - 0.9 ** step))
        flat -= change
    return {**model, **{k: table[:, j * WIDTH:(j + 1) * WIDTH].copy() for j, k in enumerate(names)}, "distance": distance.copy(), "out": out.copy()}
