"""A small convolutional network over characters, in NumPy.

One layer of filters five characters wide runs over the whole input; each
filter's strongest response feeds a logistic output.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WIDTH, FILTERS, SYMBOLS = 5, 32, 97
TABLE = WIDTH * SYMBOLS * FILTERS
SIZE = TABLE + FILTERS + 1


def as_codes(texts: list[str], length: int) -> np.ndarray:
    """One row per text: printable ASCII as 1 to 95, other characters as 96, padding as 0."""
    out = np.zeros((len(texts), length), np.int64)
    for row, t in zip(out, texts):
        c = np.frombuffer(t[:length].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        row[:len(c)] = np.where((c >= 32) & (c < 127), c - 31, 96)
    return out


def _responses(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    n = codes.shape[1] - WIDTH + 1
    return sum(table[k][codes[:, k:k + n]] for k in range(WIDTH))


def logits(codes: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    best = [_responses(codes[i:i + 512], model["table"]).max(axis=1) for i in range(0, len(codes), 512)]
    return np.maximum(np.concatenate(best), 0) @ model["out"] + model["bias"] if best else np.zeros(0)


def _parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    return {"table": flat[:TABLE].reshape(WIDTH, SYMBOLS, FILTERS), "out": flat[TABLE:-1], "bias": flat[-1:]}


def new_state(seed: int = 7) -> np.ndarray:
    """An untrained network as one vector: its weights, Adam's two running means for each, and the steps done."""
    rng = np.random.default_rng(seed)
    return np.concatenate([rng.normal(0, 0.1, TABLE), rng.normal(0, 0.3, FILTERS), np.zeros(1 + 2 * SIZE + 1)])


def trained_model(state: np.ndarray) -> dict[str, np.ndarray]:
    return _parts(state[:SIZE])


def train(parts: Iterable[tuple[np.ndarray, np.ndarray]], state: np.ndarray, positive: float, rate: float = 0.01) -> np.ndarray:
    """One pass of Adam over (codes, labels) on the logistic loss. With their share ``positive``, both classes weigh the same."""
    state = state.copy()
    weights, mean, square = state[:-1].reshape(3, SIZE)
    model, cols = _parts(weights), np.arange(FILTERS)
    for x, y in ((codes[at:at + 64], labels[at:at + 64]) for codes, labels in parts for at in range(0, len(codes), 64)):
        r = _responses(x, model["table"])
        where, top = r.argmax(axis=1), r.max(axis=1)
        hidden = np.maximum(top, 0)
        weight = np.where(y == 1, 0.5 / positive, 0.5 / (1 - positive))
        wrong = weight * (1 / (1 + np.exp(-(hidden @ model["out"] + model["bias"]))) - y) / len(x)
        back = wrong[:, None] * model["out"] * (top > 0)
        flat = np.zeros(SIZE)
        grad = _parts(flat)
        grad["out"][:], grad["bias"][:] = hidden.T @ wrong, wrong.sum()
        for k in range(WIDTH):
            np.add.at(grad["table"][k], (np.take_along_axis(x, where + k, axis=1), cols[None, :].repeat(len(x), 0)), back)
        state[-1] += 1
        mean += 0.1 * (flat - mean)
        square += 0.001 * (flat * flat - square)
        weights -= rate * (mean / (1 - 0.9 ** state[-1])) / (np.sqrt(square / (1 - 0.999 ** state[-1])) + 1e-8)
    return state


def calibrate(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into log-odds, fitted by Newton steps with a small ridge. Each score counts ``counts`` times."""
    x = np.stack([scores, np.ones_like(scores)], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (counts * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.linalg.solve(hess, x.T @ (counts * (p - labels)) + 1e-2 * (w - [1.0, 0.0]))
    return float(w[0]), float(w[1])


def threshold(probabilities: np.ndarray, labels: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """The highest probability that still finds at least ``recall`` of the positives; 1.0 without positives."""
    order = np.flatnonzero(labels == 1)
    order = order[np.argsort(probabilities[order])]
    reached = np.cumsum(counts[order])
    return float(probabilities[order[np.searchsorted(reached, np.floor((1 - recall) * reached[-1]), "right")]]) if len(order) else 1.0
