"""The nearest of many centers for each vector, leaving out most centers by an exact bound."""

from __future__ import annotations

import numpy as np

ALL_AT_ONCE = 256
SLICE_ROWS = 2048


class NearestCenter:
    """Centers in groups of about the square root of their number.

    A member of a group is no nearer to x than the group's middle less its radius, so a group is
    searched only for those vectors that have found nothing nearer yet. Ties go to the lower index.
    """

    def __init__(self, centers: np.ndarray) -> None:
        self.centers = centers
        n = len(centers)
        middles = centers[np.linspace(0, n - 1, max(1, int(np.sqrt(n)) if n > ALL_AT_ONCE else 1)).astype(int)]
        for _ in range(4 if len(middles) > 1 else 1):
            group = np.concatenate([_distances(c, middles).argmin(axis=1) for c in _slices(centers)])
            middles = np.stack([centers[group == g].mean(axis=0) for g in np.unique(group)])
        group = np.concatenate([_distances(c, middles).argmin(axis=1) for c in _slices(centers)])
        members = [np.flatnonzero(group == g) for g in range(len(middles))]
        used = [g for g, m in enumerate(members) if len(m)]
        self.middles, self.members = middles[used], [members[g] for g in used]
        self.radius = np.array([np.sqrt(np.max(np.sum((centers[m] - c) ** 2, axis=1))) for m, c in zip(self.members, self.middles)])

    def find(self, x: np.ndarray) -> np.ndarray:
        """Index of the nearest center of each row."""
        return np.concatenate([self._find(s) for s in _slices(x)]) if len(x) else np.zeros(0, int)

    def _find(self, x: np.ndarray) -> np.ndarray:
        least = np.sqrt(_distances(x, self.middles)) - self.radius
        best, index = np.full(len(x), np.inf), np.full(len(x), len(self.centers))

        def search(g: int, rows: np.ndarray) -> None:
            members = self.members[g]
            d = _distances(x[rows], self.centers[members])
            at = d.argmin(axis=1)
            d, found = d[np.arange(len(rows)), at], members[at]
            better = (d < best[rows]) | ((d == best[rows]) & (found < index[rows]))
            best[rows[better]], index[rows[better]] = d[better], found[better]
        first = least.argmin(axis=1)
        for g in np.unique(first):
            search(g, np.flatnonzero(first == g))
        for g in range(len(self.members)):
            # The slack covers rounding.
            rows = np.flatnonzero((first != g) & (least[:, g] <= np.sqrt(best) * (1 + 1e-9) + 1e-6))
            if len(rows):
                search(g, rows)
        return index


def _slices(x: np.ndarray) -> list[np.ndarray]:
    return [x[at:at + SLICE_ROWS] for at in range(0, len(x), SLICE_ROWS)]


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x to all of y."""
    return np.maximum(np.sum(x * x, axis=1)[:, None] - 2 * x @ y.T + np.sum(y * y, axis=1), 0)
