"""Regressions of an area's columns on each other, for imputation by chained equations.

An area's ``Equations`` are small: a matrix of coefficients for each sweep. They are found from
sums of cross-products over all rows of the area, which tasks add up for the rows they hold
(see ``impute``). Draws come from a number of each row, so any task can repeat the sweeps for its
rows and gets the same values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd

#: Observed cases with the closest predictions, one of which gives its value.
DONORS = 5
SWEEPS = 5
RIDGE = 1e-5
#: Between sweeps, numbers stay within so many standard deviations; at last they are observed values.
_FARTHEST = 5.0


def _uniform(seeds: np.ndarray, *steps: int) -> np.ndarray:
    """Numbers between 0 and 1, one for each row's seed and the given steps (SplitMix64)."""
    h = seeds.astype(np.int64).view(np.uint64).copy()
    for step in steps:
        h += np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(31)
    return ((h >> np.uint64(11)).astype(float) + 0.5) / 2**53


def _pick(shares: np.ndarray, u: np.ndarray) -> np.ndarray:
    """A level for each row, drawn by the predicted shares."""
    bounds = np.clip(shares, 1e-6, None).cumsum(axis=1)
    return (bounds < (u * bounds[:, -1])[:, None]).sum(axis=1).clip(0, shares.shape[1] - 1)


@dataclass
class Equations:
    """``numbers`` have a mean and a standard deviation, ``levels`` are the labels of categories.

    Each sweep has the coefficients that gaps are drawn with, those that fit best, and in the last
    row the spread around them; a column of the matrix for each number and level.
    """

    numbers: dict[str, tuple[float, float]]
    levels: dict[str, list]
    sweeps: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.places, at = {}, 1  # the constant is first
        for name in (*self.numbers, *self.levels):
            size = len(self.levels.get(name, [0]))
            self.places[name] = slice(at, at + size)
            at += size
        self.width = at

    def encode(self, rows: pd.DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Rows as scaled numbers and marked levels, and the rows in which each column has a gap.
        Gaps start at the mean."""
        x, gaps = np.zeros((len(rows), self.width)), {}
        x[:, 0] = 1
        for name, (mean, deviation) in self.numbers.items():
            values = rows[name].astype(float).to_numpy()
            gaps[name] = np.flatnonzero(np.isnan(values))
            x[:, self.places[name].start] = np.where(np.isnan(values), 0, (values - mean) / (deviation or 1))
        for name, labels in self.levels.items():
            codes = pd.Categorical(rows[name], categories=labels).codes
            gaps[name], known = np.flatnonzero(codes < 0), np.flatnonzero(codes >= 0)
            x[known, self.places[name].start + codes[known].astype(int)] = 1
        return x, gaps

    def fill(self, x: np.ndarray, gaps: dict[str, np.ndarray], seeds: np.ndarray, sweeps: int) -> None:
        """Repeat the first ``sweeps`` sweeps on encoded rows, in place."""
        for sweep in range(sweeps):
            for i, (name, own) in enumerate(self.places.items()):
                if len(gaps[name]):
                    self._draw(x, gaps[name], seeds, sweep, i, name, own)

    def _draw(self, x: np.ndarray, at: np.ndarray, seeds: np.ndarray, sweep: int, i: int, name: str, own: slice) -> None:
        drawn, spread = self.sweeps[sweep][: self.width, own], self.sweeps[sweep][-1, own]
        predicted, u = x[at] @ drawn, _uniform(seeds[at], sweep, i, 0)
        if name in self.levels:
            x[at, own] = 0
            x[at, own.start + _pick(predicted, u)] = 1
        else:
            normal = np.sqrt(-2 * np.log(u)) * np.cos(2 * np.pi * _uniform(seeds[at], sweep, i, 1))
            x[at, own.start] = np.clip(predicted[:, 0] + spread * normal, -_FARTHEST, _FARTHEST)

    def cross_products(self, rows: pd.DataFrame, seeds: np.ndarray) -> np.ndarray:
        """After the sweeps so far, for each column: the sums over the rows in which it is observed."""
        x, gaps = self.encode(rows)
        self.fill(x, gaps, seeds, len(self.sweeps))
        every, out = x.T @ x, np.empty((len(self.places), self.width, self.width))
        for i, at in enumerate(gaps.values()):
            out[i] = every - x[at].T @ x[at] if 2 * len(at) < len(x) else (seen := np.delete(x, at, axis=0)).T @ seen
        return out

    def solve(self, sums: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """The next sweep's coefficients from the sums over all rows of the area."""
        if not np.isfinite(sums).all():
            raise ValueError("a column has values that are not finite")
        out = np.zeros((2 * self.width + 1, self.width))
        for (name, own), s in zip(self.places.items(), sums, strict=True):
            # The first level of a category follows from the others.
            left_out = {own.start + k for k in range(own.stop - own.start)} | {self.places[c].start for c in self.levels}
            use = np.array([k for k in range(self.width) if k not in left_out])
            xx, xy = s[np.ix_(use, use)], s[use, own]
            root = np.linalg.cholesky(xx + np.eye(len(use)) * RIDGE * max(1.0, np.trace(xx) / len(use)))
            best = drawn = np.linalg.solve(root.T, np.linalg.solve(root, xy))
            if name in self.numbers:
                rest = max(float(s[own.start, own.start] - 2 * best[:, 0] @ xy[:, 0] + best[:, 0] @ xx @ best[:, 0]), 0.0)
                spread = np.sqrt(rest / max(rng.chisquare(max(s[0, 0] - len(use), 1)), 1e-12))
                drawn = best + spread * np.linalg.solve(root.T, rng.standard_normal((len(use), 1)))
                out[-1, own] = spread
            out[use, own], out[self.width + use, own] = drawn, best
        return out

    def complete(self, rows: pd.DataFrame, seeds: np.ndarray, wanted: dict[str, np.ndarray]) -> pd.DataFrame:
        """The rows with the gaps filled that ``wanted`` marks. In the last sweep, a number is the
        value of one of the observed rows with the closest predictions."""
        x, gaps = self.encode(rows)
        last, out = len(self.sweeps) - 1, rows.copy()
        self.fill(x, gaps, seeds, last)
        for i, (name, own) in enumerate(self.places.items()):
            at = gaps[name]
            if not len(at):
                continue
            if name in self.levels:
                self._draw(x, at, seeds, last, i, name, own)
                values = np.array(self.levels[name], dtype=object)[x[at, own].argmax(axis=1)]
            else:
                givers = np.delete(np.arange(len(x)), at)
                best = self.sweeps[last][self.width : -1, own.start]
                predicted = np.round(x[givers] @ best, 9)  # equal ones in an order of their own
                order = np.lexsort([seeds[givers], predicted])
                chosen = givers[order][_nearest(predicted[order], x[at] @ self.sweeps[last][: self.width, own.start], _uniform(seeds[at], last, i, 0))]
                x[at, own.start], values = x[chosen, own.start], rows[name].to_numpy()[chosen]
            cells, fill = out[name].to_numpy(copy=True), wanted[name][at]
            cells[at[fill]] = values[fill]
            out[name] = cells
        return out


def _nearest(sorted_predictions: np.ndarray, targets: np.ndarray, u: np.ndarray) -> np.ndarray:
    """For each target, the place of one of the closest predictions."""
    n = len(sorted_predictions)
    k = min(DONORS, n)
    near = np.searchsorted(sorted_predictions, targets)[:, None] + np.arange(-k, k)
    apart = np.where((near >= 0) & (near < n), np.abs(sorted_predictions[near.clip(0, n - 1)] - targets[:, None]), np.inf)
    every = np.arange(len(targets))
    return near[every, np.argsort(apart, axis=1, kind="stable")[every, (u * k).astype(int)]]
