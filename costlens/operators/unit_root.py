"""Augmented Dickey-Fuller tests of many series at once.

The test regresses each change of a series on the level before it and on a
number of earlier changes, which take up what the changes have in common over
time.  That number is chosen per series by Akaike's criterion.  Series of equal
length are the rows of one matrix, and all their regressions are solved together
by orthogonalising one regressor after the other: the squared error falls by a
known amount with each, so a single pass rates every number of earlier changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A regressor of which less than this share is new adds nothing to those before it.
NEW_SHARE = 1e-9
#: Values of one matrix, at most.
MOST_VALUES = 1 << 20


def most_lags(points: int, constant: bool) -> int:
    """Largest number of earlier changes to try: Schwert's 12 (n / 100)^(1/4), if the series is long enough."""
    return max(0, min(int(np.ceil(12 * (points / 100) ** 0.25)), points // 2 - constant - 1))


def matrices(values: np.ndarray, size: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Series of equal length as the rows of matrices, with their numbers; `values` holds all series in turn."""
    first = np.cumsum(size) - size
    for n in np.unique(size[size >= least]):
        same = np.flatnonzero(size == n)
        for part in np.array_split(same, 1 + len(same) * n // MOST_VALUES):
            yield part, values[first[part][:, None] + np.arange(n)]


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def explained(y: np.ndarray, regressors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What each regressor, beyond those before it, explains of y and how large its new part is: (regressor, series)."""
    found: list[np.ndarray] = []
    sizes = []
    for x in regressors:
        new = x
        for _ in range(2):  # the second time removes what rounding left
            for q in found:
                new = new - dot(q, new)[:, None] * q
        size = np.sqrt(dot(new, new))
        size = np.where(size > NEW_SHARE * np.sqrt(dot(x, x)), size, 0.0)
        found.append(np.divide(new, size[:, None], out=np.zeros_like(new), where=size[:, None] > 0))
        sizes.append(size)
    return np.array([dot(q, y) for q in found]), np.array(sizes)


def regression(values: np.ndarray, lags: int, constant: bool) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Changes, the level before each, the `lags` changes before it, and a constant if there is one."""
    change = np.diff(values)
    n = change.shape[1] - lags
    earlier = [change[:, lags - k : lags - k + n] for k in range(1, lags + 1)]
    return change[:, lags:], values[:, lags:-1], earlier, [np.ones((len(values), n))] * constant


def unit_root(values: np.ndarray, constant: bool = True, lags: int | None = None) -> tuple[np.ndarray, ...]:
    """t-ratio, coefficient of the level, lags and points used of each row of `values`.

    All numbers of lags are compared over the same points; the one chosen is
    then fitted to all it can use.  A series without a single level to regress
    on, or fitted exactly, gets no t-ratio (NaN).
    """
    most = most_lags(values.shape[1], constant) if lags is None else lags
    chosen = np.full(len(values), most)
    if lags is None:
        y, level, earlier, ones = regression(values, most, constant)
        gain, _ = explained(y, [*ones, level, *earlier])
        left = dot(y, y) - np.cumsum(gain**2, axis=0)[constant:]
        floor = np.finfo(float).tiny + NEW_SHARE**2 * dot(y, y)
        n = y.shape[1]
        chosen = np.argmin(n * np.log(np.maximum(left, floor) / n) + 2 * np.arange(most + 1)[:, None], axis=0)
    t, gamma = np.full(len(values), np.nan), np.full(len(values), np.nan)
    for k in np.unique(chosen):
        rows = chosen == k
        y, level, earlier, ones = regression(values[rows], k, constant)
        gain, size = explained(y, [*ones, *earlier, level])
        total = dot(y, y)
        left = total - (gain**2).sum(axis=0)
        free = y.shape[1] - (size > 0).sum(axis=0)
        sound = (size[-1] > 0) & (left > 1e-12 * total) & (free > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            t[rows] = np.where(sound, gain[-1] / np.sqrt(left / free), np.nan)
            gamma[rows] = np.where(size[-1] > 0, gain[-1] / size[-1], np.nan)
    return t, gamma, chosen, values.shape[1] - 1 - chosen


def residuals(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """What a line on x leaves of y, row by row, rounded to 9 decimals; without a slope where x is flat."""
    x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
    spread = dot(x, x)
    slope = np.divide(dot(x, y), spread, out=np.zeros_like(spread), where=spread > 0)
    return np.round(y - slope[:, None] * x, 9)
