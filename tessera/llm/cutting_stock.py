"""Fill bins of one size with items of few sizes: column generation for the cutting-stock problem."""

from __future__ import annotations

import numpy as np


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Item counts of the most valuable bin: an unbounded knapsack by dynamic programming."""
    worth = prices > 1e-12
    sizes_used, prices_used, rows = sizes[worth], prices[worth], np.flatnonzero(worth)
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    by_size = np.argsort(sizes_used)
    sizes_used, prices_used, rows = sizes_used[by_size], prices_used[by_size], rows[by_size]
    fitting = np.searchsorted(sizes_used, np.arange(capacity + 1), side="right").tolist()
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            values = best[room - sizes_used[:n]] + prices_used[:n]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], choice[room] = values[top], top
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[rows[choice[room]]] += 1
            room -= sizes_used[choice[room]]
    return pattern


def _greedy(sizes: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """A bin filled with the largest items that are left and fit."""
    pattern, room = np.zeros_like(left), capacity
    for i in np.argsort(-sizes):
        pattern[i] = min(left[i], room // sizes[i])
        room -= pattern[i] * sizes[i]
    return pattern


def solve(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns (item counts by size) and how often to use each, covering ``demand`` exactly with few bins.

    The linear program over patterns is solved by the revised simplex method.  Each
    round prices items with the dual values and lets the knapsack find the best new
    pattern, until the number of bins is within the share ``gap`` of a lower bound: that
    of the dual values, or the bins that all items would fill without any room left.  Uses are rounded
    down, and what is left over, less than one bin per size, is filled greedily.
    """
    sizes, left = np.asarray(sizes, np.int64), np.array(demand, np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / np.diag(basis)) if len(sizes) else np.zeros((0, 0))
    uses = inverse @ left
    filled = float(sizes @ left) / capacity
    for _ in range(40 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = _best_pattern(sizes, prices, capacity)
        value = float(prices @ pattern)
        if value <= 1 + gap or uses.sum() <= (1 + gap) * filled:
            break
        step = inverse @ pattern
        ratio = np.full(len(sizes), np.inf)
        ratio[step > 1e-9] = np.maximum(uses[step > 1e-9], 0) / step[step > 1e-9]
        out = int(ratio.argmin())
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        basis[:, out] = pattern
        uses = inverse @ left
    plan = []
    for pattern, n in zip(basis.T, np.floor(uses + 1e-6).astype(np.int64), strict=True):
        needed = pattern > 0
        n = min(n, (left[needed] // pattern[needed]).min()) if needed.any() else 0
        if n > 0:
            plan.append((pattern, int(n)))
            left -= n * pattern
    while left.any():
        pattern = _greedy(sizes, left, capacity)
        n = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, n))
        left -= n * pattern
    return plan
