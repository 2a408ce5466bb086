"""Gradient-boosted regression trees for a yes-or-no question, in numpy.

Trees are grown level by level over binned features and kept as flat arrays, so a table of rows runs
through a tree in as many vector steps as it is deep.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES, DEPTH, RATE, BINS = 40, 4, 0.25, 32


class Trees(NamedTuple):
    """Split feature and border of each inner node, and value of each leaf, by tree."""

    start: float
    features: np.ndarray  # (trees, 2 ** depth - 1)
    borders: np.ndarray
    leaves: np.ndarray  # (trees, 2 ** depth)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of a yes for each row."""
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, borders, leaves in zip(self.features, self.borders, self.leaves):
            at = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(leaves)))):
                at = 2 * at + 1 + (rows[every, features[at]] > borders[at])
            out += leaves[at - len(borders)]
        return out


def fit_trees(rows: np.ndarray, answers: np.ndarray, weights: np.ndarray) -> Trees:
    """Train on rows of numbers with answers 0 or 1."""
    count, width = rows.shape
    borders = [np.unique(np.quantile(rows[:, f], np.arange(1, BINS) / BINS, method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(b, rows[:, f], "left") for f, b in enumerate(borders)], 1)
    cells = binned + np.arange(width) * BINS
    mean = float(np.clip(np.average(answers, weights=weights), 1e-3, 1 - 1e-3))
    start, inner = float(np.log(mean / (1 - mean))), 2**DEPTH - 1
    margin, found = np.full(count, start), []
    for _ in range(TREES):
        guess = 1 / (1 + np.exp(-margin))
        pull, bend = weights * (answers - guess), weights * guess * (1 - guess)
        feature, border, at = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(count, np.int64)
        for level in range(DEPTH):
            nodes, first = 2**level, 2**level - 1
            place = ((at - first)[:, None] * width * BINS + cells).ravel()
            pulls, bends = (np.bincount(place, np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2) for v in (pull, bend))
            all_pull, all_bend = pulls[:, :, -1:], bends[:, :, -1:]
            gain = pulls**2 / (bends + 1) + (all_pull - pulls) ** 2 / (all_bend - bends + 1) - all_pull**2 / (all_bend + 1)
            best = gain.reshape(nodes, -1).argmax(1)
            for node, cell in enumerate(best):
                f, b = divmod(int(cell), BINS)
                if b < len(borders[f]) and gain[node, f, b] > 1e-6:
                    feature[first + node], border[first + node] = f, borders[f][b]
            at = 2 * at + 1 + (rows[np.arange(count), feature[at]] > border[at])
        leaf = at - inner
        values = RATE * np.bincount(leaf, pull, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        margin += values[leaf]
        found.append((feature, border, values))
    return Trees(start, *(np.array(x) for x in zip(*found)))
