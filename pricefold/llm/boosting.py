"""Small gradient-boosted trees for a yes-or-no target, with calibrated output."""

from __future__ import annotations

import numpy as np


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BoostedTrees:
    """Trees of a fixed depth fitted to the gradient of the logistic loss.

    Every level of a tree tests one feature against one value (the same in all
    its nodes), so a tree is a table with one entry per pattern of answers.
    """

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, cuts: int = 16):
        self.trees, self.depth, self.rate, self.cuts = trees, depth, rate, cuts
        self.fitted: list[tuple[list[tuple[int, float]], np.ndarray]] = []
        self.scale, self.shift = 1.0, 0.0

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit trees on the even rows and calibrate on the odd ones."""
        own, rest = slice(0, None, 2), slice(1, None, 2)
        self.grow(x[own], y[own])
        margin = self.margin(x[rest])
        for _ in range(200):
            error = logistic(self.scale * margin + self.shift) - y[rest]
            self.scale -= 0.05 * float(np.mean(error * margin))
            self.shift -= 0.05 * float(np.mean(error))
        return self

    def grow(self, x: np.ndarray, y: np.ndarray) -> None:
        tests = [
            (f, float(cut))
            for f in range(x.shape[1])
            for cut in np.unique(np.quantile(x[:, f], np.linspace(0, 1, self.cuts + 1)[:-1]))
        ]
        answers = np.stack([x[:, f] > cut for f, cut in tests])
        total = np.zeros(len(y))
        for _ in range(self.trees):
            chance = logistic(total)
            gradient, weight = y - chance, chance * (1 - chance)
            node, chosen = np.zeros(len(y), int), []
            for _ in range(self.depth):
                gains = [self.gain(2 * node + answer, gradient, weight) for answer in answers]
                best = int(np.argmax(gains))
                chosen.append(tests[best])
                node = 2 * node + answers[best]
            size = 2**self.depth
            step = np.bincount(node, gradient, size) / (np.bincount(node, weight, size) + 1)
            self.fitted.append((chosen, self.rate * step))
            total += self.rate * step[node]

    @staticmethod
    def gain(node: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> float:
        return float(np.sum(np.bincount(node, gradient) ** 2 / (np.bincount(node, weight) + 1)))

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for tests, values in self.fitted:
            node = np.zeros(len(x), int)
            for feature, cut in tests:
                node = 2 * node + (x[:, feature] > cut)
            total += values[node]
        return total

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of a yes for each row."""
        return logistic(self.scale * self.margin(x) + self.shift)
