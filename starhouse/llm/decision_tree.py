"""A binary decision tree grown on a small table by Gini impurity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class DecisionTree:
    """A leaf holds ``keep``; an inner node sends rows with ``feature`` at most ``threshold`` to ``low``."""

    keep: bool
    feature: int = -1
    threshold: float = 0.0
    low: DecisionTree | None = None
    high: DecisionTree | None = None

    @classmethod
    def grow(cls, rows: np.ndarray, labels: np.ndarray, max_depth: int = 8) -> DecisionTree:
        """Split until a node is pure; equally good splits go to the earlier feature and lower threshold."""
        keep = bool(labels.mean() >= 0.5) if len(labels) else False
        if max_depth == 0 or len(labels) == 0 or labels.all() or not labels.any():
            return cls(keep)
        best = (np.inf, -1, 0.0)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= threshold
                impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
                if impurity < best[0] - 1e-12:
                    best = (impurity, feature, float(threshold))
        if best[1] < 0:
            return cls(keep)
        low = rows[:, best[1]] <= best[2]
        return cls(keep, best[1], best[2], cls.grow(rows[low], labels[low], max_depth - 1),
                   cls.grow(rows[~low], labels[~low], max_depth - 1))

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Whether to keep each row."""
        if self.low is None or self.high is None:
            return np.full(len(rows), self.keep)
        low = rows[:, self.feature] <= self.threshold
        out = np.empty(len(rows), dtype=bool)
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out
