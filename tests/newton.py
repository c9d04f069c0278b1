"""Reference class-balanced, L2-regularised logistic regression using Newton's method in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd

from loanscope.functions.features import FEATURE_NAMES


class ExactLogistic:
    """Exact logistic fit to a feature table. The last of ``coefficients`` is the intercept."""

    def __init__(
        self, train_df: pd.DataFrame, c: float = 0.5, names=FEATURE_NAMES
    ) -> None:
        self._names = list(names)
        features = train_df[self._names].astype(float)
        self.center = features.mean()
        self.spread = features.std(ddof=0).where(features.nunique() > 1, 1)
        self._x = self._design(train_df)
        self._y = train_df.is_default.to_numpy()
        self._weights = c * len(train_df) / (2 * np.bincount(self._y)[self._y])
        penalty = np.diag([1.0] * len(names) + [0.0])
        self.coefficients = np.zeros(len(penalty))
        for _ in range(40):
            p = 1 / (1 + np.exp(-self._x @ self.coefficients))
            gradient = (
                self._x.T @ (self._weights * (p - self._y))
                + penalty @ self.coefficients
            )
            hessian = (self._x.T * (self._weights * p * (1 - p))) @ self._x + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient)
        assert np.abs(gradient).max() < 1e-6

    def objective(self, coefficients: np.ndarray) -> float:
        log_odds = self._x @ coefficients
        losses = np.logaddexp(0, log_odds) - self._y * log_odds
        return coefficients[:-1] @ coefficients[:-1] / 2 + self._weights @ losses

    def log_odds(self, df: pd.DataFrame) -> np.ndarray:
        return self._design(df) @ self.coefficients

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = (df[self._names] - self.center) / self.spread
        return scaled.assign(intercept=1.0).to_numpy(dtype=float)
