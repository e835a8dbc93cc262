"""Regularised quadratic discriminant analysis for two classes (Friedman, 1989)."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for one class: the count, sum and sum of outer products of its feature vectors."""

    count: int
    total: np.ndarray
    products: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.count

    @property
    def scatter(self) -> np.ndarray:
        return self.products - np.outer(self.total, self.mean)


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution whose covariance is factorised once and reused for scoring."""

    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.cholesky)

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log density, up to an additive constant.

        ``einsum`` sums in a fixed order, so a row's result does not depend on the other rows in the batch.
        """
        squared_distances = np.square(
            np.einsum("ij,kj->ik", features - self.mean, self._whitening)
        ).sum(axis=1)
        return -squared_distances / 2 - np.log(np.diag(self.cholesky)).sum()


@dataclass(frozen=True)
class QuadraticDiscriminant:
    prior_log_odds: float
    negative: Gaussian | None = None
    positive: Gaussian | None = None

    @classmethod
    def fit(
        cls, negative: Moments, positive: Moments, pooling: float, shrinkage: float
    ) -> Self:
        """Fit the model from per-class moments.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards its diagonal by
        ``shrinkage``. If either class is empty, only the smoothed class prior is fitted.
        """
        prior = float(np.log((positive.count + 1) / (negative.count + 1)))
        if not (negative.count and positive.count):
            return cls(prior)
        pooled = (negative.scatter + positive.scatter) / (
            negative.count + positive.count
        )

        def fit_gaussian(moments: Moments) -> Gaussian:
            blended = (1 - pooling) * moments.scatter / moments.count + pooling * pooled
            covariance = (1 - shrinkage) * blended + np.diag(
                shrinkage * np.diag(blended) + _MIN_VARIANCE
            )
            return Gaussian(moments.mean, np.linalg.cholesky(covariance))

        return cls(prior, fit_gaussian(negative), fit_gaussian(positive))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability that each row belongs to the positive class."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.negative and self.positive:
            log_odds += self.positive.log_density(features) - self.negative.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))
