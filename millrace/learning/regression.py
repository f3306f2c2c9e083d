"""Linear regression, by per-batch gradient descent or by exact least squares.

Under squared error, a batch's means and covariances are sufficient statistics for both methods.
One aggregation computes them for all batches at once, so gradient descent never rescans the data.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.vectors import dot, is_complete
from millrace.learning.scaling import feature_columns
from millrace.learning.versions import VECTOR


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts ``dot(weights, features) + intercept``."""

    weights: Sequence[float]
    intercept: float = 0.0

    def prediction(self, features: Column) -> Column:
        """Return the prediction, or null unless ``features`` has one finite number per weight."""
        num_features = len(self.weights)
        weights = F.lit([float(weight) for weight in self.weights])
        return F.when(
            is_complete(features, num_features),
            dot(features, weights, num_features) + self.intercept,
        )


@dataclass(frozen=True, eq=False)
class Moments:
    """Count, mean, covariance, minimum and maximum of a set of ``(*features, label)`` vectors."""

    points: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments, avoiding the catastrophic cancellation of raw sums."""
        count = self.points + other.points
        w_self = self.points / count
        w_other = other.points / count
        delta = other.mean - self.mean
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        mins = np.minimum(self.low, other.low)
        maxs = np.maximum(self.high, other.high)
        return Moments(count, self.mean + w_other * delta, covariance, mins, maxs)


def batch_moments(
    points: DataFrame, num_features: int
) -> Iterator[tuple[int, Moments | None]]:
    """Yield each batch's ``second`` and the moments of its training points (``None`` if it has none), in time order."""
    values = [
        F.when(F.col("training"), value)
        for value in (*feature_columns(num_features), F.col("label"))
    ]
    upper_indices = np.triu_indices(num_features + 1)
    batches = points.groupBy("second").agg(
        F.count_if("training"),
        F.array(
            *(
                F.covar_pop(values[i], values[j])
                for i, j in zip(*upper_indices, strict=True)
            )
        ),
        *(F.array(*map(agg_func, values)) for agg_func in (F.avg, F.min, F.max)),
    )
    for second, count, upper_values, mean, mins, maxs in sorted(
        batches.collect(), key=lambda batch: batch.second
    ):
        covariance = np.empty((num_features + 1, num_features + 1))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_values
        yield second, (
            Moments(count, np.array(mean), covariance, np.array(mins), np.array(maxs))
            if count
            else None
        )


@dataclass(frozen=True)
class OnlineRegression:
    """Online linear regression over ``size`` features that runs gradient descent on every batch.

    Iteration i applies the mean gradient with learning rate ``step / sqrt(i)``, so features and labels
    should have roughly unit scale. The weights carry over between batches. The intercept is initialized
    to 1 for every batch, or only for the first with ``warm_intercept``; without ``fit_intercept`` it stays 0.
    Before any training, every prediction is 0.
    """

    size: int = 1
    step: float = 0.1
    iterations: int = 50
    tolerance: float = 0.001
    fit_intercept: bool = True
    warm_intercept: bool = False
    batch_seconds: int = 1

    schema = pa.schema(
        {
            "second": pa.int64(),
            "trained": pa.bool_(),
            "points": pa.int64(),
            "weights": VECTOR,
            "intercept": pa.float64(),
            "iterations": pa.int32(),
        }
    )

    def __post_init__(self) -> None:
        if self.size < 1 or self.iterations < 1 or self.step <= 0:
            raise ValueError("size, iterations and step must be positive")

    def learn(
        self,
        points: DataFrame,
        previous: dict | None = None,
        workspace: str | None = None,
    ) -> Iterator[dict]:
        """Yield one model version per batch. Batches without training points leave the model unchanged."""
        version = previous or {
            "trained": False,
            "weights": [0.0] * self.size,
            "intercept": 0.0,
        }
        for second, moments in batch_moments(points, self.size):
            version = {**version, "second": second, "points": 0, "iterations": 0}
            if moments:
                reuse_intercept = self.warm_intercept and version["trained"]
                intercept = (
                    version["intercept"]
                    if reuse_intercept
                    else float(self.fit_intercept)
                )
                model, num_iterations = self.descend(
                    LinearModel(version["weights"], intercept), moments
                )
                version.update(
                    vars(model),
                    trained=True,
                    points=moments.points,
                    iterations=num_iterations,
                )
            yield version

    def descend(
        self, initial_model: LinearModel, moments: Moments
    ) -> tuple[LinearModel, int]:
        """Run gradient descent on one batch and return the updated model and the number of iterations."""
        theta = np.append(initial_model.weights, initial_model.intercept)
        for iteration in range(1, self.iterations + 1):
            # A point's error is the dot product of these coefficients and (*features, label), plus the intercept.
            error_coeffs = np.append(theta[:-1], -1.0)
            mean_error = moments.mean @ error_coeffs + theta[-1]
            gradient = (
                moments.covariance[:-1] @ error_coeffs + moments.mean[:-1] * mean_error
            )
            update = (
                self.step
                / math.sqrt(iteration)
                * np.append(gradient, mean_error if self.fit_intercept else 0.0)
            )
            theta = theta - update
            if iteration > 1 and np.linalg.norm(update) < self.tolerance * max(
                1.0, np.linalg.norm(theta)
            ):
                break
        return LinearModel(theta[:-1].tolist(), float(theta[-1])), iteration

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``prediction`` using each point's model version."""
        return _predict(points, self.size)


@dataclass(frozen=True)
class LeastSquares:
    """Exact least-squares fit over all points so far, the optimum that gradient descent approximates.

    The fit is null while the solution is not unique. ``r_squared`` is also null while all labels are equal.
    """

    size: int = 1
    batch_seconds: int = 1

    schema = pa.schema(
        {
            "second": pa.int64(),
            "weights": VECTOR,
            "intercept": pa.float64(),
            "r_squared": pa.float64(),
            "points": pa.int64(),
            "mean": VECTOR,
            "covariance": pa.list_(VECTOR),
            "low": VECTOR,
            "high": VECTOR,
        }
    )

    def learn(
        self,
        points: DataFrame,
        previous: dict | None = None,
        workspace: str | None = None,
    ) -> Iterator[dict]:
        """Yield one model version per batch, with the fit and the cumulative moments needed to resume."""
        array_fields = ("mean", "covariance", "low", "high")
        totals = None
        if previous and previous["points"]:
            totals = Moments(
                previous["points"], *(np.array(previous[name]) for name in array_fields)
            )
        for second, moments in batch_moments(points, self.size):
            totals = totals.merged(moments) if totals and moments else totals or moments
            version = {"second": second, "points": totals.points if totals else 0}
            if totals:
                version.update(
                    {name: getattr(totals, name).tolist() for name in array_fields},
                    **self._solve(totals),
                )
            yield version

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``prediction`` using each point's model version."""
        return _predict(points, self.size)

    def _solve(self, moments: Moments) -> dict:
        stddevs = np.sqrt(moments.covariance.diagonal())
        has_variance = (
            (moments.low < moments.high) & (stddevs > 0) & np.isfinite(stddevs)
        )
        if not has_variance[:-1].all():
            return {}
        scale = stddevs[:-1]
        label_covariance = moments.covariance[:-1, -1]
        correlation = moments.covariance[:-1, :-1] / np.outer(scale, scale)
        if np.linalg.matrix_rank(correlation, tol=1e-12) < self.size:
            return {}
        weights = np.linalg.solve(correlation, label_covariance / scale) / scale
        return {
            "weights": weights.tolist(),
            "intercept": moments.mean[-1] - weights @ moments.mean[:-1],
            "r_squared": (
                weights @ label_covariance / moments.covariance[-1, -1]
                if has_variance[-1]
                else None
            ),
        }


def _predict(points: DataFrame, num_features: int) -> DataFrame:
    weighted_sum = dot(F.col("features"), F.col("model.weights"), num_features)
    return points.withColumn("prediction", weighted_sum + F.col("model.intercept"))
