"""K-means: cluster assignment, online mini-batch updates, and full-table refitting."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning import distances
from millrace.learning.versions import VECTOR
from millrace.operators.batching import separated

# A cluster is dying if its weight falls below this fraction of the largest weight. It is reinitialized
# by splitting the largest cluster, offsetting the two new centers by this relative distance.
DYING_CLUSTER_RATIO = 1e-8
SPLIT_DISTANCE = 1e-14


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """Cluster ``centers`` of shape (k, d) and their ``weights``, the number of points each represents."""

    centers: np.ndarray
    weights: np.ndarray

    @classmethod
    def at(
        cls, centers: Sequence[Sequence[float]], weights: Sequence[float] | None = None
    ) -> "KMeansModel":
        """Create a model from the given centers. Weights default to zero."""
        centers = np.array(centers, dtype=float)
        weights = (
            np.zeros(len(centers))
            if weights is None
            else np.array(weights, dtype=float)
        )
        if centers.ndim != 2 or not centers.size or weights.shape != (len(centers),):
            raise ValueError(
                "expected one or more centers of equal size, and one weight for each"
            )
        return cls(centers, weights)

    @classmethod
    def random(cls, k: int, num_features: int, seed: int = 0) -> "KMeansModel":
        """Create a model with ``k`` zero-weight centers drawn from the standard normal distribution."""
        return cls.at(np.random.default_rng(seed).standard_normal((k, num_features)))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``squared_distance`` for the nearest center."""
        return distances.assign_fixed(points, self.centers)

    def tally(self, points: DataFrame) -> "Tally":
        """Assign the points and aggregate per-cluster statistics in one distributed pass."""
        k, num_features = self.centers.shape
        sums_sql = ", ".join(f"sum(features[{axis}])" for axis in range(num_features))
        stats_expr = F.expr(
            f"struct(count(*), array({sums_sql}), sum(squared_distance))"
        )
        stats = Tally.empty(k, num_features)
        for cluster_id, totals in (
            self.assign(points).groupBy("cluster_id").agg(stats_expr).collect()
        ):
            (
                stats.counts[cluster_id],
                stats.sums[cluster_id],
                stats.errors[cluster_id],
            ) = totals
        return stats

    def learn(self, points: DataFrame | None, decay: float = 1.0) -> "KMeansModel":
        """Return the model updated with one batch (``None`` if empty). ``decay`` discounts the existing weights."""
        stats = (
            Tally.empty(*self.centers.shape) if points is None else self.tally(points)
        )
        return (
            KMeansModel(self.centers, self.weights * decay).absorbed(stats)._revived()
        )

    def absorbed(self, stats: "Tally") -> "KMeansModel":
        """Return a model with each center moved to the weighted mean of itself and its assigned points, if any."""
        centers = self.centers.copy()
        weights = self.weights + stats.counts
        non_empty = stats.counts > 0
        centers[non_empty] = (self.centers * self.weights[:, None] + stats.sums)[
            non_empty
        ] / weights[non_empty, None]
        return KMeansModel(centers, weights)

    def describe(self, spark: SparkSession, **metrics: np.ndarray) -> DataFrame:
        """Return one row per cluster: ``cluster_id``, ``center``, and the given metrics (``weight`` by default)."""
        clusters = {
            "cluster_id": np.arange(len(self.centers), dtype=np.int32),
            "center": self.centers.tolist(),
        }
        return spark.createDataFrame(
            pa.table({**clusters, **(metrics or {"weight": self.weights})})
        )

    def _revived(self) -> "KMeansModel":
        largest = self.weights.argmax()
        smallest = self.weights.argmin()
        if self.weights[smallest] >= DYING_CLUSTER_RATIO * self.weights[largest]:
            return self
        centers = self.centers.copy()
        weights = self.weights.copy()
        pair = [largest, smallest]
        offset = SPLIT_DISTANCE * np.maximum(np.abs(centers[largest]), 1.0)
        centers[pair] = centers[largest] + [offset, -offset]
        weights[pair] = weights[pair].mean()
        return KMeansModel(centers, weights)


@dataclass(frozen=True, eq=False)
class Tally:
    """Per-cluster statistics: point count, feature sums and sum of squared distances to the center."""

    counts: np.ndarray
    sums: np.ndarray
    errors: np.ndarray

    @classmethod
    def empty(cls, k: int, num_features: int) -> "Tally":
        """Create zero-initialized statistics for ``k`` clusters."""
        return cls(
            np.zeros(k, dtype=np.int64), np.zeros((k, num_features)), np.zeros(k)
        )


@dataclass(frozen=True)
class OnlineKMeans:
    """Online k-means that updates the centers once per batch of ``batch_seconds``.

    Once training has started, batches without training points also update the model: weights decay and a
    dying cluster is reinitialized. A version is valid from ``second`` through ``last_second``, inclusive.
    """

    initial: KMeansModel
    decay: float = 1.0
    batch_seconds: int = 1

    schema = pa.schema(
        {
            "second": pa.int64(),
            "last_second": pa.int64(),
            "trained": pa.bool_(),
            "centers": pa.list_(VECTOR),
            "weights": VECTOR,
        }
    )

    def __post_init__(self) -> None:
        if not 0 <= self.decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, got {self.decay}")

    def learn(
        self,
        points: DataFrame,
        previous: dict | None = None,
        workspace: str | None = None,
    ) -> Iterator[dict]:
        """Train on ``points`` and yield model versions. Each training batch runs one Spark job over its own points."""
        batches = sorted(points.groupBy("second").agg(F.max("training")).collect())
        train_df = points.filter("training").select("second", "features")
        with separated(
            train_df,
            [second for second, has_training in batches if has_training],
            workspace,
        ) as get_batch:
            yield from self._versions(batches, get_batch, previous)

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``squared_distance`` for the nearest center in each point's model version."""
        return distances.assign_per_row(
            points, "model.centers", self.initial.centers.shape
        )

    def model(self, version: dict | None = None) -> KMeansModel:
        """Return the model stored in ``version``, or the initial model if none is given."""
        return (
            KMeansModel.at(version["centers"], version["weights"])
            if version
            else self.initial
        )

    def history(self, versions: DataFrame) -> DataFrame:
        """Return ``(batch_time, cluster_id, center, weight)`` for every batch that the versions cover."""
        batch_starts = F.sequence("second", "last_second", F.lit(self.batch_seconds))
        batches = versions.withColumn("second", F.explode(batch_starts))
        clusters = batches.select(
            "*", F.posexplode("centers").alias("cluster_id", "center")
        )
        weight = F.get("weights", F.col("cluster_id")).alias("weight")
        return clusters.select(
            F.timestamp_seconds("second").alias("batch_time"),
            "cluster_id",
            "center",
            weight,
        )

    def _versions(
        self,
        batches: Sequence[tuple[int, bool]],
        get_batch: Callable[[int], DataFrame],
        previous: dict | None,
    ) -> Iterator[dict]:
        model = self.model(previous)
        interval = self.batch_seconds
        trained = bool(previous and previous["trained"])
        next_second = previous["last_second"] + interval if trained else None
        for second, has_training in batches:
            for idle_second in range(next_second, second, interval) if trained else ():
                previous_model = model
                model = model.learn(None, self.decay)
                converged = np.array_equal(previous_model.weights, model.weights)
                yield self._version(
                    model,
                    idle_second,
                    second - interval if converged else idle_second,
                    trained,
                )
                if converged:
                    break
            trained |= has_training
            if trained:
                model = model.learn(
                    get_batch(second) if has_training else None, self.decay
                )
            next_second = second + interval
            yield self._version(model, second, second, trained)

    def _version(
        self, model: KMeansModel, first_second: int, last_second: int, trained: bool
    ) -> dict:
        values = (
            first_second,
            last_second,
            trained,
            model.centers.tolist(),
            model.weights.tolist(),
        )
        return dict(zip(self.schema.names, values, strict=True))


def refit(
    points: DataFrame,
    initial_model: KMeansModel,
    passes: int | None = 20,
    tolerance: float = 0.0,
) -> tuple[KMeansModel, Tally]:
    """Run Lloyd's algorithm over all points and return the final model with its per-cluster statistics.

    Stops after ``passes`` iterations, if given, or once no coordinate moves by more than ``tolerance``.
    Every iteration scans ``points``, so cache or materialize them first.
    """
    model = initial_model
    stats = initial_model.tally(points)
    for _ in count() if passes is None else range(passes):
        updated_model = KMeansModel.at(model.centers).absorbed(stats)
        # Floating-point sums can differ in their last bits depending on merge order.
        if np.allclose(
            updated_model.centers, model.centers, 1e-14, tolerance, equal_nan=True
        ):
            break
        model = updated_model
        stats = updated_model.tally(points)
    return KMeansModel.at(model.centers, stats.counts), stats
