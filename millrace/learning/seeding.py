"""K-means center initialization that is robust to outliers and poor random starts."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.kmeans import KMeansModel

_CLIP_LIMIT = 4.0
_NUM_INIT_RUNS = 4


def init_centers(standardized: DataFrame, k: int, seed: int = 0) -> KMeansModel:
    """Return the best of several k-means|| runs over all points and features, with centers in ascending order.

    K-means|| favours distant points, so values are first clipped to four standard deviations; otherwise single
    outliers would each get their own center. With fewer than ``k`` distinct points, centers repeat.
    """
    clipped = F.transform(
        "features",
        lambda x: F.least(F.greatest(x, F.lit(-_CLIP_LIMIT)), F.lit(_CLIP_LIMIT)),
    )
    points = standardized.select(clipped.alias("features"))
    # Spark's k-means needs at least two clusters, and as many distinct points.
    maybe_degenerate = (
        k == 1 or points.agg(F.approx_count_distinct("features")).first()[0] <= 2 * k
    )
    centers = (
        [point.features for point in points.distinct().take(k + 1)]
        if maybe_degenerate
        else []
    )
    if not maybe_degenerate or len(centers) > k > 1:
        centers = _fit_best_centers(points, k, seed)
    centers = np.unique(centers, axis=0)
    return KMeansModel.at(centers[np.arange(k) % len(centers)])


def _fit_best_centers(points: DataFrame, k: int, seed: int) -> list[np.ndarray]:
    models = [
        KMeans(k=k, seed=seed * _NUM_INIT_RUNS + run).fit(points)
        for run in range(_NUM_INIT_RUNS)
    ]
    # Break near-ties by taking the first run, so that rounding error cannot change the choice.
    min_cost = min(model.summary.trainingCost for model in models)
    return next(
        model for model in models if model.summary.trainingCost <= min_cost * (1 + 1e-9)
    ).clusterCenters()
