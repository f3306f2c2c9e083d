"""Plain Python reference implementations of the learning algorithms, used to verify the distributed versions."""

import math
from collections import defaultdict
from datetime import datetime, timezone
from statistics import fmean
from typing import NamedTuple

from millrace.plans.common_sql import points
from tests.compare import run_sql, to_tuples


class Point(NamedTuple):
    seq: int
    second: int
    label: float
    features: list[float]


def load(data_dir, table, size, labeled=True):
    rows = to_tuples(run_sql(f"SELECT * FROM {points(table, size, labeled)}", data_dir))
    return [
        Point(seq, math.floor(ts.timestamp()), label, features)
        for seq, ts, label, features in rows
    ]


def to_utc_datetime(epoch_second):
    return datetime.fromtimestamp(epoch_second, timezone.utc)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def squared_distance(a, b):
    return sum((x - y) * (x - y) for x, y in zip(a, b, strict=True))


def find_nearest_center(centers, features):
    return min(
        range(len(centers)),
        key=lambda cluster: squared_distance(features, centers[cluster]),
    )


def centroid(vectors):
    return [fmean(axis) for axis in zip(*vectors, strict=True)]


def within_cluster_sum_of_squares(clusters):
    """Return the sum of squared distances from each vector to its cluster centroid."""
    return sum(
        squared_distance(vector, mean)
        for cluster in clusters
        for mean in [centroid(cluster)]
        for vector in cluster
    )


def kmeans_step(centers, weights, vectors, decay=1.0):
    centers, weights = list(centers), [weight * decay for weight in weights]
    for cluster, members in group_by(
        vectors, lambda vector: find_nearest_center(centers, vector)
    ).items():
        prev_weight, weights[cluster] = weights[cluster], weights[cluster] + len(
            members
        )
        axes = zip(centers[cluster], *members, strict=True)
        centers[cluster] = [
            (prev_weight * center + math.fsum(values)) / weights[cluster]
            for center, *values in axes
        ]
    largest = weights.index(max(weights))
    smallest = weights.index(min(weights))
    if weights[smallest] < 1e-8 * weights[largest]:
        weights[largest] = weights[smallest] = (
            weights[largest] + weights[smallest]
        ) / 2
        centers[smallest] = [x - 1e-14 * max(abs(x), 1) for x in centers[largest]]
        centers[largest] = [x + 1e-14 * max(abs(x), 1) for x in centers[largest]]
    return centers, weights


def kmeans_history(training_points, centers, decay=1.0):
    batches = group_by(training_points, lambda point: point.second)
    weights = [0.0] * len(centers)
    history = {}
    for second in range(min(batches), max(batches) + 1):
        history[second] = centers, weights = kmeans_step(
            centers, weights, [p.features for p in batches[second]], decay
        )
    return history


def predict(theta, features):
    return sum(weight * x for weight, x in zip(theta, [*features, 1], strict=True))


def gradient_descent_history(training_points, warm_intercept=False):
    """Map each second to ``(batch size, theta, iterations)``, where theta is the weights followed by the intercept."""
    theta, history = [0.0] * len(training_points[0].features) + [1.0], {}
    for second, batch in sorted(
        group_by(training_points, lambda point: point.second).items()
    ):
        theta = theta if warm_intercept else [*theta[:-1], 1.0]
        for step in range(1, 51):
            gradient = centroid(
                [
                    [
                        (predict(theta, p.features) - p.label) * x
                        for x in [*p.features, 1]
                    ]
                    for p in batch
                ]
            )
            prev_theta, theta = theta, [
                t - 0.1 / math.sqrt(step) * g
                for t, g in zip(theta, gradient, strict=True)
            ]
            if step >= 2 and math.dist(prev_theta, theta) < 0.001 * max(
                1, math.hypot(*theta)
            ):
                break
        history[second] = len(batch), theta, step
    return history


def as_of(history, second, default):
    return history.get(
        max((ts for ts in history if ts <= second), default=None), default
    )
