"""Nearest-center assignment. Both public functions add ``cluster_id`` and ``squared_distance``.

Ties go to the lowest cluster ID. Differences are squared directly, because the usual dot-product
expansion is too imprecise to distinguish the centers of a newly split cluster. For the same reason,
every implementation sums the squares in the same order, from the first feature to the last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.evaluation import evaluate_once
from millrace.functions.vectors import MAX_UNROLLED_TERMS


def assign_fixed(points: DataFrame, centers: np.ndarray) -> DataFrame:
    """Assign each point to the nearest of the shared ``(k, d)`` centers, using NumPy if too large for codegen."""
    if centers.size > MAX_UNROLLED_TERMS:
        return _with_nearest_cluster(points, _numpy_distances(centers))
    sql_rows = (
        ", ".join(f"double('{value!r}')" for value in center)
        for center in centers.tolist()
    )
    centers_literal = F.expr(f"array({', '.join(f'array({row})' for row in sql_rows)})")
    # Passing the centers as a column keeps them out of the generated code, so later passes can reuse that code.
    return assign_per_row(
        points.withColumn("_centers", evaluate_once(centers_literal)),
        "_centers",
        centers.shape,
    ).drop("_centers")


def assign_per_row(
    points: DataFrame, centers_col: str, shape: tuple[int, int]
) -> DataFrame:
    """Assign each point to the nearest of the ``(k, d)`` centers in its row's ``centers_col`` column."""
    k, num_features = shape
    if k * num_features > MAX_UNROLLED_TERMS:
        distance_sql = "aggregate(zip_with(features, center, (x, c) -> x - c), 0D, (total, gap) -> total + gap * gap)"
        return _with_nearest_cluster(
            points, F.expr(f"transform({centers_col}, center -> {distance_sql})")
        )
    diffs = [
        [
            f"(features[{axis}] - {centers_col}[{cluster}][{axis}])"
            for axis in range(num_features)
        ]
        for cluster in range(k)
    ]
    distance_exprs = (
        " + ".join(f"{diff} * {diff}" for diff in center_diffs)
        for center_diffs in diffs
    )
    return _with_nearest_cluster(points, F.expr(f"array({', '.join(distance_exprs)})"))


def _numpy_distances(centers: np.ndarray) -> Column:
    @F.arrow_udf("array<double>")
    def squared_distances(features: pa.Array) -> pa.Array:
        points = features.flatten().to_numpy().reshape(len(features), centers.shape[1])
        sum_squares = np.zeros((len(points), len(centers)))
        for point_coords, center_coords in zip(points.T, centers.T, strict=True):
            sum_squares += np.square(point_coords[:, None] - center_coords)
        return pa.FixedSizeListArray.from_arrays(
            sum_squares.ravel(), len(centers)
        ).cast(pa.list_(pa.float64()))

    return squared_distances("features")


def _with_nearest_cluster(points: DataFrame, squared_distances: Column) -> DataFrame:
    return points.withColumn("_distances", squared_distances).select(
        *points.columns,
        F.expr(
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_id"
        ),
        F.expr("array_min(_distances) AS squared_distance"),
    )
