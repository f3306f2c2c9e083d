"""Parse text lines into feature vectors and labeled points, dropping malformed or wrongly sized ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import vectors
from millrace.functions.evaluation import evaluate_once


def feature_points(lines: DataFrame, size: int) -> DataFrame:
    """Replace ``line``, a dense or sparse vector of ``size`` finite numbers, with ``features``."""
    parsed = lines.withColumn(
        "_parsed", evaluate_once(vectors.VECTOR.read(F.col("line")))
    )
    return _with_features(parsed.withColumn("_vector", F.col("_parsed.numbers")), size)


def labeled_points(lines: DataFrame, size: int) -> DataFrame:
    """Replace ``line``, a labeled point with ``size`` features, with ``label`` and ``features``."""
    parsed = lines.withColumn(
        "_parsed", evaluate_once(vectors.LABELED_POINT.read(F.col("line")))
    )
    numbers = F.col("_parsed.numbers")
    labeled = parsed.withColumns(
        {
            "label": F.get(numbers, 0),
            "_vector": F.slice(numbers, 2, F.array_size(numbers)),
        }
    )
    return _with_features(labeled.filter(vectors.is_finite(F.col("label"))), size)


def with_class_label(points: DataFrame) -> DataFrame:
    """Cast ``label`` to an integer class label, truncated toward zero and clamped to the 32-bit range."""
    clamped = F.least(F.greatest("label", F.lit(-(2.0**31))), F.lit(2.0**31 - 1))
    return points.withColumn("label", clamped.cast("int"))


def _with_features(parsed: DataFrame, size: int) -> DataFrame:
    vector = F.col("_vector")
    index_count = F.col("_parsed.index_count")
    features = F.when(index_count.isNull(), vector).otherwise(
        vectors.expand_sparse(vector, index_count, size)
    )
    points = parsed.withColumn("features", evaluate_once(features)).drop(
        "line", "_parsed", "_vector"
    )
    return points.filter(vectors.is_complete(F.col("features"), size))
