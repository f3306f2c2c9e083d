"""Models trained on standardized data and stored together with their scaler statistics."""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import period_start
from millrace.learning.kmeans import KMeansModel, refit
from millrace.learning.regression import LinearModel, OnlineRegression
from millrace.learning.scaling import Scaler, feature_columns
from millrace.learning.seeding import init_centers
from millrace.learning.versions import VECTOR, create_model_df

_SCALER_COLUMNS = {"means": VECTOR, "deviations": VECTOR}


@dataclass(frozen=True)
class ScaledKMeans:
    """K-means on standardized features, so that a feature with a large scale cannot dominate the distance."""

    scaler: Scaler
    model: KMeansModel

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        size: int,
        k: int,
        tolerance: float = 1e-3,
        seed: int = 0,
    ) -> "ScaledKMeans":
        """Fit on ``features`` until no center moves by more than ``tolerance`` standard deviations.

        The points are scanned many times, so cache or materialize them first.
        """
        scaler = Scaler.fit(points, feature_columns(size))
        if scaler is None:
            return cls(
                Scaler([0.0] * size, [0.0] * size), KMeansModel.at(np.zeros((k, size)))
            )
        standardized = _standardize(points, scaler)
        model, _ = refit(
            standardized,
            init_centers(standardized, k, seed),
            passes=None,
            tolerance=tolerance,
        )
        return cls(scaler, model)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` to points whose ``features`` are in their original units."""
        assigned = self.model.assign(
            _standardize(points.withColumn("_original", F.col("features")), self.scaler)
        )
        return assigned.withColumn("features", F.col("_original")).drop(
            "_original", "squared_distance"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model and scaler statistics as a new single-row Parquet table."""
        schema = pa.schema(
            {**_SCALER_COLUMNS, "centers": pa.list_(VECTOR), "weights": VECTOR}
        )
        row = {
            **vars(self.scaler),
            "centers": self.model.centers.tolist(),
            "weights": self.model.weights.tolist(),
        }
        create_model_df(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledKMeans":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(
            Scaler(row.means, row.deviations), KMeansModel.at(row.centers, row.weights)
        )


@dataclass(frozen=True)
class ScaledRegression:
    """Online regression that standardizes raw values, on which gradient descent would otherwise diverge.

    The scaler covers ``(*features, label)``.
    """

    scaler: Scaler
    model: LinearModel

    @classmethod
    def fit(
        cls, points: DataFrame, learner: OnlineRegression
    ) -> "ScaledRegression | None":
        """Fit on ``(ts, label, features)`` batch by batch, in two passes. Return ``None`` for empty input."""
        columns = [*feature_columns(learner.size), F.col("label")]
        scaler = Scaler.fit(points, columns)
        if scaler is None:
            return None
        *features, label = scaler.standardize(columns)
        standardized = points.select(
            period_start("ts", learner.batch_seconds).alias("second"),
            F.lit(True).alias("training"),
            F.array(*features).alias("features"),
            label.alias("label"),
        )
        (final_version,) = deque(learner.learn(standardized), maxlen=1)
        return cls(
            scaler, LinearModel(final_version["weights"], final_version["intercept"])
        )

    def predict(self, points: DataFrame) -> DataFrame:
        """Add ``prediction``, in the label's units, to points with complete raw ``features``."""
        features = F.array(
            *self.scaler.standardize(feature_columns(len(self.model.weights)))
        )
        return points.withColumn(
            "prediction", self.scaler.restore(self.model.prediction(features), -1)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients and scaler statistics as a new single-row Parquet table."""
        schema = pa.schema(
            {**_SCALER_COLUMNS, "weights": VECTOR, "intercept": pa.float64()}
        )
        create_model_df(
            spark, [{**vars(self.scaler), **vars(self.model)}], schema
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledRegression":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        return cls(
            Scaler(row.means, row.deviations), LinearModel(row.weights, row.intercept)
        )


def _standardize(points: DataFrame, scaler: Scaler) -> DataFrame:
    features = scaler.standardize(
        feature_columns(len(scaler.means)), drop_constants=True
    )
    return points.withColumn("features", F.array(*features))
