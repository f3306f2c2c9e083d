"""Shared interface for online learners: per-batch model versions and scoring against them."""

from collections.abc import Iterable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small

VECTOR = pa.list_(pa.float64())


class Learner(Protocol):
    """Online learner over points with a batch start time ``second`` and a ``training`` flag."""

    schema: pa.Schema
    """The schema of a model version, which must include ``second``."""

    def learn(
        self,
        points: DataFrame,
        previous: dict | None = None,
        workspace: str | None = None,
    ) -> Iterator[dict]:
        """Resume from the ``previous`` version and yield a model version for each non-empty batch, in order.

        ``workspace`` is a shared directory for intermediate files; it defaults to one under ``spark.checkpoint.dir``.
        """

    def predict(self, points: DataFrame) -> DataFrame:
        """Add predictions using each point's model version, read from the struct column ``model``."""


def create_model_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema
) -> DataFrame:
    """Create a single-partition DataFrame from locally computed models."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).coalesce(1)


def score(
    learner: Learner, points: DataFrame, versions: DataFrame, version_bytes: int
) -> DataFrame:
    """Score each point with its batch's model version. ``version_bytes`` is the total size of all versions."""
    models = versions.select("second", F.struct("*").alias("model"))
    return learner.predict(
        points.join(broadcast_if_small(models, version_bytes), "second")
    ).drop("model")
