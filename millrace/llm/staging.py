"""Staging tables for the intermediate results of multi-pass operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace import session
from millrace.files import Location

# Writes a DataFrame to a new table named after the given label and returns that table.
Stage = Callable[[DataFrame, str], DataFrame]


def low_resource_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply Spark settings that reduce executor disk and memory usage."""
    settings = {
        # Otherwise shuffle files remain until garbage collection, so disk usage accumulates across passes.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return session.with_settings(spark, settings)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared storage and read it back, so the result survives executor loss."""
    with low_resource_settings(df.sparkSession):
        return session.staged(df, label)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``materialize`` for large temporary tables, which are deleted when the block exits."""
    temp_dir = Location(spark, session.make_scratch_path(spark, "passing")).draft()

    def stage(df: DataFrame, label: str) -> DataFrame:
        with low_resource_settings(spark):
            return session.write_and_reload(
                df, (temp_dir.location / f"{label}-{uuid.uuid4().hex}").path
            )

    try:
        yield stage
    finally:
        temp_dir.delete()
