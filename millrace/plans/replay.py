"""One-off replays of streaming jobs over stored tables, with the same console output as a live run."""

from pyspark.sql import SparkSession

from millrace.session import make_scratch_path
from millrace.streaming.run import Run


def backfill(spark: SparkSession, name: str) -> Run:
    """Create a run that treats its input as bounded and finalizes every window."""
    return Run.backfill(make_scratch_path(spark, name))


def catch_up(spark: SparkSession, name: str) -> Run:
    """Create a run that processes all available input, then stops without finalizing open windows."""
    return Run.catch_up(make_scratch_path(spark, name))
