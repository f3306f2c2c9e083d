"""Read a table batch by batch without a full scan for each batch."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.files import Location
from millrace.session import make_scratch_path


def collect_batch_starts(rows: DataFrame) -> list[int]:
    """Collect the distinct ``second`` values in ascending order. The result grows with time span, not row count."""
    return sorted(second for (second,) in rows.select("second").distinct().collect())


@contextmanager
def separated(
    rows: DataFrame, starts: Sequence[int], workspace: str | None = None
) -> Iterator[Callable[[int], DataFrame]]:
    """Yield a function, valid within the context, that reads the rows whose ``second`` is a given value in ``starts``.

    Multiple batches are first staged under ``workspace``, partitioned by ``second``, so each reads only its own files.
    """
    if len(starts) <= 1:
        yield lambda start: rows.filter(F.col("second") == start).drop("second")
        return
    spark = rows.sparkSession
    schema = rows.drop("second").schema
    staging_dir = Location(
        spark, workspace or make_scratch_path(spark, "batches")
    ).draft()
    try:
        rows.hint("rebalance", "second").write.partitionBy("second").parquet(
            staging_dir.location.path
        )
        yield lambda start: spark.read.schema(schema).parquet(
            (staging_dir.location / f"second={start}").path
        )
    finally:
        staging_dir.delete()
