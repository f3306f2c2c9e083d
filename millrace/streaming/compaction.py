"""Compaction of an archive's many small JSON directories into one Parquet table partitioned by hour."""

from collections import Counter
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import Location
from millrace.functions.time import HOUR, floor_to
from millrace.streaming.archive import BATCH_START, Archive

_HOUR_COLUMN = "hour_start"


class CountMismatchError(RuntimeError):
    """Raised when an hourly partition's record count differs from its source line count."""


class HourlyTable:
    """A table of records and their ``batch_time``, partitioned as ``hour_start=<epoch second>/part=<n>``.

    An hour usually has one part. Batches archived after that hour was compacted add another.
    """

    def __init__(self, spark: SparkSession, root: str, record_schema: str):
        self._spark = spark
        self._root = Location(spark, root)
        self._record_schema = record_schema

    def compact(
        self, archive: Archive, hours: Collection[int] | None = None
    ) -> dict[int, int]:
        """Add missing batches for the given hours (all by default) and return the record count per hour.

        Nothing is published unless the record count matches the source line count for every one of
        these hours. Compaction is idempotent and does not modify the archive.
        """
        batch_starts = [
            start
            for start in archive.starts()
            if hours is None or floor_to(start, HOUR) in hours
        ]
        hour_col = floor_to(F.col(BATCH_START), HOUR).alias(_HOUR_COLUMN)
        expected_counts = Counter(
            dict(archive.lines(batch_starts).groupBy(hour_col).count().collect())
        )
        existing_counts = self._records_per_batch(self._root, expected_counts)

        missing_df = archive.read(
            self._record_schema,
            [start for start in batch_starts if start not in existing_counts],
            mode="FAILFAST",
        )
        records_df = missing_df.select(
            F.timestamp_seconds(BATCH_START).alias("batch_time"), "*", hour_col
        ).drop(BATCH_START)
        staging = self._root.draft()
        try:
            sorted_df = records_df.hint("rebalance", _HOUR_COLUMN).sortWithinPartitions(
                _HOUR_COLUMN, "batch_time"
            )
            sorted_df.write.partitionBy(_HOUR_COLUMN).parquet(staging.location.path)
            actual_counts = Counter()
            for start, count in (
                existing_counts
                + self._records_per_batch(staging.location, expected_counts)
            ).items():
                actual_counts[floor_to(start, HOUR)] += count
            if mismatches := {
                start: (actual_counts[start], expected)
                for start, expected in expected_counts.items()
                if actual_counts[start] != expected
            }:
                raise CountMismatchError(
                    f"records and lines differ in these hours: {mismatches}"
                )
            for start in staging.location.numbered(f"{_HOUR_COLUMN}="):
                partition_dir = self._root / f"{_HOUR_COLUMN}={start}"
                partition_dir.make_folder()
                staging.part(f"{_HOUR_COLUMN}={start}").publish(
                    partition_dir / f"part={len(partition_dir.numbered('part='))}"
                )
        finally:
            staging.delete()
        return dict(sorted(expected_counts.items()))

    def read(self) -> DataFrame:
        """Return all records with their ``batch_time`` and ``hour_start``."""
        return self._load(self._root)

    def _records_per_batch(
        self, table_dir: Location, hours: Collection[int]
    ) -> Counter:
        records_df = self._load(table_dir).filter(F.col(_HOUR_COLUMN).isin(list(hours)))
        return Counter(
            dict(records_df.groupBy(F.unix_seconds("batch_time")).count().collect())
        )

    def _load(self, table_dir: Location) -> DataFrame:
        paths = [table_dir.path] if table_dir.numbered(f"{_HOUR_COLUMN}=") else []
        schema = f"batch_time timestamp, {self._record_schema}, {_HOUR_COLUMN} bigint"
        return self._spark.read.load(paths, "parquet", schema).drop("part")
