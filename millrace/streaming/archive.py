"""File archives partitioned by batch start time."""

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import Location

BATCH_START = "batch_start"

_PREFIX = f"{BATCH_START}="


class Archive:
    """An archive of ``batch_start=<epoch second>`` partitions in JSON, text or any other Spark output format.

    Partitions are published atomically and are immutable, so writing a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str,
        files_per_folder: int | None = None,
    ):
        """With ``files_per_folder=None``, each task writes its own files and no shuffle occurs."""
        if files_per_folder is not None and files_per_folder < 1:
            raise ValueError(
                f"a folder needs at least one file, not {files_per_folder}"
            )
        self._spark = spark
        self._root = Location(spark, root)
        self._format = file_format
        self._files_per_folder = files_per_folder
        self._root.make_folder()

    def write(self, df: DataFrame, also_empty: Iterable[int] = ()) -> None:
        """Write ``df`` partitioned by ``batch_start``. Batches in ``also_empty`` get a directory even without rows."""
        staging = self._root.draft()
        self._distribute(df).write.format(self._format).partitionBy(BATCH_START).save(
            staging.location.path
        )
        for start in staging.location.numbered(_PREFIX):
            partition_name = f"{_PREFIX}{start}"
            if not (self._root / partition_name).exists():
                staging.part(partition_name).publish(self._root / partition_name)
        staging.delete()
        for start in also_empty:
            (self._root / f"{_PREFIX}{start}").make_folder()

    def read(
        self, schema: str, batch_starts: Iterable[int] | None = None, **options: str
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_start`` partition column."""
        return self._load(self._format, schema, batch_starts, options)

    def lines(self, batch_starts: Iterable[int]) -> DataFrame:
        """Read the given batches as raw text lines: ``(value, batch_start)``."""
        return self._load("text", "value string", batch_starts, {})

    def starts(self) -> list[int]:
        """List the ``batch_start`` of every partition, including empty ones, in ascending order."""
        return self._root.numbered(_PREFIX)

    def folders(self) -> DataFrame:
        """Return the partition values from ``starts`` as a DataFrame."""
        return self._spark.createDataFrame(
            pa.table({BATCH_START: pa.array(self.starts(), pa.int64())})
        )

    def sizes(self) -> DataFrame:
        """Return ``(batch_start, files, file_bytes)`` per non-empty partition, using only file metadata."""
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._root.path)
        )
        start = (
            F.regexp_extract("path", rf"/{_PREFIX}(-?\d+)/[^/]+$", 1)
            .cast("long")
            .alias(BATCH_START)
        )
        return files_df.groupBy(start).agg(
            F.count("*").alias("files"), F.sum("length").alias("file_bytes")
        )

    def _load(
        self,
        file_format: str,
        schema: str,
        batch_starts: Iterable[int] | None,
        options: dict,
    ) -> DataFrame:
        full_schema = f"{schema}, {BATCH_START} bigint"
        if batch_starts is None:
            folders = [self._root] if self.starts() else []
        else:
            folders = [
                folder
                for start in batch_starts
                if (folder := self._root / f"{_PREFIX}{start}").exists()
            ]
        if not folders:
            return self._spark.createDataFrame([], full_schema).limit(0)
        paths = [folder.path for folder in folders]
        return self._spark.read.load(
            paths, file_format, full_schema, basePath=self._root.path, **options
        )

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition so each batch is written by a contiguous range of ``files_per_folder`` tasks."""
        num_files = self._files_per_folder
        if num_files is None:
            return df
        num_buckets = math.ceil(self._spark.sparkContext.defaultParallelism / num_files)
        bucket_id = F.pmod(F.hash(BATCH_START), F.lit(num_buckets))
        # Salt the hash with the input partition ID so many identical rows do not skew into a single file.
        file_index = (
            F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_files))
            if num_files > 1
            else 0
        )
        return df.repartitionById(
            num_buckets * num_files, bucket_id * num_files + file_index
        )
