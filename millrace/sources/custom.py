"""Support for custom Python data sources, with a complete example implementation."""

import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so workers can run the example source without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEGMENT_COLUMNS = pa.schema(
    [("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("line", pa.string())]
)


def stream_custom_lines(
    spark: SparkSession, source: type[DataSource], **options: str
) -> DataFrame:
    """Stream from a Python data source, which must supply at least ``ts`` and ``line``."""
    spark.dataSource.register(source)
    lines = spark.readStream.format(source.name()).options(**options).load()
    if not {("ts", "timestamp"), ("line", "string")} <= set(lines.dtypes):
        raise ValueError(
            f"source {source.name()!r} must supply 'ts timestamp' and 'line string'"
        )
    return lines


class SegmentSource(DataSource):
    """Streaming source for a log stored as immutable Parquet segments, added in lexicographic path order.

    The offset tracks the path of the last segment read, so unlike a file stream the checkpoint does
    not grow with the number of files. Any offset range can be replayed after a failure. A new segment
    that sorts before the current offset fails the job instead of being silently skipped.

    The ``path`` option is either a single segment or a directory that is searched recursively.
    """

    @classmethod
    def name(cls) -> str:
        return "line_segments"

    def schema(self) -> str:
        return "seq bigint, ts timestamp, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SegmentReader(self.options["path"])


@dataclass
class RowGroup(InputPartition):
    """A Parquet row group, the smallest independently readable unit of a segment."""

    path: str
    number: int


class SegmentReader(DataSourceStreamReader):
    """Stream reader that plans one input partition per non-empty row group."""

    def __init__(self, path: str):
        self._files, root = fs.FileSystem.from_uri(
            path if ":/" in path else Path(path).absolute()
        )
        self._root = root.rstrip("/")

    def initialOffset(self) -> dict:
        return _get_offset_after([])

    def latestOffset(self) -> dict:
        return _get_offset_after(self._segments())

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        segments = self._segments()
        # Old segments may expire, so a lower count is fine; a higher count or newer mtime means an out-of-order addition.
        recomputed_start = _get_offset_after(
            [segment for segment in segments if segment.path <= start["segment"]]
        )
        if (
            recomputed_start["count"] > start["count"]
            or recomputed_start["modified"] > start["modified"]
        ):
            raise ValueError(
                f"a segment was added behind {start['segment']}; rename it so that it sorts last"
            )
        paths = [
            segment.path
            for segment in segments
            if start["segment"] < segment.path <= end["segment"]
        ]
        with ThreadPoolExecutor() as pool:
            return [
                group
                for groups in pool.map(self._row_groups, sorted(paths))
                for group in groups
            ]

    def read(self, partition: RowGroup | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with pq.ParquetFile(
            partition.path, filesystem=self._files, coerce_int96_timestamp_unit="us"
        ) as segment:
            for batch in segment.iter_batches(
                10_000, row_groups=[partition.number], columns=_SEGMENT_COLUMNS.names
            ):
                yield batch.cast(_SEGMENT_COLUMNS)

    def _row_groups(self, path: str) -> list[RowGroup]:
        footer = pq.read_metadata(path, filesystem=self._files)
        return [
            RowGroup(path, index)
            for index in range(footer.num_row_groups)
            if footer.row_group(index).num_rows
        ]

    def _segments(self) -> list[fs.FileInfo]:
        def is_hidden(entry: fs.FileInfo) -> bool:
            return any(
                name.startswith(("_", "."))
                for name in entry.path.removeprefix(self._root).split("/")
            )

        root = self._files.get_file_info(self._root)
        entries = (
            [root]
            if root.is_file
            else self._files.get_file_info(fs.FileSelector(self._root, recursive=True))
        )
        return [entry for entry in entries if entry.is_file and not is_hidden(entry)]


def _get_offset_after(segments: list[fs.FileInfo]) -> dict:
    return {
        "segment": max((segment.path for segment in segments), default=""),
        "count": len(segments),
        "modified": max((segment.mtime_ns for segment in segments), default=0),
    }
