"""Builders for small test inputs. All addresses, log lines and posts in the tests are synthetic."""

import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS, stream_parquet, table_path

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
START_SECOND = int(START.timestamp())


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def log_line(
    ip="10.0.0.1",
    url="/a",
    status=200,
    time="01/Jan/2024:00:00:07 +0000",
    request=None,
    size=5,
    agent="ua",
):
    request = f"GET {url} HTTP/1.1" if request is None else request
    return f'{ip} - - [{time}] "{request}" {status:03} {size} "-" "{agent}"'


def access_rows(
    timed_lines: Iterable[tuple[float, str | None]], first_seq: int = 0
) -> list[tuple]:
    return [
        (seq, at(second), "web-1", line)
        for seq, (second, line) in enumerate(timed_lines, first_seq)
    ]


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def make_access_df(
    spark: SparkSession, timed_lines: Iterable[tuple[float, str | None]]
) -> DataFrame:
    return frame(spark, access_rows(timed_lines), SCHEMAS["access_lines"])


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Build a ``(seq, line)`` DataFrame, where ``seq`` is the index in ``lines``."""
    return frame(spark, enumerate(lines), "seq bigint, line string")


class Inbox:
    """A landing directory for one table. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark: SparkSession, data_dir: Path, table: str):
        self.path = Path(table_path(data_dir, table))
        self.path.mkdir()
        self._spark, self._schema = spark, SCHEMAS[table]

    def deliver(self, rows: Iterable[Sequence]) -> "Inbox":
        file_index = len(list(self.path.iterdir()))
        temp_path = self.path / f"_{file_index}"
        pq.write_table(arrow_table(rows, self._schema), temp_path, row_group_size=100)
        # Spark processes files in modification time order, so each file needs a distinct mtime.
        os.utime(temp_path, (START_SECOND + file_index,) * 2)
        temp_path.rename(self.path / f"{file_index:04}.parquet")
        return self

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        return stream_parquet(
            self._spark, str(self.path), self._schema, files_per_batch
        )
