"""Tests for upserting into a keyed table through a connector."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from millrace import Run
from millrace.jobs.requests import export_requests
from tests.builders import access_rows, at, log_line
from tests.compare import assert_same_rows


def make_file_per_key_source() -> type[DataSource]:
    """Return a fake data source that appends rows to one file per key and reads back the latest row per key."""

    class FilePerKeyReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, folder):
            self.folder = Path(folder)

        def write(self, rows):
            for row in rows:
                with (self.folder / row.IP).open("a") as history_file:
                    print(json.dumps(row), file=history_file)
            return WriterCommitMessage()

        def read(self, partition):
            return (
                tuple(json.loads(file.read_text().splitlines()[-1]))
                for file in self.folder.iterdir()
            )

    class FilePerKey(DataSource):
        def schema(self):
            return "IP string, URL string, Status int, UserAgent string"

        def reader(self, schema):
            return FilePerKeyReaderWriter(self.options["folder"])

        def writer(self, schema, overwrite):
            return FilePerKeyReaderWriter(self.options["folder"])

    return FilePerKey


def test_rows_are_upserted_in_order_and_batch_retry_is_idempotent(
    spark, inbox, root, tmp_path, monkeypatch
):
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    spark.dataSource.register(make_file_per_key_source())

    def start_export(run):
        columns = ["IP", "URL", "Status", "UserAgent"]
        return export_requests(
            source.stream(), run, "FilePerKey", {"folder": str(store_dir)}, columns
        )

    initial_lines = [
        (11, log_line(url="/b")),
        (1, log_line()),
        (2, log_line()),
        (3, log_line("2.2.2.2")),
    ]
    source = inbox().deliver(access_rows([*initial_lines, (20, log_line(url="/c"))]))
    assert_same_rows(
        start_export(Run.catch_up(root)).finish().select("IP", "URL"),
        [("10.0.0.1", "/b"), ("2.2.2.2", "/a")],
    )

    source.deliver(access_rows([(4, log_line(url="/stale"))], 5))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        # Fail the job after it writes to the store but before it records the write.
        patch.setattr("millrace.jobs.requests.with_batch_time", None)
        start_export(Run.backfill(root)).finish()
    job = start_export(Run.backfill(root))
    assert_same_rows(
        job.finish().select("IP", "URL"), [("10.0.0.1", "/c"), ("2.2.2.2", "/a")]
    )
    written_urls_by_ip = {
        file.name: [json.loads(line)[1] for line in file.read_text().splitlines()]
        for file in store_dir.iterdir()
    }
    assert written_urls_by_ip == {
        "10.0.0.1": ["/a", "/b", "/c", "/c"],
        "2.2.2.2": ["/a"],
    }
    assert_same_rows(
        job.read("row_counts"), [(at(0), 3, 2), (at(10), 1, 1), (at(20), 1, 1)]
    )
    assert_same_rows(job.read("late").select("last.url"), [("/stale",)])
