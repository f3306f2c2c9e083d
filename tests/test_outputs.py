"""Tests for idempotent writes and failure recovery in tables, archives and the keyed store."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace import Run
from millrace.jobs import ingest, posts, requests
from millrace.operators.batching import collect_batch_starts, separated
from millrace.plans import ingestion
from millrace.session import make_scratch_path
from millrace.sources.tables import SCHEMAS
from millrace.streaming import tables
from millrace.streaming.archive import Archive
from millrace.streaming.compaction import CountMismatchError
from tests.builders import (
    START_SECOND,
    make_access_df,
    access_rows,
    at,
    frame,
    log_line,
)
from tests.compare import assert_same_rows, to_tuples


def folders(root):
    return sorted(path.name for path in Path(root).glob("batch_*"))


def list_data_files(directory):
    return sorted(Path(directory).glob("part-*"))


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_batch_append_is_idempotent(spark, root):
    tables.BatchTable(spark, root).append(spark.range(3), 0)
    reopened_table = tables.BatchTable(spark, root)
    reopened_table.append(spark.range(100), 0)
    assert reopened_table.read().count() == 3


def test_reading_table_before_first_batch_raises(spark, root):
    with pytest.raises(LookupError, match="nothing has been written"):
        tables.BatchTable(spark, root).read()


def test_time_range_read_prunes_older_partitions(spark, root):
    table = tables.TimeIndexedTable(spark, root)
    for batch_id, time_range in enumerate(
        [(0, 10), (0, 0), (10, 20), (3, 4), (20, 30)]
    ):
        table.append(spark.range(*time_range, numPartitions=1).toDF("second"), batch_id)
    recent_df = table.between(15, 22)
    assert sorted(row.second for row in recent_df.collect()) == list(range(15, 23))
    assert {Path(file).parent.name for file in recent_df.inputFiles()} == {
        "batch_id=2",
        "batch_id=4",
    }


def test_keyed_table_stays_compact_and_deletes_only_versions_it_wrote(
    spark, root, monkeypatch
):
    monkeypatch.setattr(tables, "VERSIONS_KEPT", 1)
    updates_df = frame(spark, [("a", 1)], "key string, n bigint")
    tables.KeyedTable(spark, root, sum_by_key).merge(updates_df, 0)
    table = tables.KeyedTable(spark, root, sum_by_key)
    for batch_id in (1, 2, 2, 3, 4, 4, 5):
        table.merge(updates_df, batch_id)
    with pytest.raises(ValueError, match="checkpoint lost"):
        table.merge(updates_df, 1)
    assert to_tuples(table.read()) == [("a", 6)]
    assert folders(root) == ["batch_id=0", "batch_id=4", "batch_id=5"]


def test_request_store_is_unaffected_by_stale_batches_and_failed_merges(spark, root):
    initial_df = frame(
        spark,
        [("1.1.1.1", "/s", None, None, at(5)), ("2.2.2.2", "/s", 200, "", at(5))],
        SCHEMAS["stored_requests"],
    )
    store = requests.RequestStore(spark, root)
    store.start_from(initial_df)
    store.merge(
        make_access_df(
            spark,
            [
                (5, log_line("2.2.2.2", "/tie")),
                (9, log_line(url="/x")),
                (9, log_line(url="/y")),
            ],
        ),
        0,
    )
    store.merge(
        make_access_df(
            spark,
            [(4, log_line("1.1.1.1")), (8, log_line(url="/old")), (8, log_line(ip=""))],
        ),
        1,
    )
    failing_df = (
        make_access_df(spark, [(99, log_line())])
        .repartition(1)
        .withColumn("line", F.raise_error("line").cast("string"))
    )
    with pytest.raises(PySparkException):
        store.merge(failing_df, 2)
    assert_same_rows(
        requests.RequestStore(spark, root)
        .changes(initial_df)
        .select("ip", "url", "action"),
        [
            ("1.1.1.1", "/s", "kept"),
            ("2.2.2.2", "/tie", "updated"),
            ("10.0.0.1", "/y", "inserted"),
        ],
    )


def test_archive_write_is_idempotent(spark, root):
    archive = Archive(spark, root, "text", files_per_folder=3)
    rows = frame(
        spark,
        [(second, f"text {n}") for second in (0, 20) for n in range(60)],
        "batch_start bigint, text string",
    )
    for _ in range(2):
        archive.write(rows, also_empty=[0, 10, 20])
    assert folders(root) == ["batch_start=0", "batch_start=10", "batch_start=20"]
    assert_same_rows(archive.sizes().select("batch_start", "files"), [(0, 3), (20, 3)])
    assert_same_rows(
        archive.read("text string").select("batch_start", "text"), to_tuples(rows)
    )


def test_archive_job_stops_after_batch_that_exceeds_cap(inbox, root):
    def make_batch(second, size):
        return [(second * 1000 + n, at(second), None, "é\n") for n in range(size)]

    source = inbox("posts").deliver(
        make_batch(0, 600) + make_batch(1, 400) + make_batch(3, 2)
    )
    posts.archive_texts(source.stream(), Run.catch_up(root), max_posts=1000).finish()
    source.deliver(make_batch(3, 3) + make_batch(4, 7) + make_batch(5, 1))
    job = posts.archive_texts(source.stream(), Run(root, interval=0.2), max_posts=1000)
    try:
        assert job.query.awaitTermination(120)
    finally:
        job.stop()
    assert_same_rows(
        job.read(),
        [
            (at(0), 600, 600, 1, 2400),
            (at(1), 400, 1000, 1, 1600),
            (at(3), 5, 1005, 1, 20),
        ],
    )
    assert len(folders(f"{root}/archive")) == 3
    assert (
        list_data_files(f"{root}/archive/batch_start={START_SECOND + 3}")[
            0
        ].read_bytes()
        == "é\n\n".encode() * 5
    )


def test_capped_archive_does_not_persist_discarded_text(spark, inbox, root):
    source = inbox("posts").deliver(
        [(n, at(n // 10), None, "text") for n in range(500)]
    )
    job = posts.archive_texts(source.stream(), Run.backfill(root), max_posts=25)
    assert job.finish("lines").count() == 30
    assert spark.read.parquet(f"{root}/panes").isEmpty()


def test_each_of_many_batches_reads_only_its_own_partition(spark, root):
    rows = spark.range(1200).withColumn("second", F.col("id") % 600)
    with separated(rows, collect_batch_starts(rows), root) as read_batch:
        assert sorted(to_tuples(read_batch(7))) == [(7,), (607,)]
        assert [Path(file).parent.name for file in read_batch(7).inputFiles()] == [
            "second=7"
        ]
    assert not list(Path(root).rglob("*.parquet"))


def test_compaction_is_idempotent_and_detects_count_mismatch(spark, root):
    def write_batches(*batch_starts):
        records = [(start, '/"é\\', 200, "") for start in batch_starts * 2]
        schema = f"batch_start long, {requests.RECORD_SCHEMA}"
        Archive(spark, f"{root}/json", "json").write(frame(spark, records, schema))

    def compact(hours=None):
        compacted_df = requests.compact_archive(
            spark, f"{root}/json", f"{root}/table", hours
        )
        assert to_tuples(compacted_df.select("url", "status", "agent").distinct()) == [
            ('/"é\\', 200, "")
        ]
        return dict(to_tuples(compacted_df.groupBy("hour_start").count())), len(
            compacted_df.inputFiles()
        )

    write_batches(0, 60, 120, 3600)
    assert compact([0]) == ({0: 6}, 1)
    assert compact() == compact() == ({0: 6, 3600: 2}, 2)
    write_batches(3660)
    assert compact([3600]) == ({0: 6, 3600: 4}, 3)
    # Simulate an unexpected file in a partition that has already been compacted.
    Path(root, "json", "batch_start=60", "stray.json").write_text('{"url": "/b"}\n')
    with pytest.raises(CountMismatchError, match="0: .6, 7"):
        compact()


def test_request_records_are_saved_as_json_and_queryable_with_sql(spark, inbox, root):
    source = inbox().deliver(access_rows([(0, log_line(agent="é"))]))
    requests.agent_counts(source.stream(), Run.backfill(root)).finish()
    (record,) = [
        json.loads(line)
        for file in list_data_files(f"{root}/records/batch_id=0")
        for line in file.read_bytes().splitlines()
    ]
    assert record == {
        "batch_time": "2024-01-01T05:45:00.000+05:45",
        "url": "/a",
        "status": 200,
        "agent": "é",
    }
    assert to_tuples(spark.sql("SELECT agent FROM requests")) == [("é",)]


def test_sql_statement_runs_on_each_batch_separately(inbox, root):
    source = inbox().deliver(access_rows([(second, "x") for second in (1, 2, 3, 25)]))
    received_rows = []
    statement = "SELECT seq AS second FROM batch ORDER BY ts DESC LIMIT 1"
    job = requests.sql_per_batch(
        source.stream(),
        Run.backfill(root),
        statement,
        "batch",
        10,
        lambda rows: received_rows.extend(to_tuples(rows)),
    )
    assert (
        sorted(to_tuples(job.finish()))
        == sorted(received_rows)
        == [(at(0), 2), (at(20), 3)]
    )


def test_non_post_lines_are_stored_separately_unchanged(inbox, root):
    non_post_rows = [(1, at(0), None), (2, at(0), ' {"text": "cut')]
    source = inbox("post_feed").deliver([(0, at(0), '{"text": "hello"}')])
    ingest.land_posts(source.stream(), Run.catch_up(root)).finish()
    job = ingest.land_posts(source.deliver(non_post_rows).stream(), Run.catch_up(root))
    assert to_tuples(job.finish()) == [(0, at(0), None, "hello")]
    assert_same_rows(job.read("other"), non_post_rows)


def test_every_line_is_either_clean_or_quarantined(spark, inbox, root, tmp_path):
    inbox().deliver(access_rows([(0, log_line()), (0, None), (0, "")]))
    ingestion.quarantine_malformed_lines(spark, tmp_path, root)
    assert_same_rows(
        spark.read.parquet(root).select("seq", "table"),
        [(0, "clean"), (1, "quarantine"), (2, "quarantine")],
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "trial")
