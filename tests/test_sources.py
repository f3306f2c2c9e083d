"""Test sources and the CLI. Socket and Kafka sources are tested without opening a connection."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace import Run, cli
from millrace.jobs import ingest, requests, visitors
from millrace.sources import envelopes
from millrace.sources.addresses import open_source
from millrace.sources.custom import SegmentReader
from millrace.sources.tables import SCHEMAS
from millrace.sources.text import stream_text_folder
from tests.builders import access_rows, at, frame, log_line
from tests.compare import assert_same_rows, to_tuples


def start(spark, root, *cli_args):
    args = cli.build_parser().parse_args(
        [*map(str, cli_args), "--root", root, "--mode", "backfill"]
    )
    return cli.start_job(spark, args)


@pytest.fixture
def text_folder(tmp_path):
    """Provide a helper that writes lines to a new text file in the given folder and returns the folder path."""

    def write_lines(*lines, folder="logs"):
        (tmp_path / folder).mkdir(exist_ok=True)
        file_index = len(list((tmp_path / folder).iterdir()))
        (tmp_path / folder / f"{file_index}.log").write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
        return str(tmp_path / folder)

    return write_lines


def test_running_job_processes_each_new_file_once(spark, root, text_folder):
    folder = text_folder(log_line(), "")
    job = ingest.account_files(
        stream_text_folder(spark, folder), Run(root, interval=0.1)
    )
    try:
        job.query.processAllAvailable()
        text_folder("é")
        job.query.processAllAvailable()
    finally:
        job.stop()
    file_stats_df = ingest.account_files(
        stream_text_folder(spark, text_folder("abc")), Run.catch_up(root)
    ).finish()
    assert_same_rows(
        file_stats_df.drop("file"), [(2, 1, len(log_line())), (1, 0, 2), (1, 0, 3)]
    )


def test_line_order_is_preserved_within_file(spark, root, text_folder):
    urls = [f"/{letter}" for letter in "zaybxcwdveu"]
    lines_df = stream_text_folder(
        spark, text_folder(*(log_line(url=url) for url in urls))
    )
    assert (
        visitors.visitor_totals(lines_df, Run.catch_up(root))
        .finish()
        .first()
        .clickstream
        == urls[:10]
    )


def test_later_file_takes_precedence_when_modification_times_tie(
    spark, root, text_folder
):
    stored_df = frame(
        spark, [("1.1.1.1", "/kept", 200, "", at(0))], SCHEMAS["stored_requests"]
    )
    for urls in (["/first", "/second", "/third"], ["/fourth"], ["/last"]):
        folder = text_folder(*(log_line(url=url) for url in urls))
        for file in Path(folder).iterdir():
            os.utime(file, (1, 1))
        latest_df = requests.latest_requests(
            stream_text_folder(spark, folder), Run.catch_up(root), stored_df
        ).finish()
        assert_same_rows(latest_df.select("url"), [("/kept",), (urls[-1],)])


def test_socket_source_returns_timestamped_lines(spark):
    lines_df = open_source(spark, "socket:127.0.0.1:9999").rows
    assert lines_df.isStreaming
    assert lines_df.dtypes == [("ts", "timestamp"), ("line", "string")]


def test_kafka_records_are_decoded_to_lines(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = frame(
        spark,
        [(None, b"a\xffb", "logs", 2, 7, at(1)), (b"k", b"x", "other", 0, 0, at(1))],
        schema,
    )
    assert to_tuples(
        envelopes.decode_broker_messages(
            envelopes.normalize_kafka_records(records_df), ["logs"]
        )
    ) == [("logs", 2, 7, at(1), "a\ufffdb")]


def test_broker_source_reads_messages_partitioned_by_topic(spark, root, tmp_path):
    messages = [
        (topic, 0, 1, at(0), None, log_line(url=f"/{topic}").encode())
        for topic in ("logs", "other")
    ]
    frame(spark, messages, SCHEMAS["broker_messages"]).write.partitionBy(
        "topic"
    ).parquet(str(tmp_path / "landed"))
    job = start(
        spark,
        root,
        "top-urls",
        "--window",
        1,
        "--source",
        f"broker:{tmp_path}/landed",
        "--topics",
        "logs",
    )
    assert to_tuples(job.finish()) == [(at(1), 1, "/logs", 1)]


def test_nested_segments_are_fully_read_with_one_partition_per_row_group(inbox):
    segments = inbox().deliver(access_rows([(n, "x") for n in range(250)])).deliver([])
    segments.deliver(access_rows([(0, "x")], 250)).deliver(
        access_rows([(0, "unfinished")])
    )
    for name, folder in (("0002.parquet", "day=2"), ("0003.parquet", "_temporary")):
        os.renames(segments.path / name, segments.path / folder / name)
    reader = SegmentReader(str(segments.path))
    partition_batches = [
        list(reader.read(partition))
        for partition in reader.partitions(
            reader.initialOffset(), reader.latestOffset()
        )
    ]
    assert [sum(map(len, batches)) for batches in partition_batches] == [
        100,
        100,
        50,
        1,
    ]
    assert [
        seq
        for batches in partition_batches
        for batch in batches
        for seq in batch["seq"].to_pylist()
    ] == list(range(251))


def test_segment_added_before_current_offset_raises(inbox):
    segments = inbox().deliver(access_rows([(0, "x")]))
    reader = SegmentReader(str(segments.path))
    offset = reader.latestOffset()
    (segments.deliver(access_rows([(1, "x")])).path / "0001.parquet").rename(
        segments.path / "000.parquet"
    )
    assert reader.latestOffset() != offset
    with pytest.raises(ValueError, match="added behind"):
        reader.partitions(offset, reader.latestOffset())


def test_custom_source_resumes_from_last_offset(spark, inbox, root):
    segments = inbox()
    source_args = [
        "--source",
        "custom:millrace.sources.custom.SegmentSource",
        "--option",
        "path",
        segments.path,
    ]
    segments.deliver(access_rows([(0, log_line(url="/x"))]))
    start(spark, root, "top-urls", "--window", 1, *source_args).finish()
    segments.deliver(access_rows([(5, log_line(url="/y"))]))
    result_df = start(spark, root, "top-urls", "--window", 1, *source_args).finish()
    assert_same_rows(result_df, [(at(1), 1, "/x", 1), (at(6), 1, "/y", 1)])


def test_alarm_command_parses_host_port_window_and_threshold():
    parser = cli.build_parser()
    defaults = parser.parse_args(["alarm", "--root", "r"])
    assert (defaults.host, defaults.port, defaults.window, defaults.threshold) == (
        "127.0.0.1",
        9999,
        3,
        0.5,
    )
    overrides = parser.parse_args(
        "alarm --root r --host logs --port 7 --window 30 --threshold 0.1".split()
    )
    assert (overrides.host, overrides.port, overrides.window, overrides.threshold) == (
        "logs",
        7,
        30,
        0.1,
    )


@pytest.mark.parametrize("command", [*cli.COMMANDS, "report"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([command, "--help"])
    assert command in capsys.readouterr().out


def test_top_level_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(command in help_text for command in cli.COMMANDS)


def test_downstream_job_reads_landing_table(spark, inbox, root):
    source = inbox("shard_records").deliver(
        [("shard", "1", at(0), "web-1", log_line().encode())] * 2
    )
    start(
        spark, f"{root}/landing", "land-lines", "--source", f"shards:{source.path}"
    ).finish()
    job = start(
        spark,
        f"{root}/store",
        "latest-requests",
        "--source",
        f"lines:{root}/landing/lines",
    )
    assert to_tuples(job.finish()) == [("10.0.0.1", "/a", 200, "ua", at(0))]
    assert to_tuples(job.read("row_counts")) == [(at(0), 1)]


def test_hourly_counts_from_folder_source_are_printed_in_order(
    spark, root, text_folder, capsys
):
    folder = text_folder(
        log_line(status=404, time="01/Jan/2024:09:00:00 +0000"),
        log_line(status=500),
        "garbage",
    )
    assert (
        start(spark, root, "hourly-status", "--source", f"folder:{folder}")
        .finish()
        .count()
        == 2
    )
    stdout = capsys.readouterr().out
    assert stdout.index("| 500 |") < stdout.index("| 404 |")


def test_post_jobs_accept_raw_json_lines(spark, root, text_folder):
    folder = text_folder('{"user": {"name": "Ann"}, "text": "hi"}', '{"limit": 1}')
    job = start(spark, root, "print-posts", "--source", f"folder:{folder}")
    assert to_tuples(job.finish().select("line")) == [("[Ann]: hi",)]


def test_learning_jobs_accept_train_and_test_sources(spark, root, text_folder):
    train_dir = text_folder("2,1", "-2,-1", "junk", folder="train")
    test_dir = text_folder("2,1", folder="test")
    job = start(
        spark,
        root,
        "regression",
        "--step",
        1,
        "--source",
        f"folder:{train_dir}",
        "--test-source",
        f"folder:{test_dir}",
    )
    assert (
        job.finish().select(F.abs(F.col("prediction") - F.col("label"))).first()[0]
        < 0.01
    )


def test_redelivered_batch_is_deduplicated_before_training(spark, root, inbox):
    points = [(0, at(0), "[1,1]"), (1, at(0), "[3,3]")]
    train_source = inbox("profile_train_lines").deliver(points).deliver(points)
    test_source = inbox("profile_test_lines")
    source_args = [
        "--source",
        f"lines:{train_source.path}",
        "--test-source",
        f"lines:{test_source.deliver([]).path}",
    ]
    job = start(spark, root, "kmeans", "--files-per-batch", 1, *source_args)
    assert sum(job.finish("models").first().weights) == 2


def test_requests_can_be_exported_through_a_connector(
    spark, root, text_folder, tmp_path
):
    folder = text_folder(log_line(url="/old"), log_line(url="/new"), "garbage")
    connector_args = [
        "--connector",
        "orc",
        "--connector-option",
        "path",
        tmp_path / "store",
    ]
    exported_df = start(
        spark, root, "export-requests", "--source", f"folder:{folder}", *connector_args
    ).finish()
    assert_same_rows(
        exported_df.select("ip", "url"), [("10.0.0.1", "/new"), ("error", "error")]
    )


def test_job_without_deduplication_rejects_at_least_once_source(spark, root, inbox):
    with pytest.raises(SystemExit, match="copies"):
        start(spark, root, "alarm", "--source", f"shards:{inbox('shard_records').path}")
