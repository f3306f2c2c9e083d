"""Job results must be unaffected by restarts, crashes and micro-batch boundaries."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from millrace import Job, Run
from millrace.files import Draft
from millrace.jobs import alerting, ingest, learning, posts, requests, traffic, visitors
from millrace.plans import (
    alarms_sql,
    ingestion_sql,
    posts_sql,
    rankings_sql,
    requests_sql,
    sessions_sql,
    traffic_sql,
)
from millrace.plans.requests import STATUS_DISTINCT_COUNTS
from millrace.sources import envelopes
from millrace.sources.tables import SCHEMAS
from tests import odd_tables
from tests.builders import Inbox, at
from tests.compare import assert_same_rows, run_sql, to_tuples


def broker_top_urls(messages, run):
    return traffic.top_urls(
        envelopes.decode_broker_messages(messages, ["web.access"]),
        run,
        identity=envelopes.MESSAGE_DEDUP_KEYS,
    )


def land_shard_lines(records, run):
    return ingest.land_lines(
        envelopes.decode_shard_records(records), run, envelopes.RECORD_DEDUP_KEYS
    )


def drop_resends(events, run):
    return ingest.drop_resends(envelopes.decode_collector_events(events), run)


def all_sessions(lines, run):
    job = visitors.track_sessions(lines, run)
    return Job(job.query, partial(job.read, "closed"))


# Jobs whose results are independent of both batch boundaries and input order.
ORDER_INDEPENDENT_JOBS = {
    "hourly counts": (
        "access_lines",
        traffic.hourly_status_counts,
        traffic_sql.HOURLY_STATUS_COUNTS,
    ),
    "sliding counts": (
        "access_lines",
        traffic.sliding_status_counts,
        traffic_sql.SLIDING_STATUS_COUNTS,
    ),
    "monitor": ("access_lines", traffic.monitor, traffic_sql.MINUTE_OVERVIEW),
    "alarm": (
        "access_lines",
        partial(alerting.error_alarm, window=300, threshold=0.25),
        alarms_sql.FIVE_MINUTE_VERDICTS,
    ),
    "visitor totals": (
        "access_lines",
        visitors.visitor_totals,
        sessions_sql.VISITOR_TOTALS,
    ),
    "keyed store": (
        "access_lines",
        requests.latest_requests,
        f"SELECT * EXCLUDE seq FROM ({requests_sql.LATEST_REQUESTS})",
    ),
    "broker top URLs": (
        "broker_messages",
        broker_top_urls,
        rankings_sql.BROKER_TOP_URLS,
    ),
    "shard landing": (
        "shard_records",
        land_shard_lines,
        ingestion_sql.LANDED_SHARD_LINES,
    ),
    "resend filter": ("collector_events", drop_resends, ingestion_sql.FIRST_ARRIVALS),
    "trending words": ("posts", posts.trending_words, posts_sql.TRENDING_WORDS),
}

# Jobs that finalize output as data arrives: batch boundaries may vary, but input must be in time order.
TIME_ORDERED_JOBS = {
    "row counts": ("access_lines", traffic.row_counts, traffic_sql.ROWS_PER_BATCH),
    "count changes": (
        "access_lines",
        traffic.url_count_changes,
        rankings_sql.URL_COUNT_CHANGES,
    ),
    "notifications": ("access_lines", alerting.notify, alarms_sql.NOTIFICATIONS),
    "agent counts": ("access_lines", requests.agent_counts, requests_sql.AGENT_COUNTS),
    "JSON archive": (
        "access_lines",
        requests.json_archive,
        requests_sql.ARCHIVE_INVENTORY,
    ),
    "SQL per batch": (
        "access_lines",
        partial(
            requests.request_sql,
            statement=STATUS_DISTINCT_COUNTS,
            view="hourly_requests",
        ),
        requests_sql.HOURLY_STATUS_DISTINCT_COUNTS,
    ),
    "sessions": ("access_lines", all_sessions, sessions_sql.SESSIONS),
    "session updates": (
        "access_lines",
        visitors.session_updates,
        sessions_sql.STATE_AFTER_EACH_HIT,
    ),
    "printed posts": ("posts", posts.print_posts, posts_sql.RENDERED_POSTS),
    "post lengths": (
        "posts",
        posts.length_statistics,
        posts_sql.RUNNING_LENGTH_STATISTICS,
    ),
}

# Jobs with no reference SQL query for their result over a bounded input.
JOBS_WITHOUT_REFERENCE_SQL = {
    "length quantiles": ("posts", posts.length_quantiles),
    "dominant words": ("posts", posts.dominant_words),
    "text archive": ("posts", partial(posts.archive_texts, batch_seconds=60)),
    "session changes": ("access_lines", visitors.session_changes),
    "closed hours": ("access_lines", traffic.closed_status_counts),
    "k-means": (
        "profile_train_lines",
        lambda lines, run: learning.online_kmeans(lines, None, run),
    ),
    "regression": (
        "spend_train_lines",
        lambda lines, run: learning.online_regression(lines, None, run),
    ),
}


def write_five_shuffled_files(source, table):
    """Write the shuffled table as five files, moving one row in the first file two days ahead."""
    ts_index = StructType.fromDDL(SCHEMAS[table]).names.index("ts")
    rows = odd_tables.build()[table]
    random.Random(3).shuffle(rows)
    unique_index = next(i for i in range(0, len(rows), 5) if rows.count(rows[i]) == 1)
    rows[unique_index] = (
        *rows[unique_index][:ts_index],
        at(2 * 86_400),
        *rows[unique_index][ts_index + 1 :],
    )
    for offset in range(5):
        source.deliver(rows[offset::5])
    return source


def split_into_thirds(table):
    """Split the time-ordered rows into thirds, with boundaries inside seconds, windows and sessions."""
    ts_index = StructType.fromDDL(SCHEMAS[table]).names.index("ts")
    rows = sorted(odd_tables.build()[table], key=lambda row: row[ts_index])
    chunk_size = len(rows) // 3
    return rows[:chunk_size], rows[chunk_size : 2 * chunk_size], rows[2 * chunk_size :]


def crash_after_first_output(monkeypatch, start_job):
    """Run a job and fail it after it publishes one output directory, before Spark commits the micro-batch."""
    original_publish = Draft.publish

    def publish_and_fail(draft, destination):
        original_publish(draft, destination)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(Draft, "publish", publish_and_fail)
        start_job().finish()


@pytest.mark.parametrize("name", [*ORDER_INDEPENDENT_JOBS, *TIME_ORDERED_JOBS])
def test_result_after_restart_and_crash_matches_reference_sql(
    name, inbox, root, tmp_path, monkeypatch
):
    table, job, reference_sql = {**ORDER_INDEPENDENT_JOBS, **TIME_ORDERED_JOBS}[name]
    early, middle, late = split_into_thirds(table)
    batches = (
        (middle, late, early)
        if name in ORDER_INDEPENDENT_JOBS
        else (early, middle, late)
    )
    source = inbox(table)
    run_options = {"console_rows": 0}

    job(source.deliver(batches[0]).stream(), Run.catch_up(root, **run_options)).finish()
    crash_after_first_output(
        monkeypatch,
        lambda: job(
            source.deliver(batches[1]).stream(), Run.catch_up(root, **run_options)
        ),
    )
    result_df = job(
        source.deliver(batches[2]).stream(), Run.backfill(root, **run_options)
    ).finish()

    expected = run_sql(reference_sql, tmp_path)
    assert_same_rows(result_df.select(*expected.column_names), to_tuples(expected))


@pytest.mark.parametrize("name", [*ORDER_INDEPENDENT_JOBS, *TIME_ORDERED_JOBS])
def test_out_of_order_backfill_with_one_file_per_batch_matches_reference_sql(
    name, inbox, root, tmp_path
):
    table, job, reference_sql = {**ORDER_INDEPENDENT_JOBS, **TIME_ORDERED_JOBS}[name]
    stream_df = write_five_shuffled_files(inbox(table), table).stream(files_per_batch=1)
    result_df = job(stream_df, Run.backfill(root, console_rows=0)).finish()
    expected = run_sql(reference_sql, tmp_path)
    assert_same_rows(result_df.select(*expected.column_names), to_tuples(expected))
    assert Path(root, "checkpoint", "commits", "4").exists()


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_backlog_with_one_file_per_batch_matches_single_batch(name, inbox, root):
    table, job = JOBS_WITHOUT_REFERENCE_SQL[name]
    source = write_five_shuffled_files(inbox(table), table)
    incremental_df, single_batch_df = (
        job(
            source.stream(max_files),
            Run.catch_up(f"{root}/{max_files}", console_rows=0),
        ).finish()
        for max_files in (1, None)
    )
    assert not single_batch_df.isEmpty()
    assert_same_rows(incremental_df, to_tuples(single_batch_df))


@pytest.mark.parametrize("name", ["hourly counts", "alarm", "row counts", "sessions"])
def test_job_resumes_from_existing_tables_on_new_checkpoint(
    name, spark, inbox, root, tmp_path
):
    table, job, reference_sql = {**ORDER_INDEPENDENT_JOBS, **TIME_ORDERED_JOBS}[name]
    reference_source = inbox(table)
    for i, rows in enumerate(split_into_thirds(table)):
        # As with a socket, each source is independent and cannot replay earlier data.
        (tmp_path / str(i)).mkdir()
        source = Inbox(spark, tmp_path / str(i), table).deliver(rows)
        reference_source.deliver(rows)
        result_df = job(
            source.stream(),
            Run(root, final=i == 2, console_rows=0).on_new_checkpoint(spark),
        ).finish()
    expected = run_sql(reference_sql, tmp_path)
    assert_same_rows(result_df.select(*expected.column_names), to_tuples(expected))
