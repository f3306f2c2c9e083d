"""Tests for window closing and late-data handling."""

from pathlib import Path

import pytest

from millrace import Run, Windows
from millrace.jobs import traffic
from millrace.jobs.counting import sliding_counts
from millrace.streaming import panes
from millrace.streaming.tables import TimeIndexedTable
from tests.builders import START_SECOND, access_rows, at, log_line
from tests.compare import assert_same_rows, to_tuples


def make_access_rows_at(*seconds):
    return access_rows((second, log_line()) for second in seconds)


def counts(source, run, files_per_batch=None):
    job = sliding_counts(source.stream(files_per_batch), run, "origin", Windows(20, 10))
    return sorted(to_tuples(job.finish().drop("origin")))


def test_each_window_is_written_once_after_watermark_passes(spark, inbox, root):
    source = (
        inbox()
        .deliver(make_access_rows_at(1, 9.999))
        .deliver(make_access_rows_at(10))
        .deliver(make_access_rows_at(12, 25))
    )
    assert counts(source, Run.catch_up(root), files_per_batch=1) == [
        (at(10), 2),
        (at(20), 4),
    ]
    assert counts(source, Run.backfill(root)) == [
        (at(10), 2),
        (at(20), 4),
        (at(30), 3),
        (at(40), 1),
    ]
    assert spark.read.parquet(f"{root}/origin_counts").count() == 4


def test_allowed_lateness_keeps_windows_open(inbox, root):
    source = inbox().deliver(make_access_rows_at(11, 24))
    assert counts(source, Run.catch_up(root, lateness=15)) == []
    assert counts(
        source.deliver(make_access_rows_at(2, 35)), Run.catch_up(root, lateness=15)
    ) == [(at(10), 1), (at(20), 2)]


def test_restart_reads_only_new_rows(inbox, root):
    source = inbox().deliver(make_access_rows_at(*range(50)))
    traffic.top_addresses(source.stream(), Run.catch_up(root)).finish()
    job = traffic.top_addresses(
        source.deliver(make_access_rows_at(60)).stream(), Run.backfill(root)
    )
    assert to_tuples(job.finish()) == [(at(300), 1, "10.0.0.1", 51)]
    assert [
        progress.sources[0].numInputRows for progress in job.query.recentProgress
    ] == [1]


def test_late_row_is_recorded_separately_under_its_original_batch_time(inbox, root):
    source = inbox().deliver(make_access_rows_at(1, 25))
    assert (
        traffic.row_counts(source.stream(), Run.catch_up(root)).finish("late").isEmpty()
    )
    job = traffic.row_counts(
        source.deliver(make_access_rows_at(2, 26)).stream(), Run.backfill(root)
    )
    assert_same_rows(job.finish(), [(at(0), 1, 1), (at(10), 0, 1), (at(20), 2, 3)])
    assert to_tuples(job.read("late")) == [(START_SECOND, 1)]


def test_late_rows_rewrite_only_affected_windows(spark, inbox, root):
    source = inbox().deliver(make_access_rows_at(*range(0, 7200, 60)))
    run = Run.catch_up(root, console_rows=0)
    traffic.top_urls(source.stream(), run).finish()
    job = traffic.top_urls(source.deliver(make_access_rows_at(10, 4000)).stream(), run)
    expected_revisions = [(at(end), 1) for end in (*range(11, 311), *range(4001, 4301))]
    assert_same_rows(
        job.finish("with_revisions")
        .filter("revisions > 0")
        .select("window_end", "revisions"),
        expected_revisions,
    )
    assert spark.read.parquet(f"{root}/top_urls/batch_id=1").count() == 600


def test_steady_state_batch_reads_previous_totals_and_two_panes(
    inbox, root, monkeypatch
):
    source = inbox()
    read_batch_ids = []
    original_read_batches = TimeIndexedTable.read_batches

    def run_batch(*seconds, make_run=Run.catch_up):
        read_batch_ids.clear()
        job = sliding_counts(
            source.deliver(make_access_rows_at(*seconds)).stream(),
            make_run(root),
            "origin",
            Windows(4, 1),
        )
        return dict(to_tuples(job.finish().drop("origin")))

    monkeypatch.setattr(
        TimeIndexedTable,
        "read_batches",
        lambda table, ids: read_batch_ids.extend(ids)
        or original_read_batches(table, ids),
    )
    for second in range(8):
        run_batch(*[second] * (second + 1))
    # Expect reads of the pane leaving the window, the pane entering it, and the pane just written.
    assert sorted(read_batch_ids) == [2, 6, 7]
    run_batch(5)
    run_batch(8)
    counts_by_second = {**{second: second + 1 for second in range(8)}, 5: 7, 8: 1}
    expected = {
        at(end): sum(counts_by_second.get(second, 0) for second in range(end - 4, end))
        for end in range(1, 13)
    }
    assert run_batch(make_run=Run.backfill) == expected


def test_old_panes_are_compacted_and_remain_available_for_revisions(
    inbox, root, monkeypatch
):
    monkeypatch.setattr(panes, "FOLDERS_PER_MOVE", 3)
    source = inbox()
    for second in (*range(0, 100, 10), 1):
        source.deliver(make_access_rows_at(second))
    job = sliding_counts(
        source.stream(files_per_batch=1),
        Run(root, interval=0.01),
        "origin",
        Windows(10, 10),
    )
    try:
        while not job.query.lastProgress or job.query.lastProgress.batchId < 10:
            job.query.awaitTermination(0.2)
    finally:
        job.stop()
    assert dict(to_tuples(job.read().drop("origin"))) == {
        at(end): 1 + (end == 10) for end in range(10, 100, 10)
    }
    assert [
        len(list(Path(root, table).glob("batch_id=*")))
        for table in ("panes", "older_panes")
    ] == [5, 2]


def test_backfill_is_exact_for_throttled_out_of_order_source(inbox, root):
    source = (
        inbox()
        .deliver(make_access_rows_at(25))
        .deliver(make_access_rows_at(1))
        .deliver(make_access_rows_at(2, 26))
    )
    result_df = traffic.row_counts(
        source.stream(files_per_batch=1), Run.backfill(root)
    ).finish()
    assert_same_rows(result_df, [(at(0), 2, 2), (at(10), 0, 2), (at(20), 2, 4)])
    with pytest.raises(ValueError, match="other windows"):
        traffic.row_counts(source.stream(), Run.backfill(root), batch_seconds=5)


def test_closed_hour_is_immutable_and_late_lines_are_retained(inbox, root):
    source = inbox().deliver(make_access_rows_at(7, 4199.999))
    job = traffic.closed_status_counts(source.stream(), Run.catch_up(root))
    assert to_tuples(job.finish()) == [(at(0), 200, 2, 0, False)]
    job = traffic.closed_status_counts(
        source.deliver(make_access_rows_at(4200)).stream(), Run.catch_up(root)
    )
    assert to_tuples(job.finish()) == [(at(0), 200, 2, 1, True)]
    assert to_tuples(job.read("closed")) == [(at(0), 200, 2)]
    assert to_tuples(
        job.read("late").drop("window_start", "status")
    ) == make_access_rows_at(4200)


def test_closed_windows_are_printed(inbox, root, capsys):
    traffic.top_urls(
        inbox().deliver(make_access_rows_at(0)).stream(), Run.backfill(root), window=3
    ).finish()
    assert capsys.readouterr().out.count("| 1 | /a | 1") == 3


@pytest.mark.parametrize("settings", [{"interval": 1, "final": True}, {"lateness": -1}])
def test_invalid_run_settings_are_rejected(settings):
    with pytest.raises(ValueError, match="interval|lateness"):
        Run("unused", **settings)
