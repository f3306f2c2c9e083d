"""Test session boundaries, IP address skew and session state."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace import Run
from millrace.jobs import visitors
from millrace.operators.sessions import Sessionizer, parse_visitor_hits
from tests.builders import make_access_df, access_rows, at, log_line
from tests.compare import assert_same_rows, to_tuples


def test_inactivity_equal_to_gap_does_not_close_session(spark):
    hits_df = parse_visitor_hits(
        make_access_df(
            spark,
            [(0, log_line()), (1800, log_line(status=101)), (3600.000001, log_line())],
        )
    )
    assert_same_rows(
        Sessionizer().build(hits_df),
        [
            ("10.0.0.1", at(0), at(1800), 2, ["/a", "/a"], 1, 0, 0),
            ("10.0.0.1", at(3600.000001), at(3600.000001), 1, ["/a"], 1, 0, 0),
        ],
    )


@pytest.fixture
def flood(spark):
    """Return 600 hits with the same IP address and timestamp, spread across six partitions."""
    return parse_visitor_hits(
        make_access_df(
            spark, [(5, log_line(url=f"/{n}")) for n in range(600)]
        ).repartition(6)
    )


def test_hot_key_uses_partial_aggregation(flood):
    sessionizer = Sessionizer()
    assert max(row.hits for row in sessionizer.fragments(flood).collect()) < 200
    assert to_tuples(sessionizer.build(flood).select("hits", "clickstream")) == [
        (600, [f"/{n}" for n in range(10)])
    ]


def test_running_state_carries_across_ranges(flood):
    updates_df, _ = Sessionizer().progress(
        flood.withColumn("range", (F.col("seq") / 7).cast("int"))
    )
    expected = [
        (seq, seq + 1, [f"/{n}" for n in range(min(seq + 1, 10))]) for seq in range(600)
    ]
    assert_same_rows(updates_df.select("seq", "hits", "clickstream"), expected)


def test_snapshot_interval_can_be_shorter_than_session_timeout(spark):
    hits_df = parse_visitor_hits(
        make_access_df(spark, [(second, log_line()) for second in (10, 25, 90, 200)])
    )
    snapshots_df = Sessionizer(gap=25).snapshots(
        hits_df, every=10, until=F.lit(at(100))
    )
    expected = [(10, 1), (20, 1), (30, 2), (40, 2), (50, 2), (90, 1), (100, 1)]
    assert_same_rows(
        snapshots_df.select("as_of", "hits"),
        [(at(second), hit_count) for second, hit_count in expected],
    )


def test_expired_sessions_are_evicted_and_unchanged_sessions_stay_visible(
    spark, inbox, root, capsys
):
    source = inbox().deliver(
        access_rows([(0, log_line("1.1.1.1")), (100, log_line("2.2.2.2"))])
    )
    visitors.track_sessions(source.stream(), Run.catch_up(root)).finish()
    capsys.readouterr()
    job = visitors.track_sessions(
        source.deliver(access_rows([(1900, "garbage")], 2)).stream(), Run.catch_up(root)
    )
    assert to_tuples(job.finish("closed").select("ip")) == [("1.1.1.1",)]
    assert to_tuples(spark.sql("SELECT ip FROM live_sessions")) == [("2.2.2.2",)]
    assert "2.2.2.2" in capsys.readouterr().out


def test_change_feed_contains_only_updated_and_closed_sessions(inbox, root):
    source = inbox().deliver(
        access_rows(
            [
                (0, log_line("1.1.1.1")),
                (100, log_line("2.2.2.2")),
                (100, log_line("3.3.3.3")),
            ]
        )
    )
    initial_changes = to_tuples(
        visitors.session_changes(source.stream(), Run.catch_up(root)).finish()
    )
    source.deliver(
        access_rows([(50, log_line("3.3.3.3", "/early", 404)), (1900, "garbage")], 3)
    )
    assert_same_rows(
        visitors.session_changes(source.stream(), Run.catch_up(root)).finish(),
        [
            *initial_changes,
            ("1.1.1.1", at(0), at(0), 1, ["/a"], 1, 0, 0, True),
            ("3.3.3.3", at(50), at(100), 2, ["/early", "/a"], 1, 0, 1, False),
        ],
    )


def test_batch_writes_only_updated_sessions(spark, inbox, root):
    ips = [f"10.{n >> 16}.{n >> 8 & 255}.{n & 255}" for n in range(20_000)]
    source = inbox().deliver(access_rows((0, log_line(ip)) for ip in ips))
    run = Run.catch_up(root, console_rows=0)
    visitors.track_sessions(source.stream(), run).finish()
    source.deliver(access_rows(((60, log_line(ip)) for ip in ips[:10]), len(ips)))
    live_df = visitors.track_sessions(source.stream(), run).finish()
    assert dict(to_tuples(live_df.groupBy("hits").count())) == {1: 19_990, 2: 10}
    for table in ("session_changes", "open_sessions"):
        assert spark.read.parquet(f"{root}/{table}/batch_id=1").count() == 10


def test_only_hits_affecting_closed_sessions_go_to_late_output(inbox, root):
    source = inbox().deliver(access_rows([(0, log_line()), (5000, log_line())]))
    visitors.track_sessions(source.stream(), Run.catch_up(root)).finish()
    new_hits = [
        (0, log_line()),
        (1800, log_line()),
        (4000, log_line()),
        (100, log_line("2.2.2.2")),
    ]
    job = visitors.track_sessions(
        source.deliver(access_rows(new_hits, 2)).stream(), Run.catch_up(root)
    )
    assert to_tuples(job.finish().select("first_ts", "hits")) == [(at(4000), 2)]
    closed_df = job.read("closed").select("ip", "first_ts", "hits")
    assert_same_rows(closed_df, [("10.0.0.1", at(0), 1), ("2.2.2.2", at(100), 1)])
    assert_same_rows(job.read("late").select("seq", "ts"), [(2, at(0)), (3, at(1800))])


def test_hits_within_allowed_lateness_extend_and_merge_open_sessions(
    spark, inbox, root
):
    rng, source = random.Random(4), inbox()
    hits = [
        (rng.randrange(300), log_line(f"10.0.0.{rng.randrange(4)}", f"/{n}"))
        for n in range(100)
    ]
    for offset in range(0, len(hits), 25):
        source.deliver(access_rows(hits[offset : offset + 25], offset))
        live_df = visitors.track_sessions(
            source.stream(), Run.catch_up(root, lateness=300), gap=10
        ).finish()
    assert_same_rows(
        live_df,
        to_tuples(
            Sessionizer(gap=10).build(parse_visitor_hits(make_access_df(spark, hits)))
        ),
    )


def test_changes_from_failed_run_are_applied_on_new_checkpoint(spark, inbox, root):
    def failing_sink(changes_df):
        raise OSError("simulated crash")

    source = inbox().deliver(access_rows([(0, log_line(url="/before"))]))
    run = Run.catch_up(root)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        visitors.session_changes(source.stream(), run, sink=failing_sink).finish()
    new_lines_df = (
        source.deliver(access_rows([(1, log_line(url="/after"))], 1))
        .stream()
        .filter("seq > 0")
    )
    live_df = visitors.session_changes(
        new_lines_df, run.on_new_checkpoint(spark)
    ).finish("live")
    assert to_tuples(live_df.select("clickstream")) == [(["/before", "/after"],)]


def test_late_event_merges_two_stored_sessions(inbox, root):
    def make_log_line(hour_minute, url):
        return log_line(url=url, time=f"01/Jan/2024:{hour_minute}:00 +0000")

    source = inbox().deliver(
        access_rows(
            [
                (0, make_log_line("00:00", "/first")),
                (3600, make_log_line("01:00", "/last")),
            ]
        )
    )
    assert (
        visitors.event_time_sessions(source.stream(), Run.catch_up(root))
        .finish()
        .count()
        == 2
    )
    source.deliver(access_rows([(90_000, make_log_line("00:30", "/bridge"))], 2))
    assert to_tuples(
        visitors.event_time_sessions(source.stream(), Run.catch_up(root)).finish()
    ) == [("10.0.0.1", at(0), at(3600), 3, ["/first", "/bridge", "/last"], 1)]
