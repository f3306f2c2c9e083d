"""Sessions and visitor totals over a stream of access-log lines ``(ts, line)``.

State is kept in tables, which makes all live sessions queryable and keeps the work in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sessions import (
    Sessionizer,
    parse_event_time_hits,
    with_range_partition_id,
    parse_hits,
    parse_visitor_hits,
)
from millrace.streaming.batches import MicroBatch, start_foreach_batch
from millrace.streaming.closing import ClosedWindows, WindowedStream
from millrace.streaming.run import Job, Run
from millrace.streaming.session_state import SessionState
from millrace.streaming.sinks import write_to_summary
from millrace.streaming.tables import BatchTable, SnapshotTable


def track_sessions(
    lines: DataFrame,
    run: Run,
    gap: int = 1800,
    clicks: int = 10,
    view: str = "live_sessions",
) -> Job:
    """Track a session per IP address and close it after ``gap`` seconds of inactivity.

    The result is the live sessions, which are also printed and registered as ``view`` after every
    micro-batch. The side output ``closed`` holds one row per closed session, and ``late`` holds hits
    that arrived after their session closed.
    """
    hits_df = parse_hits(lines)
    state = SessionState(lines.sparkSession, run, Sessionizer(gap, clicks))

    def update_sessions(batch: MicroBatch) -> None:
        state.advance(batch)
        if not batch.draining:
            state.live().createOrReplaceTempView(view)
            run.show(view, state.live())

    def read_closed() -> DataFrame:
        return state.changes().filter("closed").drop("closed")

    return Job(
        start_foreach_batch(hits_df, run, update_sessions),
        state.live,
        closed=read_closed,
        late=lambda: state.late.read_or_empty(hits_df),
    )


def session_changes(
    lines: DataFrame,
    run: Run,
    gap: int = 1800,
    clicks: int = 10,
    sink: Callable[[DataFrame], object] | None = None,
) -> Job:
    """Append the sessions that each micro-batch updated or closed, flagging the latter as ``closed``.

    Use this when there are too many live sessions to list after every batch. If given, ``sink`` also
    receives each batch's changes at least once. Side outputs: ``live``, and ``late`` as in ``track_sessions``.
    """
    hits_df = parse_hits(lines)
    state = SessionState(lines.sparkSession, run, Sessionizer(gap, clicks))
    query = start_foreach_batch(hits_df, run, lambda batch: state.advance(batch, sink))
    return Job(
        query,
        state.changes,
        live=state.live,
        late=lambda: state.late.read_or_empty(hits_df),
    )


def session_updates(
    lines: DataFrame, run: Run, gap: int = 1800, clicks: int = 10
) -> Job:
    """Write a change feed with the state of the visitor's session after each hit.

    A hit is published once its one-second window closes, because an earlier hit may arrive until then.
    """
    spark = lines.sparkSession
    sessionizer = Sessionizer(gap, clicks)
    state_table = SnapshotTable(spark, run.path("open_sessions"))
    ordered_hits_table = SnapshotTable(spark, run.path("ordered_hits"))
    updates_table = BatchTable(spark, run.path("session_updates"))

    def publish_updates(closed: ClosedWindows) -> None:
        previous_df = state_table.previous(closed.batch.id)
        updates_df, fragments_df = sessionizer.progress(
            ordered_hits_table.append(
                with_range_partition_id(closed.panes), closed.batch.id
            ),
            previous_df,
        )
        written_df = updates_table.append(updates_df, closed.batch.id).withColumn(
            "batch_time", F.date_trunc("second", "last_ts")
        )
        run.show_heads("session_updates", written_df, "batch_time", ["last_ts", "seq"])
        published_until = F.timestamp_seconds(F.lit(closed.starts.stop))
        state_table.append(
            sessionizer.merge(fragments_df).filter(
                sessionizer.is_live(published_until)
            ),
            closed.batch.id,
        )

    return WindowedStream.batches(parse_visitor_hits(lines), 1).each_closed(
        run, publish_updates, updates_table.read
    )


def visitor_totals(lines: DataFrame, run: Run, clicks: int = 10) -> Job:
    """Maintain the hit count, first URLs and outcome counters per IP address, with no expiry."""
    return _start_session_merge(
        parse_visitor_hits(lines), run, Sessionizer(None, clicks), "visitors"
    )


def event_time_sessions(
    lines: DataFrame, run: Run, gap: int = 1800, clicks: int = 10, late_after: int = 60
) -> Job:
    """Sessionize by event time. Lines can extend or merge stored sessions, with no limit on lateness.

    ``late_hits`` counts the lines that took more than ``late_after`` seconds to arrive.
    """
    sessionizer = Sessionizer(gap, clicks, {"late_hits": F.sum})
    return _start_session_merge(
        parse_event_time_hits(lines, late_after), run, sessionizer, "sessions"
    )


def _start_session_merge(
    hits_df: DataFrame, run: Run, sessionizer: Sessionizer, name: str
) -> Job:
    return write_to_summary(
        hits_df,
        run,
        name,
        sessionizer.fragments,
        sessionizer.merge,
        sessionizer.describe,
    )
