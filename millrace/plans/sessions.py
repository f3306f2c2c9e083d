"""Visitor sessionization with a 30-minute inactivity timeout, and session-based reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import visitors
from millrace.operators import journeys
from millrace.operators.alarms import AlarmRule
from millrace.operators.logs import parse_valid_lines
from millrace.operators.ranking import latest_by_key
from millrace.operators.sessions import Sessionizer, parse_visitor_hits
from millrace.plans.replay import backfill, catch_up
from millrace.session import staged
from millrace.sources.tables import read_table, stream_table


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open and closed sessions in the stored log, with their counters and first ten URLs."""
    return Sessionizer().build(
        parse_visitor_hits(read_table(spark, data_dir, "access_lines"))
    )


def live_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that are still active when the log stream ends."""
    job = visitors.track_sessions(
        stream_table(spark, data_dir, "access_lines"), catch_up(spark, "live-sessions")
    )
    return job.finish().drop("first_ts", "last_ts")


def closed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that have timed out by the end of the log stream, each written exactly once."""
    job = visitors.track_sessions(
        stream_table(spark, data_dir, "access_lines"),
        catch_up(spark, "closed-sessions"),
    )
    return job.finish("closed")


def session_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's latest record and ``closed`` flag from a change feed of updates and expirations."""
    job = visitors.session_changes(
        stream_table(spark, data_dir, "access_lines"),
        catch_up(spark, "session-changes"),
    )
    return latest_by_key(job.finish(), ["ip", "first_ts"], order=["hits", "closed"])


def session_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor's session state after each hit."""
    job = visitors.session_updates(
        stream_table(spark, data_dir, "access_lines"),
        backfill(spark, "session-updates"),
    )
    return job.finish().drop("last_ts")


def visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time hit count, first ten URLs and outcome counters for each IP address."""
    job = visitors.visitor_totals(
        stream_table(spark, data_dir, "access_lines"), catch_up(spark, "visitor-totals")
    )
    return job.finish().drop("first_ts", "last_ts")


def sessions_with_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize by event time and count the late-arriving lines in each session."""
    lines = stream_table(spark, data_dir, "access_lines")
    sessions = visitors.event_time_sessions(
        lines, catch_up(spark, "event-time-sessions")
    ).finish()
    first_time = F.col("first_ts").alias("first_time")
    last_time = F.col("last_ts").alias("last_time")
    return sessions.select(
        "ip", first_time, last_time, "hits", "late_hits", "clickstream"
    )


def session_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the active sessions at 30-minute intervals."""
    lines = read_table(spark, data_dir, "access_lines")
    snapshots = Sessionizer().snapshots(
        parse_visitor_hits(lines), every=1800, until=lines.agg(F.max("ts")).scalar()
    )
    return snapshots.drop("first_ts", "last_ts")


def session_entry_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session metrics by entry URL."""
    return journeys.summarize_entry_urls(
        Sessionizer(clicks=1).build(
            parse_visitor_hits(read_table(spark, data_dir, "access_lines"))
        )
    )


def clickstream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count URL-to-URL transitions within the first ten clicks of each session."""
    return journeys.count_transitions(sessionize(spark, data_dir))


def sessions_hit_by_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that received server errors during an alarm, and whether they recovered."""
    logs = parse_valid_lines(read_table(spark, data_dir, "access_lines"), "ip").select(
        "seq", "ts", "ip", "status"
    )
    return journeys.sessions_affected_by_alarms(staged(logs, "statuses"), AlarmRule())
