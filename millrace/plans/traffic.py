"""Traffic reports: request volume, HTTP status counts and distinct visitors."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import traffic
from millrace.operators import logs
from millrace.plans.replay import backfill, catch_up
from millrace.sources.addresses import open_source
from millrace.sources.tables import read_table, stream_table, table_path


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per status and logged hour in the stored log, ordered by time."""
    return logs.status_counts(read_table(spark, data_dir, "access_lines")).orderBy(
        "window_start", "status"
    )


def hourly_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count hits per status and logged hour over the log stream."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.hourly_status_counts(
        lines, backfill(spark, "hourly-status-counts")
    ).finish()


def hourly_counts_with_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late hits per status and event-time hour, with ten minutes of allowed lateness."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.closed_status_counts(
        lines, catch_up(spark, "closed-status-counts")
    ).finish()


def all_feeds_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per status and event-time hour for each of the four log feeds, excluding redeliveries."""
    source_types = {
        "access_lines": "lines",
        "broker_messages": "broker",
        "collector_events": "collector",
        "shard_records": "shards",
    }
    feeds = {
        table: open_source(
            spark, f"{source_type}:{table_path(data_dir, table)}", topics=["web.access"]
        )
        for table, source_type in source_types.items()
    }
    return traffic.feed_status_counts(
        feeds, backfill(spark, "feed-status-counts")
    ).finish()


def sliding_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per status over a 30-second window sliding every 4 seconds."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.sliding_status_counts(
        lines, backfill(spark, "status-counts")
    ).finish()


def sliding_health_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes, failures and other lines over a 5-minute window sliding every 3 seconds."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.sliding_health_counts(
        lines, backfill(spark, "health-counts")
    ).finish()


def status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct status with its line count and its alarm and session classifications."""
    return logs.status_classes(read_table(spark, data_dir, "access_lines"))


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per 10-second batch, including empty batches, with a running total."""
    return traffic.row_counts(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "row-counts")
    ).finish()


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hit counts and approximate distinct IP counts over a 30-minute window sliding every minute."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.distinct_visitors(
        lines, backfill(spark, "distinct-visitors")
    ).finish()


def log_monitor_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, health, visitors and the top URL per minute."""
    return traffic.monitor(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "monitor")
    ).finish()
