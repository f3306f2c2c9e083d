"""Top URL and IP address rankings for each access log source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.access_log import extract_url_strict
from millrace.functions.time import Windows
from millrace.jobs import traffic
from millrace.operators import logs
from millrace.operators.leaderboard import sliding_top_k
from millrace.operators.sketches import HeavyHitters
from millrace.operators.windows import count_panes
from millrace.plans.replay import backfill
from millrace.sources import envelopes
from millrace.sources.custom import SegmentSource, stream_custom_lines
from millrace.sources.tables import read_table, stream_table, table_path


def top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs per five-minute window, sliding every second."""
    return traffic.top_urls(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "top-urls")
    ).finish()


def broker_top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per sliding window from the broker topic ``web.access``, deduplicating messages."""
    lines = envelopes.decode_broker_messages(
        stream_table(spark, data_dir, "broker_messages"), ["web.access"]
    )
    return traffic.top_urls(
        lines, backfill(spark, "broker-top-urls"), identity=envelopes.MESSAGE_DEDUP_KEYS
    ).finish()


def shard_top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per sliding window from a sharded byte stream, deduplicating records."""
    lines = envelopes.decode_shard_records(
        stream_table(spark, data_dir, "shard_records")
    )
    return traffic.top_urls(
        lines, backfill(spark, "shard-top-urls"), identity=envelopes.RECORD_DEDUP_KEYS
    ).finish()


def collector_top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per sliding window from log collector events."""
    lines = envelopes.decode_collector_events(
        stream_table(spark, data_dir, "collector_events")
    )
    return traffic.top_urls(lines, backfill(spark, "collector-top-urls")).finish()


def custom_source_top_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per sliding window, reading the log through a custom data source."""
    lines = stream_custom_lines(
        spark, SegmentSource, path=table_path(data_dir, "access_lines")
    )
    return traffic.top_urls(lines, backfill(spark, "custom-top-urls")).finish()


def url_count_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-second changelog of five-minute URL counts, with new, expired and total hits."""
    lines = stream_table(spark, data_dir, "access_lines")
    return traffic.url_count_changes(
        lines, backfill(spark, "url-count-changes")
    ).finish()


def top_ips_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten client IP addresses by request count per five-minute tumbling window."""
    return traffic.top_addresses(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "top-ips")
    ).finish()


def top_urls_by_logged_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top URLs per five-minute window, sliding every minute.

    Uses UTC event time so that late-arriving lines are counted in the correct windows.
    """
    events = logs.parse_timestamped_events(
        read_table(spark, data_dir, "access_lines"), "request", use_offset=True
    )
    windows = Windows(300, 60)
    panes = count_panes(
        events.withColumn("url", extract_url_strict(F.col("request"))),
        windows,
        "url",
        time="event_time",
    )
    return sliding_top_k(panes, windows, "url")


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per URL over the entire log."""
    urls = logs.request_urls(read_table(spark, data_dir, "access_lines"))
    return urls.groupBy("url").agg(F.count("*").alias("hits"))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy-hitter URLs (at least 0.5% of all hits) using fixed-size sketches."""
    urls = logs.request_urls(read_table(spark, data_dir, "access_lines"))
    return HeavyHitters(share=0.005, margin=0.001).find(urls, "url", "hits")
