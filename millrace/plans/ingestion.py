"""Ingestion of raw feeds into typed tables, and delivery audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import ingest
from millrace.operators import audits, logs, points
from millrace.plans.replay import backfill
from millrace.session import write_and_reload, make_scratch_path
from millrace.sources import envelopes
from millrace.sources.tables import read_table, stream_table

# Maps each labeled-point table to its number of features.
LABELED_FEEDS = {"profile_test_lines": 2, "spend_train_lines": 1, "spend_test_lines": 1}


def parse_access_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the nine access log fields, write them to a typed table, and read it back."""
    parsed = logs.parse_access_logs(
        read_table(spark, data_dir, "access_lines").drop("origin")
    )
    return write_and_reload(parsed, target or make_scratch_path(spark, "access-logs"))


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Partition the log into ``table=clean`` and ``table=quarantine`` in one pass and return the quarantined rows."""
    lines = read_table(spark, data_dir, "access_lines")
    partition_col = (
        F.when(F.col("valid"), "clean").otherwise("quarantine").alias("table")
    )
    classified_lines = logs.with_fields(lines).select(*lines.columns, partition_col)
    reloaded = write_and_reload(
        classified_lines, target or make_scratch_path(spark, "checked-lines"), "table"
    )
    return reloaded.filter(F.col("table") == "quarantine").drop("table")


def log_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged time, UTC event time and arrival delay of each well-formed line."""
    delays = logs.arrival_delays(read_table(spark, data_dir, "access_lines"))
    return delays.select("seq", "logged_time", "true_time", "delay_seconds")


def arrival_delay_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per web server, to help choose a grace period for late data."""
    return audits.profile_delays(
        logs.arrival_delays(read_table(spark, data_dir, "access_lines")), "origin"
    )


def ingest_broker_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log lines from the production and staging topics, deduplicating messages."""
    messages = stream_table(spark, data_dir, "broker_messages")
    lines = envelopes.decode_broker_messages(
        messages, ["web.access", "web.access.staging"]
    )
    return ingest.land_lines(
        lines, backfill(spark, "broker-lines"), envelopes.MESSAGE_DEDUP_KEYS
    ).finish()


def ingest_shard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest lines from a sharded byte stream, deduplicating records and flagging invalid UTF-8."""
    lines = envelopes.decode_shard_records(
        stream_table(spark, data_dir, "shard_records")
    )
    return ingest.land_lines(
        lines, backfill(spark, "shard-lines"), envelopes.RECORD_DEDUP_KEYS
    ).finish()


def ingest_collector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every log collector event as a line with its source host."""
    lines = envelopes.decode_collector_events(
        stream_table(spark, data_dir, "collector_events")
    ).drop("event_id")
    return ingest.land_lines(lines, backfill(spark, "collector-lines")).finish()


def collector_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log collector events by dropping redeliveries."""
    events = envelopes.decode_collector_events(
        stream_table(spark, data_dir, "collector_events")
    ).drop("host")
    return ingest.drop_resends(events, backfill(spark, "resend-filter")).finish()


def ingest_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the author and text of each post in the raw JSON feed, quarantining other lines."""
    return ingest.land_posts(
        stream_table(spark, data_dir, "post_feed"), backfill(spark, "post-feed")
    ).finish()


def broker_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and duplicate deliveries per topic and partition."""
    return audits.audit_offsets(read_table(spark, data_dir, "broker_messages"))


def load_feature_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the valid ``[income,age]`` lines to a feature table and read it back."""
    features = points.feature_points(
        read_table(spark, data_dir, "profile_train_lines"), size=2
    )
    return write_and_reload(features, target or make_scratch_path(spark, "features"))


def load_labeled_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union the valid points from all labeled feeds, write them to one table, and read it back."""
    feeds = (
        points.labeled_points(read_table(spark, data_dir, feed), num_features).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, num_features in LABELED_FEEDS.items()
    )
    return write_and_reload(
        reduce(DataFrame.unionByName, feeds),
        target or make_scratch_path(spark, "labeled-points"),
    )
