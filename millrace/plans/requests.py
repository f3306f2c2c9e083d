"""Plans for request records: per-batch counts, archiving, and the latest request per IP address."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import requests
from millrace.operators.logs import keyed_requests
from millrace.operators.ranking import latest_by_key
from millrace.plans.replay import backfill
from millrace.sources.tables import read_table, stream_table

STATUS_DISTINCT_COUNTS = """
SELECT status, count(*) AS requests, count(DISTINCT url) AS urls, count(DISTINCT agent) AS agents
FROM hourly_requests
GROUP BY status
"""


def agent_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per user agent in each one-second batch and save the request records as JSON."""
    lines = stream_table(spark, data_dir, "access_lines")
    return requests.agent_counts(lines, backfill(spark, "agent-counts")).finish()


def sql_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct URLs and distinct user agents per status with a SQL query on each hourly batch."""
    lines = stream_table(spark, data_dir, "access_lines")
    return requests.request_sql(
        lines, backfill(spark, "request-sql"), STATUS_DISTINCT_COUNTS, "hourly_requests"
    ).finish()


def request_json_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive requests as JSON and return a summary of each five-minute directory."""
    lines = stream_table(spark, data_dir, "access_lines")
    return requests.json_archive(lines, backfill(spark, "json-archive")).finish()


def latest_request_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest request per IP address from the log into the store and return the merged result."""
    lines = stream_table(spark, data_dir, "access_lines")
    existing = read_table(spark, data_dir, "stored_requests")
    return requests.latest_requests(
        lines, backfill(spark, "latest-requests"), existing
    ).finish()


def latest_request_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the latest request per IP address from the log alone."""
    return latest_by_key(
        keyed_requests(read_table(spark, data_dir, "access_lines")), ["ip"]
    )
