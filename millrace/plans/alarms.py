"""Reports on error alarms, periods without traffic, and their causes."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import alerting
from millrace.operators import alarms
from millrace.operators.alarms import AlarmRule
from millrace.operators.audits import find_inactivity_gaps
from millrace.operators.logs import with_fields
from millrace.operators.windows import get_covering_window_ends
from millrace.plans.replay import backfill
from millrace.session import staged
from millrace.sources.tables import read_table, stream_table

ALARM_RULE = AlarmRule()


def log_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and alarm verdict for every three-second window, including those without traffic."""
    return alerting.error_alarm(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "alarm")
    ).finish()


def five_minute_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alarm over five-minute windows sliding every three seconds, with a threshold of 0.25."""
    lines = stream_table(spark, data_dir, "access_lines")
    return alerting.error_alarm(
        lines, backfill(spark, "five-minute-alarm"), window=300, threshold=0.25
    ).finish()


def alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notifications sent, throttled to one per 30 minutes, with their suppressed alarm counts."""
    return alerting.notify(
        stream_table(spark, data_dir, "access_lines"), backfill(spark, "notifications")
    ).finish()


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive error alarms into incidents, with their duration and request counts."""
    return alarms.merge_alarm_episodes(_read_health_panes(spark, data_dir), ALARM_RULE)


def no_traffic_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods with neither successes nor failures, which suggest an outage."""
    panes = staged(_read_health_panes(spark, data_dir), "health-panes")
    return alarms.silent_periods(
        panes, ALARM_RULE, get_covering_window_ends(panes, ALARM_RULE.windows)
    )


def alarm_failing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten URLs by failure count in each window that triggered an alarm."""
    return alarms.top_failing_urls(
        alarms.url_health_panes(
            read_table(spark, data_dir, "access_lines"), ALARM_RULE
        ),
        ALARM_RULE,
    )


def origin_silence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which an origin server sent no log lines for more than five minutes."""
    return find_inactivity_gaps(
        read_table(spark, data_dir, "access_lines"), "origin", 300
    )


def _read_health_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarms.health_panes(
        with_fields(read_table(spark, data_dir, "access_lines")), ALARM_RULE
    )
