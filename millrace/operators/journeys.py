"""User journey analytics over sessions: landing pages, page transitions and outage impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.access_log import is_failure, is_success
from millrace.functions.time import MICROS
from millrace.operators.alarms import AlarmRule, alarming_windows, health_panes
from millrace.operators.sessions import Sessionizer
from millrace.session import staged


def summarize_entry_urls(sessions: DataFrame) -> DataFrame:
    """Report sessions, bounces, sessions with errors, hits and mean duration per entry URL."""
    duration = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / MICROS
    return sessions.groupBy(F.col("clickstream")[0].alias("entry_url")).agg(
        F.count("*").alias("sessions"),
        F.count_if(F.col("hits") == 1).alias("bounces"),
        F.count_if(F.col("errors") > 0).alias("error_sessions"),
        F.sum("hits").alias("hits"),
        F.avg(duration).alias("mean_seconds"),
    )


def count_transitions(sessions: DataFrame) -> DataFrame:
    """Count occurrences and sessions for each pair of consecutive URLs in a clickstream.

    A session is counted only at the pair's first occurrence in it, which avoids a distinct count.
    """
    urls = F.col("clickstream")
    num_pairs = F.size("clickstream") - 1
    transitions = F.arrays_zip(
        F.slice(urls, 1, num_pairs).alias("from_url"),
        F.slice(urls, 2, num_pairs).alias("to_url"),
    )
    exploded = sessions.select(transitions.alias("steps")).select(
        "steps", F.posexplode("steps").alias("position", "step")
    )
    is_first_in_session = (
        F.array_position("steps", F.col("step")) == F.col("position") + 1
    )
    return exploded.groupBy("step.from_url", "step.to_url").agg(
        F.count("*").alias("transitions"),
        F.count_if(is_first_in_session).alias("sessions"),
    )


def sessions_affected_by_alarms(
    logs: DataFrame, rule: AlarmRule, gap: int = 1800
) -> DataFrame:
    """Return the sessions with a server error inside an alarm window, given ``(seq, ts, ip, status)`` rows.

    A session is marked ``recovered`` if a success follows the last such error. ``logs`` is scanned twice.
    """
    if rule.windows.overlap > 1:
        raise ValueError(
            "alarms can be traced to hits only if their windows do not overlap"
        )
    status = F.col("status")
    sort_key = F.struct("ts", "seq")
    alarms = alarming_windows(health_panes(logs, rule), rule).select(
        F.unix_seconds("window_end").alias("alarm_end")
    )
    hits = logs.filter(F.col("ip").isNotNull()).withColumn("url", F.lit(""))
    # Materialize the alarms so that Spark knows their size and can decide whether to broadcast them.
    join_condition = rule.windows.first_end(F.unix_seconds("ts")) == F.col("alarm_end")
    hits_with_alarms = hits.join(staged(alarms, "alarms"), join_condition, "left")
    is_alarm_failure = is_failure(status) & F.col("alarm_end").isNotNull()
    hits_with_measures = hits_with_alarms.withColumns(
        {
            "alarm_failures": is_alarm_failure.cast("int"),
            "last_struck": F.when(is_alarm_failure, sort_key),
            "last_success": F.when(is_success(status), sort_key),
        }
    )
    sessionizer = Sessionizer(
        gap,
        clicks=1,
        measures={"alarm_failures": F.sum, "last_struck": F.max, "last_success": F.max},
    )
    recovered = (F.col("last_success") > F.col("last_struck")).eqNullSafe(True)
    return (
        sessionizer.build(hits_with_measures)
        .filter(F.col("alarm_failures") > 0)
        .select(
            "ip", "first_ts", "hits", "alarm_failures", recovered.alias("recovered")
        )
    )
