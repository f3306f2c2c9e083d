"""Alerting jobs over a stream of access-log lines ``(ts, line)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import alarms
from millrace.operators.alarms import AlarmRule
from millrace.operators.logs import with_fields
from millrace.streaming.closing import ClosedWindows, LateDataPolicy, WindowedStream
from millrace.streaming.run import Job, Run
from millrace.streaming.tables import SeriesTable


def error_alarm(
    lines: DataFrame,
    run: Run,
    window: int = 3,
    threshold: float = 0.5,
    min_events: int = 100,
) -> Job:
    """Report site health every three seconds: too many server errors, no traffic, or healthy.

    Wall-clock runs report a gap in traffic while it is ongoing; other runs report it once traffic resumes.
    """
    rule = AlarmRule(window, threshold, min_events)
    stream = _build_health_stream(lines, rule, LateDataPolicy.REVISE)
    return stream.report(
        run,
        "verdicts",
        lambda closed: alarms.evaluate_windows(closed.panes, rule, closed.ends),
    )


def notify(
    lines: DataFrame,
    run: Run,
    window: int = 3,
    threshold: float = 0.5,
    min_events: int = 100,
    cooldown: int = 1800,
) -> Job:
    """Emit at most one error notification per ``cooldown`` seconds and count suppressed alarms.

    The side output ``alarms`` lists every window that raised an alarm, with its associated notification.
    """
    rule = AlarmRule(window, threshold, min_events)
    alarm_table = SeriesTable(lines.sparkSession, run.path("alarms"), "window_end")

    def record_alarms(closed: ClosedWindows) -> None:
        alarms_df = alarms.alarming_windows(closed.panes, rule, closed.ends)
        last_alarm_df = alarm_table.last_row(before=closed.batch.id)
        if last_alarm_df is not None:
            # Include the previous notification so that its cooldown carries over into this batch.
            last_notification_df = last_alarm_df.select(
                F.col("notified_at").alias("window_end")
            )
            alarms_df = alarms_df.unionByName(
                last_notification_df, allowMissingColumns=True
            )
        throttled_df = alarms.throttle(alarms_df, cooldown).filter(
            F.unix_seconds("window_end") >= closed.ends.start
        )
        recorded_df = alarm_table.append(throttled_df, closed.batch.id)
        run.show(
            "notifications",
            recorded_df.filter("window_end = notified_at").drop("notified_at"),
            ["window_end"],
        )

    stream = _build_health_stream(lines, rule, LateDataPolicy.SET_ASIDE)
    return stream.each_closed(
        run,
        record_alarms,
        lambda: alarms.summarize_notifications(alarm_table.read()),
        alarms=alarm_table.read,
    )


def _build_health_stream(
    lines: DataFrame, rule: AlarmRule, late_policy: LateDataPolicy
) -> WindowedStream:
    status_df = with_fields(lines).select("ts", "status")
    return WindowedStream(
        status_df,
        rule.windows,
        lambda batch_df: alarms.health_panes(batch_df, rule),
        late_policy,
        trailing=False,
    )
