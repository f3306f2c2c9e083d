"""Evaluate site health from access logs and diagnose the resulting alarms."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.access_log import is_failure, is_success, extract_url_strict
from millrace.functions.time import Windows, period_start
from millrace.operators.logs import parse_valid_lines
from millrace.operators.ranking import top_k_per_window
from millrace.operators.series import consecutive_runs
from millrace.operators.windows import fill_missing_windows, to_panes, window_sums


@dataclass(frozen=True)
class AlarmRule:
    """Triggers an alarm when failures exceed ``threshold`` times the successes in the last ``window`` seconds.

    The rule is evaluated every ``slide`` seconds, and only if successes and failures together exceed
    ``min_events``, to avoid false alarms at low traffic.
    """

    window: int = 3
    threshold: float = 0.5
    min_events: int = 100
    slide: int = 3

    def __post_init__(self) -> None:
        Windows(self.window, self.slide)
        if not self.threshold >= 0:
            raise ValueError(
                f"the threshold must not be negative, got {self.threshold}"
            )

    @property
    def windows(self) -> Windows:
        """The windows over which the rule is evaluated."""
        return Windows(self.window, self.slide)

    def with_verdict(self, totals: DataFrame) -> DataFrame:
        """Add ``ratio`` and a ``verdict``: ``no_traffic``, ``insufficient``, ``alarm`` or ``ok``."""
        event_count = F.col("successes") + F.col("failures")
        ratio = F.try_divide("failures", "successes")
        verdict = (
            F.when(event_count == 0, "no_traffic")
            .when(event_count <= self.min_events, "insufficient")
            .when(ratio.isNull() | (ratio > self.threshold), "alarm")
            .otherwise("ok")
        )
        return totals.withColumns({"ratio": ratio, "verdict": verdict})


def health_totals() -> list[Column]:
    """Return the ``successes`` and ``failures`` aggregates over the ``status`` column."""
    status = F.col("status")
    return [
        F.count_if(is_success(status)).alias("successes"),
        F.count_if(is_failure(status)).alias("failures"),
    ]


def health_panes(logs: DataFrame, rule: AlarmRule) -> DataFrame:
    """Aggregate rows with ``ts`` and ``status`` into ``(second, successes, failures, lines)`` panes."""
    return to_panes(
        logs, rule.windows, [], *health_totals(), F.count("*").alias("lines")
    )


def url_health_panes(lines: DataFrame, rule: AlarmRule) -> DataFrame:
    """Aggregate raw log lines into ``(second, url, successes, failures)`` panes."""
    requests = parse_valid_lines(lines, "request").withColumn(
        "url", extract_url_strict(F.col("request"))
    )
    return to_panes(requests, rule.windows, ["url"], *health_totals())


def evaluate_windows(panes: DataFrame, rule: AlarmRule, ends: range) -> DataFrame:
    """Return the totals, ratio and verdict for every window in ``ends``, including empty windows."""
    totals = window_sums(
        panes.select("second", "successes", "failures"), rule.windows, ends=ends
    )
    return rule.with_verdict(fill_missing_windows(totals, ends))


def alarming_windows(
    panes: DataFrame, rule: AlarmRule, ends: range | None = None
) -> DataFrame:
    """Return ``(window_end, successes, failures)`` for the windows that trigger the error alarm."""
    totals = window_sums(
        panes.select("second", "successes", "failures"), rule.windows, ends=ends
    )
    return (
        rule.with_verdict(totals)
        .filter(F.col("verdict") == "alarm")
        .select(*totals.columns)
    )


def merge_alarm_episodes(panes: DataFrame, rule: AlarmRule) -> DataFrame:
    """Merge adjacent alarm windows into episodes, each with its time range and summed totals."""
    return _merge_adjacent_windows(alarming_windows(panes, rule), rule, "episode")


def silent_periods(panes: DataFrame, rule: AlarmRule, ends: range) -> DataFrame:
    """Merge adjacent windows with no successes or failures, and count the other log lines in them."""
    totals = rule.with_verdict(
        fill_missing_windows(window_sums(panes, rule.windows, ends=ends), ends)
    )
    no_traffic = totals.filter(F.col("verdict") == "no_traffic").select(
        "window_end", F.col("lines").alias("other_lines")
    )
    return _merge_adjacent_windows(no_traffic, rule, "period")


def _merge_adjacent_windows(
    totals: DataFrame, rule: AlarmRule, column_prefix: str
) -> DataFrame:
    aggregates = dict.fromkeys(totals.drop("window_end").columns, F.sum)
    runs = consecutive_runs(
        totals.withColumn("end", F.unix_seconds("window_end")),
        "end",
        rule.slide,
        aggregates,
    )
    return runs.select(
        F.timestamp_seconds(F.col("first") - rule.window).alias(
            f"{column_prefix}_start"
        ),
        F.timestamp_seconds("last").alias(f"{column_prefix}_end"),
        ((F.col("last") - F.col("first")) / rule.slide + 1)
        .cast("long")
        .alias("windows"),
        *aggregates,
    )


def top_failing_urls(url_panes: DataFrame, rule: AlarmRule, k: int = 10) -> DataFrame:
    """Return the ``k`` URLs with the most failures in each alarm window."""
    url_totals = window_sums(url_panes, rule.windows, ["url"]).filter(
        F.col("failures") > 0
    )
    # Rank before joining to avoid skew: the join would shuffle all URLs of a high-traffic window to one task.
    top_urls = top_k_per_window(
        url_totals.select("window_end", "url", "failures", "successes"),
        "url",
        "failures",
        k,
    )
    return top_urls.join(alarming_windows(url_panes, rule), "window_end", "left_semi")


def throttle(alarms: DataFrame, cooldown: int) -> DataFrame:
    """Add ``notified_at``, the end of the alarm window whose notification covers each alarm.

    An alarm triggers a notification if at least ``cooldown`` seconds have passed since the previous one.
    This rule is sequential, but a gap of that length resets it, so alarms are split into bursts at
    such gaps and each burst is processed independently. A burst holds one timestamp per alarm
    window, regardless of traffic volume.
    """
    end = F.unix_seconds("window_end")
    periods = alarms.groupBy(period_start("window_end", cooldown).alias("period")).agg(
        F.array(F.sort_array(F.collect_list(end))).alias("periods")
    )
    bursts = consecutive_runs(
        periods,
        "period",
        cooldown,
        {"periods": lambda name: F.flatten(F.collect_list(name))},
    )

    def append_notification(acc: Column, window_ends: Column) -> Column:
        last_sent = F.try_element_at(acc, F.lit(-1))
        return F.concat(
            acc,
            F.slice(
                F.filter(
                    window_ends,
                    lambda ts: last_sent.isNull() | (ts >= last_sent + cooldown),
                ),
                1,
                1,
            ),
        )

    notification_times = F.aggregate(
        F.sort_array("periods"), F.array().cast("array<long>"), append_notification
    )
    notifications = bursts.select(F.explode(notification_times).alias("sent"))
    # A notification can only cover alarms in its own period and the next, so use the period as the join key.
    sent_period = F.floor(F.col("sent") / cooldown)
    covered_periods = notifications.withColumn(
        "reach", F.explode(F.array(sent_period, sent_period + 1))
    )
    join_condition = (F.col("reach") == F.floor(end / cooldown)) & (
        end - F.col("sent")
    ).between(0, cooldown - 1)
    return alarms.join(covered_periods, join_condition).select(
        *alarms.columns, F.timestamp_seconds("sent").alias("notified_at")
    )


def summarize_notifications(throttled: DataFrame) -> DataFrame:
    """Return one row per notification, with its window's totals and the number of alarms ``suppressed`` after it."""
    return throttled.groupBy(F.col("notified_at").alias("window_end")).agg(
        F.min_by("successes", "window_end").alias("successes"),
        F.min_by("failures", "window_end").alias("failures"),
        (F.count("*") - 1).alias("suppressed"),
    )
