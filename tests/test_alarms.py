"""Tests for alarm verdicts, throttling and no-traffic alerts on an idle stream."""

import random
import time

import pytest

from millrace import Run
from millrace.jobs import alerting
from millrace.operators.alarms import AlarmRule, throttle
from tests.builders import START_SECOND, access_rows, at, frame, log_line
from tests.compare import assert_same_rows, to_tuples


def test_first_matching_verdict_takes_precedence(spark):
    expected = [
        (0, 0, None, "no_traffic"),
        (0, 100, None, "insufficient"),
        (50, 50, 1.0, "insufficient"),
        (0, 101, None, "alarm"),
        (100, 50, 0.5, "ok"),
        (100, 51, 0.51, "alarm"),
    ]
    totals_df = frame(
        spark, [row[:2] for row in expected], "successes bigint, failures bigint"
    )
    assert to_tuples(AlarmRule().with_verdict(totals_df)) == expected


@pytest.mark.parametrize(
    "settings", [{"window": 2}, {"threshold": -1}, {"threshold": float("nan")}]
)
def test_rejects_invalid_rule_settings(settings):
    with pytest.raises(ValueError, match="window|threshold"):
        AlarmRule(**settings)


def test_suppressed_alarm_does_not_extend_cooldown(spark):
    window_ends = sorted(
        {*random.Random(2).sample(range(0, 6000, 3), 220), 9000, 9057, 9060, 9117, 9120}
    )
    expected, last_notified = [], None
    for end in window_ends:
        last_notified = (
            end if last_notified is None or end - last_notified >= 60 else last_notified
        )
        expected.append((at(end), at(last_notified)))
    assert_same_rows(
        throttle(
            frame(spark, [(at(end),) for end in window_ends], "window_end timestamp"),
            60,
        ),
        expected,
    )


def test_live_job_reports_no_traffic_without_new_input(inbox, root):
    now = time.time() - START_SECOND
    job = alerting.error_alarm(
        inbox().deliver(access_rows([(now, log_line())])).stream(), Run.live(root, 0.5)
    )
    verdicts, deadline = [], time.monotonic() + 120
    try:
        while (
            len(verdicts) < 3
            and time.monotonic() < deadline
            and not job.query.awaitTermination(1)
        ):
            if job.query.lastProgress:
                verdicts = [
                    row.verdict for row in job.read().orderBy("window_end").collect()
                ]
    finally:
        job.stop()
    assert verdicts[:3] == ["insufficient", "no_traffic", "no_traffic"]
