"""Tests that replaying stored tables prints every window and batch, as a live run would."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace import Run
from millrace.plans import (
    alarms,
    clustering,
    posts,
    rankings,
    regression,
    requests,
    sessions,
)


def format_console_rows(df):
    string_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("null")) for name in df.columns
    )
    return [" | ".join(row) for row in df.select(*string_cols).collect()]


def report(output, title):
    """Return the lines from all console output sections with the given title."""
    parts = re.split(r"^== (\w+): .*\n", output, flags=re.MULTILINE)
    bodies = (
        body
        for name, body in zip(parts[1::2], parts[2::2], strict=True)
        if name == title
    )
    return "".join(bodies).split("\n")[:-1]


@pytest.mark.parametrize(
    ("plan", "title"),
    [
        (rankings.top_urls_job, "top_urls"),
        (alarms.log_alarm_job, "verdicts"),
        (requests.agent_counts_job, "agent_counts"),
        (posts.trending_words_job, "top_words"),
        (posts.post_length_stats_job, "length_statistics"),
    ],
)
def test_full_result_is_printed(spark, odd_dir, capsys, plan, title):
    expected = "\n".join(format_console_rows(plan(spark, odd_dir))).split("\n")
    assert len(expected) > 20
    assert Counter(report(capsys.readouterr().out, title)) == Counter(expected)


def test_preview_is_printed_for_each_post_batch(spark, odd_dir, capsys):
    preview_lines = format_console_rows(
        posts.print_posts_job(spark, odd_dir)
        .filter("shown")
        .select("batch_time", "line")
    )
    assert Counter(report(capsys.readouterr().out, "posts")) == Counter(
        "\n".join(preview_lines).split("\n")
    )


def test_all_live_sessions_are_printed(spark, data_dir, capsys):
    expected_ips = format_console_rows(
        sessions.live_sessions_job(spark, data_dir).select("ip")
    )
    assert sorted(
        line.split(" | ")[0]
        for line in report(capsys.readouterr().out, "live_sessions")
    ) == sorted(expected_ips)


@pytest.mark.parametrize(
    "plan", [clustering.online_kmeans_job, regression.online_regression_job]
)
def test_preview_is_printed_for_each_prediction_batch(spark, data_dir, capsys, plan):
    batch_sizes = Counter(
        format_console_rows(plan(spark, data_dir).select("batch_time"))
    )
    output = capsys.readouterr().out
    printed_counts = Counter(
        line.split(" | ")[0] for line in report(output, "predictions")
    )
    assert printed_counts == {
        batch: min(size, 10) for batch, size in batch_sizes.items()
    }
    assert report(output, "training")


def test_all_training_preview_points_are_printed(spark, odd_dir, capsys):
    preview_lines = format_console_rows(
        regression.training_batch_heads(spark, odd_dir).drop("feed")
    )
    assert sorted(report(capsys.readouterr().out, "training")) == sorted(
        line.replace(" | null", "") for line in preview_lines
    )


def test_console_rows_limits_output(spark, capsys):
    Run("unused", console_rows=2).show("numbers", spark.range(5), ["id"])
    assert report(capsys.readouterr().out, "numbers") == ["0", "1", "..."]
