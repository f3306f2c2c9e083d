"""Tests that physical plans contain the optimizations that keep operators fast on large inputs."""

import re

import pytest

from millrace import Windows
from millrace.operators import logs
from millrace.operators.joins import BROADCAST_BYTES, broadcast_if_small
from millrace.operators.leaderboard import sliding_top_k
from millrace.operators.windows import count_panes
from millrace.plans import alarms, ingestion, rankings, requests, sessions, traffic
from millrace.sources.tables import read_table


def get_physical_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "plan",
    [
        traffic.hourly_status_counts,
        rankings.top_urls_by_logged_time,
        requests.latest_request_per_ip,
        sessions.sessionize,
        ingestion.log_event_times,
    ],
)
def test_regex_is_evaluated_once_per_line(spark, odd_dir, plan, capsys):
    assert get_physical_plan(plan(spark, odd_dir), capsys).count("regexp_replace") == 1


@pytest.mark.parametrize(
    ("plan", "unread"),
    [
        (alarms.origin_silence_periods, "line"),
        (ingestion.broker_offset_audit, "payload"),
        (rankings.url_hit_counts, "ts"),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, plan, unread, capsys):
    assert not re.search(
        rf"\b{unread}#", get_physical_plan(plan(spark, odd_dir), capsys)
    )


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir, capsys):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(rankings.top_urls_by_logged_time(spark, odd_dir), capsys),
    )


def test_latest_row_uses_partial_aggregation_before_shuffle(spark, odd_dir, capsys):
    physical_plan = get_physical_plan(
        requests.latest_request_per_ip(spark, odd_dir), capsys
    )
    assert "partial_max_by" in physical_plan
    assert physical_plan.count("Exchange") == 1


def test_sessionize_uses_two_shuffles_and_salts_the_first(spark, odd_dir, capsys):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)",
        get_physical_plan(sessions.sessionize(spark, odd_dir), capsys),
    )
    assert [re.sub(r"#\w+", "", keys) for keys in shuffle_keys] == [
        "ip",
        "ip, slot, salt",
    ]


def test_ranking_bounds_reuse_shuffle_exchange(spark, odd_dir, capsys):
    windows, stored_dfs = Windows(300, 1), []
    panes_df = count_panes(
        logs.request_urls(read_table(spark, odd_dir, "access_lines")), windows, "url"
    )
    sliding_top_k(
        panes_df, windows, "url", store=lambda df: stored_dfs.append(df) or df
    )
    stored_dfs[0].collect()
    assert re.search(
        r"ReusedExchange \[block", get_physical_plan(stored_dfs[0], capsys)
    )


@pytest.mark.parametrize(
    ("size", "broadcast"), [(BROADCAST_BYTES, True), (BROADCAST_BYTES + 1, False)]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, size, broadcast, capsys):
    joined_df = spark.range(10**10).join(
        broadcast_if_small(spark.range(10**9), size), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df, capsys)) == broadcast
