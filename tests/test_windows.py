"""Test window, ranking and series operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace import Windows
from millrace.operators import series
from millrace.operators.leaderboard import sliding_top_k
from millrace.operators.windows import count_panes, window_sums
from tests.builders import frame
from tests.compare import assert_same_rows, to_tuples


def make_events_df(spark, events):
    return frame(spark, events, "t bigint, key string").withColumn(
        "ts", F.timestamp_seconds("t")
    )


def naive_top_k(events, windows, k, window_ends):
    for end in window_ends:
        counts = Counter(key for t, key in events if end - windows.length <= t < end)
        top_keys = sorted(counts, key=lambda key: (-counts[key], key is not None, key))[
            :k
        ]
        yield from (
            (end, rank, key, counts[key]) for rank, key in enumerate(top_keys, 1)
        )


@given(st.integers(-500, 500), st.integers(1, 20), st.integers(0, 60))
def test_first_and_last_end_match_windows_containing_timestamp(
    second, slide, extra_length
):
    windows = Windows(slide + extra_length, slide)
    expected_ends = [
        end
        for end in range(second + 1, second + windows.length + 1)
        if end % slide == 0
    ]
    assert (windows.first_end(second), windows.last_end(second)) == (
        expected_ends[0],
        expected_ends[-1],
    )
    assert len(expected_ends) <= windows.overlap


@pytest.mark.parametrize(("length", "slide"), [(2, 3), (5, 0)])
def test_invalid_window_slide_is_rejected(length, slide):
    with pytest.raises(ValueError, match="slide"):
        Windows(length, slide)


def test_pane_aggregation_matches_native_spark_windows(spark):
    windows = Windows(30, 4)
    events_df = make_events_df(spark, [(t, "ab"[t % 2]) for t in range(-50, 100, 3)])
    expected_df = events_df.groupBy(
        F.window("ts", "30 seconds", "4 seconds", "2 seconds"), "key"
    ).count()
    result_df = window_sums(count_panes(events_df, windows, "key"), windows, ["key"])
    assert_same_rows(
        result_df, to_tuples(expected_df.select("window.end", "key", "count"))
    )


KEY_DISTRIBUTIONS = {
    "skewed": lambda rng, t: str(int(rng.paretovariate(0.7))),
    "flat": lambda rng, t: str(rng.randrange(12)),
    "all different": lambda rng, t: str(rng.random()),
    "short bursts": lambda rng, t: (
        f"burst {t // 7}" if rng.random() < 0.6 else rng.choice(["a", "b", None])
    ),
}


@pytest.mark.parametrize(
    ("pattern", "windows", "ends"),
    [
        ("skewed", Windows(60, 1), None),
        ("flat", Windows(70, 4), None),
        ("all different", Windows(51, 3), range(-30, 90, 3)),
        ("short bursts", Windows(40, 1), range(-77, 133)),
        ("short bursts", Windows(40, 1), range(5, 8)),
    ],
)
def test_pruning_preserves_ranking(spark, pattern, windows, ends):
    rng = random.Random(3)
    seconds = [rng.randrange(-150, 150) for _ in range(900)] + [400, 700]
    events = [(t, KEY_DISTRIBUTIONS[pattern](rng, t)) for t in seconds]
    ranked_df = sliding_top_k(
        count_panes(make_events_df(spark, events), windows, "key"),
        windows,
        "key",
        k=3,
        ends=ends,
    )
    expected = naive_top_k(events, windows, 3, ends or range(-240, 900, windows.slide))
    assert_same_rows(
        ranked_df.withColumn("window_end", F.unix_seconds("window_end")), expected
    )


def test_pruning_excludes_long_tail_keys(spark):
    windows, stored_dfs = Windows(60, 1), []
    events = [(t, key) for t in range(300) for key in ("a", "a", "b", f"rare {t}")]
    panes_df = count_panes(make_events_df(spark, events), windows, "key")
    sliding_top_k(
        panes_df,
        windows,
        "key",
        k=2,
        ends=range(60, 300),
        store=lambda df: stored_dfs.append(df) or df,
    )
    assert {row.key for row in stored_dfs[0].collect()} == {"a", "b"}


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(series, "BLOCK_ROWS", 4)


@pytest.mark.usefixtures("tiny_blocks")
def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(5)
    positions = sorted(rng.sample(range(-60, 60), 50))
    values = [rng.randrange(-99, 99) for _ in positions]
    df = frame(
        spark,
        zip(positions, values, values, values, strict=True),
        "at long, total long, low long, high long",
    )
    totals_df = series.running_totals(
        df, F.col("at"), 1, {"total": F.sum, "low": F.min, "high": F.max}
    )
    expected = zip(
        positions,
        accumulate(values),
        accumulate(values, min),
        accumulate(values, max),
        strict=True,
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.usefixtures("tiny_blocks")
def test_consecutive_runs_are_merged_across_blocks(spark):
    rng = random.Random(6)
    rows = [
        (key, position, 1)
        for key in "ab"
        for position in range(-150, 150, 3)
        if rng.random() < 0.75
    ]
    expected = []
    for _, indexed_rows in groupby(
        enumerate(rows), lambda item: (item[1][0], item[1][1] - 3 * item[0])
    ):
        run = [row for _, row in indexed_rows]
        expected.append((run[0][0], run[0][1], run[-1][1], len(run)))
    runs_df = series.consecutive_runs(
        frame(spark, rows, "key string, at long, n long"),
        "at",
        3,
        {"n": F.sum},
        ["key"],
    )
    assert_same_rows(runs_df, expected)


def test_keys_with_long_common_prefix_are_ranked_exactly(spark):
    keys = ["x" * 5000 + suffix for suffix in "dcba"]
    panes_df = spark.createDataFrame(
        [(0, key, 1) for key in keys], "second long, url string, hits long"
    )
    ranked_df = (
        sliding_top_k(panes_df, Windows(60, 1), "url", k=2)
        .groupBy("rank", "url")
        .count()
    )
    assert sorted(map(tuple, ranked_df.collect())) == [
        (1, keys[3], 60),
        (2, keys[2], 60),
    ]
