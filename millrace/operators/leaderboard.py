"""Exact top-k keys over heavily overlapping sliding windows.

A five-minute window sliding every second puts each key into 300 windows, although few keys rank
near the top. To prune the rest, consecutive windows are grouped into *blocks*. Within a block, a key's
count has a lower bound from the panes in all of the windows, and an upper bound from the panes in
any of them. The k-th highest lower bound is a *threshold* (the ``bar`` column) that every window's
top k must meet. Only *candidates*, the keys whose upper bound meets it, are counted per window.
Nothing is approximated: if all keys are equally frequent, all of them are candidates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import Windows, floor_to
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ranking import top_k, top_k_per_window
from millrace.operators.windows import (
    get_covering_window_ends,
    expand_window_range,
    window_sums,
    with_window_range,
)
from millrace.session import staged

# Up to this many windows per pane, counting every key in every window is cheaper than pruning.
_MAX_DIRECT_OVERLAP = 16
# More blocks per window length give tighter bounds, but replicate each pane more times.
_BLOCKS_PER_WINDOW = 3
# Thresholds truncate long keys to bound their size. This may admit extra candidates, but never drops any.
_THRESHOLD_KEY_CHARS = 240
_THRESHOLD_BYTES = 4 * _THRESHOLD_KEY_CHARS + 64


def sliding_top_k(
    panes: DataFrame,
    windows: Windows,
    key: str,
    count_col: str = "hits",
    k: int = 10,
    ends: range | None = None,
    store: Callable[[DataFrame], DataFrame] = lambda candidates: staged(
        candidates, "contenders"
    ),
) -> DataFrame:
    """Return ``(window_end, rank, key, count_col)`` for the top ``k`` keys of every window, or of those in ``ends``.

    ``panes`` may be scanned twice, so pass a materialized table. ``store`` writes the candidates and reads
    them back, so Spark knows their size and can broadcast them if they are small, as they usually are.
    """
    windows_per_pane = (
        windows.overlap if ends is None else min(windows.overlap, len(ends))
    )
    if windows_per_pane <= _MAX_DIRECT_OVERLAP:
        return top_k_per_window(
            window_sums(panes, windows, [key], ends), key, count_col, k
        )

    ends = (
        get_covering_window_ends(panes, windows, trailing=True)
        if ends is None
        else ends
    )
    block_size = windows.overlap // _BLOCKS_PER_WINDOW
    pane_ranges = with_window_range(
        panes.select("second", F.col(key).alias("key"), F.col(count_col).alias("n")),
        windows,
        ends,
    )
    block_panes = _split_into_blocks(pane_ranges, ends, block_size)
    candidates = store(
        _find_candidate_keys(block_panes, k, blocks=len(ends) // block_size + 2)
    ).toDF("its_block", "its_key", "bar")
    candidate_panes = block_panes.join(
        candidates, F.expr("block = its_block AND key <=> its_key")
    )
    count_ranges = _constant_count_ranges(candidate_panes, windows.slide).filter(
        _meets_threshold(block_panes, F.col("n"))
    )
    counts = expand_window_range(count_ranges, windows.slide)
    return top_k_per_window(
        counts.select("window_end", "key", "n").toDF("window_end", key, count_col),
        key,
        count_col,
        k,
    )


def _split_into_blocks(
    pane_ranges: DataFrame, ends: range, block_size: int
) -> DataFrame:
    """Split each pane's window range into blocks of ``block_size`` windows; ``throughout`` flags fully covered blocks."""
    block_seconds = ends.step * block_size
    first_end = F.col("first_end")
    last_end = F.col("last_end")
    block_first_end = F.greatest("block", F.lit(ends.start))
    block_last_end = (
        F.least(F.col("block") + block_seconds, F.lit(ends.stop)) - ends.step
    )
    block_starts = F.sequence(
        floor_to(first_end, block_seconds),
        floor_to(last_end, block_seconds),
        F.lit(block_seconds),
    )
    block_columns = {
        "throughout": (first_end <= block_first_end) & (last_end >= block_last_end),
        "first_end": F.greatest(first_end, block_first_end),
        "last_end": F.least(last_end, block_last_end),
    }
    return pane_ranges.withColumn("block", F.explode(block_starts)).withColumns(
        block_columns
    )


def _find_candidate_keys(block_panes: DataFrame, k: int, blocks: int) -> DataFrame:
    """Return ``(block, key, bar)`` candidates. The threshold ``bar`` is null in blocks with fewer than ``k`` keys."""
    spans_block = F.col("throughout")
    bounds = block_panes.groupBy("block", "key").agg(
        F.sum(F.when(spans_block, F.col("n")).otherwise(0)).alias("certain"),
        F.sum(F.when(spans_block, 0).otherwise(F.col("n"))).alias("possible"),
    )
    # "possible" never affects the order. Referencing it keeps the plans for both uses of the bounds
    # identical, so Spark computes them only once.
    kth_best = top_k(bounds, "block", [F.desc("certain"), "key", "possible"], k).filter(
        F.col("rank") == k
    )
    thresholds = kth_best.select(
        "block", _rank_sort_key(block_panes, F.col("certain")).alias("bar")
    )
    joined = bounds.join(
        broadcast_if_small(thresholds, blocks * _THRESHOLD_BYTES), "block", "left"
    )
    return joined.filter(
        _meets_threshold(block_panes, F.col("certain") + F.col("possible"))
    ).select("block", "key", "bar")


def _constant_count_ranges(block_panes: DataFrame, slide: int) -> DataFrame:
    """Return the window ranges over which a key's count is constant and positive."""
    increment = F.struct(F.col("first_end").alias("at"), F.col("n").alias("change"))
    decrement = F.struct(
        (F.col("last_end") + slide).alias("at"), (-F.col("n")).alias("change")
    )
    deltas = (
        block_panes.repartition("block", "key")
        .select("block", "key", "bar", F.inline(F.array(increment, decrement)))
        .groupBy("block", "key", "bar", "at")
        .agg(F.sum("change").alias("change"))
    )
    window_spec = Window.partitionBy("block", "key").orderBy("at")
    return deltas.select(
        "key",
        "bar",
        F.sum("change").over(window_spec).alias("n"),
        F.col("at").alias("first_end"),
        (F.lead("at").over(window_spec) - slide).alias("last_end"),
    ).filter(F.col("n") > 0)


def _rank_sort_key(df: DataFrame, count: Column) -> Column:
    """Build a sort key that orders the keys of ``df`` by rank, best first. Truncating long keys may add ties."""
    is_string_or_binary = dict(df.dtypes)["key"] in ("string", "binary")
    key = (
        F.substring("key", 1, _THRESHOLD_KEY_CHARS)
        if is_string_or_binary
        else F.col("key")
    )
    return F.struct((-count).alias("deficit"), key.alias("key"))


def _meets_threshold(df: DataFrame, count: Column) -> Column:
    return F.col("bar").isNull() | (_rank_sort_key(df, count) <= F.col("bar"))
