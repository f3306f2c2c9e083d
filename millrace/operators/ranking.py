"""Exact rankings: top-k per group, deduplication by key, and trending keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import Windows
from millrace.operators.joins import broadcast_if_small
from millrace.operators.series import consecutive_runs
from millrace.operators.windows import window_sums

ARRIVAL_ORDER = ("ts", "seq")


def top_k(
    rows: DataFrame, group_col: str, order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the
    limit in each task before the shuffle, so a skewed group is never sent to one task in full.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k)


def top_k_per_window(
    counts: DataFrame, key: str, count_col: str = "hits", k: int = 10
) -> DataFrame:
    """Return the top ``k`` keys by count in each window, breaking ties by ascending key."""
    ranked = top_k(counts, "window_end", [F.desc(count_col), key], k)
    return ranked.select("window_end", "rank", *counts.drop("window_end").columns)


def flag_first_arrivals(
    rows: DataFrame, batches: range, k: int, flag_col: str
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on the first ``k`` of each batch, without sorting whole batches.

    ``batches`` is the range of possible values of the ``second`` column.
    """
    arrival_key = F.struct(*ARRIVAL_ORDER)
    first_arrivals = top_k(
        rows.select("second", *ARRIVAL_ORDER), "second", ARRIVAL_ORDER, k
    )
    cutoffs = first_arrivals.groupBy("second").agg(F.max(arrival_key).alias(flag_col))
    joined = rows.join(broadcast_if_small(cutoffs, 64 * len(batches)), "second")
    return joined.withColumn(flag_col, arrival_key <= F.col(flag_col))


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the full row with the greatest ``order`` per key. Nulls in ``order`` compare as smallest."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def earliest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Return the full row with the smallest ``order`` per key."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], aggregate: Callable
) -> DataFrame:
    """Keep one row per key.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    values = F.struct(*(column for column in rows.columns if column not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        aggregate(values, F.struct(*order)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*").select(*rows.columns)


def top_gainers(
    panes: DataFrame, windows: Windows, key: str, count_col: str = "hits", k: int = 10
) -> DataFrame:
    """Return each window's top ``k`` keys by count increase over the preceding period of equal length."""
    previous_col = f"previous_{count_col}"

    def build_shifted_pane(
        offset: int, current_count: Column, previous_count: Column
    ) -> Column:
        return F.struct(
            (F.col("second") + offset).alias("second"),
            current_count.alias(count_col),
            previous_count.alias(previous_col),
        )

    contributions = F.array(
        build_shifted_pane(0, F.col(count_col), F.lit(0)),
        build_shifted_pane(windows.length, F.lit(0), F.col(count_col)),
    )
    totals = window_sums(panes.select(key, F.inline(contributions)), windows, [key])
    gains = totals.withColumn("gain", F.col(count_col) - F.col(previous_col)).filter(
        F.col("gain") > 0
    )
    return top_k_per_window(gains, key, "gain", k)


def ranking_streaks(
    ranked: DataFrame, windows: Windows, key: str, count_col: str = "hits"
) -> DataFrame:
    """Return each run of consecutive windows in which a key is ranked, with its best rank and peak count."""
    peak_col = f"peak_{count_col}"
    ranks = ranked.select(
        key,
        F.unix_seconds("window_end").alias("end"),
        F.col("rank").alias("best_rank"),
        F.col(count_col).alias(peak_col),
    )
    streaks = consecutive_runs(
        ranks, "end", windows.slide, {"best_rank": F.min, peak_col: F.max}, keys=[key]
    )
    first_end = F.timestamp_seconds("first")
    last_end = F.timestamp_seconds("last")
    return streaks.select(
        key,
        first_end.alias("first_end"),
        last_end.alias("last_end"),
        "best_rank",
        peak_col,
    )
