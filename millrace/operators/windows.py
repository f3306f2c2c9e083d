"""Pane-based time window aggregation.

Spark's ``window`` copies each input row into every window that contains it: 300 times for a
five-minute window sliding every second. Here rows are first pre-aggregated into *panes*, intervals
that never cross a window boundary, and only the panes are exploded into windows. A pane is
identified by the column ``second``, its start in epoch seconds.

Where a function takes ``ends``, the result is limited to that range of window end times, in
epoch seconds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import Windows, period_start, in_ranges


def to_panes(
    rows: DataFrame,
    windows: Windows,
    keys: Sequence[str],
    *measures: Column,
    time: str = "ts",
) -> DataFrame:
    """Aggregate ``measures`` per pane and ``keys``."""
    return rows.groupBy(period_start(time, windows.pane).alias("second"), *keys).agg(
        *measures
    )


def count_panes(
    rows: DataFrame, windows: Windows, key: str, count: str = "hits", time: str = "ts"
) -> DataFrame:
    """Count rows per pane and key, returning ``(second, key, count)``."""
    return to_panes(rows, windows, [key], F.count("*").alias(count), time=time)


def with_window_range(
    panes: DataFrame, windows: Windows, ends: range | None = None
) -> DataFrame:
    """Replace ``second`` with ``first_end`` and ``last_end``, the range of windows that contain the pane."""
    first_end = windows.first_end(F.col("second"))
    last_end = windows.last_end(F.col("second"))
    if ends is not None:
        first_end = F.greatest(first_end, F.lit(ends.start))
        last_end = F.least(last_end, F.lit(ends.stop - ends.step))
    window_ranges = panes.withColumns(
        {"first_end": first_end, "last_end": last_end}
    ).drop("second")
    return (
        window_ranges
        if ends is None
        else window_ranges.filter(F.col("first_end") <= F.col("last_end"))
    )


def expand_window_range(window_ranges: DataFrame, slide: int) -> DataFrame:
    """Explode each row into one row per ``window_end`` from ``first_end`` to ``last_end``."""
    return (
        window_ranges.withColumn(
            "window_end", F.explode(F.sequence("first_end", "last_end", F.lit(slide)))
        )
        .withColumn("window_end", F.timestamp_seconds("window_end"))
        .drop("first_end", "last_end")
    )


def explode_panes_to_windows(
    panes: DataFrame, windows: Windows, ends: range | None = None
) -> DataFrame:
    """Explode each pane into one row per window that contains it, replacing ``second`` with ``window_end``."""
    return expand_window_range(with_window_range(panes, windows, ends), windows.slide)


def window_sums(
    panes: DataFrame,
    windows: Windows,
    keys: Sequence[str] = (),
    ends: range | None = None,
) -> DataFrame:
    """Sum every pane measure per window and ``keys``. Empty windows are omitted."""
    measures = [column for column in panes.columns if column not in ("second", *keys)]
    return (
        explode_panes_to_windows(panes, windows, ends)
        .groupBy("window_end", *keys)
        .agg(*(F.sum(m).alias(m) for m in measures))
    )


def count_changes(
    panes: DataFrame,
    windows: Windows,
    key: str,
    ends: range,
    previous_counts: DataFrame | None,
) -> DataFrame:
    """Return ``(window_end, key, entered, expired, hits)`` for each slide in ``ends`` that changes a key's count.

    ``previous_counts`` is ``(key, hits)`` for the window just before ``ends``. Only panes that enter or
    leave a window are needed.
    """
    second = F.col("second")
    hits = F.col("hits")
    zero = F.lit(0)

    def build_delta(end: Column, entered: Column, expired: Column) -> Column:
        return F.struct(
            end.alias("end"), entered.alias("entered"), expired.alias("expired")
        )

    entry_delta = build_delta(windows.first_end(second), hits, zero)
    expiry_delta = build_delta(windows.last_end(second) + windows.slide, zero, hits)
    deltas = panes.select(key, F.inline(F.array(entry_delta, expiry_delta))).filter(
        in_ranges(F.col("end"), [ends])
    )
    if previous_counts is not None:
        deltas = deltas.union(
            previous_counts.select(key, F.lit(ends.start - ends.step), hits, zero)
        )
    # This window processes at most one row per key and slide, even for hot keys.
    running_count = F.sum(F.col("entered") - F.col("expired")).over(
        Window.partitionBy(key).orderBy("end")
    )
    return (
        deltas.groupBy("end", key)
        .agg(F.sum("entered").alias("entered"), F.sum("expired").alias("expired"))
        .filter(F.col("entered") != F.col("expired"))
        .withColumn("hits", running_count)
        .filter(F.col("end") >= ends.start)
        .select(
            F.timestamp_seconds("end").alias("window_end"),
            key,
            "entered",
            "expired",
            "hits",
        )
    )


def fill_missing_windows(totals: DataFrame, ends: range) -> DataFrame:
    """Return a row for every window in ``ends``, filling numeric values missing from ``totals`` with zero."""
    time_spine = totals.sparkSession.range(
        ends.start, ends.stop, ends.step, numPartitions=len(ends) // 100_000 + 1
    )
    return (
        time_spine.select(F.timestamp_seconds("id").alias("window_end"))
        .join(totals, "window_end", "left")
        .fillna(0)
    )


def get_covering_window_ends(
    panes: DataFrame, windows: Windows, trailing: bool = False
) -> range:
    """Return the window end times from the earliest pane to the latest; see ``Windows.covering``."""
    first_pane, last_pane = panes.agg(F.min("second"), F.max("second")).first()
    return (
        range(0, 0, windows.slide)
        if first_pane is None
        else windows.covering(first_pane, last_pane, trailing)
    )


def with_window_start(rows: DataFrame, windows: Windows, output_col: str) -> DataFrame:
    """Replace ``window_end`` with the window start time, as a leading column named ``output_col``."""
    return rows.select(
        windows.start_time().alias(output_col), *rows.drop("window_end").columns
    )


def with_batch_time(rows: DataFrame, epoch_col: str = "second") -> DataFrame:
    """Replace a column of epoch seconds with a leading ``batch_time`` timestamp column."""
    return rows.select(F.timestamp_seconds(epoch_col).alias("batch_time"), "*").drop(
        epoch_col
    )
