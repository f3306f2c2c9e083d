"""Counts and rankings by any key over sliding windows of ingestion time."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.time import Windows
from millrace.operators.leaderboard import sliding_top_k
from millrace.operators.windows import count_changes, count_panes, window_sums
from millrace.streaming.closing import ClosedWindows, LateDataPolicy, WindowedStream
from millrace.streaming.run import Job, Run
from millrace.streaming.sinks import write_to_summary
from millrace.streaming.tables import BatchTable, SnapshotTable
from millrace.streaming.totals import IncrementalWindowCounts


def live_counts(df: DataFrame, run: Run, key: str, windows: Windows) -> Job:
    """Maintain ``(window_start, window_end, key, hits)``, including open windows and arbitrarily late rows."""

    def merge_panes(panes_df: DataFrame) -> DataFrame:
        return panes_df.groupBy("second", key).agg(F.sum("hits").alias("hits"))

    def sum_by_window(panes_df: DataFrame) -> DataFrame:
        return window_sums(panes_df, windows, [key]).select(
            windows.start_time().alias("window_start"), "*"
        )

    count_batch = partial(count_panes, windows=windows, key=key)
    return write_to_summary(
        df.select("ts", key),
        run,
        f"{key}_counts",
        count_batch,
        merge_panes,
        sum_by_window,
    )


def sliding_counts(df: DataFrame, run: Run, key: str, windows: Windows) -> Job:
    """Write ``(window_end, key, hits)`` for each window as it closes. Supports any key and any window overlap."""
    window_counts = IncrementalWindowCounts(df.sparkSession, run, key, "hits")

    def count_by_window(closed: ClosedWindows) -> DataFrame:
        return window_sums(window_counts.panes(closed), windows, [key], closed.ends)

    stream = WindowedStream(
        df.select("ts", key),
        windows,
        lambda batch_df: count_panes(batch_df, windows, key),
    )
    return stream.report(run, f"{key}_counts", count_by_window)


def changed_counts(df: DataFrame, run: Run, key: str, windows: Windows) -> Job:
    """Write ``(window_end, key, entered, expired, hits)`` once for each slide that changes a key's count.

    Current counts are kept as state, so each slide reads only the panes entering and leaving the window.
    Emitted changes cannot be retracted, so rows that arrive after their slide go to the side output ``late``.
    """
    changelog_table = BatchTable(df.sparkSession, run.path(f"{key}_count_changes"))
    counts_table = SnapshotTable(df.sparkSession, run.path(f"{key}_counts"))

    def write_changes(closed: ClosedWindows) -> None:
        incoming = range(closed.starts.start, closed.starts.stop)
        delta_panes_df = closed.read(
            [
                range(incoming.start - windows.length, incoming.stop - windows.length),
                incoming,
            ]
        )
        previous_df = counts_table.previous(closed.batch.id)
        changes_df = changelog_table.append(
            count_changes(delta_panes_df, windows, key, closed.ends, previous_df),
            closed.batch.id,
        )
        run.show_heads(
            f"{key}_count_changes", changes_df, "window_end", [F.desc("hits"), key]
        )
        counts_df = changes_df.select(
            key, (F.col("entered") - F.col("expired")).alias("hits")
        )
        counts_df = (
            counts_df if previous_df is None else counts_df.unionByName(previous_df)
        )
        counts_table.append(
            counts_df.groupBy(key).agg(F.sum("hits").alias("hits")).filter("hits > 0"),
            closed.batch.id,
        )

    # Retain each pane for one slide after its last window so that it can be subtracted when it expires.
    extended_windows = Windows(windows.length + windows.slide, windows.slide)
    stream = WindowedStream(
        df.select("ts", key),
        extended_windows,
        lambda batch_df: count_panes(batch_df, extended_windows, key),
        LateDataPolicy.SET_ASIDE,
    )
    return stream.each_closed(
        run, write_changes, changelog_table.read, counts=counts_table.read
    )


def top_keys(
    df: DataFrame,
    run: Run,
    key: str,
    windows: Windows,
    k: int = 10,
    count: str = "hits",
    identity: Sequence[str] = (),
) -> Job:
    """Write ``(window_end, rank, key, count)`` for the ``k`` most frequent keys in each window.

    ``identity`` lists the deduplication key columns, for sources that can deliver duplicates.
    """
    candidates_table = SnapshotTable(df.sparkSession, run.path("contenders"))
    window_counts = IncrementalWindowCounts(df.sparkSession, run, key, count)

    def rank_keys(closed: ClosedWindows) -> DataFrame:
        write_candidates = partial(candidates_table.append, batch_id=closed.batch.id)
        return sliding_top_k(
            window_counts.panes(closed),
            windows,
            key,
            count,
            k,
            closed.ends,
            write_candidates,
        )

    projected_df = df.select(*dict.fromkeys(["ts", key, *identity]))
    stream = WindowedStream(
        projected_df,
        windows,
        lambda batch_df: count_panes(batch_df, windows, key, count),
        identity=identity,
    )
    return stream.report(run, f"top_{key}s", rank_keys)
