"""Incrementally maintained counts over sliding windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.streaming.closing import ClosedWindows
from millrace.streaming.run import Run
from millrace.streaming.tables import SnapshotTable

# With fewer panes per window, reading all of them costs no more than reading the totals and two panes.
_MIN_OVERLAP = 4


class IncrementalWindowCounts:
    """Stores per-key counts for the last closed window, so each slide reads only incoming and outgoing panes."""

    def __init__(self, spark: SparkSession, run: Run, key: str, count: str):
        self._table = SnapshotTable(spark, run.path("window_totals"))
        self._key, self._count = key, count

    def panes(self, closed: ClosedWindows) -> DataFrame:
        """Return the panes for the closed windows, pre-aggregating those shared by every window into one.

        Falls back to the stored panes after a revision or an advance of more than half a window.
        """
        windows, ends = closed.windows, closed.ends
        if not ends or windows.overlap < _MIN_OVERLAP:
            return closed.panes
        panes_df = (
            self._carried_on(closed) if self._can_continue(closed) else closed.panes
        )
        if not closed.batch.final:
            last_window_df = self._summed(
                panes_df.filter(F.col("second") >= ends[-1] - windows.length)
            )
            self._table.append(
                last_window_df, closed.batch.id, lambda _: {"window_end": ends[-1]}
            )
        return panes_df

    def _can_continue(self, closed: ClosedWindows) -> bool:
        snapshot_id = self._table.latest(before=closed.batch.id)
        ends = closed.ends
        is_contiguous = (
            snapshot_id == closed.previous_id
            and self._table.note(snapshot_id).get("window_end")
            == ends.start - ends.step
        )
        return (
            is_contiguous
            and not closed.revises
            and 2 * len(ends) <= closed.windows.overlap
        )

    def _carried_on(self, closed: ClosedWindows) -> DataFrame:
        length = closed.windows.length
        last_end = closed.ends[-1]
        previous_end = closed.starts.start
        outgoing_df = closed.read([range(previous_end - length, last_end - length)])
        incoming_df = closed.read([range(previous_end, last_end)])
        totals_df = self._table.previous(closed.batch.id)
        shared_counts_df = self._summed(
            totals_df.union(outgoing_df.select(self._key, -F.col(self._count)))
        )
        shared_pane_df = shared_counts_df.withColumn(
            "second", F.lit(previous_end - closed.windows.pane)
        )
        return outgoing_df.unionByName(shared_pane_df).unionByName(incoming_df)

    def _summed(self, counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy(self._key)
            .agg(F.sum(self._count).alias(self._count))
            .filter(F.col(self._count) > 0)
        )
