"""State that can be updated until the watermark passes it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import MICROS
from millrace.streaming.batches import MicroBatch
from millrace.streaming.run import Run
from millrace.streaming.tables import BatchTable, SnapshotTable, aggregate_non_null


class ExpiringStateStore:
    """State in two tables: ``open_<name>``, replaced on every micro-batch, and the append-only ``closed_<name>``.

    Unlike Spark's state store, the open rows are in an ordinary table that can be queried directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        run: Run,
        name: str,
        is_open: Callable[[Column], Column],
    ):
        """``is_open`` takes the watermark and returns whether a row can still be updated."""
        self.open = SnapshotTable(spark, run.path(f"open_{name}"))
        self.closed = BatchTable(spark, run.path(f"closed_{name}"))
        self._lateness = run.lateness
        self._is_open = is_open

    def with_open(self, changes_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Union ``changes_df`` with the rows that were open before this batch."""
        previous_df = self.open.previous(batch.id)
        return (
            changes_df if previous_df is None else changes_df.unionByName(previous_df)
        )

    def advance(
        self, df: DataFrame, batch: MicroBatch, batch_max_micros: int | None
    ) -> None:
        """Advance the watermark using the batch's latest event time, and write each row to the open or closed table."""
        previous_progress = self.open.last_note(before=batch.id)
        max_event_time = aggregate_non_null(
            max, previous_progress.get("newest"), batch_max_micros
        )
        watermark = previous_progress.get("cutoff")
        stream_time = batch.clock(max_event_time, per_second=MICROS)
        if stream_time is not None and not batch.draining:
            watermark = aggregate_non_null(
                max, watermark, stream_time - self._lateness * MICROS
            )
        progress = {"newest": max_event_time, "cutoff": watermark, "final": batch.final}
        if batch.id in self.closed:
            # A retry must split the rows as the first attempt did, even if the run's settings have changed.
            progress = self.closed.note(batch.id)
        self.closed.append(
            df.filter(~self._open_at(progress)), batch.id, lambda _: progress
        )
        self.open.append(
            df.filter(self._open_at(progress)), batch.id, lambda _: progress
        )

    def is_open_now(self) -> Column:
        """Return the predicate that the latest batch used to keep rows open."""
        return self._open_at(self.open.last_note())

    def _open_at(self, progress: dict) -> Column:
        if progress["final"] or progress["cutoff"] is None:
            return F.lit(not progress["final"])
        return self._is_open(F.timestamp_micros(F.lit(progress["cutoff"])))
