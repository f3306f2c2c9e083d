"""Pane storage for windowed jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import in_ranges
from millrace.streaming.run import Run
from millrace.streaming.tables import TimeIndexedTable

# Compaction threshold: ten minutes of data at one micro-batch per second.
FOLDERS_PER_MOVE = 600


class PaneStore:
    """Stores recent panes in one directory per micro-batch, and compacts older panes retained for revisions."""

    def __init__(self, spark: SparkSession, run: Run):
        self.recent = TimeIndexedTable(spark, run.path("panes"))
        self._older = TimeIndexedTable(spark, run.path("older_panes"))

    def read(self, periods: Sequence[range], before: int) -> DataFrame:
        """Read the panes that start in any of ``periods`` from batch IDs below ``before``, pruning other directories."""

        def find_overlapping_batches(table: TimeIndexedTable) -> set[int]:
            return {
                batch_id
                for period in periods
                if period
                for batch_id in table.holding(period[0], period[-1], before)
            }

        older_ids = find_overlapping_batches(self._older)
        # A failure during compaction can leave these batches in both tables.
        moved_ids = {
            batch_id
            for older_id in older_ids
            for batch_id in self._older.note(older_id)["moved"]
        }
        panes_df = self.recent.read_batches(
            sorted(find_overlapping_batches(self.recent) - moved_ids)
        )
        if older_ids:
            panes_df = panes_df.unionByName(self._older.read_batches(sorted(older_ids)))
        return panes_df.filter(in_ranges(F.col("second"), periods))

    def fold_before(self, second: int, batch_id: int) -> None:
        """Compact this run's batches below ``batch_id`` that end before ``second``, once enough have accumulated."""
        eligible_ids = self.recent.own_batches_ending_before(second, before=batch_id)
        if len(eligible_ids) >= FOLDERS_PER_MOVE:
            panes_df = self.recent.read_batches(eligible_ids).sortWithinPartitions(
                "second"
            )
            self._older.append(panes_df, batch_id, lambda _: {"moved": eligible_ids})
            self.recent.discard(eligible_ids)

    def discard_before(self, second: int, batch_id: int) -> None:
        """Delete this run's batches that end before ``second``, except the one needed to retry ``batch_id``."""
        previous_id = self.recent.latest(before=batch_id)
        if previous_id is not None:
            self.recent.discard(
                self.recent.own_batches_ending_before(second, before=previous_id)
            )
