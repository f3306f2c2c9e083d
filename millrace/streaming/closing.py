"""Processing of time windows once they are complete.

Spark's streaming aggregations cannot rank, emit empty windows, or expose a period's raw
rows. Jobs that need this store each micro-batch as panes in a table, and process a window with
ordinary batch operators once stream time has passed its end. Results are then independent of
micro-batch boundaries, and late rows are never dropped or assigned a different timestamp.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from enum import Enum, auto
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import Windows, merge_ranges, period_start, in_ranges
from millrace.operators.batching import collect_batch_starts
from millrace.operators.series import Measures, running_totals
from millrace.operators.windows import with_window_start
from millrace.streaming.batches import MicroBatch, cached, start_foreach_batch
from millrace.streaming.panes import PaneStore
from millrace.streaming.run import Job, Run
from millrace.streaming.tables import (
    BATCH_ID,
    BatchTable,
    SeriesTable,
    aggregate_non_null,
)


class LateDataPolicy(Enum):
    """How to handle a row that arrives after its window has closed."""

    REVISE = auto()
    """Reprocess the windows that contain the row."""
    SET_ASIDE = auto()
    """Route its pane to the ``late`` side output. For work that cannot be redone: files, pages, model updates."""


@dataclass(frozen=True)
class ClosedWindows:
    """The windows closed or revised by one micro-batch.

    Attributes:
        spans: Window end times, as ascending ranges.
        read: Returns the panes that start in the given ranges of epoch seconds.
        first_new: Windows that end before this time were already closed.
        previous_id: ID of the last earlier micro-batch that closed or revised a window.
    """

    windows: Windows
    spans: Sequence[range]
    read: Callable[[Sequence[range]], DataFrame]
    batch: MicroBatch
    first_new: int | None
    previous_id: int | None

    @property
    def ends(self) -> range:
        """The range from the first window end to the last. ``spans`` has gaps only when windows are revised."""
        slide = self.windows.slide
        return (
            range(self.spans[0].start, self.spans[-1].stop, slide)
            if self.spans
            else range(0, 0, slide)
        )

    @property
    def starts(self) -> range:
        """The start times of tumbling windows, which are the values of ``second`` in ``panes``."""
        return range(
            self.ends.start - self.ends.step,
            self.ends.stop - self.ends.step,
            self.ends.step,
        )

    @property
    def revises(self) -> bool:
        """Whether any of the windows was previously closed."""
        return (
            bool(self.spans)
            and self.first_new is not None
            and self.ends.start < self.first_new
        )

    @cached_property
    def panes(self) -> DataFrame:
        """All panes within the windows."""
        return self.read(
            [range(span[0] - self.windows.length, span[-1]) for span in self.spans]
        )


@dataclass(frozen=True)
class _Progress:
    """Job progress after a micro-batch, stored with that batch's panes so that retries are deterministic.

    Attributes:
        oldest, newest: The minimum and maximum times seen so far, in epoch seconds.
        first_closed, first_open: End times of the first closed window and the first open window.
        closed_by: ID of the last micro-batch that closed or revised a window.
        late_since: ID of the first micro-batch with late rows whose windows are pending revision.
    """

    oldest: int | None = None
    newest: int | None = None
    first_closed: int | None = None
    first_open: int | None = None
    closed_by: int | None = None
    late_since: int | None = None


@dataclass(frozen=True)
class WindowedStream:
    """A stream and its windowing configuration.

    Attributes:
        rows: The streaming DataFrame.
        windows: The time window definition.
        to_panes: Reduces a micro-batch to rows with a ``second`` column holding the pane start time.
        late: The policy for rows that arrive after their window has closed.
        trailing: Whether a finished stream also closes the windows that end after its last slide.
        identity: Deduplication key columns, if the source can deliver duplicates.
    """

    rows: DataFrame
    windows: Windows
    to_panes: Callable[[DataFrame], DataFrame]
    late: LateDataPolicy = LateDataPolicy.REVISE
    trailing: bool = True
    identity: Sequence[str] = ()

    @classmethod
    def batches(
        cls, stream_df: DataFrame, seconds: int, dedup_keys: Sequence[str] = ()
    ) -> "WindowedStream":
        """Group raw rows into tumbling windows on ``ts``. Each row is processed or routed to ``late`` exactly once."""
        if "second" in stream_df.columns:
            raise ValueError(
                "the column name 'second' is needed for the start of each row's batch"
            )

        def with_batch_start(batch_df: DataFrame) -> DataFrame:
            return batch_df.withColumn("second", period_start("ts", seconds))

        return cls(
            stream_df,
            Windows.tumbling(seconds),
            with_batch_start,
            LateDataPolicy.SET_ASIDE,
            identity=dedup_keys,
        )

    def each_closed(
        self,
        run: Run,
        handler: Callable[[ClosedWindows], object],
        result: Callable[[], DataFrame],
        **side_outputs: Callable[[], DataFrame],
    ) -> Job:
        """Start a job that passes closed windows to ``handler``, which must tolerate batch retries.

        Until the first window closes, the handler is called with no windows so that the outputs exist.
        """
        closer = _WindowCloser(self, run, handler)
        if self.late is LateDataPolicy.REVISE:
            return Job(
                start_foreach_batch(
                    self.rows, run, closer.close_and_revise, self.identity
                ),
                result,
                **side_outputs,
            )
        query = start_foreach_batch(
            self.rows, run, closer.close_and_set_aside, self.identity
        )
        return Job(query, result, late=closer.late_panes, **side_outputs)

    def report(
        self, run: Run, name: str, compute: Callable[[ClosedWindows], DataFrame]
    ) -> Job:
        """Write the result of ``compute`` to table ``name``. Its first column is ``window_end`` or the window start.

        Each window is written once unless late data revises it, in which case reads return only the latest
        version. The ``with_revisions`` side output adds each window's revision count.
        """
        table = BatchTable(self.rows.sparkSession, run.path(name))

        def write_report(closed: ClosedWindows) -> None:
            df = compute(closed)
            window_end = F.unix_seconds(df.columns[0]) + (
                0 if df.columns[0] == "window_end" else self.windows.length
            )
            was_closed = (window_end < closed.first_new).eqNullSafe(True)
            df = df.filter(in_ranges(window_end, closed.spans)).withColumn(
                "revised", was_closed
            )
            has_revisions = closed.revises or table.last_note(
                before=closed.batch.id
            ).get("revised", False)
            written_df = table.append(
                df, closed.batch.id, lambda _: {"revised": has_revisions}
            )
            run.show(
                name,
                written_df if closed.revises else written_df.drop("revised"),
                written_df.columns[:2],
            )

        def read_report(with_revisions: bool = False) -> DataFrame:
            df = table.read_with_batch_id()
            window_spec = Window.partitionBy(df.columns[0])
            if with_revisions:
                revision_batch_ids = F.collect_set(
                    F.when(F.col("revised"), F.col(BATCH_ID))
                ).over(window_spec)
                df = df.withColumn("revisions", F.size(revision_batch_ids))
            if table.last_note()["revised"]:
                df = df.withColumn("_newest", F.max(BATCH_ID).over(window_spec)).filter(
                    f"{BATCH_ID} = _newest"
                )
            return df.drop(BATCH_ID, "_newest", "revised")

        return self.each_closed(
            run,
            write_report,
            read_report,
            with_revisions=lambda: read_report(with_revisions=True),
        )

    def running_report(
        self,
        run: Run,
        name: str,
        compute: Callable[[ClosedWindows], DataFrame],
        measures: Measures,
        **derived_cols: Column,
    ) -> Job:
        """Like ``report``, but write one row per ``batch_time`` with running totals of ``measures``.

        ``derived_cols`` defines additional columns computed from the running totals.
        """
        if self.late is not LateDataPolicy.SET_ASIDE:
            raise ValueError(
                "running totals cannot be revised; late rows must be set aside"
            )
        table = SeriesTable(self.rows.sparkSession, run.path(name), "batch_time")

        def write_totals(closed: ClosedWindows) -> None:
            df = with_window_start(compute(closed), self.windows, "batch_time")
            previous_totals_df = table.last_row(before=closed.batch.id)
            if previous_totals_df is not None:
                df = df.unionByName(previous_totals_df.select(*df.columns))
            batch_start = F.unix_seconds("batch_time")
            totals_df = running_totals(
                df, batch_start, self.windows.slide, measures
            ).filter(batch_start >= closed.starts.start)
            run.show(
                name,
                table.append(totals_df.withColumns(derived_cols), closed.batch.id),
                ["batch_time"],
            )

        return self.each_closed(run, write_totals, table.read)


class _WindowCloser:
    """Consumes the micro-batches of a ``WindowedStream`` and passes completed windows to a handler."""

    def __init__(
        self,
        stream: WindowedStream,
        run: Run,
        handler: Callable[[ClosedWindows], object],
    ):
        self._stream = stream
        self._windows = stream.windows
        self._lateness = run.lateness
        self._handle = handler
        self._store = PaneStore(stream.rows.sparkSession, run)
        self._late = BatchTable(stream.rows.sparkSession, run.path("late"))
        if self._store.recent.last_note().get(
            "windows", asdict(self._windows)
        ) != asdict(self._windows):
            raise ValueError(
                f"the job at {run.root} was started with other windows; give it a new root"
            )

    def close_and_revise(self, batch: MicroBatch) -> None:
        """Close and revise windows, retaining all panes because late data may require any of them again."""
        recent_table = self._store.recent
        before = self._progress(before=batch.id)

        def get_first_late_batch_id(min_second: int | None) -> int | None:
            return aggregate_non_null(
                min,
                before.late_since,
                batch.id if self._is_late(min_second, before) else None,
            )

        def build_metadata(time_bounds: dict) -> dict:
            pending = replace(
                before, late_since=get_first_late_batch_id(time_bounds["first"])
            )
            return self._note(
                self._advanced(
                    pending, time_bounds["first"], time_bounds["last"], batch
                )
            )

        recent_table.append(self._stream.to_panes(batch.rows), batch.id, build_metadata)
        emits_windows = self._progress(before=batch.id + 1).closed_by == batch.id
        revised_spans = (
            self._revised_ends(
                before, get_first_late_batch_id(recent_table.note(batch.id)["first"])
            )
            if emits_windows
            else []
        )
        self._hand_over(
            batch,
            before,
            revised_spans,
            lambda periods: self._store.read(periods, batch.id + 1),
        )
        if emits_windows and before.closed_by is not None:
            self._store.fold_before(
                before.first_open - self._windows.length - self._windows.slide,
                before.closed_by,
            )

    def close_and_set_aside(self, batch: MicroBatch) -> None:
        """Close windows, storing only the panes that open windows need. Other on-time panes go straight to the handler."""
        before = self._progress(before=batch.id)
        pane_start = F.col("second")
        with cached(self._stream.to_panes(batch.rows)) as panes_df:
            ((min_second, max_second),) = panes_df.agg(
                F.min(pane_start), F.max(pane_start)
            ).collect()
            if self._is_late(min_second, before):
                is_late = self._windows.first_end(pane_start) < before.first_open
                self._late.append(panes_df.filter(is_late), batch.id)
                panes_df = panes_df.filter(~is_late)
            after = self._advanced(before, min_second, max_second, batch)
            retained_df = (
                panes_df
                if after.first_open is None
                else panes_df.filter(
                    pane_start >= after.first_open - self._windows.length
                )
            )
            self._store.recent.append(
                retained_df, batch.id, lambda _: self._note(after)
            )

            def read_panes(periods: Sequence[range]) -> DataFrame:
                return self._store.read(periods, batch.id).unionByName(
                    panes_df.filter(in_ranges(pane_start, periods))
                )

            self._hand_over(batch, before, [], read_panes)
        if after.closed_by == batch.id:
            # All outputs of this batch have been written, so these panes are not needed even on retry.
            self._store.discard_before(
                after.first_open - self._windows.length, batch.id
            )

    def late_panes(self) -> DataFrame:
        """Return the panes that arrived after their window closed, with their original ``second``."""
        return self._late.read_or_empty(self._store.recent.read_batches([]))

    def _hand_over(
        self,
        batch: MicroBatch,
        before: _Progress,
        revised_spans: list[range],
        read_panes: Callable,
    ) -> None:
        after = self._progress(before=batch.id + 1)
        slide = self._windows.slide
        if before.first_open is not None:
            # A row older than all previous rows also adds the empty windows in between.
            new_bounds = [
                (after.first_closed, before.first_closed),
                (before.first_open, after.first_open),
            ]
        else:
            new_bounds = (
                []
                if after.first_open is None
                else [(after.first_closed, after.first_open)]
            )
        spans = merge_ranges(
            [*revised_spans, *(range(start, stop, slide) for start, stop in new_bounds)]
        )
        if spans or not (batch.draining or before.closed_by is not None):
            self._handle(
                ClosedWindows(
                    self._windows,
                    spans,
                    read_panes,
                    batch,
                    before.first_open,
                    before.closed_by,
                )
            )

    def _advanced(
        self,
        before: _Progress,
        min_second: int | None,
        max_second: int | None,
        batch: MicroBatch,
    ) -> _Progress:
        """Return the progress after a micro-batch whose panes range from ``min_second`` to ``max_second``."""
        windows = self._windows
        if self._lateness % windows.pane:
            # Pane start times are too coarse for this allowed lateness, so use the event timestamps.
            max_second = aggregate_non_null(
                max, max_second, batch.rows.agg(F.max(F.unix_seconds("ts"))).first()[0]
            )
        oldest = aggregate_non_null(min, before.oldest, min_second, batch.now)
        newest = aggregate_non_null(max, before.newest, max_second)
        progress = replace(before, oldest=oldest, newest=newest)
        stream_time = batch.clock(newest)
        if batch.draining or stream_time is None:
            return progress

        window_ends = windows.covering(oldest, stream_time, self._stream.trailing)
        close_before = (
            window_ends.stop
            if batch.final
            else windows.first_end(stream_time - self._lateness)
        )
        nothing_to_close = close_before < window_ends.start or (
            close_before == window_ends.start
            and self._stream.late is LateDataPolicy.SET_ASIDE
        )
        if before.first_open is None and nothing_to_close:
            return progress
        first_closed = aggregate_non_null(min, before.first_closed, window_ends.start)
        if (
            self._stream.late is LateDataPolicy.SET_ASIDE
            and before.first_closed is not None
        ):
            first_closed = before.first_closed
        first_open = aggregate_non_null(max, before.first_open, close_before)
        emits_windows = (
            first_open > aggregate_non_null(max, before.first_open, first_closed)
            or before.late_since is not None
        )
        return _Progress(
            oldest,
            newest,
            first_closed,
            first_open,
            batch.id if emits_windows else before.closed_by,
        )

    def _revised_ends(
        self, before: _Progress, first_late_batch_id: int | None
    ) -> list[range]:
        """Return the end times of closed windows that contain a pane from ``first_late_batch_id`` or later."""
        if first_late_batch_id is None:
            return []
        recent_table = self._store.recent
        windows = self._windows
        panes_df = recent_table.read_batches(
            [
                batch_id
                for batch_id in recent_table.newest_first()
                if batch_id >= first_late_batch_id
            ]
        )
        late_pane_starts = collect_batch_starts(
            panes_df.filter(windows.first_end(F.col("second")) < before.first_open)
        )
        affected_spans = (
            windows.covering(second, second, trailing=True)
            for second in late_pane_starts
        )
        return [
            range(span.start, min(span.stop, before.first_open), span.step)
            for span in affected_spans
        ]

    def _is_late(self, second: int | None, progress: _Progress) -> bool:
        return (
            None not in (second, progress.first_open)
            and self._windows.first_end(second) < progress.first_open
        )

    def _progress(self, before: int) -> _Progress:
        return _Progress(**self._store.recent.last_note(before).get("progress", {}))

    def _note(self, progress: _Progress) -> dict:
        return {"windows": asdict(self._windows), "progress": asdict(progress)}
