"""Table-backed session state. Each micro-batch writes only the sessions that it updates or closes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.time import MICROS, add_seconds
from millrace.operators.joins import broadcast_if_small
from millrace.operators.sessions import Sessionizer
from millrace.streaming.batches import MicroBatch, cached
from millrace.streaming.run import Run
from millrace.streaming.tables import (
    BatchTable,
    KeyedTable,
    TimeIndexedTable,
    aggregate_non_null,
)

# An IP address has at most 15 characters; the rest is per-row hash table overhead.
_ADDRESS_BYTES = 64


class SessionState:
    """Session state, stored in four tables under a job's root:

    ``session_changes``  per micro-batch changelog of sessions that gained hits or ended (marked ``closed``)
    ``open_sessions``    the active sessions in that changelog. Superseded versions and closed sessions
                         are filtered out on read and removed when their part is next compacted.
    ``backlog``          session fragments buffered until the source backlog is fully consumed
    ``late``             hits that would have changed a closed session, which is immutable
    """

    def __init__(self, spark: SparkSession, run: Run, sessions: Sessionizer):
        self._sessions = sessions
        self._lateness = run.lateness
        self._changes = TimeIndexedTable(spark, run.path("session_changes"))
        self._open = KeyedTable(spark, run.path("open_sessions"), self._current)
        self._backlog = BatchTable(spark, run.path("backlog"))
        self.late = BatchTable(spark, run.path("late"))

    def live(self) -> DataFrame:
        """Return the active sessions."""
        return self._sessions.describe(self._open.read())

    def changes(self) -> DataFrame:
        """Return the full session changelog."""
        return self._described(self._changes.read())

    def advance(
        self, batch: MicroBatch, sink: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Process a micro-batch of ``parse_hits`` output, delivering its changes to ``sink`` at least once."""
        if self._changes.latest() not in (self._open.latest(), batch.id):
            # The previous run failed between its two writes, and its source cannot replay that batch.
            self._publish(self._changes.latest(), sink)
        if batch.id not in self._changes:
            with cached(self._sessions.fragments(batch.rows)) as fragments_df:
                on_time_df = self._without_late_hits(batch, fragments_df)
                if batch.draining:
                    self._backlog.append(on_time_df, batch.id)
                else:
                    self._settle(on_time_df, batch)
        if batch.id in self._changes:
            self._publish(batch.id, sink)

    def _settle(self, fragments_df: DataFrame, batch: MicroBatch) -> None:
        """Write the session changes caused by new fragments, any backlog and the advancing watermark."""
        previous_progress = self._changes.last_note()
        last_committed_id = aggregate_non_null(max, self._changes.latest(), -1)
        pending_ids = [
            batch_id
            for batch_id in self._backlog.newest_first(before=batch.id)
            if batch_id > last_committed_id
        ]
        if pending_ids:
            fragments_df = fragments_df.unionByName(
                self._backlog.read_batches(pending_ids)
            )
        # Log lines without an IP also produce fragments, which are only used to advance event time.
        progress = self._times(
            previous_progress,
            fragments_df.agg(F.max(F.unix_micros("last_ts"))).first()[0],
            batch,
        )
        visits_df = fragments_df.filter(F.col("ip").isNotNull())

        def write_changes(changes_df: DataFrame) -> None:
            is_closed = ~self._is_live(progress)
            status_cols = {
                "closed": is_closed,
                "second": F.when(is_closed, F.unix_seconds("last_ts")),
            }
            self._changes.append(
                changes_df.select(*visits_df.columns).withColumns(status_cols),
                batch.id,
                lambda _: progress,
            )
            self._backlog.discard(pending_ids)

        if not previous_progress:
            write_changes(self._sessions.merge(visits_df))
            return
        state_df = self._open.unreduced().filter(self._is_live(previous_progress))
        expiring_df = state_df.filter(~self._is_live(progress))
        with cached(
            visits_df.select("ip").union(expiring_df.select("ip")).distinct()
        ) as affected_ips_df:
            lookup_df = broadcast_if_small(
                affected_ips_df, _ADDRESS_BYTES * affected_ips_df.count()
            )
            existing_df = _get_latest_versions(
                state_df.join(lookup_df, "ip", "left_semi")
            )
            merged_df = self._sessions.merge(visits_df.unionByName(existing_df))
            write_changes(
                merged_df.join(
                    existing_df.filter(self._is_live(progress)),
                    ["ip", "first_ts", "hits"],
                    "left_anti",
                )
            )

    def _publish(
        self, batch_id: int, sink: Callable[[DataFrame], object] | None
    ) -> None:
        changes_df = self._changes.read_batches([batch_id])
        if sink:
            sink(self._described(changes_df))
        self._open.merge(
            changes_df.filter(~F.col("closed")).drop("closed", "second"), batch_id
        )

    def _without_late_hits(
        self, batch: MicroBatch, fragments_df: DataFrame
    ) -> DataFrame:
        """Route hits that would change a closed session to ``late`` and return the fragments of the rest.

        Only hits older than the watermark can affect a closed session, so most batches skip the lookup.
        """
        watermark = self._changes.last_note().get("cutoff")
        gap = self._sessions.gap
        min_event_time = (
            None
            if watermark is None
            else fragments_df.agg(F.min(F.unix_micros("first_ts"))).first()[0]
        )
        if min_event_time is None or min_event_time >= watermark:
            return fragments_df
        closed_df = self._changes.between(
            min_event_time // MICROS - gap, watermark // MICROS
        )
        bounds_df = closed_df.select(
            "ip", add_seconds("first_ts", -gap), add_seconds("last_ts", gap)
        ).toDF("its_ip", "since", "until")
        join_condition = (F.col("ip") == F.col("its_ip")) & F.col("ts").between(
            F.col("since"), F.col("until")
        )
        late_df = batch.rows.join(bounds_df, join_condition, "left_semi")
        if late_df.isEmpty():
            return fragments_df
        self.late.append(late_df, batch.id)
        return self._sessions.fragments(
            batch.rows.join(bounds_df, join_condition, "left_anti")
        )

    def _times(
        self, previous_progress: dict, max_event_time: int | None, batch: MicroBatch
    ) -> dict:
        """Return the latest event time (``newest``) and the session expiry watermark (``cutoff``), in microseconds."""
        max_event_time = aggregate_non_null(
            max, previous_progress.get("newest"), max_event_time
        )
        watermark = stream_time = batch.clock(max_event_time, per_second=MICROS)
        if stream_time is not None:
            watermark = (
                stream_time + self._sessions.gap * MICROS + 1
                if batch.final
                else stream_time - self._lateness * MICROS
            )
        return {
            "newest": max_event_time,
            "cutoff": aggregate_non_null(
                max, previous_progress.get("cutoff"), watermark
            ),
        }

    def _is_live(self, progress: dict) -> Column:
        watermark = progress["cutoff"]
        return (
            F.lit(True)
            if watermark is None
            else self._sessions.is_live(F.timestamp_micros(F.lit(watermark)))
        )

    def _current(self, versions_df: DataFrame) -> DataFrame:
        # An older version never ends later than a newer one, so dropping expired rows cannot expose a stale version.
        return _get_latest_versions(
            versions_df.filter(self._is_live(self._changes.last_note()))
        )

    def _described(self, changes_df: DataFrame) -> DataFrame:
        sessions_df = self._sessions.describe(changes_df, "closed")
        return sessions_df.select(*sessions_df.columns[1:], "closed")


def _get_latest_versions(sessions: DataFrame) -> DataFrame:
    """Return the latest version of each session.

    Sessions only grow, so a row whose time range lies within another's for the same IP is an earlier version.
    """
    window_spec = Window.partitionBy("ip").orderBy("first_ts", F.desc("hits"))
    max_previous_end = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn("outdated", F.col("last_ts") <= max_previous_end)
    return flagged_df.filter("outdated IS NOT TRUE").drop("outdated")
