"""Skew-tolerant sessionization that stays parallel when one IP sends a large share of all traffic.

Hits are never partitioned by visitor alone. Time is bucketed into slots as long as the idle timeout,
so a visitor's hits in one slot always belong to the same session. Hits are grouped by visitor and
slot, salted by input split, and pre-aggregated into a *fragment*: a partial session with a time
range, counters and the first few clicks. Only fragments are sorted per visitor and merged.

A merged session is itself a fragment, so stored sessions and new hits can be merged again in any
order. The streaming jobs rely on that.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.access_log import extract_url_lenient, outcome_flags
from millrace.functions.time import MICROS, floor_to, period_start, add_seconds
from millrace.operators.logs import parse_timestamped_events, with_fields
from millrace.operators.series import Measures, merge_previous_measures

OUTCOMES = ("successes", "redirects", "errors")

# Maximum number of tasks that process one visitor's hits within one slot.
_NUM_SALT_BUCKETS = 4096
_FRAGMENT_ORDER = ("first_ts", "first_seq")


def parse_hits(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``ip``, ``url``, ``status`` and the ``OUTCOMES`` as 0 or 1.

    Rows without a visitor have a null ``ip``; they are kept because their timestamps still advance time.
    """
    outcomes = dict(zip(OUTCOMES, outcome_flags(F.col("status")), strict=True))
    parsed = with_fields(lines, "ip", "request")
    return parsed.withColumns(
        {"url": extract_url_lenient(F.col("request")), **outcomes}
    ).drop("line", "valid", "request")


def parse_visitor_hits(lines: DataFrame) -> DataFrame:
    """Return the rows of ``parse_hits`` with a non-null ``ip``."""
    return parse_hits(lines).filter(F.col("ip").isNotNull())


def parse_event_time_hits(lines: DataFrame, late_threshold: int) -> DataFrame:
    """Parse hits, using the offset-adjusted event time as ``ts``.

    ``late_hits`` is 1 if the arrival delay exceeds ``late_threshold`` seconds.
    """
    events = parse_timestamped_events(lines, "ip", "request", use_offset=True).filter(
        F.col("ip").isNotNull()
    )
    is_late = F.col("ts") > add_seconds("event_time", late_threshold)
    hit_cols = {
        "late_hits": is_late.cast("int"),
        "ts": F.col("event_time"),
        "url": extract_url_lenient(F.col("request")),
    }
    return events.withColumns(hit_cols).drop("line", "request", "status", "event_time")


def with_range_partition_id(hits: DataFrame) -> DataFrame:
    """Range-partition the hits evenly and add the partition ID as ``range``. A hot key spans several partitions.

    Partition boundaries are nondeterministic. Materialize the result before reading it twice.
    """
    return hits.repartitionByRange("ip", "ts", "seq").withColumn(
        "range", F.spark_partition_id()
    )


@dataclass(frozen=True)
class Sessionizer:
    """Groups hits ``(ip, ts, seq, url, *measures)`` into sessions.

    A session ends after more than ``gap`` seconds of inactivity; with ``gap=None`` it never ends. A session
    keeps its first ``clicks`` URLs ordered by ``(ts, seq)``, and the aggregate of each measure.
    """

    gap: int | None = 1800
    clicks: int = 10
    measures: Measures = field(default_factory=lambda: dict.fromkeys(OUTCOMES, F.sum))

    def __post_init__(self) -> None:
        if self.clicks < 1 or (self.gap is not None and self.gap < 1):
            raise ValueError("the gap and the number of clicks must be at least 1")

    def build(self, hits: DataFrame) -> DataFrame:
        """Return one ``(ip, first_ts, last_ts, hits, clickstream, *measures)`` row per session."""
        return self.describe(self.merge(self.fragments(hits)))

    def fragments(self, hits: DataFrame) -> DataFrame:
        """Pre-aggregate hits into fragments, each of which belongs to a single session."""
        slot = period_start("ts", self.gap) if self.gap else F.lit(0)
        return self._slot_fragments(hits, slot).drop("slot")

    def merge(self, fragments: DataFrame) -> DataFrame:
        """Merge fragments into one row per session."""
        if self.gap is None:
            return self._combine(fragments, ["ip"])
        return self._combine(
            self._link(fragments, _FRAGMENT_ORDER), ["ip", "session"]
        ).drop("session")

    def describe(self, sessions: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Project merged sessions to the output schema, with plain URLs as the ``clickstream``."""
        clickstream = F.col("clicks.url").alias("clickstream")
        return sessions.select(
            *passthrough_cols,
            "ip",
            "first_ts",
            "last_ts",
            "hits",
            clickstream,
            *self.measures,
        )

    def is_live(self, now: Column) -> Column:
        """Return whether a session is still active, meaning a hit at ``now`` would extend it."""
        return add_seconds("last_ts", self.gap) >= now if self.gap else F.lit(True)

    def snapshots(self, hits: DataFrame, every: int, until: Column) -> DataFrame:
        """Return point-in-time snapshots of active sessions at each multiple of ``every`` seconds up to ``until``.

        A snapshot includes the hits at or before its ``as_of`` timestamp.
        """
        if self.gap is None:
            raise ValueError("snapshots need sessions that end")
        first_snapshot = F.timestamp_micros(
            -floor_to(-F.unix_micros("ts"), every * MICROS)
        )
        slot = F.struct(
            first_snapshot.alias("as_of"), period_start("ts", self.gap).alias("period")
        )
        # Without the repartition, _combine and _link would each shuffle the fragments.
        fragments = self._combine(
            self._slot_fragments(hits, slot).repartition("ip"), ["ip", "slot"]
        )
        states = self._accumulate(
            self._link(fragments, ["slot"]), ["ip", "session"], ["slot"]
        )
        # A state is valid until the next one supersedes it or its session expires.
        next_as_of = F.lead("slot.as_of").over(Window.partitionBy("ip").orderBy("slot"))
        valid_until = F.least(
            add_seconds(next_as_of, -every), add_seconds("last_ts", self.gap)
        )
        snapshot_times = F.sequence(
            F.unix_seconds("slot.as_of"), F.unix_seconds("shown_until"), F.lit(every)
        )
        snapshots = (
            states.withColumn("shown_until", valid_until)
            .filter(F.col("slot.as_of") <= F.col("shown_until"))
            .withColumn("tick", F.explode(snapshot_times))
            .withColumn("as_of", F.timestamp_seconds("tick"))
        )
        return self.describe(snapshots.filter(F.col("as_of") <= until), "as_of")

    def progress(
        self, partitioned_hits: DataFrame, previous_sessions: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the session state after each hit, and the fragments of both inputs.

        ``partitioned_hits`` must be a materialized result of ``with_range_partition_id``.
        ``previous_sessions`` holds merged sessions that the hits may extend. Running totals are computed
        within each range partition and then offset by the totals of the preceding partitions.
        """
        period = period_start("ts", self.gap) if self.gap else F.lit(0).cast("long")
        slot = F.struct("range", period.alias("period"))
        hit_fragments = self._singles(partitioned_hits.withColumn("slot", slot), "slot")
        fragments = self._combine(hit_fragments, ["ip", "slot"])
        if previous_sessions is not None:
            initial_slot = F.struct(
                F.lit(-1).alias("range"), F.unix_seconds("first_ts").alias("period")
            )
            fragments = fragments.unionByName(
                previous_sessions.withColumn("slot", initial_slot)
            )

        states = self._accumulate(
            self._link(fragments, ["slot"]), ["ip", "session"], ["slot"]
        )
        state = F.struct(*self._totals, "clicks")
        previous_state = F.lag(state).over(
            Window.partitionBy("ip", "session").orderBy("slot")
        )
        offsets = states.select("ip", "slot", previous_state.alias("before")).filter(
            F.col("before").isNotNull()
        )

        running_totals = self._accumulate(
            hit_fragments, ["ip", "slot"], _FRAGMENT_ORDER
        ).join(offsets, ["ip", "slot"], "left")
        clicks = F.coalesce(
            F.slice(F.concat("before.clicks", "clicks"), 1, self.clicks), "clicks"
        )
        updates = running_totals.withColumns(
            {**merge_previous_measures(self._totals, F.col("before")), "clicks": clicks}
        )
        return self.describe(
            updates.withColumnRenamed("first_seq", "seq"), "seq"
        ), fragments.drop("slot")

    @property
    def _totals(self) -> Measures:
        return {"first_ts": F.min, "last_ts": F.max, "hits": F.sum, **self.measures}

    def _singles(self, hits: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Convert each hit to a single-hit fragment."""
        return hits.select(
            "ip",
            *passthrough_cols,
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("hits"),
            *self.measures,
            F.array(F.struct("ts", "seq", "url")).alias("clicks"),
            F.col("seq").alias("first_seq"),
        )

    def _slot_fragments(self, hits: DataFrame, slot: Column) -> DataFrame:
        projected = hits.select("ip", "ts", "seq", "url", *self.measures)
        keys = ["ip", "slot", "salt"]
        salted = projected.withColumns(
            {"slot": slot, "salt": F.spark_partition_id() % _NUM_SALT_BUCKETS}
        ).repartition(*keys)
        return self._combine(self._singles(salted, "slot", "salt"), keys).drop("salt")

    def _combine(self, fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge each group into one fragment. Uses a window because ``groupBy`` would sort the rows again."""
        merged = self._totaled(
            fragments, keys, _FRAGMENT_ORDER, Window.unboundedFollowing
        ).filter(F.col("nth") == 1)
        return merged.withColumn(
            "clicks", F.slice(F.sort_array("clicks"), 1, self.clicks)
        ).drop("nth")

    def _accumulate(
        self, fragments: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Compute running aggregates over each group's fragments, which must not overlap in time."""
        running_totals = self._totaled(fragments, keys, order, Window.currentRow)
        return running_totals.withColumn(
            "clicks", F.slice("clicks", 1, self.clicks)
        ).drop("nth")

    def _totaled(
        self,
        fragments: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        frame_end: int,
    ) -> DataFrame:
        """Aggregate each group from its first row to ``frame_end``, and add the row number as ``nth``.

        A group's first n clicks are all in its n earliest-starting fragments, so only those are collected.
        """
        group_window = Window.partitionBy(*keys).orderBy(*order)
        frame = group_window.rowsBetween(Window.unboundedPreceding, frame_end)
        totals = {
            name: aggregate(name).over(frame)
            for name, aggregate in self._totals.items()
        }
        clicks = F.flatten(
            F.collect_list(F.when(F.col("nth") <= self.clicks, F.col("clicks"))).over(
                frame
            )
        )
        return fragments.withColumn(
            "nth", F.row_number().over(group_window)
        ).withColumns({**totals, "clicks": clicks})

    def _link(self, fragments: DataFrame, order: Sequence[str]) -> DataFrame:
        """Add ``session``, a sequential session ID per visitor."""
        visitor_window = Window.partitionBy("ip").orderBy(*order)
        previous_hit_ts = F.max("last_ts").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            F.col("first_ts") > add_seconds(previous_hit_ts, self.gap)
            if self.gap
            else F.lit(False)
        )
        session_id = F.count_if("after_pause").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            fragments.withColumn("after_pause", exceeds_gap)
            .withColumn("session", session_id)
            .drop("after_pause")
        )
