"""Window arithmetic on epoch seconds, independent of the session time zone."""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
HOUR = 3600

Second = TypeVar("Second", int, Column)


def floor_to(value: Second, step: int) -> Second:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - (
        F.pmod(value, F.lit(step)) if isinstance(value, Column) else value % step
    )


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned period containing ``timestamp``."""
    return floor_to(F.unix_seconds(timestamp), seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a number of elapsed seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def merge_ranges(ranges: Iterable[range]) -> list[range]:
    """Merge overlapping or adjacent ranges into a sorted list. All must share the same step and alignment."""
    merged = []
    for current in sorted(filter(None, ranges), key=lambda interval: interval.start):
        if merged and current.start <= merged[-1].stop:
            merged[-1] = range(
                merged[-1].start, max(merged[-1].stop, current.stop), current.step
            )
        else:
            merged.append(current)
    return merged


def in_ranges(epoch_second: Column, ranges: Sequence[range]) -> Column:
    """Return whether ``epoch_second`` is between the first and last value, inclusive, of any range."""
    bounds = [(interval[0], interval[-1]) for interval in ranges if interval]
    if not bounds:
        return F.lit(False)
    # Spark can push this predicate down to the file scan.
    in_outer_bounds = epoch_second.between(
        min(low for low, _ in bounds), max(high for _, high in bounds)
    )
    if len(bounds) == 1:
        return in_outer_bounds
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<array<bigint>>")
    return in_outer_bounds & F.exists(
        bounds_array, lambda pair: epoch_second.between(pair[0], pair[1])
    )


@dataclass(frozen=True)
class Windows:
    """Sliding windows ``[end - length, end)`` that end on every multiple of ``slide`` epoch seconds.

    Windows are aligned by end rather than start, so reports refresh on slide boundaries even
    when the length is not a multiple of the slide.
    """

    length: int
    slide: int

    def __post_init__(self) -> None:
        if self.slide < 1:
            raise ValueError(f"the slide must be at least one second, not {self.slide}")
        if self.length < self.slide:
            raise ValueError(
                f"a window of {self.length} s is shorter than its slide of {self.slide} s"
            )

    @classmethod
    def tumbling(cls, seconds: int) -> "Windows":
        """Create tumbling (contiguous, non-overlapping) windows."""
        return cls(seconds, seconds)

    @property
    def pane(self) -> int:
        """The pane size in seconds: the longest period that evenly divides both the length and the slide."""
        return math.gcd(self.length, self.slide)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain the same timestamp."""
        return math.ceil(self.length / self.slide)

    def first_end(self, epoch_second: Second) -> Second:
        """Return the end of the earliest window containing ``epoch_second``."""
        return floor_to(epoch_second, self.slide) + self.slide

    def last_end(self, epoch_second: Second) -> Second:
        """Return the end of the latest window containing ``epoch_second``."""
        return floor_to(epoch_second + self.length, self.slide)

    def covering(self, first_second: int, last_second: int, trailing: bool) -> range:
        """Return the window ends from the first one after ``first_second`` through the first one after ``last_second``.

        If ``trailing`` is true, extend the range to include every window containing ``last_second``.
        """
        final_end = (
            self.last_end(last_second) if trailing else self.first_end(last_second)
        )
        return range(self.first_end(first_second), final_end + self.slide, self.slide)

    def start_time(self, window_end: Column | str = "window_end") -> Column:
        """Return the start timestamp of the window ending at ``window_end``."""
        return add_seconds(window_end, -self.length)


MINUTES = Windows.tumbling(60)
