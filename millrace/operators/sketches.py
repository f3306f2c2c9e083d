"""Approximate aggregations using Spark's mergeable sketches, whose size does not depend on the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.time import Windows
from millrace.operators.windows import explode_panes_to_windows, to_panes

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_NUM_MERGE_GROUPS = 512


@dataclass(frozen=True)
class HeavyHitters:
    """Finds the values that make up at least ``share`` of all rows.

    Every such value is reported, values below ``share - margin`` are never reported, and the count
    error is at most half the margin. These bounds are deterministic, not probabilistic.
    """

    share: float
    margin: float

    def __post_init__(self) -> None:
        if not 0 < self.margin < self.share <= 1:
            raise ValueError("expected 0 < margin < share <= 1")

    def find(self, rows: DataFrame, value_col: str, count_col: str) -> DataFrame:
        """Return ``(value_col, count_col, total)`` for the heavy hitters of a whole table."""
        # Use a constant key: in a global aggregate, an empty task would combine zero sketches, which fails in Spark 4.1.
        sketches = self.sketch(rows.withColumn("_all", F.lit(True)), value_col, "_all")
        return self.report(self.merge(sketches, "_all"), value_col, count_col)

    def sketch(self, rows: DataFrame, value_col: str, key: str) -> DataFrame:
        """Build partial sketches as ``(key, sketch, total)``.

        Each key gets several, so that no task has to merge a sketch from every input split.
        """
        salted_groups = rows.withColumn(
            "_merger", F.spark_partition_id() % _NUM_MERGE_GROUPS
        ).groupBy(key, "_merger")
        sketch = F.call_function(
            "approx_top_k_accumulate", F.col(value_col), self._tracked
        )
        return salted_groups.agg(
            sketch.alias("sketch"), F.count("*").alias("total")
        ).drop("_merger")

    def merge(self, sketches: DataFrame, key: str) -> DataFrame:
        """Merge partial sketches into one per key."""
        merged = F.call_function("approx_top_k_combine", F.col("sketch"), self._tracked)
        return sketches.groupBy(key).agg(
            merged.alias("sketch"), F.sum("total").alias("total")
        )

    def report(
        self,
        sketches: DataFrame,
        value_col: str,
        count_col: str,
        keys: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``(keys, value_col, count_col, total)`` for the heavy hitters of each merged sketch."""
        frequent_items = F.call_function(
            "approx_top_k_estimate", F.col("sketch"), self._most_that_qualify
        )
        estimates = sketches.select(
            *keys, F.inline(frequent_items).alias(value_col, count_col), "total"
        )
        return estimates.filter(
            F.col(count_col) >= F.col("total") * (self.share - self.margin / 2)
        )

    @property
    def _tracked(self) -> Column:
        """The sketch capacity. Tracking m items keeps the count error below 3.5 / m of all rows."""
        return F.lit(math.ceil(max(7 / self.margin, 1 / (self.share - self.margin))))

    @property
    def _most_that_qualify(self) -> Column:
        return F.lit(math.ceil(1 / (self.share - self.margin)))


def build_hll_panes(rows: DataFrame, windows: Windows, value_col: str) -> DataFrame:
    """Return ``(second, hits, sketch)``: each pane's row count and a HyperLogLog sketch of ``value_col``."""
    sketch = F.hll_sketch_agg(value_col, _HLL_PRECISION)
    return to_panes(
        rows, windows, [], F.count("*").alias("hits"), sketch.alias("sketch")
    )


def estimate_sliding_distinct(
    panes: DataFrame, windows: Windows, output_col: str, ends: range | None = None
) -> DataFrame:
    """Return ``(window_end, hits, output_col)``: the exact row count and approximate distinct count per window."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        explode_panes_to_windows(panes, windows, ends)
        .groupBy("window_end")
        .agg(F.sum("hits").alias("hits"), estimate.alias(output_col))
    )
