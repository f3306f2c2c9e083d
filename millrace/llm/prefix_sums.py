"""Distributed prefix sums over arbitrarily large groups, ordered by a hash key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame, group_col: str, key: str, value: Column, *tie_breakers: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within ``group_col``, ordered by ``key``.

    The key must be a 64-bit hash, so its leading bits range-partition each group evenly without sampling.
    Each range is sorted by one task and offset by the total of the preceding ranges. With about sqrt(n)
    ranges, neither step sorts more than about sqrt(n) rows per group. Rows with equal keys are ordered by
    ``tie_breakers`` and fall in the same range, so pre-aggregate frequent keys to avoid skew. ``group_col``
    must not contain nulls, and ``df`` should be materialized because it is scanned three times.
    """
    range_bits = max(df.count().bit_length() // 2, 1)
    bucketed_df = df.withColumn("key_range", F.shiftright(key, 64 - range_bits))
    range_totals_df = bucketed_df.groupBy(group_col, "key_range").agg(
        F.sum(value).alias("total")
    )
    range_offset = _exclusive_running_sum(
        F.col("total"), Window.partitionBy(group_col).orderBy("key_range")
    )
    local_prefix_sum = _exclusive_running_sum(
        value, Window.partitionBy(group_col, "key_range").orderBy(key, *tie_breakers)
    )
    return (
        bucketed_df.join(
            range_totals_df.select(
                group_col, "key_range", range_offset.alias("carried")
            ),
            [group_col, "key_range"],
        )
        .withColumn("before", F.col("carried") + local_prefix_sum)
        .drop("key_range", "carried")
    )


def _exclusive_running_sum(value: Column, window: Window) -> Column:
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )
