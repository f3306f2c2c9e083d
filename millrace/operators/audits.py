"""Log delivery audits that detect inactive or lagging senders and missing offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.time import period_start, add_seconds
from millrace.operators.series import build_aggregates


def find_inactivity_gaps(df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Return ``(key, last_seen, back_at)`` for each gap in a key's activity longer than ``gap_seconds``.

    ``back_at`` is null if the key is still inactive at the end of the data. Such a gap cannot fit inside
    a period of ``gap_seconds``, so each period is pre-aggregated to its min and max timestamp. The size
    of the per-key sort then depends on the time span rather than the key's event volume.
    """
    activity = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key, period_start("ts", gap_seconds).alias("period"))
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    next_seen = F.lead("first_seen").over(Window.partitionBy(key).orderBy("period"))
    max_ts = df.agg(F.max("ts")).scalar()
    gaps = activity.select(key, "last_seen", next_seen.alias("back_at"))
    return gaps.filter(
        F.coalesce("back_at", max_ts) > add_seconds("last_seen", gap_seconds)
    )


def profile_delays(
    delays: DataFrame, key: str, thresholds: Sequence[int] = (10, 60, 600)
) -> DataFrame:
    """Profile ``delay_seconds`` per key: range, count of negative delays (clock skew) and count over each threshold.

    Shows how much late data a given grace period would miss, and which sender it comes from.
    """
    delay = F.col("delay_seconds")
    return (
        delays.filter(delay.isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("line_count"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
            F.count_if(delay < 0).alias("ahead"),
            *(
                F.count_if(delay > threshold).alias(f"over_{threshold}s")
                for threshold in thresholds
            ),
        )
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report distinct messages, duplicates, offset range, gaps and missing offsets per topic and partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, and gaps are counted from bit
    patterns, so no partition is ever sorted or shuffled to a single task.
    """
    partition_keys = ["topic", "partition_id"]
    offset, bits = F.col("msg_offset"), F.col("bits")
    bitmaps = messages.groupBy(
        *partition_keys, F.shiftright(offset, 6).alias("word")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(msg_offset & 63 AS int))")).alias("bits"),
        F.count("*").alias("deliveries"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
    )
    # A run starts at an offset whose predecessor is missing. The predecessor of bit 0 is in the previous
    # word, so each word with its highest bit set emits a carry row for the next word.
    carry_flags = F.when(bits < 0, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    offset_aggs = {"deliveries": F.sum, "first_offset": F.min, "last_offset": F.max}
    bitmaps_with_carry = (
        bitmaps.withColumn("ahead", F.explode(carry_flags))
        .withColumns(
            {
                name: F.when(F.col("ahead") == 0, F.col(name))
                for name in ("bits", *offset_aggs)
            }
        )
        .groupBy(*partition_keys, F.col("word") + F.col("ahead"))
        .agg(*build_aggregates({"bits": F.max, "ahead": F.max, **offset_aggs}))
    )
    run_starts = bits.bitwiseAND(
        F.bitwise_not(F.shiftleft(bits, 1).bitwiseOR(F.col("ahead")))
    )
    totals = bitmaps_with_carry.groupBy(*partition_keys).agg(
        F.sum(F.bit_count(bits)).alias("messages"),
        F.sum(F.bit_count(run_starts)).alias("runs"),
        *build_aggregates(offset_aggs),
    )
    return totals.select(
        *partition_keys,
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("copies"),
        "first_offset",
        "last_offset",
        (F.col("runs") - 1).alias("gaps"),
        (F.col("last_offset") - F.col("first_offset") - F.col("messages") + 1).alias(
            "missing"
        ),
    )
