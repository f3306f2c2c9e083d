"""Order-dependent operations on long series, without sorting a whole series in one task.

Both operators partition the series into blocks, process the blocks in parallel, and then combine
the results using at most two summary rows per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192

# Maps each column name to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
Measures = Mapping[str, Callable[[str], Column]]

_PAIRWISE_COMBINERS = {
    F.sum: lambda current, previous: current + F.coalesce(previous, F.lit(0)),
    F.min: F.least,
    F.max: F.greatest,
}


def build_aggregates(measures: Measures) -> list[Column]:
    """Build an aggregate expression for each measure, aliased to its column name."""
    return [aggregate(name).alias(name) for name, aggregate in measures.items()]


def merge_previous_measures(measures: Measures, before: Column) -> dict[str, Column]:
    """Combine each measure with the matching field of the struct ``before``, ignoring null previous values."""
    return {
        name: _PAIRWISE_COMBINERS[aggregate](F.col(name), before[name])
        for name, aggregate in measures.items()
    }


def running_totals(
    rows: DataFrame, position: Column, step: int, measures: Measures
) -> DataFrame:
    """Replace each measure with its cumulative aggregate up to and including the current row.

    ``position`` values must be unique integers at least ``step`` apart.
    """
    bucketed = rows.withColumn("_block", F.floor(position / (step * BLOCK_ROWS)))
    block_window = Window.partitionBy("_block").orderBy(position)
    # This window is unpartitioned, but it processes only one row per block.
    preceding_blocks_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    previous_totals = F.struct(
        *(
            aggregate(name).over(preceding_blocks_window).alias(name)
            for name, aggregate in measures.items()
        )
    )
    offsets = (
        bucketed.groupBy("_block")
        .agg(*build_aggregates(measures))
        .select("_block", previous_totals.alias("_carried"))
    )
    return (
        bucketed.withColumns(
            {
                name: aggregate(name).over(block_window)
                for name, aggregate in measures.items()
            }
        )
        .join(offsets, "_block")
        .withColumns(merge_previous_measures(measures, F.col("_carried")))
        .select(*rows.columns)
    )


def consecutive_runs(
    rows: DataFrame,
    position_col: str,
    step: int,
    measures: Measures,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return ``(keys, first, last, measures)`` for each maximal run of positions exactly ``step`` apart.

    This is a gaps-and-islands query. Positions must be multiples of ``step`` and unique per key.
    """
    block_span = step * BLOCK_ROWS
    bucketed = rows.withColumn("_block", F.floor(F.col(position_col) / block_span))
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(position_col)
    )
    partial_runs = (
        bucketed.withColumn("_run", F.col(position_col) - row_number * step)
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            *build_aggregates(measures)
        )
    )
    # A run that touches neither block boundary is already complete and gets its own window partition.
    at_boundary = (F.col("first") % block_span == 0) | (
        (F.col("last") + step) % block_span == 0
    )
    merge_window = Window.partitionBy(*keys, "_alone").orderBy("first")
    continues_run = (F.lag("last").over(merge_window) + step).eqNullSafe(F.col("first"))
    return (
        partial_runs.withColumn("_alone", F.when(~at_boundary, F.col("first")))
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", F.count_if("_starts").over(merge_window))
        .groupBy(*keys, "_alone", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *build_aggregates(measures)
        )
        .drop("_alone", "_run")
    )
