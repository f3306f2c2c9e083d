"""Micro-batch stream processing with ``foreachBatch``."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.files import Location
from millrace.streaming.run import Run
from millrace.streaming.tables import TimeIndexedTable, aggregate_non_null

LANDED_TABLE = "landed"

_HEARTBEAT = "_heartbeat"
_RATE_LIMIT_PATTERN = re.compile(r"max\w+PerTrigger", re.IGNORECASE)


@dataclass(frozen=True)
class MicroBatch:
    """The new rows and metadata for one trigger.

    ``now`` is the trigger time in epoch seconds if the run uses wall-clock time. ``final`` marks the
    end of the input. ``draining`` means a backlog is still being processed: later batches may contain
    rows with any timestamp, so nothing can be finalized yet.
    """

    rows: DataFrame
    id: int
    now: int | None
    final: bool
    draining: bool

    def clock(self, latest_ts: int | None, per_second: int = 1) -> int | None:
        """Return the stream time, given the latest row timestamp.

        Future-dated rows cannot advance it past the wall clock, except in the final batch.
        """
        now = None if self.now is None else self.now * per_second
        return (
            aggregate_non_null(max, latest_ts, now)
            if now is None or self.final
            else now
        )


def start_foreach_batch(
    stream: DataFrame,
    run: Run,
    handler: Callable[[MicroBatch], object],
    dedup_keys: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, which must be idempotent per batch ID.

    Rows are deduplicated on ``dedup_keys``, if given. If the source has no ``seq`` column, one is
    generated in read order.

    A micro-batch cannot detect that it is the last. If a bounded run may need several, the backlog is
    therefore drained before this returns, and the returned query only finalizes the remaining state.
    """
    spark = stream.sparkSession
    landing_table = (
        TimeIndexedTable(spark, run.path(LANDED_TABLE)) if dedup_keys else None
    )
    stream_with_heartbeat = stream.unionByName(
        _create_heartbeat_stream(spark), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, epoch_id: int, draining: bool) -> None:
        batch_id = run.batch_id(epoch_id)
        # Set on the query's own session. Without this, a small cached result is written as hundreds of files.
        batch_df.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        )
        with cached(batch_df) if run.wall_clock else nullcontext():
            rows = batch_df.filter(F.col(_HEARTBEAT).isNull()).drop(_HEARTBEAT)
            now = batch_df.agg(F.max(_HEARTBEAT)).first()[0] if run.wall_clock else None
            if run.interval is not None and now is None and rows.isEmpty():
                return
            if dedup_keys:
                rows = append_deduplicated(rows, landing_table, batch_id, dedup_keys)
            if "seq" not in rows.columns:
                sequence_number = (
                    F.lit(Decimal(batch_id * 10**19)) + F.monotonically_increasing_id()
                )
                rows = rows.withColumn("seq", sequence_number.cast("decimal(38, 0)"))
            handler(
                MicroBatch(rows, batch_id, now, run.final and not draining, draining)
            )

    def start_query(draining: bool) -> StreamingQuery:
        return run.start(
            stream_with_heartbeat.writeStream.foreachBatch(
                partial(process_batch, draining=draining)
            )
        )

    if run.interval is None and (
        _is_rate_limited(stream)
        or _has_uncommitted_batch(Location(spark, run.checkpoint))
    ):
        start_query(draining=True).awaitTermination()
    return start_query(draining=False)


def append_deduplicated(
    rows: DataFrame,
    landing_table: TimeIndexedTable,
    batch_id: int,
    dedup_keys: Sequence[str],
) -> DataFrame:
    """Deduplicate ``rows`` on ``dedup_keys``, then append and return those not already in ``landing_table``.

    A duplicate has the same ``ts`` as its original, so only the batch's time range is scanned. Unlike
    streaming ``dropDuplicates``, this needs neither unbounded state nor a watermark that drops
    late rows, and duplicates are reduced map-side before the shuffle.
    """
    indexed_df = rows.withColumn("second", F.unix_seconds("ts"))
    deduplicated_df = indexed_df.dropDuplicates(list(dedup_keys))
    if landing_table.latest(before=batch_id) is not None:
        min_second, max_second = indexed_df.agg(
            F.min("second"), F.max("second")
        ).first()
        if min_second is not None:
            deduplicated_df = deduplicated_df.join(
                landing_table.between(min_second, max_second, before=batch_id),
                list(dedup_keys),
                "left_anti",
            )
    return landing_table.append(
        deduplicated_df.select(*indexed_df.columns), batch_id
    ).select(*rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by multiple outputs, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _is_rate_limited(stream: DataFrame) -> bool:
    """Return whether any source of the stream sets a rate limit such as ``maxFilesPerTrigger``."""
    return bool(
        _RATE_LIMIT_PATTERN.search(stream._jdf.queryExecution().analyzed().toString())
    )


def _has_uncommitted_batch(checkpoint: Location) -> bool:
    """Return whether the checkpoint has an uncommitted micro-batch, which Spark replays before reading new input."""
    return (checkpoint / "offsets").numbered("")[-1:] != (
        checkpoint / "commits"
    ).numbered("")[-1:]


def _create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, containing the trigger time.

    Spark does not run a micro-batch without new input. The heartbeat forces one on every trigger, so
    a job can report an idle source or close its last windows once the input is complete.
    """
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_df.select(F.unix_seconds(F.current_timestamp()).alias(_HEARTBEAT))
