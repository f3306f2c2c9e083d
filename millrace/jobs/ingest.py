"""Exactly-once ingestion of raw feeds into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.logs import with_fields
from millrace.operators.posts import parse_feed
from millrace.operators.ranking import earliest_by_key
from millrace.streaming.batches import (
    MicroBatch,
    start_foreach_batch,
    append_deduplicated,
)
from millrace.streaming.run import Job, Run
from millrace.streaming.sinks import write_to_table
from millrace.streaming.tables import BatchTable, KeyedTable, TimeIndexedTable


def land_lines(lines: DataFrame, run: Run, identity: Sequence[str] = ()) -> Job:
    """Append a stream of lines to a table, deduplicating on the ``identity`` columns if given."""
    if not identity:
        return write_to_table(lines, run, "lines")
    table = TimeIndexedTable(lines.sparkSession, run.path("lines"))

    def write_batch(batch: MicroBatch) -> None:
        append_deduplicated(
            batch.rows.select(*lines.columns), table, batch.id, identity
        )

    return Job(
        start_foreach_batch(lines, run, write_batch),
        lambda: table.read().drop("second"),
    )


def drop_resends(events: DataFrame, run: Run) -> Job:
    """Deduplicate events by ``event_id``, keeping the earliest arrival and all events with a null ID.

    A redelivered event has its own arrival time and can be arbitrarily late, so IDs can never be
    evicted. The deduplicated events table is therefore the only state.
    """
    events_table = KeyedTable(
        events.sparkSession,
        run.path("events"),
        lambda df: earliest_by_key(df, ["event_id", "own_key"]),
    )

    def merge_batch(batch: MicroBatch) -> None:
        events_table.merge(
            batch.rows.withColumn(
                "own_key", F.when(F.isnull("event_id"), F.col("seq"))
            ),
            batch.id,
        )

    return Job(
        start_foreach_batch(events, run, merge_batch),
        lambda: events_table.read().drop("own_key"),
    )


def land_posts(feed: DataFrame, run: Run) -> Job:
    """Parse raw JSON lines into a table of post authors and texts.

    The side output ``other`` contains the lines that are not posts, unchanged.
    """
    is_post = F.col("text").isNotNull()
    classified_df = parse_feed(feed).withColumns(
        {
            "kind": F.when(is_post, "post").otherwise("other"),
            "line": F.when(~is_post, F.col("line")),
        }
    )
    job = write_to_table(classified_df, run, "feed", partition_by=["kind"])
    return Job(
        job.query,
        lambda: job.read().filter(F.col("kind") == "post").drop("kind", "line"),
        other=lambda: job.read().filter(F.col("kind") == "other").select(*feed.columns),
    )


def account_files(lines: DataFrame, run: Run) -> Job:
    """Record the line count, well-formed line count and total line bytes for each file in a watched directory."""
    stats_table = BatchTable(lines.sparkSession, run.path("receipts"))
    line_stats_df = with_fields(lines).select(
        "file", "valid", F.octet_length("line").alias("size")
    )

    def write_file_stats(batch_df: DataFrame, epoch_id: int) -> None:
        file_stats_df = batch_df.groupBy("file").agg(
            F.count("*").alias("line_count"),
            F.count_if("valid").alias("well_formed"),
            F.sum("size").alias("line_bytes"),
        )
        run.show(
            "receipts",
            stats_table.append(file_stats_df, run.batch_id(epoch_id)),
            ["file"],
        )

    return Job(
        run.start(line_stats_df.writeStream.foreachBatch(write_file_stats)),
        stats_table.read,
    )
