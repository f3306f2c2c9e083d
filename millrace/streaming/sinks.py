"""Streaming sinks for append-only tables, incrementally merged summaries and complete-mode snapshots."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import with_settings
from millrace.streaming.batches import start_foreach_batch
from millrace.streaming.run import Job, Run
from millrace.streaming.tables import BatchTable, KeyedTable, SnapshotTable

Transform = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SETTINGS_LOCK = threading.Lock()


def write_to_table(
    stream_df: DataFrame, run: Run, name: str, partition_by: Sequence[str] = ()
) -> Job:
    """Append every row to the Parquet table ``name`` exactly once."""
    table = BatchTable(
        stream_df.sparkSession, run.path(name), partition_by=partition_by
    )
    query = start_foreach_batch(
        stream_df,
        run,
        lambda batch: table.append(batch.rows.select(*stream_df.columns), batch.id),
    )
    return Job(query, table.read)


def write_to_summary(
    stream_df: DataFrame,
    run: Run,
    name: str,
    summarize: Transform,
    merge: Transform,
    view: Transform = lambda df: df,
) -> Job:
    """``summarize`` each micro-batch and ``merge`` it into the table ``name``, applying ``view`` on read.

    ``merge`` combines summaries with the same key and must be order-independent. The table is the only state,
    so there is no watermark and rows are included no matter how late they arrive.
    """
    table = KeyedTable(stream_df.sparkSession, run.path(name), merge)
    query = start_foreach_batch(
        stream_df, run, lambda batch: table.merge(summarize(batch.rows), batch.id)
    )
    return Job(query, lambda: view(table.read()))


def write_to_snapshot(
    counts_df: DataFrame, run: Run, name: str, count_col: str, max_state_partitions: int
) -> Job:
    """Store and print the complete result of a streaming aggregation of ``count_col`` after every micro-batch.

    The state is permanently capped at ``max_state_partitions`` partitions. Otherwise, each of a cluster's
    typical thousands of shuffle partitions would commit a state store on every trigger.
    """
    spark = counts_df.sparkSession
    key_cols = counts_df.drop(count_col).columns
    table = SnapshotTable(spark, run.path(name))
    # Spark keeps its state in the checkpoint, so a run with a new checkpoint starts from the stored counts.
    initial_counts_df = table.previous(run.batch_id(0))

    def write_snapshot(result_df: DataFrame, spark_batch_id: int) -> None:
        if run.batch_id(spark_batch_id) in table:
            # A retried batch is not rewritten, but Spark only commits its state if the batch is evaluated.
            result_df.write.format("noop").mode("append").save()
        if initial_counts_df is not None:
            result_df = (
                result_df.unionByName(initial_counts_df)
                .groupBy(*key_cols)
                .agg(F.sum(count_col).alias(count_col))
            )
        run.show(name, table.append(result_df, run.batch_id(spark_batch_id)), key_cols)

    with _SETTINGS_LOCK:
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), max_state_partitions
        )
        with with_settings(spark, {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)}):
            return Job(
                run.start(
                    counts_df.writeStream.outputMode("complete").foreachBatch(
                        write_snapshot
                    )
                ),
                table.read,
            )
