"""Jobs over the request records of a log stream: SQL per batch, archives and a keyed store."""

import threading
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import Windows, period_start
from millrace.operators.batching import collect_batch_starts, separated
from millrace.operators.logs import keyed_requests, request_records
from millrace.operators.ranking import ARRIVAL_ORDER, latest_by_key
from millrace.operators.windows import to_panes, with_batch_time
from millrace.streaming.archive import BATCH_START, Archive
from millrace.streaming.batches import MicroBatch, start_foreach_batch
from millrace.streaming.closing import ClosedWindows, LateDataPolicy, WindowedStream
from millrace.streaming.compaction import HourlyTable
from millrace.streaming.run import Job, Run
from millrace.streaming.tables import BatchTable, KeyedTable

RECORD_SCHEMA = "url string, status int, agent string"
EXPORTED_COLUMNS = ("ip", "url", "status", "agent")
AGENT_COUNTS_SQL = "SELECT batch_time, agent, count(*) AS total FROM requests GROUP BY batch_time, agent"

_BATCHES_PER_WRITE = 32
_VIEW_LOCK = threading.Lock()


def agent_counts(
    lines: DataFrame,
    run: Run,
    batch_seconds: int = 1,
    statement: str = AGENT_COUNTS_SQL,
) -> Job:
    """Save each batch's requests as JSON and count them per user agent.

    ``statement`` queries the ``requests`` view, which holds the records of the newly closed batches
    with their ``batch_time``. The side output ``records`` reads the JSON back.
    """
    records_table = BatchTable(lines.sparkSession, run.path("records"), "json")
    results_table = BatchTable(lines.sparkSession, run.path("agent_counts"))

    def process_batches(closed: ClosedWindows) -> None:
        records_df = with_batch_time(
            closed.panes.select("second", "url", "status", "agent")
        )
        records_table.append(records_df, closed.batch.id)
        result_df = results_table.append(
            run_sql_on_view(records_df, "requests", statement), closed.batch.id
        )
        run.show("agent_counts", result_df, result_df.columns[:1])

    return _batch_records(lines, batch_seconds).each_closed(
        run, process_batches, results_table.read, records=records_table.read
    )


def request_sql(
    lines: DataFrame,
    run: Run,
    statement: str,
    view: str = "requests",
    batch_seconds: int = 3600,
) -> Job:
    """Run a SQL statement on the ``(url, status, agent)`` records of each batch."""
    return sql_per_batch(_parse_records(lines), run, statement, view, batch_seconds)


def sql_per_batch(
    df: DataFrame,
    run: Run,
    statement: str,
    view: str,
    batch_seconds: int,
    sink: Callable[[DataFrame], object] | None = None,
) -> Job:
    """Run ``statement`` once per non-empty batch of any stream, with only that batch registered as ``view``.

    Results are stored with their ``batch_time``. If given, ``sink`` also receives them at least once.
    """
    spark = df.sparkSession
    empty_df = spark.createDataFrame([], df.schema)
    result_schema = run_sql_on_view(empty_df, view, statement).schema.toDDL()
    archive = Archive(spark, run.path("answers"), "parquet")

    def process_batches(closed: ClosedWindows) -> None:
        batch_starts = collect_batch_starts(closed.panes)
        with separated(
            closed.panes.select("second", *df.columns), batch_starts, run.path("work")
        ) as get_batch:
            for offset in range(0, len(batch_starts), _BATCHES_PER_WRITE):
                chunk = batch_starts[offset : offset + _BATCHES_PER_WRITE]
                result_dfs = (
                    run_sql_on_view(get_batch(start), view, statement).withColumn(
                        BATCH_START, F.lit(start)
                    )
                    for start in chunk
                )
                archive.write(reduce(DataFrame.unionByName, result_dfs))
                written_df = with_batch_time(
                    archive.read(result_schema, chunk), BATCH_START
                )
                run.show("answers", written_df, ["batch_time"])
                if sink:
                    sink(written_df)

    stream = WindowedStream.batches(df, batch_seconds)
    return stream.each_closed(
        run,
        process_batches,
        lambda: with_batch_time(archive.read(result_schema), BATCH_START),
    )


def run_sql_on_view(df: DataFrame, view: str, statement: str) -> DataFrame:
    """Register ``df`` as a temporary view and resolve ``statement`` against it."""
    # Jobs sharing a SparkSession may register the same view name from different threads.
    with _VIEW_LOCK:
        df.createOrReplaceTempView(view)
        return df.sparkSession.sql(statement)


def json_archive(
    lines: DataFrame, run: Run, batch_seconds: int = 300, keep_empty: bool = True
) -> Job:
    """Archive request records as one JSON folder per batch, including empty batches by default.

    The result summarizes each folder's records; the side output ``records`` reads them back.
    """
    archive = Archive(lines.sparkSession, run.path("archive"), "json")

    def archive_batches(closed: ClosedWindows) -> None:
        records_df = closed.panes.select(
            F.col("second").alias(BATCH_START), "url", "status", "agent"
        )
        archive.write(records_df, also_empty=closed.starts if keep_empty else ())

    def summarize_archive() -> DataFrame:
        records_by_batch = archive.read(RECORD_SCHEMA).groupBy(BATCH_START)
        stats_df = records_by_batch.agg(
            F.count("*").alias("records"),
            F.count_if(F.col("status") == 0).alias("error_records"),
            F.count_distinct("url").alias("urls"),
        )
        return with_batch_time(
            archive.folders().join(stats_df, BATCH_START, "left").fillna(0), BATCH_START
        )

    stream = _batch_records(lines, batch_seconds)
    return stream.each_closed(
        run,
        archive_batches,
        summarize_archive,
        records=lambda: archive.read(RECORD_SCHEMA),
    )


def compact_archive(
    spark: SparkSession, archive: str, table: str, hours: Collection[int] | None = None
) -> DataFrame:
    """Compact the output of ``json_archive`` into a Parquet table partitioned by hour, and return its records.

    ``hours`` selects the partitions to compact by start time, in epoch seconds. Each hour's record count is
    validated against the line count of its source folders. Compaction is idempotent.
    """
    hourly_table = HourlyTable(spark, table, RECORD_SCHEMA)
    hourly_table.compact(Archive(spark, archive, "json"), hours)
    return hourly_table.read()


class RequestStore:
    """A persistent table with the latest request per IP address.

    The row with the greatest ``(ts, seq)`` is kept, so merges are idempotent and order-independent.
    A log line takes precedence over an imported row with the same ``ts``.
    """

    COLUMNS = ("ip", "url", "status", "agent", "ts")
    _IMPORT_BATCH = -1

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, lambda df: latest_by_key(df, ["ip"]))

    def start_from(self, stored: DataFrame) -> None:
        """Seed an empty store with existing rows. Do nothing if the store is already initialized."""
        if self._table.latest() is None:
            self._table.merge(
                stored.select(*self.COLUMNS, F.lit(None).cast("long").alias("seq")),
                self._IMPORT_BATCH,
            )

    def merge(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert log lines ``(seq, ts, line)`` of any age. ``batch_id`` must increase with each merge."""
        self._table.merge(keyed_requests(lines), batch_id)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().drop("seq")

    def changes(self, imported_df: DataFrame) -> DataFrame:
        """Return the current rows with an ``action`` relative to the import: ``inserted``, ``updated`` or ``kept``."""
        imported_keys_df = imported_df.select("ip", F.lit(True).alias("imported"))
        action = (
            F.when(F.isnull("imported"), "inserted")
            .when(F.isnotnull("seq"), "updated")
            .otherwise("kept")
        )
        return (
            self._table.read()
            .join(imported_keys_df, "ip", "left")
            .select(*self.COLUMNS, action.alias("action"))
        )


def latest_requests(
    lines: DataFrame, run: Run, stored: DataFrame | None = None, batch_seconds: int = 10
) -> Job:
    """Upsert the stream into a store of the latest request per IP address, optionally seeded from ``stored``.

    The side output ``row_counts`` holds each batch's input row count.
    """
    store = RequestStore(lines.sparkSession, run.path("latest_requests"))
    counts_table = BatchTable(lines.sparkSession, run.path("row_counts"))
    if stored is not None:
        store.start_from(stored)

    def upsert_batch(batch: MicroBatch) -> None:
        store.merge(batch.rows, batch.id)
        batch_time = F.timestamp_seconds(period_start("ts", batch_seconds)).alias(
            "batch_time"
        )
        counts_df = batch.rows.groupBy(batch_time).agg(F.count("*").alias("row_count"))
        run.show("row_counts", counts_table.append(counts_df, batch.id), ["batch_time"])

    def read_row_counts() -> DataFrame:
        return (
            counts_table.read()
            .groupBy("batch_time")
            .agg(F.sum("row_count").alias("row_count"))
        )

    return Job(
        start_foreach_batch(lines, run, upsert_batch),
        store.read,
        row_counts=read_row_counts,
    )


def export_requests(
    lines: DataFrame,
    run: Run,
    connector: str,
    connector_options: Mapping[str, str],
    columns: Sequence[str] = EXPORTED_COLUMNS,
    batch_seconds: int = 10,
) -> Job:
    """Write each batch's latest request per IP address to an external keyed store, in batch order.

    ``connector`` is a Spark data source that upserts by IP address, so rewriting a batch is idempotent.
    ``columns`` are the target's column names for IP address, URL, status and agent. The store has no
    timestamps, so a late request would overwrite newer ones; it goes to the side output ``late`` instead.
    The side output ``row_counts`` holds each batch's request count and number of rows written.
    """
    if len(columns) != len(EXPORTED_COLUMNS):
        raise ValueError(
            f"expected the target's names for {', '.join(EXPORTED_COLUMNS)}"
        )
    windows = Windows.tumbling(batch_seconds)
    counts_table = BatchTable(lines.sparkSession, run.path("row_counts"))
    request = F.struct(*ARRIVAL_ORDER, *EXPORTED_COLUMNS)

    def build_panes(batch_df: DataFrame) -> DataFrame:
        return to_panes(
            keyed_requests(batch_df),
            windows,
            ["ip"],
            F.max(request).alias("last"),
            F.count("*").alias("n"),
        )

    def export_batches(closed: ClosedWindows) -> None:
        batch_starts = (
            []
            if closed.batch.id in counts_table
            else collect_batch_starts(closed.panes)
        )
        with separated(closed.panes, batch_starts, run.path("work")) as get_batch:
            for start in batch_starts:
                latest_df = latest_by_key(
                    get_batch(start).select("last.*"), ["ip"]
                ).select(*EXPORTED_COLUMNS)
                latest_df.toDF(*columns).write.save(
                    format=connector, mode="append", **connector_options
                )
        agg_exprs = F.sum("n").alias("row_count"), F.count_distinct("ip").alias(
            "rows_written"
        )
        counts_df = with_batch_time(closed.panes.groupBy("second").agg(*agg_exprs))
        run.show(
            "row_counts",
            counts_table.append(counts_df, closed.batch.id),
            ["batch_time"],
        )

    def read_target() -> DataFrame:
        return lines.sparkSession.read.load(format=connector, **connector_options)

    stream = WindowedStream(lines, windows, build_panes, LateDataPolicy.SET_ASIDE)
    return stream.each_closed(
        run, export_batches, read_target, row_counts=counts_table.read
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return request_records(lines).select("ts", "url", "status", "agent")


def _batch_records(lines: DataFrame, batch_seconds: int) -> WindowedStream:
    return WindowedStream.batches(_parse_records(lines), batch_seconds)
