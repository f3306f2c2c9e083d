"""Traffic reports over a stream of access-log lines ``(ts, line)``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.access_log import classify_status
from millrace.functions.time import HOUR, MINUTES, Windows, period_start, add_seconds
from millrace.jobs.counting import changed_counts, live_counts, sliding_counts, top_keys
from millrace.operators import dashboards, logs, sketches
from millrace.operators.windows import fill_missing_windows, to_panes, window_sums
from millrace.sources.addresses import Source
from millrace.streaming.batches import (
    LANDED_TABLE,
    MicroBatch,
    cached,
    start_foreach_batch,
    append_deduplicated,
)
from millrace.streaming.closing import ClosedWindows, LateDataPolicy, WindowedStream
from millrace.streaming.expiry import ExpiringStateStore
from millrace.streaming.run import Job, Run
from millrace.streaming.sinks import write_to_snapshot
from millrace.streaming.tables import BatchTable, KeyedTable, TimeIndexedTable


def hourly_status_counts(
    lines: DataFrame,
    run: Run,
    window: int = HOUR,
    use_offset: bool = False,
    state_partitions: int = 8,
) -> Job:
    """Maintain hit counts per status and event-time hour, with no limit on lateness."""
    counts_df = logs.status_counts(lines, window, use_offset)
    return write_to_snapshot(counts_df, run, "status_counts", "hits", state_partitions)


def top_urls(
    lines: DataFrame,
    run: Run,
    window: int = 300,
    slide: int = 1,
    k: int = 10,
    identity: Sequence[str] = (),
) -> Job:
    """Rank the top ``k`` URLs by hits per sliding window (by default five minutes, sliding every second)."""
    return top_keys(
        logs.request_urls(lines),
        run,
        "url",
        Windows(window, slide),
        k,
        identity=identity,
    )


def url_count_changes(
    lines: DataFrame, run: Run, window: int = 300, slide: int = 1
) -> Job:
    """Maintain a sliding-window count per URL, and write only the counts that changed at each slide."""
    return changed_counts(logs.request_urls(lines), run, "url", Windows(window, slide))


def top_addresses(
    lines: DataFrame, run: Run, window: int = 300, slide: int = 300, k: int = 10
) -> Job:
    """Rank the top ``k`` IP addresses by hits per window (by default five-minute tumbling windows)."""
    return top_keys(logs.visitor_addresses(lines), run, "ip", Windows(window, slide), k)


def sliding_status_counts(
    lines: DataFrame, run: Run, window: int = 30, slide: int = 4
) -> Job:
    """Count the well-formed lines per status in sliding windows."""
    return live_counts(
        logs.parse_valid_lines(lines), run, "status", Windows(window, slide)
    )


def sliding_health_counts(
    lines: DataFrame, run: Run, window: int = 300, slide: int = 3
) -> Job:
    """Count successes, failures and all other lines in sliding windows."""
    classified_df = logs.with_fields(lines).withColumn(
        "health", classify_status(F.col("status"))
    )
    return sliding_counts(classified_df, run, "health", Windows(window, slide))


def distinct_visitors(
    lines: DataFrame, run: Run, window: int = 1800, slide: int = 60
) -> Job:
    """Estimate the distinct IP address count per sliding window (by default 30 minutes, sliding every minute)."""
    windows = Windows(window, slide)
    stream = WindowedStream(
        logs.visitor_addresses(lines),
        windows,
        lambda df: sketches.build_hll_panes(df, windows, "ip"),
    )
    return stream.report(
        run,
        "visitors",
        lambda closed: sketches.estimate_sliding_distinct(
            closed.panes, windows, "visitors", closed.ends
        ),
    )


def monitor(lines: DataFrame, run: Run) -> Job:
    """Write each minute's traffic, health, visitors and top URL to a monitoring table."""
    stream = WindowedStream(lines.select("ts", "line"), MINUTES, dashboards.log_panes)
    return stream.report(
        run,
        "monitoring",
        lambda closed: dashboards.log_overview(closed.panes, closed.ends),
    )


def row_counts(rows: DataFrame, run: Run, batch_seconds: int = 10) -> Job:
    """Report the row count and running total for each batch, including empty batches."""
    windows = Windows.tumbling(batch_seconds)

    def build_panes(batch_df: DataFrame) -> DataFrame:
        return to_panes(batch_df, windows, [], F.count("*").alias("row_count"))

    def aggregate_windows(closed: ClosedWindows) -> DataFrame:
        return fill_missing_windows(
            window_sums(closed.panes, windows), closed.ends
        ).withColumn("total", F.col("row_count"))

    stream = WindowedStream(
        rows.select("ts"), windows, build_panes, LateDataPolicy.SET_ASIDE
    )
    return stream.running_report(run, "row_counts", aggregate_windows, {"total": F.sum})


def feed_status_counts(
    feeds: Mapping[str, Source], run: Run, window: int = HOUR
) -> Job:
    """Maintain hit counts per feed, UTC event-time hour and status, deduplicating redeliveries within each feed."""
    keys = ["feed", "hour_start", "status"]

    def parse_feed_events(name: str, feed: Source) -> DataFrame:
        identity_cols = [F.col(column).cast("string") for column in feed.identity]
        delivery_id = F.array(*identity_cols) if identity_cols else F.lit(None)
        return logs.parse_timestamped_events(feed.rows, use_offset=True).select(
            F.lit(name).alias("feed"),
            _window_start(window).alias("hour_start"),
            "status",
            "ts",
            delivery_id.cast("array<string>").alias("delivery"),
        )

    events_df = reduce(
        DataFrame.unionByName,
        (parse_feed_events(name, feed) for name, feed in feeds.items()),
    )
    landing_table = TimeIndexedTable(events_df.sparkSession, run.path(LANDED_TABLE))
    counts_table = KeyedTable(
        events_df.sparkSession,
        run.path("status_counts"),
        lambda df: _sum_hits(df, keys),
    )

    def update_counts(batch: MicroBatch) -> None:
        with cached(batch.rows.drop("seq")) as batch_df:
            has_delivery_id = F.col("delivery").isNotNull()
            deduplicated_df = append_deduplicated(
                batch_df.filter(has_delivery_id),
                landing_table,
                batch.id,
                ["feed", "delivery"],
            )
            hits_df = batch_df.filter(~has_delivery_id).unionByName(deduplicated_df)
            counts_table.merge(hits_df.select(*keys, F.lit(1).alias("hits")), batch.id)

    return Job(start_foreach_batch(events_df, run, update_counts), counts_table.read)


def closed_status_counts(
    lines: DataFrame, run: Run, window: int = HOUR, grace: int = 600
) -> Job:
    """Finalize each UTC event-time hour's status counts ``grace`` seconds after it ends.

    Lateness is based on each line's own arrival time, so replays are deterministic. Side outputs:
    ``closed`` holds the finalized counts, and ``late`` the lines that arrived after their window closed.
    """
    keys = ["window_start", "status"]
    closing_time = add_seconds("window_start", window + grace)
    state = ExpiringStateStore(
        lines.sparkSession, run, "hours", lambda now: now < closing_time
    )
    late_table = BatchTable(lines.sparkSession, run.path("late_lines"))

    parsed_df = logs.with_event_time(logs.with_fields(lines, "time"), use_offset=True)
    events_df = parsed_df.withColumn("window_start", _window_start(window)).select(
        "ts",
        *keys,
        F.when(F.col("ts") >= closing_time, F.struct(*lines.columns)).alias("late_line")
    )

    def update_counts(batch: MicroBatch) -> None:
        with cached(batch.rows.drop("seq")) as batch_df:
            is_late = F.col("late_line").isNotNull()
            late_table.append(
                batch_df.filter(is_late).select("late_line.*", *keys), batch.id
            )
            on_time_df = batch_df.filter(
                ~is_late & F.col("window_start").isNotNull()
            ).select(*keys, F.lit(1).alias("hits"))
            max_ts_micros = batch_df.agg(F.max(F.unix_micros("ts"))).first()[0]
            state.advance(
                _sum_hits(state.with_open(on_time_df, batch), keys),
                batch,
                max_ts_micros,
            )

    def read_status_counts() -> DataFrame:
        on_time_df = (
            state.closed.read()
            .unionByName(state.open.read())
            .withColumn("late_hits", F.lit(0))
        )
        late_df = late_table.read().select(
            *keys, F.lit(0).alias("hits"), F.lit(1).alias("late_hits")
        )
        agg_exprs = [F.sum(name).alias(name) for name in ("hits", "late_hits")]
        return (
            on_time_df.unionByName(late_df)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .withColumn("closed", ~state.is_open_now())
        )

    return Job(
        start_foreach_batch(events_df, run, update_counts),
        read_status_counts,
        closed=state.closed.read,
        late=late_table.read,
    )


def _window_start(seconds: int) -> Column:
    return F.timestamp_seconds(period_start("event_time", seconds))


def _sum_hits(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("hits").alias("hits"))
