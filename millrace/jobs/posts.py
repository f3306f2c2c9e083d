"""Jobs over a stream of short posts ``(ts, author, text)``."""

import threading
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.time import MINUTES, Windows, period_start
from millrace.jobs.counting import top_keys
from millrace.operators import dashboards
from millrace.operators.posts import (
    explode_hashtags,
    compute_text_lengths,
    format_posts,
    extract_texts,
    explode_words,
)
from millrace.operators.ranking import flag_first_arrivals
from millrace.operators.series import build_aggregates, running_totals
from millrace.operators.sketches import HeavyHitters
from millrace.operators.windows import (
    explode_panes_to_windows,
    to_panes,
    with_batch_time,
)
from millrace.streaming.archive import BATCH_START, Archive
from millrace.streaming.closing import ClosedWindows, LateDataPolicy, WindowedStream
from millrace.streaming.run import Job, Run
from millrace.streaming.sinks import write_to_summary
from millrace.streaming.tables import BatchTable


def trending_hashtags(
    posts: DataFrame, run: Run, window: int = 300, slide: int = 1, k: int = 10
) -> Job:
    """Rank the top ``k`` hashtags per sliding window (by default five minutes, sliding every second)."""
    return top_keys(
        explode_hashtags(posts), run, "hashtag", Windows(window, slide), k, count="uses"
    )


def trending_words(
    posts: DataFrame,
    run: Run,
    window: int = 30,
    slide: int = 4,
    k: int = 10,
    keep_empty: bool = True,
) -> Job:
    """Rank the top ``k`` words per sliding window (by default thirty seconds, sliding every four)."""
    return top_keys(
        explode_words(posts, keep_empty),
        run,
        "word",
        Windows(window, slide),
        k,
        count="uses",
    )


def print_posts(
    posts: DataFrame, run: Run, batch_seconds: int = 1, head: int = 10
) -> Job:
    """Format every post as author and text, and print the first ``head`` posts of each batch."""
    table = BatchTable(posts.sparkSession, run.path("lines"))

    def write_posts(closed: ClosedWindows) -> None:
        flagged_df = flag_first_arrivals(closed.panes, closed.starts, head, "shown")
        written_df = table.append(with_batch_time(flagged_df), closed.batch.id)
        run.show(
            "posts",
            written_df.filter("shown").select("batch_time", "line"),
            ["ts", "seq"],
        )

    return WindowedStream.batches(format_posts(posts), batch_seconds).each_closed(
        run, write_posts, table.read
    )


def length_statistics(posts: DataFrame, run: Run, batch_seconds: int = 1) -> Job:
    """Report the running count, total, minimum, maximum and mean of post lengths after each batch."""
    windows = Windows.tumbling(batch_seconds)
    agg_funcs = {
        "post_count": F.sum,
        "chars": F.sum,
        "min_len": F.min,
        "max_len": F.max,
    }

    def build_panes(batch_df: DataFrame) -> DataFrame:
        metric_cols = {
            name: F.lit(1) if name == "post_count" else F.col("text_length")
            for name in agg_funcs
        }
        return to_panes(
            batch_df.withColumns(metric_cols), windows, [], *build_aggregates(agg_funcs)
        )

    def aggregate_windows(closed: ClosedWindows) -> DataFrame:
        return (
            explode_panes_to_windows(closed.panes, windows)
            .groupBy("window_end")
            .agg(*build_aggregates(agg_funcs))
        )

    stream = WindowedStream(
        compute_text_lengths(posts), windows, build_panes, LateDataPolicy.SET_ASIDE
    )
    return stream.running_report(
        run,
        "length_statistics",
        aggregate_windows,
        agg_funcs,
        avg_len=F.expr("chars DIV post_count"),
    )


def length_quantiles(
    posts: DataFrame, run: Run, percents: Sequence[int] = (50, 90, 99)
) -> Job:
    """Maintain per-minute percentiles of post length, using a histogram with one bin per distinct length."""
    keys = ["minute_start", "text_length"]
    post_count = F.sum("post_count")

    def to_histogram_rows(batch_df: DataFrame) -> DataFrame:
        return _with_minute_start(batch_df).select(*keys, F.lit(1).alias("post_count"))

    def merge_histograms(histogram_df: DataFrame) -> DataFrame:
        return histogram_df.groupBy(*keys).agg(post_count.alias("post_count"))

    def compute_percentiles(histogram_df: DataFrame) -> DataFrame:
        minute_window = Window.partitionBy("minute_start")
        count_cols = {
            "so_far": post_count.over(minute_window.orderBy("text_length")),
            "total": post_count.over(minute_window),
        }
        candidates = {
            p: F.when(100 * F.col("so_far") >= p * F.col("total"), F.col("text_length"))
            for p in percents
        }
        agg_exprs = (
            F.min(length).alias(f"p{percent}") for percent, length in candidates.items()
        )
        return (
            histogram_df.withColumns(count_cols)
            .groupBy("minute_start")
            .agg(post_count.alias("post_count"), *agg_exprs)
        )

    return write_to_summary(
        compute_text_lengths(posts),
        run,
        "length_histograms",
        to_histogram_rows,
        merge_histograms,
        compute_percentiles,
    )


def dominant_words(
    posts: DataFrame, run: Run, share: float = 0.01, margin: float = 0.002
) -> Job:
    """Find words that make up at least ``share`` of a minute's words, using a bounded-memory heavy-hitters sketch."""
    heavy_hitters = HeavyHitters(share, margin)
    key = "minute_start"
    return write_to_summary(
        extract_texts(posts),
        run,
        "word_sketches",
        lambda batch_df: heavy_hitters.sketch(
            _with_minute_start(explode_words(batch_df)), "word", key
        ),
        lambda sketches_df: heavy_hitters.merge(sketches_df, key),
        lambda sketches_df: heavy_hitters.report(sketches_df, "word", "uses", [key]),
    )


def feed_dashboard(feed: DataFrame, run: Run) -> Job:
    """Write each minute's post volume, mean length and top hashtag, directly from raw JSON lines."""
    stream = WindowedStream(feed.select("ts", "line"), MINUTES, dashboards.feed_panes)
    return stream.report(
        run, "feed_dashboard", lambda closed: dashboards.feed_overview(closed.panes)
    )


def archive_texts(
    posts: DataFrame,
    run: Run,
    batch_seconds: int = 1,
    max_posts: int | None = None,
    files_per_folder: int | None = 1,
) -> Job:
    """Save post texts as plain text, one folder per non-empty batch.

    With ``max_posts``, the job stops after the batch in which the total exceeds the limit; that batch
    is saved in full. One task writes each file, so increase ``files_per_folder`` for large batches.
    The result lists the saved batches; the side output ``lines`` reads the files back.
    """
    archive = Archive(posts.sparkSession, run.path("archive"), "text", files_per_folder)
    ledger = BatchTable(posts.sparkSession, run.path("saved_batches"))

    def archive_batches(closed: ClosedWindows) -> None:
        previous_total = ledger.last_note(before=closed.batch.id).get("total", 0)
        counts_df = closed.panes.groupBy("second").agg(
            F.count("*").alias("post_count"), F.count("*").alias("total")
        )
        totals_df = running_totals(
            counts_df, F.col("second"), batch_seconds, {"total": F.sum}
        )
        totals_df = totals_df.withColumn("total", F.col("total") + previous_total)
        if max_posts is not None:
            totals_df = totals_df.filter(
                F.col("total") - F.col("post_count") <= max_posts
            )

        def summarize_progress(accepted_df: DataFrame) -> dict:
            last_start, total = accepted_df.agg(F.max("second"), F.max("total")).first()
            return {"last": last_start, "total": total or previous_total}

        accepted_df = ledger.append(totals_df, closed.batch.id, summarize_progress)
        last_start = F.lit(ledger.note(closed.batch.id)["last"])
        archive.write(
            closed.panes.filter(F.col("second") <= last_start).select(
                F.col("second").alias(BATCH_START), "text"
            )
        )
        run.show("saved_batches", with_batch_time(accepted_df), ["batch_time"])

    job = WindowedStream.batches(extract_texts(posts), batch_seconds).each_closed(
        run,
        archive_batches,
        lambda: with_batch_time(ledger.read()).join(
            with_batch_time(archive.sizes(), BATCH_START), "batch_time"
        ),
        lines=lambda: with_batch_time(
            archive.read("line string", lineSep="\n"), BATCH_START
        ),
    )
    if max_posts is not None:
        threading.Thread(
            target=_stop_at_post_limit, args=(job.query, ledger, max_posts), daemon=True
        ).start()
    return job


def _stop_at_post_limit(
    query: StreamingQuery, ledger: BatchTable, max_posts: int
) -> None:
    """Stop the query once the micro-batch that exceeded ``max_posts`` has been committed.

    A query cannot stop itself from inside a micro-batch, so this polls from a separate thread.
    """
    while query.isActive:
        last_batch_id = ledger.latest()
        if ledger.note(last_batch_id).get("total", 0) > max_posts:
            progress = query.lastProgress
            if progress and progress.batchId >= last_batch_id:
                query.stop()
        time.sleep(0.1)


def _with_minute_start(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "minute_start", F.timestamp_seconds(period_start("ts", MINUTES.length))
    )
