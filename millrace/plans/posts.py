"""Plans for social posts: trending terms, length statistics and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import Windows
from millrace.jobs import posts as jobs
from millrace.operators import posts, ranking
from millrace.operators.leaderboard import sliding_top_k
from millrace.operators.windows import count_panes
from millrace.plans.replay import backfill
from millrace.session import staged
from millrace.sources.tables import read_table, stream_table


def trending_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags per five-minute window, sliding every second."""
    return jobs.trending_hashtags(
        stream_table(spark, data_dir, "posts"), backfill(spark, "hashtags")
    ).finish()


def trending_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words per 30-second window, sliding every four seconds."""
    return jobs.trending_words(
        stream_table(spark, data_dir, "posts"), backfill(spark, "words")
    ).finish()


def approx_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters (at least 1% of all words) in each minute, using one sketch per minute."""
    return jobs.dominant_words(
        stream_table(spark, data_dir, "posts"), backfill(spark, "dominant-words")
    ).finish()


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's occurrence count, post count, and first-seen and last-seen timestamps."""
    return posts.hashtag_usage(read_table(spark, data_dir, "posts"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, excluding hashtags."""
    return (
        posts.explode_words(read_table(spark, data_dir, "posts"))
        .groupBy("word")
        .agg(F.count("*").alias("uses"))
    )


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags by count increase per five-minute window, sliding every minute.

    Each window is compared with the five minutes before it.
    """
    windows = Windows(300, 60)
    return ranking.top_gainers(
        _read_hashtag_panes(spark, data_dir, windows), windows, "hashtag", "uses"
    )


def hashtag_top_ten_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and best rank of each hashtag's streaks in the trending top ten."""
    windows = Windows(300, 1)
    panes = staged(_read_hashtag_panes(spark, data_dir, windows), "hashtag-panes")
    return ranking.ranking_streaks(
        sliding_top_k(panes, windows, "hashtag", "uses"), windows, "hashtag", "uses"
    )


def print_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each post as author and text; ``shown`` flags the first ten in each one-second batch."""
    job = jobs.print_posts(
        stream_table(spark, data_dir, "posts"), backfill(spark, "print-posts")
    )
    return job.finish().select("seq", "batch_time", "line", "shown")


def post_length_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count, sum, minimum, maximum and mean of post lengths after each one-second batch."""
    return jobs.length_statistics(
        stream_table(spark, data_dir, "posts"), backfill(spark, "lengths")
    ).finish()


def post_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by text length."""
    lengths = posts.compute_text_lengths(read_table(spark, data_dir, "posts"))
    return lengths.groupBy("text_length").agg(F.count("*").alias("post_count"))


def approx_post_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of post length per minute."""
    return jobs.length_quantiles(
        stream_table(spark, data_dir, "posts"), backfill(spark, "quantiles")
    ).finish()


def archive_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one-second batches as text files until the total exceeds 1,000 posts, and return per-batch stats."""
    job = jobs.archive_texts(
        stream_table(spark, data_dir, "posts"),
        backfill(spark, "capped-archive"),
        max_posts=1000,
    )
    return job.finish().drop("files")


def post_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all posts as text and return the post, line feed and byte counts per one-minute directory."""
    job = jobs.archive_texts(
        stream_table(spark, data_dir, "posts"),
        backfill(spark, "text-archive"),
        batch_seconds=60,
    )
    batch_stats = job.finish()
    line_feeds = (
        job.read("lines").groupBy("batch_time").agg(F.count("*").alias("line_feeds"))
    )
    return batch_stats.join(line_feeds, "batch_time").select(
        "batch_time", "post_count", "line_feeds", "file_bytes"
    )


def post_feed_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, mean length and top hashtag per minute of the raw JSON feed."""
    return jobs.feed_dashboard(
        stream_table(spark, data_dir, "post_feed"), backfill(spark, "feed-dashboard")
    ).finish()


def _read_hashtag_panes(
    spark: SparkSession, data_dir: str, windows: Windows
) -> DataFrame:
    return count_panes(
        posts.explode_hashtags(read_table(spark, data_dir, "posts")),
        windows,
        "hashtag",
        "uses",
    )
