"""Parse short posts from raw JSON, format and tokenize them, and compute text statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import strict_json, text
from millrace.functions.evaluation import evaluate_once


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``user_name`` and ``text`` to raw JSON lines. ``text`` is null if the line is not a valid post.

    A valid post is one complete JSON object with a string as its top-level ``text``.
    """
    user_name = strict_json.nested_member(F.col("_post.user"), "name")
    members = {"user_name": user_name, "text": F.col("_post.text")}
    return (
        feed.withColumn(
            "_post",
            evaluate_once(
                strict_json.parse_json_object(F.col("line"), ["text", "user"])
            ),
        )
        .withColumns(
            {
                column: strict_json.string_value(member)
                for column, member in members.items()
            }
        )
        .drop("_post")
    )


def extract_feed_posts(feed: DataFrame) -> DataFrame:
    """Extract valid posts from a raw JSON feed, with the ``author`` and ``text`` columns the post jobs expect."""
    posts = parse_feed(feed).filter(F.col("text").isNotNull())
    return posts.withColumn("author", F.struct(F.col("user_name").alias("name"))).drop(
        "line", "user_name"
    )


def format_posts(posts: DataFrame) -> DataFrame:
    """Replace ``author`` and ``text`` with a ``line`` formatted as ``[name]: text``.

    Missing values are rendered as ``null``.
    """
    name, body = (
        F.coalesce(column, F.lit("null")) for column in ("author.name", "text")
    )
    return posts.withColumn(
        "line", F.concat(F.lit("["), name, F.lit("]: "), body)
    ).drop("author", "text")


def extract_texts(posts: DataFrame) -> DataFrame:
    """Return ``(ts, text)`` for posts with non-null text, including empty strings."""
    return posts.filter(F.col("text").isNotNull()).select("ts", "text")


def compute_text_lengths(posts: DataFrame) -> DataFrame:
    """Return ``(ts, text_length)`` for posts with non-null text, measured in UTF-16 code units."""
    return extract_texts(posts).select(
        "ts", text.utf16_length(F.col("text")).alias("text_length")
    )


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one ``(ts, hashtag)`` row per hashtag occurrence, lowercased."""
    tokens = _explode_tokens(posts.filter(F.col("text").contains("#")))
    return tokens.filter(text.is_hashtag(F.col("token"))).select(
        "ts", F.lower("token").alias("hashtag")
    )


def explode_words(posts: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Return one ``(ts, word)`` row per non-hashtag token, lowercased.

    Leading and consecutive spaces produce empty tokens, which are kept unless ``keep_empty`` is false.
    """
    tokens = _explode_tokens(posts).filter(~text.is_hashtag(F.col("token")))
    if not keep_empty:
        tokens = tokens.filter(F.col("token") != "")
    return tokens.select("ts", F.lower("token").alias("word"))


def hashtag_usage(posts: DataFrame) -> DataFrame:
    """Compute each hashtag's occurrence count (``uses``), post count, and first and last timestamps.

    Each post's hashtags are exploded twice, with and without duplicates, to avoid a distinct count.
    """
    tagged_posts = posts.filter(F.col("text").contains("#")).select(
        "ts", evaluate_once(text.extract_hashtags(F.col("text"))).alias("tags")
    )
    tag_arrays = tagged_posts.select(
        "ts",
        F.posexplode(F.array("tags", F.array_distinct("tags"))).alias(
            "distinct", "tags"
        ),
    )
    occurrences = tag_arrays.select(
        "ts", "distinct", F.explode("tags").alias("hashtag")
    )
    return occurrences.groupBy("hashtag").agg(
        F.count_if(F.col("distinct") == 0).alias("uses"),
        F.count_if(F.col("distinct") == 1).alias("post_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _explode_tokens(posts: DataFrame) -> DataFrame:
    return posts.select("ts", F.explode(text.tokens(F.col("text"))).alias("token"))
