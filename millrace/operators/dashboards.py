"""Per-minute dashboards, each consisting of mergeable panes and a report computed from them.

A single aggregation provides all metrics of a dashboard: each pane row holds the totals either for
one dimension value, such as a URL, or for the rows where that dimension is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.access_log import extract_url_strict
from millrace.functions.time import MINUTES, period_start
from millrace.operators.alarms import health_totals
from millrace.operators.logs import with_fields
from millrace.operators.posts import parse_feed
from millrace.operators.windows import (
    fill_missing_windows,
    with_window_start,
    to_panes,
    window_sums,
)


def log_panes(lines: DataFrame) -> DataFrame:
    """Aggregate lines by minute and ``url``, and separately by minute and ``ip``. The ungrouped column is null."""
    logs = with_fields(lines, "ip", "request").withColumns(
        {
            "second": period_start("ts", MINUTES.pane),
            "url": extract_url_strict(F.col("request")),
        }
    )
    grouped = logs.groupingSets(
        [["second", "url"], ["second", "ip"]], "second", "url", "ip"
    )
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.count_if(~F.col("valid")).alias("malformed"),
        *health_totals(),
    )


def log_overview(panes: DataFrame, ends: range) -> DataFrame:
    """Report traffic, health, distinct visitors and the top URL for every minute in ``ends``, including empty ones."""
    is_url_row = F.col("url").isNotNull()
    totals = [
        F.sum(F.when(is_url_row, F.col(m))).alias(m)
        for m in ("line_count", "malformed", "successes", "failures")
    ]
    minute_stats = (
        window_sums(panes, MINUTES, ["url", "ip"], ends)
        .groupBy("window_end")
        .agg(
            *totals,
            F.count("ip").alias("visitors"),
            *_top_key_aggregates("url", "line_count", "top_hits"),
        )
    )
    return with_window_start(
        fill_missing_windows(minute_stats, ends), MINUTES, "minute_start"
    )


def feed_panes(feed: DataFrame) -> DataFrame:
    """Aggregate a raw JSON feed by minute and ``hashtag``. Line-level metrics count only under a line's first hashtag."""
    body = F.col("text")
    features = parse_feed(feed).select(
        "ts",
        text.utf16_length(body).alias("length"),
        text.extract_hashtags(body).alias("tags"),
    )
    exploded = features.select(
        "ts", "length", F.posexplode_outer("tags").alias("position", "hashtag")
    )
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return to_panes(
        exploded,
        MINUTES,
        ["hashtag"],
        F.count("hashtag").alias("uses"),
        F.count_if(is_first_row & F.col("length").isNotNull()).alias("post_count"),
        F.count_if(F.col("length").isNull()).alias("other_lines"),
        F.sum(F.when(is_first_row, F.col("length"))).alias("chars"),
    )


def feed_overview(panes: DataFrame) -> DataFrame:
    """Report post volume, mean length and the top hashtag for every non-empty minute."""
    minute_stats = (
        window_sums(panes, MINUTES, ["hashtag"])
        .groupBy("window_end")
        .agg(
            F.sum("post_count").alias("post_count"),
            F.sum("other_lines").alias("other_lines"),
            F.expr("sum(chars) DIV nullif(sum(post_count), 0)").alias("avg_len"),
            *_top_key_aggregates("hashtag", "uses", "top_uses"),
        )
    )
    return with_window_start(minute_stats, MINUTES, "minute_start")


def _top_key_aggregates(key: str, count_col: str, count_alias: str) -> list[Column]:
    """Return aggregates for the most frequent key (the smallest on ties) and its count (0 if there is no key)."""
    top_entry = F.min(
        F.when(
            F.col(key).isNotNull(), F.struct((-F.col(count_col)).alias("deficit"), key)
        )
    )
    return [
        top_entry[key].alias(f"top_{key}"),
        F.coalesce(-top_entry["deficit"], F.lit(0)).alias(count_alias),
    ]
