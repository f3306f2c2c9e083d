"""DuckDB SQL for the post plans."""

from millrace.plans.common_sql import (
    FEED_POSTS,
    explode_windows_sql,
    period_start_sql,
    top_ten_sql,
)

_UTF16_LENGTH = (
    r"CAST(length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS INT)"
)


def _tokenize_sql(relation: str) -> str:
    return f"""(SELECT seq, ts, lower(unnest(string_split(rtrim(text, ' '), ' '))) AS token
                FROM {relation} WHERE NOT regexp_full_match(text, ' +'))"""


_HASHTAGS = f"(SELECT seq, ts, token AS hashtag FROM {_tokenize_sql('posts')} WHERE starts_with(token, '#'))"
_WORDS = f"(SELECT ts, token AS word FROM {_tokenize_sql('posts')} WHERE NOT starts_with(token, '#'))"

TRENDING_HASHTAGS = top_ten_sql(_HASHTAGS, "hashtag", 300, 1, "uses")
TRENDING_WORDS = top_ten_sql(_WORDS, "word", 30, 4, "uses")
WORD_COUNTS = f"SELECT word, count(*) AS uses FROM {_WORDS} GROUP BY word"

WORD_COUNTS_PER_MINUTE = f"""
SELECT to_timestamp({period_start_sql(60)}) AS minute_start, word, count(*) AS uses FROM {_WORDS} GROUP BY ALL
"""

HASHTAG_COUNTS = f"""
SELECT hashtag, count(*) AS uses, count(DISTINCT seq) AS post_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM {_HASHTAGS}
GROUP BY hashtag
"""

RISING_HASHTAGS = f"""
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, hashtag) AS INT) AS rank,
       hashtag, uses, previous_uses, gain
FROM (SELECT window_end, hashtag, count(*) FILTER (epoch_us(window_end) - epoch_us(ts) <= 300e6) AS uses,
             count(*) - uses AS previous_uses, uses - previous_uses AS gain
      FROM {explode_windows_sql(_HASHTAGS, 600, 60)}
      GROUP BY window_end, hashtag)
WHERE gain > 0
QUALIFY rank <= 10
"""

TOP_TEN_STREAKS = f"""
SELECT hashtag, min(window_end) AS first_end, max(window_end) AS last_end,
       min(rank) AS best_rank, max(uses) AS peak_uses
FROM (SELECT *, epoch(window_end) - row_number() OVER (PARTITION BY hashtag ORDER BY window_end) AS spell
      FROM ({TRENDING_HASHTAGS}))
GROUP BY hashtag, spell
"""

RENDERED_POSTS = f"""
SELECT seq, to_timestamp({period_start_sql(1)}) AS batch_time,
       '[' || coalesce(author.name, 'null') || ']: ' || coalesce(text, 'null') AS line,
       row_number() OVER (PARTITION BY batch_time ORDER BY ts, seq) <= 10 AS shown
FROM posts
"""

POST_LENGTHS = (
    f"SELECT ts, {_UTF16_LENGTH} AS text_length FROM posts WHERE text IS NOT NULL"
)
LENGTH_HISTOGRAM = f"SELECT text_length, count(*) AS post_count FROM ({POST_LENGTHS}) GROUP BY text_length"

RUNNING_LENGTH_STATISTICS = f"""
SELECT DISTINCT to_timestamp({period_start_sql(1)}) AS batch_time, count(*) OVER so_far AS post_count,
       CAST(sum(text_length) OVER so_far AS BIGINT) AS chars, min(text_length) OVER so_far AS min_len,
       max(text_length) OVER so_far AS max_len, chars // post_count AS avg_len
FROM ({POST_LENGTHS})
WINDOW so_far AS (ORDER BY {period_start_sql(1)})
"""

CAPPED_ARCHIVE = f"""
SELECT to_timestamp({period_start_sql(1)}) AS batch_time, count(*) AS post_count,
       CAST(sum(count(*)) OVER (ORDER BY batch_time) AS BIGINT) AS total,
       CAST(sum(strlen(text) + 1) AS BIGINT) AS file_bytes
FROM posts WHERE text IS NOT NULL
GROUP BY batch_time
QUALIFY total - post_count <= 1000
"""

TEXT_ARCHIVE = f"""
SELECT to_timestamp({period_start_sql(60)}) AS batch_time, count(*) AS post_count,
       CAST(sum(len(string_split(text, chr(10)))) AS BIGINT) AS line_feeds,
       CAST(sum(strlen(text) + 1) AS BIGINT) AS file_bytes
FROM posts WHERE text IS NOT NULL
GROUP BY batch_time
"""

FEED_OVERVIEW = f"""
WITH leaders AS (
    SELECT {period_start_sql(60)} AS start, token AS top_hashtag, count(*) AS top_uses
    FROM {_tokenize_sql(FEED_POSTS)} WHERE starts_with(token, '#') GROUP BY start, token
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, token) = 1)
SELECT to_timestamp(start) AS minute_start, count(text) AS post_count, count(*) - count(text) AS other_lines,
       CAST(sum({_UTF16_LENGTH}) // nullif(count(text), 0) AS BIGINT) AS avg_len,
       top_hashtag, coalesce(top_uses, 0) AS top_uses
FROM (SELECT {period_start_sql(60)} AS start, text FROM {FEED_POSTS}) LEFT JOIN leaders USING (start)
GROUP BY start, top_hashtag, top_uses
"""
