"""DuckDB SQL equivalents of the traffic plans."""

from millrace.plans.common_sql import (
    BROKER_LINES,
    COLLECTOR_LINES,
    LOGS,
    SHARD_LINES,
    time_spine_sql,
    explode_windows_sql,
    parse_logs_sql,
    period_start_sql,
)

_HEALTH = (
    "CASE status // 100 WHEN 2 THEN 'Success' WHEN 5 THEN 'Failure' ELSE 'Other' END"
)

HOURLY_STATUS_COUNTS = f"""
SELECT to_timestamp(hour) AS window_start, to_timestamp(hour + 3600) AS window_end, status, count(*) AS hits
FROM (SELECT {period_start_sql(3600, "logged_time")} AS hour, status FROM {LOGS} WHERE logged_time IS NOT NULL)
GROUP BY ALL
"""

ON_TIME_AND_LATE_COUNTS = f"""
SELECT to_timestamp(hour) AS window_start, status,
       count(*) FILTER (ts < to_timestamp(hour + 4200)) AS hits,
       count(*) FILTER (ts >= to_timestamp(hour + 4200)) AS late_hits,
       (SELECT max(ts) FROM access_lines) >= to_timestamp(hour + 4200) AS closed
FROM (SELECT {period_start_sql(3600, "true_time")} AS hour, status, ts FROM {LOGS} WHERE true_time IS NOT NULL)
GROUP BY hour, status
"""

_ALL_FEEDS = f"""(
    SELECT 'access_lines' AS feed, line FROM access_lines
    UNION ALL SELECT 'broker_messages', line FROM {BROKER_LINES}
    UNION ALL SELECT 'collector_events', line FROM {COLLECTOR_LINES}
    UNION ALL SELECT 'shard_records', line FROM {SHARD_LINES})"""

STATUS_COUNTS_PER_FEED = f"""
SELECT feed, to_timestamp({period_start_sql(3600, "true_time")}) AS hour_start, status, count(*) AS hits
FROM {parse_logs_sql(_ALL_FEEDS)}
WHERE true_time IS NOT NULL
GROUP BY ALL
"""

SLIDING_STATUS_COUNTS = f"""
SELECT to_timestamp(epoch(window_end) - 30) AS window_start, window_end, status, count(*) AS hits
FROM {explode_windows_sql(f"(SELECT ts, status FROM {LOGS} WHERE valid)", 30, 4)}
GROUP BY ALL
"""

SLIDING_HEALTH_COUNTS = f"""
SELECT window_end, health, count(*) AS hits
FROM {explode_windows_sql(f"(SELECT ts, {_HEALTH} AS health FROM {LOGS})", 300, 3)}
GROUP BY ALL
"""

STATUS_CLASSES = f"""
SELECT status, {_HEALTH} AS health, CAST(status // 100 = 2 AS INT) AS success,
       CAST(status // 100 = 3 AS INT) AS redirect, CAST(status // 100 IN (4, 5) AS INT) AS error, count(*) AS hits
FROM (SELECT coalesce(status, 0) AS status FROM {LOGS})
GROUP BY status
"""

ROWS_PER_BATCH = f"""
SELECT to_timestamp(start) AS batch_time, count(seq) AS row_count,
       CAST(sum(count(seq)) OVER (ORDER BY start) AS BIGINT) AS total
FROM {time_spine_sql(10)} LEFT JOIN access_lines ON {period_start_sql(10)} = start
GROUP BY start
"""

EXACT_DISTINCT_VISITORS = f"""
SELECT window_end, count(*) AS hits, count(DISTINCT ip) AS visitors
FROM {explode_windows_sql(f"(SELECT ts, ip FROM {LOGS} WHERE ip IS NOT NULL)", 1800, 60)}
GROUP BY window_end
"""

MINUTE_OVERVIEW = f"""
WITH logs AS (SELECT *, {period_start_sql(60)} AS start FROM {LOGS}),
leaders AS (
    SELECT start, url AS top_url, count(*) AS top_hits FROM logs GROUP BY start, url
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, url) = 1)
SELECT to_timestamp(start) AS minute_start, count(seq) AS line_count, count(*) FILTER (NOT valid) AS malformed,
       count(*) FILTER (status // 100 = 2) AS successes, count(*) FILTER (status // 100 = 5) AS failures,
       count(DISTINCT ip) AS visitors, top_url, coalesce(top_hits, 0) AS top_hits
FROM {time_spine_sql(60)} LEFT JOIN logs USING (start) LEFT JOIN leaders USING (start)
GROUP BY start, top_url, top_hits
"""
